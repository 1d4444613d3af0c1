-- C-to-T at 5' and G-to-A at 3' read ends by offset, in read orientation.
WITH r AS (
  SELECT row_number() OVER () AS rid,
         coalesce(sample, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1)) AS sample,
         qname AS read_id, flag, rname AS contig, pos, mapq, seq, qual,
         regexp_extract_all(cigar, '(\d+[MIDNSHP=X])') AS toks
  FROM bam_records
  WHERE (flag & 1796) = 0 AND ((flag & 1) = 0 OR (flag & 2) != 0) AND mapq >= 20
), o AS (
  SELECT *, unnest(toks) AS tok, generate_subscripts(toks, 1) AS k FROM r
), o2 AS (
  SELECT *, CAST(left(tok, length(tok) - 1) AS INTEGER) AS n, right(tok, 1) AS op FROM o
), o3 AS (
  SELECT *,
         coalesce(sum(CASE WHEN op IN ('M', 'I', 'S', '=', 'X') THEN n ELSE 0 END) OVER w, 0) AS qoff,
         coalesce(sum(CASE WHEN op IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END) OVER w, 0) AS roff
  FROM o2
  WINDOW w AS (PARTITION BY rid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), b0 AS (
  SELECT rid, sample, read_id, flag, contig, mapq, seq, qual, pos + roff + i AS p, CAST(qoff + i AS INTEGER) AS off
  FROM (SELECT *, unnest(range(n)) AS i FROM o3 WHERE op IN ('M', '=', 'X'))
), b AS (
  SELECT rid, sample, read_id, flag, contig, mapq, p AS pos, off AS "offset",
         CAST(CASE WHEN (flag & 16) != 0 THEN length(seq) - 1 - off ELSE off END AS INTEGER) AS cycle,
         substr(seq, off + 1, 1) AS base, ascii(substr(qual, off + 1, 1)) - 33 AS bq, length(seq) AS len
  FROM b0
  WHERE upper(substr(seq, off + 1, 1)) != 'N'
), l AS (
  SELECT line_no, line, starts_with(line, '>') AS h FROM fasta_lines
), c AS (
  SELECT *, max(CASE WHEN h THEN line_no END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hdr FROM l
), names AS (
  SELECT line_no AS hdr, regexp_extract(line, '^>(\S*)', 1) AS contig FROM l WHERE h
), g AS (
  SELECT n.contig, upper(coalesce(string_agg(regexp_replace(c.line, '\s', '', 'g'), '' ORDER BY c.line_no)
                                  FILTER (WHERE NOT c.h), '')) AS s
  FROM names n LEFT JOIN c ON c.hdr = n.hdr GROUP BY n.contig
), x AS (
  SELECT b.sample, b.cycle AS o5, b.len - 1 - b.cycle AS o3,
         CASE WHEN (b.flag & 16) != 0 THEN translate(upper(b.base), 'ACGT', 'TGCA') ELSE upper(b.base) END AS rb,
         CASE WHEN (b.flag & 16) != 0 THEN translate(substr(g.s, CAST(b.pos AS BIGINT), 1), 'ACGT', 'TGCA')
              ELSE substr(g.s, CAST(b.pos AS BIGINT), 1) END AS gb
  FROM b LEFT JOIN g ON g.contig = b.contig
), y AS (
  SELECT sample, '5p' AS "end", o5 AS "offset", count(*) FILTER (WHERE gb = 'C') AS n_ref_c,
         count(*) FILTER (WHERE gb = 'C' AND rb = 'T') AS n_sub
  FROM x WHERE o5 < 25 GROUP BY sample, o5
  UNION ALL
  SELECT sample, '3p' AS "end", o3 AS "offset", count(*) FILTER (WHERE gb = 'G') AS n_ref_c,
         count(*) FILTER (WHERE gb = 'G' AND rb = 'A') AS n_sub
  FROM x WHERE o3 < 25 GROUP BY sample, o3
)
SELECT sample, "end", CAST("offset" AS INTEGER) AS "offset", n_ref_c, n_sub,
       CASE WHEN n_ref_c > 0 THEN n_sub / n_ref_c END AS rate
FROM y
