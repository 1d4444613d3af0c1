-- One row per aligned read base of usable reads, N bases dropped.
WITH r AS (
  SELECT row_number() OVER () AS rid,
         coalesce(sample, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1)) AS sample,
         qname AS read_id, flag, rname AS contig, pos, mapq, seq, qual,
         regexp_extract_all(cigar, '(\d+[MIDNSHP=X])') AS toks
  FROM bam_records
  WHERE (flag & 1796) = 0 AND ((flag & 1) = 0 OR (flag & 2) != 0)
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
)
SELECT sample, read_id, flag, contig, pos, "offset", cycle, base, bq, mapq FROM b
