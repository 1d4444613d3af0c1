-- Allele counts per position, sample and strand after the usable-read, mapq >= 20 and bq >= 20 filters.
WITH r AS (
  SELECT row_number() OVER () AS rid,
         coalesce(sample, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1)) AS sample,
         flag, rname AS contig, pos, mapq, seq, qual, regexp_extract_all(cigar, '(\d+[MIDNSHP=X])') AS toks
  FROM bam_records
  WHERE (flag & 1796) = 0 AND ((flag & 1) = 0 OR (flag & 2) != 0) AND mapq >= 20
), o AS (
  SELECT rid, sample, flag, contig, pos, mapq, seq, qual, unnest(toks) AS tok, generate_subscripts(toks, 1) AS k FROM r
), o2 AS (
  SELECT *, CAST(left(tok, length(tok) - 1) AS INTEGER) AS n, right(tok, 1) AS op FROM o
), o3 AS (
  SELECT *,
         coalesce(sum(CASE WHEN op IN ('M', 'I', 'S', '=', 'X') THEN n ELSE 0 END) OVER w, 0) AS qoff,
         coalesce(sum(CASE WHEN op IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END) OVER w, 0) AS roff
  FROM o2
  WINDOW w AS (PARTITION BY rid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), b AS (
  SELECT sample, flag, contig, mapq, pos + roff + i AS p, qoff + i AS off, seq, qual
  FROM (SELECT *, unnest(range(n)) AS i FROM o3 WHERE op IN ('M', '=', 'X'))
), c AS (
  SELECT sample, flag, contig, mapq, p, upper(substr(seq, CAST(off AS INTEGER) + 1, 1)) AS allele,
         ascii(substr(qual, CAST(off AS INTEGER) + 1, 1)) - 33 AS bq
  FROM b
)
SELECT contig, p AS pos, sample, allele,
       count(*) FILTER (WHERE (flag & 16) = 0) AS n_fwd,
       count(*) FILTER (WHERE (flag & 16) != 0) AS n_rev,
       sum(bq) AS sum_bq, sum(mapq * mapq) AS sum_mq2
FROM c
WHERE allele != 'N' AND bq >= 20
GROUP BY ALL
