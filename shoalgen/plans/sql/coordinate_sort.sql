-- Every record ranked by genome contig order, position, read_id and flag; unmapped last.
WITH l AS (
  SELECT line_no, line FROM fasta_lines WHERE starts_with(line, '>')
), names AS (
  SELECT regexp_extract(line, '^>(\S*)', 1) AS contig, row_number() OVER (ORDER BY line_no) - 1 AS contig_idx FROM l
), a AS (
  SELECT qname AS read_id, flag, CASE WHEN (flag & 4) = 0 THEN rname END AS contig,
         CASE WHEN (flag & 4) = 0 THEN pos END AS start
  FROM bam_records
), k AS (
  SELECT a.*, CASE WHEN a.contig IS NULL THEN 2 WHEN n.contig_idx IS NOT NULL THEN 0 ELSE 1 END AS known,
         n.contig_idx, CASE WHEN a.contig IS NOT NULL AND n.contig_idx IS NULL THEN a.contig END AS cn
  FROM a LEFT JOIN names n ON n.contig = a.contig
)
SELECT rank() OVER (ORDER BY known, contig_idx NULLS FIRST, cn NULLS FIRST, start NULLS FIRST, read_id, flag) AS rank,
       read_id, flag, contig, start
FROM k
