-- Whole-contig intervals per list, names trimmed and checked against the genome.
WITH l AS (
  SELECT line_no, line, starts_with(line, '>') AS h FROM fasta_lines
), c AS (
  SELECT *, max(CASE WHEN h THEN line_no END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hdr FROM l
), names AS (
  SELECT line_no AS hdr, regexp_extract(line, '^>(\S*)', 1) AS contig FROM l WHERE h
), lens AS (
  SELECT n.contig, coalesce(sum(length(regexp_replace(c.line, '\s', '', 'g'))) FILTER (WHERE NOT c.h), 0) AS length
  FROM names n LEFT JOIN c ON c.hdr = n.hdr GROUP BY n.contig
), iv AS (
  SELECT DISTINCT spec_path, regexp_replace(line, '^\s+|\s+$', '', 'g') AS contig FROM interval_specs
)
SELECT iv.spec_path, iv.contig, CASE WHEN lens.length IS NOT NULL THEN 1 END AS start,
       lens.length AS "end", lens.length IS NOT NULL AS known
FROM iv LEFT JOIN lens USING (contig)
WHERE iv.contig != ''
