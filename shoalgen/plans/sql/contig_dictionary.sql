-- Contig names, 0-based order, lengths and MD5 of the upper-cased bases.
WITH l AS (
  SELECT line_no, line, starts_with(line, '>') AS h FROM fasta_lines
), c AS (
  SELECT *, max(CASE WHEN h THEN line_no END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hdr FROM l
), names AS (
  SELECT line_no AS hdr, regexp_extract(line, '^>(\S*)', 1) AS contig,
         row_number() OVER (ORDER BY line_no) - 1 AS contig_idx
  FROM l WHERE h
)
SELECT n.contig, n.contig_idx,
       coalesce(sum(length(regexp_replace(c.line, '\s', '', 'g'))) FILTER (WHERE NOT c.h), 0) AS length,
       md5(coalesce(string_agg(upper(regexp_replace(c.line, '\s', '', 'g')), '' ORDER BY c.line_no)
                    FILTER (WHERE NOT c.h), '')) AS md5
FROM names n LEFT JOIN c ON c.hdr = n.hdr
GROUP BY n.contig, n.contig_idx
