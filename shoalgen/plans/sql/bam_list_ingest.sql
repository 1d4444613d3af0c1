-- Listed files (trimmed, once per list) with their record counts.
WITH l AS (
  SELECT DISTINCT list_path, regexp_replace(line, '^\s+|\s+$', '', 'g') AS file_path FROM bam_paths
), c AS (
  SELECT file_path, count(*) AS n FROM bam_records GROUP BY 1
)
SELECT l.list_path, l.file_path, coalesce(c.n, 0) AS n_records, c.n IS NOT NULL AS found
FROM l LEFT JOIN c USING (file_path)
WHERE l.file_path != ''
