-- Cohort lines where some called genotype carries an alternate allele.
WITH c AS (
  SELECT file_path, line_no, unnest(calls) AS call FROM vcf_lines
), g AS (
  SELECT file_path, line_no, regexp_split_to_array(split_part(call, ':', 1), '[/|]') AS a FROM c
), k AS (
  SELECT DISTINCT file_path, line_no FROM g
  WHERE NOT list_contains(a, '.') AND list_max(list_transform(a, lambda x: TRY_CAST(x AS INTEGER))) > 0
)
SELECT v.file_path, v.chrom AS contig, v.pos, v.ref, v.alt, v.qual, v.filter
FROM vcf_lines v JOIN k USING (file_path, line_no)
