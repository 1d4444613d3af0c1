-- QUAL over the summed AD of samples whose called genotype is not all reference.
WITH c AS (
  SELECT file_path, line_no, chrom, pos, ref, qual, unnest(calls) AS call FROM vcf_lines
), g AS (
  SELECT *, regexp_split_to_array(split_part(call, ':', 1), '[/|]') AS a, split_part(call, ':', 2) AS ad FROM c
), s AS (
  SELECT file_path, line_no, any_value(chrom) AS contig, any_value(pos) AS pos, any_value(ref) AS ref,
         any_value(qual) AS qual,
         sum(CASE WHEN NOT list_contains(a, '.')
                       AND list_max(list_transform(a, lambda x: TRY_CAST(x AS INTEGER))) > 0
                  THEN coalesce(list_sum(list_transform(string_split(ad, ','),
                                                        lambda x: coalesce(TRY_CAST(x AS BIGINT), 0))), 0)
                  ELSE 0 END) AS depth
  FROM g GROUP BY file_path, line_no
)
SELECT file_path, contig, pos, ref, depth,
       CASE WHEN qual IS NOT NULL AND depth > 0 THEN qual / depth END AS qd
FROM s
