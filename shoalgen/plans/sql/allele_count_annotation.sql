-- AC per alternate, AN, AF and summed DP recomputed from the genotypes.
WITH c AS (
  SELECT file_path, line_no, chrom, pos, ref, alt, format, unnest(calls) AS call FROM vcf_lines
), g AS (
  SELECT *, regexp_split_to_array(split_part(call, ':', 1), '[/|]') AS a0,
         string_split(call, ':')[list_position(string_split(format, ':'), 'DP')] AS dpv
  FROM c
), h AS (
  SELECT *, CASE WHEN list_contains(a0, '.') THEN NULL
                 ELSE list_transform(a0, lambda x: TRY_CAST(x AS INTEGER)) END AS gt
  FROM g
), per AS (
  SELECT file_path, line_no, any_value(chrom) AS contig, any_value(pos) AS pos, any_value(ref) AS ref,
         any_value(alt) AS alt,
         CAST(sum(coalesce(len(list_filter(gt, lambda x: x IS NOT NULL)), 0)) AS INTEGER) AS an,
         sum(coalesce(TRY_CAST(dpv AS BIGINT), 0)) AS dp,
         list(gt) AS gts
  FROM h GROUP BY file_path, line_no
), ac AS (
  SELECT *, list_transform(range(1, len(string_split(alt, ',')) + 1),
            lambda i: CAST(coalesce(list_sum(list_transform(gts, lambda g: coalesce(len(list_filter(g, lambda x: x = i)), 0))), 0)
                      AS INTEGER)) AS ac
  FROM per
)
SELECT file_path, contig, pos, ref, alt, ac, an,
       CASE WHEN an > 0 THEN list_transform(ac, lambda x: x / an) END AS af, dp
FROM ac
