-- Typed gVCF records of every accepted sample-map line.
WITH l AS (
  SELECT sheet_path, line_no,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) END AS sample,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS path
  FROM sample_sheet
  WHERE line != ''
), r0 AS (
  SELECT *, CASE WHEN sample IS NULL THEN 'no_tab'
                 WHEN regexp_matches(sample, '^\s|\s$') THEN 'whitespace' END AS r0
  FROM l
), r AS (
  SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (
                   PARTITION BY sheet_path, sample, r0 IS NULL ORDER BY line_no) > 1
                 THEN 'repeated' END AS r1
  FROM r0
), acc AS (
  SELECT DISTINCT sample, path FROM r WHERE coalesce(r0, r1) IS NULL
), rec AS (
  SELECT DISTINCT ON (file_path, line_no) * FROM gvcf_records
), d AS (
  SELECT a.sample, x.*, string_split(x.format, ':') AS fk, string_split(x.sample_values, ':') AS fv
  FROM rec x JOIN acc a ON a.path = x.file_path
), f AS (
  SELECT *,
         nullif(nullif(fv[list_position(fk, 'GT')], '.'), '') AS gt_s,
         nullif(nullif(fv[list_position(fk, 'AD')], '.'), '') AS ad_s,
         nullif(nullif(fv[list_position(fk, 'DP')], '.'), '') AS dp_s,
         nullif(nullif(fv[list_position(fk, 'GQ')], '.'), '') AS gq_s,
         nullif(nullif(fv[list_position(fk, 'MIN_DP')], '.'), '') AS min_dp_s,
         nullif(nullif(fv[list_position(fk, 'PL')], '.'), '') AS pl_s,
         nullif(nullif(fv[list_position(fk, 'SB')], '.'), '') AS sb_s
  FROM d
), g AS (
  SELECT sample, chrom AS contig, pos AS start,
         coalesce(TRY_CAST(nullif(regexp_extract(info, '(^|;)END=([^;]*)', 2), '') AS BIGINT),
                  pos + length(ref) - 1) AS "end",
         list_concat([ref], string_split(alt, ',')) AS alleles,
         CASE WHEN gt_s IS NULL OR list_contains(regexp_split_to_array(gt_s, '[/|]'), '.') THEN NULL
              ELSE list_transform(regexp_split_to_array(gt_s, '[/|]'), lambda x: TRY_CAST(x AS INTEGER)) END AS gt,
         list_transform(string_split(ad_s, ','), lambda x: TRY_CAST(x AS INTEGER)) AS ad,
         TRY_CAST(dp_s AS INTEGER) AS dp, TRY_CAST(gq_s AS INTEGER) AS gq, TRY_CAST(min_dp_s AS INTEGER) AS min_dp,
         list_transform(string_split(pl_s, ','), lambda x: TRY_CAST(x AS INTEGER)) AS pl,
         list_transform(string_split(sb_s, ','), lambda x: TRY_CAST(x AS INTEGER)) AS sb,
         qual, alt = '<NON_REF>' AS is_block, info
  FROM f
)
SELECT sample, contig, start, "end", alleles, gt, ad, dp, gq, min_dp, pl, sb, qual, is_block FROM g
