-- Every non-empty sample-map line, accepted or rejected with the first reason that applies.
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
)
SELECT sheet_path, line_no, sample, path, coalesce(r0, r1) IS NULL AS accepted, coalesce(r0, r1) AS reason
FROM r
