-- Per-sample tally of raw records.
WITH d AS (
  SELECT DISTINCT ON (file_path, record_no) * FROM fastq_records
), p AS (
  SELECT regexp_replace(regexp_extract(file_path, '[^/]*$'), '(_R[12])?\.fastq.*$', '') AS sample,
         regexp_replace(regexp_extract(substr(name_line, 2), '^(\S*)', 1), '/[12]$', '') AS read_id,
         CASE WHEN regexp_matches(regexp_extract(file_path, '[^/]*$'), '_R1\.fastq') THEN 1
              WHEN regexp_matches(regexp_extract(file_path, '[^/]*$'), '_R2\.fastq') THEN 2 ELSE 0 END AS mate,
         upper(seq_line) AS seq, qual_line AS qual, file_path, record_no,
         starts_with(name_line, '@') AND starts_with(plus_line, '+')
           AND regexp_full_match(upper(seq_line), '[ACGTN]*')
           AND length(qual_line) = length(seq_line)
           AND regexp_full_match(qual_line, '[!-~]*') AS valid
  FROM d
), m AS (
  SELECT sample, read_id, bool_or(mate = 1) AND bool_or(mate = 2) AS paired
  FROM p WHERE valid AND mate IN (1, 2) GROUP BY sample, read_id
), t AS (
  SELECT sample, count(*) AS n_records, count(*) FILTER (WHERE NOT valid) AS n_invalid,
         count(*) FILTER (WHERE valid AND length(seq) < 25) AS n_short,
         coalesce(sum(length(seq)) FILTER (WHERE valid), 0) AS n_bases
  FROM p GROUP BY sample
), q AS (
  SELECT sample, count(*) FILTER (WHERE paired) AS n_pairs, count(*) FILTER (WHERE NOT paired) AS n_orphans
  FROM m GROUP BY sample
)
SELECT t.sample, n_records, n_invalid, n_short, n_bases, coalesce(n_pairs, 0) AS n_pairs,
       coalesce(n_orphans, 0) AS n_orphans
FROM t LEFT JOIN q USING (sample)
