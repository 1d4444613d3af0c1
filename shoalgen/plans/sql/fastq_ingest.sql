-- Valid reads, one per distinct record.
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
)
SELECT sample, read_id, mate, seq, qual, file_path, record_no FROM p WHERE valid
