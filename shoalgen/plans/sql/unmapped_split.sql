-- Record counts of the mapped and unmapped parts per sample.
SELECT coalesce(sample, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1)) AS sample,
       (flag & 4) = 0 AS mapped, count(*) AS n_records
FROM bam_records
GROUP BY ALL
