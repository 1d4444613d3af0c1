-- Read-length histogram of primary mapped reads with mapq >= 20.
SELECT coalesce(sample, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1)) AS sample,
       length(seq) AS read_length, count(*) AS n_reads
FROM bam_records
WHERE (flag & 2308) = 0 AND mapq >= 20
GROUP BY ALL
