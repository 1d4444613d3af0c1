-- Reads and bases kept by mapq >= 20, per sample and contig.
SELECT coalesce(sample, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1)) AS sample,
       rname AS contig, count(*) AS n_reads, sum(length(seq)) AS n_bases
FROM bam_records
WHERE (flag & 4) = 0 AND mapq >= 20
GROUP BY ALL
