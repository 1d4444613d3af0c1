-- Rows left after dropping unmapped, secondary, QC-failed, duplicate and improperly paired reads.
SELECT coalesce(sample, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1)) AS sample,
       qname AS read_id, flag, rname AS contig, pos AS start, mapq, cigar
FROM bam_records
WHERE (flag & 1796) = 0 AND ((flag & 1) = 0 OR (flag & 2) != 0)
