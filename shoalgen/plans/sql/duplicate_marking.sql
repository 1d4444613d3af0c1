-- The winner of every PCR-copy group (highest sum of base qualities >= 15, then smallest read_id).
WITH a AS (
  SELECT DISTINCT coalesce(sample, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1)) AS sample,
         library, qname AS read_id, flag, rname AS contig, pos AS start, cigar, mapq, seq, qual, file_path
  FROM bam_records
  WHERE (flag & 2308) = 0
), b AS (
  SELECT *, (flag & 16) != 0 AS rev,
         CASE WHEN cigar IS NOT NULL
              THEN start + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1),
                                                            lambda x: CAST(x AS BIGINT))), 0) - 1 END AS "end",
         coalesce(TRY_CAST(regexp_extract(cigar, '^(\d+)S', 1) AS BIGINT), 0) AS lclip,
         coalesce(TRY_CAST(regexp_extract(cigar, '(\d+)S$', 1) AS BIGINT), 0) AS rclip,
         coalesce(list_sum(list_filter(list_transform(string_split(qual, ''), lambda ch: ascii(ch) - 33),
                                       lambda q: q >= 15)), 0) AS score
  FROM a
), k AS (
  SELECT *, CASE WHEN rev THEN "end" + rclip ELSE start - lclip END AS five_prime FROM b
), r AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY sample, library, contig, rev, five_prime) AS n_copies
  FROM k
  WINDOW w AS (PARTITION BY sample, library, contig, rev, five_prime ORDER BY score DESC, read_id, flag)
)
SELECT sample, library, read_id, flag, contig, start, five_prime, n_copies FROM r WHERE rn = 1
