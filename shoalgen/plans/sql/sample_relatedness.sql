-- Kinship of every two samples, by joining their genotypes site by site.
WITH genome AS (
  SELECT DISTINCT regexp_extract(line, '^>(\S*)', 1) AS contig FROM fasta_lines WHERE starts_with(line, '>')
), listed AS (
  SELECT DISTINCT contig FROM genome JOIN interval_specs ON contig = regexp_replace(line, '^\s+|\s+$', '', 'g')
  WHERE spec_path = '/cohort/intervals/nuclear.list'
), sites AS (
  SELECT file_path, chrom, pos, upper(ref) AS ref, upper(alt) AS alt, calls,
         row_number() OVER (PARTITION BY file_path, chrom, pos, upper(ref), upper(alt) ORDER BY line_no) AS nth
  FROM vcf_lines WHERE chrom IN (FROM listed) AND regexp_full_match(ref || alt, '[ACGTacgt]{2}')
), named AS (
  SELECT file_path, string_split(line, chr(9))[10:] AS names FROM vcf_headers WHERE starts_with(line, '#CHROM')
), called AS (
  SELECT file_path, chrom, pos, ref, alt, unnest(names) AS sample,
         string_split(replace(string_split(unnest(calls), ':')[1], '|', '/'), '/') AS gt
  FROM sites JOIN named USING (file_path) WHERE nth = 1
), g AS (
  SELECT file_path, sample, chrom, pos, ref, alt, (gt[1] = '1')::INT + (gt[2] = '1')::INT AS n
  FROM called WHERE len(gt) = 2 AND NOT list_contains(gt, '.') AND sample IS NOT NULL
), pairs AS (
  SELECT a.file_path AS file_path_a, a.sample AS sample_a, b.file_path AS file_path_b, b.sample AS sample_b, count(*) AS n_sites,
         count(*) FILTER (WHERE a.n = 1) AS n_het_a, count(*) FILTER (WHERE b.n = 1) AS n_het_b,
         count(*) FILTER (WHERE a.n = 1 AND b.n = 1) AS n_het_both, count(*) FILTER (WHERE abs(a.n - b.n) = 2) AS n_opposite
  FROM g a JOIN g b USING (chrom, pos, ref, alt) WHERE (a.file_path, a.sample) < (b.file_path, b.sample) GROUP BY ALL
)
SELECT *, (n_het_both - 2 * n_opposite) / nullif(n_het_a + n_het_b, 0) AS kinship FROM pairs
