-- Genome bases under each site's REF, the 5 bases before it, and whether REF matches.
WITH v AS (SELECT file_path, chrom AS contig, pos, ref FROM vcf_lines), l AS (
  SELECT line_no, line, starts_with(line, '>') AS h FROM fasta_lines
), c AS (
  SELECT *, max(CASE WHEN h THEN line_no END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hdr FROM l
), names AS (
  SELECT line_no AS hdr, regexp_extract(line, '^>(\S*)', 1) AS contig FROM l WHERE h
), g AS (
  SELECT n.contig, upper(coalesce(string_agg(regexp_replace(c.line, '\s', '', 'g'), '' ORDER BY c.line_no)
                                  FILTER (WHERE NOT c.h), '')) AS s
  FROM names n LEFT JOIN c ON c.hdr = n.hdr GROUP BY n.contig
)
SELECT v.file_path, v.contig, v.pos, v.ref,
       CASE WHEN g.s IS NOT NULL AND v.pos >= 1 AND v.pos + length(v.ref) - 1 <= length(g.s)
            THEN substr(g.s, v.pos, length(v.ref)) END AS genome_ref,
       CASE WHEN g.s IS NULL THEN NULL
            WHEN v.pos - greatest(1, v.pos - 5) = 0 THEN ''
            WHEN v.pos - 1 <= length(g.s) THEN substr(g.s, greatest(1, v.pos - 5), v.pos - greatest(1, v.pos - 5))
            END AS flank,
       coalesce(CASE WHEN g.s IS NOT NULL AND v.pos >= 1 AND v.pos + length(v.ref) - 1 <= length(g.s)
                     THEN substr(g.s, v.pos, length(v.ref)) END = upper(v.ref), false) AS matches
FROM v LEFT JOIN g ON g.contig = v.contig
