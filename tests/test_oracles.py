"""Each job that has a DuckDB statement of its result must return the same
rows, over the regular tables and over the small odd copy (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from shoalgen.plans import jobs, read_jobs, variant_jobs
from shoalgen.plans import cohort_jobs
from shoalgen.plans.sql import statements

JOBS = {
    "mapping_quality_filter": jobs.mapping_quality_filter,
    "unmapped_split": jobs.unmapped_split,
    "usable_read_filter": jobs.usable_read_filter,
    "bam_list_ingest": jobs.bam_list_ingest,
    "read_length_distribution": jobs.read_length_distribution,
    "duplicate_marking": jobs.duplicate_marking,
    "allele_pileup": jobs.allele_pileup,
    "contig_dictionary": jobs.contig_dictionary,
    "sample_map_ingest": cohort_jobs.sample_map_ingest,
    "interval_ingest": cohort_jobs.interval_ingest,
    "variant_site_filter": variant_jobs.variant_site_filter,
    "quality_by_depth": variant_jobs.quality_by_depth,
    "allele_count_annotation": variant_jobs.allele_count_annotation,
    "aligned_bases": jobs.aligned_bases,
    "base_quality_filter": jobs.base_quality_filter,
    "depth_capping": jobs.depth_capping,
    "coordinate_sort": jobs.coordinate_sort,
    "mapping_stats": jobs.mapping_stats,
    "damage_profile": jobs.damage_profile,
    "sample_relatedness": variant_jobs.sample_relatedness,
    "reference_check": variant_jobs.reference_check,
    "gvcf_ingest": cohort_jobs.gvcf_ingest,
    "gvcf_site_combination": cohort_jobs.gvcf_site_combination,
    "rms_mapping_quality": cohort_jobs.rms_mapping_quality,
    "interval_restriction": cohort_jobs.interval_restriction,
    "fastq_ingest": read_jobs.fastq_ingest,
    "read_length_filter": read_jobs.read_length_filter,
    "mate_pairing": read_jobs.mate_pairing,
    "raw_read_summary": read_jobs.raw_read_summary,
}
SQL = statements()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _duck(folder: str, sql: str, cols: list[str]):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    rel = con.sql(sql)
    names = rel.columns
    out = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(r[i] for i in idx) for r in out]


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)
