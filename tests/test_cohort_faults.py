"""What cohort imports, joint calls and QC reports do with missing, rejected
and deleted data. All samples, genomes and records are made up."""

from __future__ import annotations

import pytest
from shoalgen.plans import jobs

ROW = ("sample string, contig string, start long, end long, alleles array<string>, gt array<int>, ad array<int>, dp int, gq int, "
       "min_dp int, pl array<int>, sb array<int>, qual double, is_block boolean, sum_mq2 double, mq_depth long")


def record(sample, start, alleles, pl, ad):
    return (sample, "c", start, start + len(alleles[0]) - 1, [*alleles, "<NON_REF>"], [0, 1], [*ad, 0], sum(ad), 50, None, pl, [1, 1, 1, 1], 90.0, False, 3600.0, 1)


@pytest.fixture()
def cohort(spark, tmp_path):
    """A folder with two good samples, one of them without records, and lines and contigs to turn away."""
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    table("fasta_lines", [(1, ">c1"), (2, "ACGTACGTAC"), (3, ">c2"), (4, "ACGT")], "line_no long, line string")
    table("interval_specs", [("nuclear", 1, "c1"), ("nuclear", 2, "c9")], "spec_path string, line_no int, line string")
    lines = ["full\tfull.g.vcf", "empty\tempty.g.vcf", " blank\tb.g.vcf", "no tab", "broken\tbroken.g.vcf"]
    sheet = [("a_import.tsv", k, line) for k, line in enumerate(lines)] + [("a_update.tsv", 1, "empty\tagain.g.vcf")]
    table("sample_sheet", sheet, "sheet_path string, line_no int, line string")
    block = lambda path, line, pos: (path, line, "c1", pos, ".", "A", "<NON_REF>", None, ".", f"END={pos + 1}", "GT:DP:GQ:MIN_DP:PL", "0/0:3:9:3:0,9,90")
    table("gvcf_records", [block("full.g.vcf", 1, 1), block("broken.g.vcf", 1, 5), block("broken.g.vcf", 2, 1)],
          "file_path string, line_no long, chrom string, pos long, vid string, ref string, alt string, qual double, filter string, "
          "info string, format string, sample_values string")
    return str(tmp_path)


def test_headers_that_disagree_on_a_length(spark, tmp_path, sf0001):
    for name in ("gvcf_records", "bam_records"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([(1, ">c"), (2, "ACGTACGTAC")], "line_no long, line string").write.parquet(f"{tmp_path}/fasta_lines.parquet")
    headers = [("x", 1, "##contig=<ID=c,length=10>"), ("y", 1, "##contig=<ID=c,length=12>"), ("z", 1, "##contig=<ID=c,length=10>")]
    spark.createDataFrame(headers, "file_path string, line_no long, line string").write.parquet(f"{tmp_path}/vcf_headers.parquet")
    assert [tuple(r) for r in jobs.contig_consistency_check(spark, str(tmp_path)).collect()] == [("vcf_header", "c", "length", 12, 3)]
