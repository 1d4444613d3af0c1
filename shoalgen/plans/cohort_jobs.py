"""Jobs over per-sample gVCFs: sample maps, interval lists, parsing,
combination and annotation at variant sites, the Parquet cohort store, and
joint genotyping to a cohort VCF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalgen.operators import annotate as AN
from shoalgen.operators import combine as CB
from shoalgen.operators import consensus as CN
from shoalgen.operators.calling import add_missing_samples
from shoalgen.operators.joint import joint_genotype
from shoalgen.operators.scan import blocked_lag
from shoalgen.session import materialize, new_output_dir, read_table
from shoalgen.sources import cohort_store as CS
from shoalgen.sources import genome as G
from shoalgen.sources import gvcf as GV
from shoalgen.sources import sheets as SH
from shoalgen.sources import vcf_writer as VW

IMPORT_SHEETS = r"_import\.tsv$"
UPDATE_SHEETS = r"_update\.tsv$"
COHORT_COLS = ["sample", "contig", "start", "end", "alleles", "gt", "pl", "dp", "gq"]


def _records(spark: SparkSession, data_dir: str, sheets: str | None = None) -> DataFrame:
    samples = SH.accepted_samples(read_table(spark, data_dir, "sample_sheet"), sheets)
    return GV.raw_annotations(GV.parse_gvcf(read_table(spark, data_dir, "gvcf_records"), samples))


def _intervals(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    lengths = G.stored_lengths(read_table(spark, data_dir, "fasta_lines"))
    iv = SH.interval_lists(read_table(spark, data_dir, "interval_specs"), lengths)
    return iv.where(F.col("spec_path").rlike(which))


def sample_map_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample-map line, accepted or rejected with a reason."""
    return SH.sample_map_lines(read_table(spark, data_dir, "sample_sheet"))


def interval_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-contig intervals per interval list, unknown names flagged."""
    lengths = G.stored_lengths(read_table(spark, data_dir, "fasta_lines"))
    return SH.interval_lists(read_table(spark, data_dir, "interval_specs"), lengths)


def gvcf_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed gVCF records of every accepted sample."""
    return GV.gvcf_columns(_records(spark, data_dir))


def interval_restriction(spark: SparkSession, data_dir: str, which: str = "nuclear") -> DataFrame:
    """gVCF records overlapping the known contigs of one interval list."""
    iv = _intervals(spark, data_dir, which).where("known")
    return CB.restrict_to_intervals(_records(spark, data_dir), iv).select(
        "sample", "contig", "start", "end", "is_block")


def gvcf_site_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each import sample's record kind at every variant site."""
    recs = _records(spark, data_dir, IMPORT_SHEETS)
    return CB.site_combination(recs, recs.select("sample").distinct())


def rms_mapping_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMS mapping quality per variant site from RAW_MQandDP."""
    return AN.rms_mapping_quality(_records(spark, data_dir))


def strand_bias_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """FS and SOR per variant site from summed SB tables."""
    return AN.strand_bias(_records(spark, data_dir))


def allele_merging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's PL and AD re-indexed to its site's united alleles."""
    return CB.merge_alleles(_records(spark, data_dir)).select(
        "contig", "pos", "sample", "alleles", "pl", "ad")


def top_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six best-supported alternates per site."""
    return CB.top_alleles(CB.merge_alleles(_records(spark, data_dir)))


def gvcf_block_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsorted, overlapping, malformed or duplicated gVCF lines. The files that hold
    any are written as a table of quarantined files, which an import can leave out."""
    samples = SH.accepted_samples(read_table(spark, data_dir, "sample_sheet"))
    raw = read_table(spark, data_dir, "gvcf_records").join(
        samples.select(F.col("path").alias("file_path")).distinct(), "file_path", "left_semi")
    problems = materialize(validate_gvcf(raw, G.stored_lengths(read_table(spark, data_dir, "fasta_lines"))), "gvcf-problems")
    problems.groupBy("file_path").agg(F.array_sort(F.collect_set("problem")).alias("problems")).write.parquet(
        new_output_dir(spark, "quarantined-files"))
    return problems


def validate_gvcf(raw: DataFrame, lengths: DataFrame) -> DataFrame:
    """Problems per gVCF line.  The previous line of a file and contig is
    found with block-local windows (see :func:`blocked_lag`), so a long
    contig of one file is never sorted in a single task."""
    dup = raw.groupBy("file_path", "line_no").agg(
        F.count(F.lit(1)).alias("_n"), F.first("chrom").alias("contig"),
        F.first("pos").alias("start")).where(F.col("_n") > 1).select(
        "file_path", "line_no", "contig", "start", F.lit("duplicate").alias("problem"))
    r = raw.dropDuplicates(["file_path", "line_no"])
    info = F.expr("try_cast(regexp_extract(info, '(^|;)END=([0-9]+)', 2) as long)")
    r = r.select("file_path", "line_no", F.col("chrom").alias("contig"), F.col("pos").alias("start"),
                 F.coalesce(info, F.col("pos") + F.length("ref") - 1).alias("end"))
    r = r.join(lengths.select("contig", "length"), "contig", "left")
    by = ["file_path", "contig"]
    r = blocked_lag(r, by, ["line_no"], F.floor(F.col("line_no") / 65536), {"_prev_start": "start"})
    r = blocked_lag(r, by, ["start", "line_no"], F.floor(F.col("start") / 65536), {"_prev_end": "end"})
    checks = [
        ("unsorted", F.col("_prev_start") > F.col("start")),
        ("overlap", F.col("_prev_end") >= F.col("start")),
        ("bad_end", F.col("end") < F.col("start")),
        ("unknown_contig", F.col("length").isNull()),
        ("past_end", F.col("end") > F.col("length")),
    ]
    probs = r.select("file_path", "line_no", "contig", "start", F.explode(F.array(*[
        F.when(cond, F.lit(name)) for name, cond in checks])).alias("problem")).where(
        F.col("problem").isNotNull())
    return probs.unionByName(dup)


def mito_consensus(spark: SparkSession, data_dir: str,
                   spec_path: str = "/cohort/intervals/mito.list") -> DataFrame:
    """Each sample's sequence of the interval list's contigs, N where nothing was
    sequenced; also written as FASTA."""
    fasta = read_table(spark, data_dir, "fasta_lines")
    contigs = SH.interval_lists(read_table(spark, data_dir, "interval_specs"), G.stored_lengths(fasta)).where(
        (F.col("spec_path") == spec_path) & F.col("known"))
    samples = SH.accepted_samples(read_table(spark, data_dir, "sample_sheet"))
    seqs = materialize(CN.consensus_sequences(_records(spark, data_dir), samples, contigs, G.stored_tiles(fasta)), "consensus")
    CN.fasta_records(seqs).write.text(new_output_dir(spark, "consensus-fasta"))
    return seqs


# --- cohort store -------------------------------------------------------------

def _import(spark: SparkSession, data_dir: str, path: str, which: str, without: DataFrame | None = None) -> None:
    """Import the accepted samples of the import sheets. What was turned away is
    written beside the cohort: ``rejected-lines`` and ``unknown-contigs``."""
    sheets = read_table(spark, data_dir, "sample_sheet").where(F.col("sheet_path").rlike(IMPORT_SHEETS))
    iv = _intervals(spark, data_dir, which)
    samples, records = SH.accepted_samples(sheets), _records(spark, data_dir, IMPORT_SHEETS)
    if without is not None:
        samples = samples.join(without.select(F.col("file_path").alias("path")).distinct(), "path", "left_anti")
        records = records.join(samples.select("sample").distinct(), "sample", "left_semi")
    rows = CB.restrict_to_intervals(records, iv.where("known"))
    CS.import_cohort(spark, rows, path, iv.where("known").select("contig", "start", "end"), samples)
    SH.sample_map_lines(sheets).where("not accepted").write.parquet(f"{path}/rejected-lines")
    iv.where("not known").select("spec_path", "contig").write.parquet(f"{path}/unknown-contigs")


def _update(spark: SparkSession, data_dir: str, path: str) -> None:
    rows = CB.restrict_to_intervals(_records(spark, data_dir, UPDATE_SHEETS),
                                    CS.stored_intervals(spark, path))
    CS.update_cohort(spark, rows, path, SH.accepted_samples(read_table(spark, data_dir, "sample_sheet"), UPDATE_SHEETS))


def cohort_import(spark: SparkSession, data_dir: str, which: str = "nuclear", path: str | None = None,
                  without: DataFrame | None = None) -> DataFrame:
    """Create a cohort from the import sheets under one interval list and
    read it back. ``without`` lists quarantined gVCF files (``file_path``),
    whose samples stay out."""
    path = path or new_output_dir(spark, "cohort")
    _import(spark, data_dir, path, which, without)
    return CS.scan_cohort(spark, path).select("batch", *COHORT_COLS)


def cohort_update(spark: SparkSession, data_dir: str, which: str = "nuclear") -> DataFrame:
    """Import, then add the update sheets' samples as batch 2."""
    path = new_output_dir(spark, "cohort")
    _import(spark, data_dir, path, which)
    _update(spark, data_dir, path)
    return CS.scan_cohort(spark, path).select("batch", *COHORT_COLS)


def cohort_scan(spark: SparkSession, data_dir: str, which: str = "nuclear",
                scan: str | None = None) -> DataFrame:
    """Read an imported cohort back: all rows, or those that overlap the interval
    list named by ``scan``."""
    path = new_output_dir(spark, "cohort")
    _import(spark, data_dir, path, which)
    iv = _intervals(spark, data_dir, scan).where("known") if scan else None
    return CS.scan_cohort(spark, path, iv).select(*COHORT_COLS)


# --- joint genotyping ---------------------------------------------------------

def _joint(spark: SparkSession, path: str) -> DataFrame:
    """Joint calls with every sample of the cohort at every site, null without data."""
    calls = materialize(joint_genotype(CS.scan_cohort(spark, path)), "joint-calls")
    sites = calls.select("contig", "pos", "ref", "alts", "qual").dropDuplicates(["contig", "pos"])
    return add_missing_samples(calls, sites, CS.manifest(spark, path), ["contig", "pos"])


def joint_genotyping(spark: SparkSession, data_dir: str, which: str = "nuclear") -> DataFrame:
    """Joint calls of the imported cohort (QUAL >= 30)."""
    path = new_output_dir(spark, "cohort")
    _import(spark, data_dir, path, which)
    return _joint(spark, path)


def mito_joint_genotyping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint calls of the cohort imported under the mitochondrial list."""
    return joint_genotyping(spark, data_dir, which="mito")


def regenotype_after_update(spark: SparkSession, data_dir: str, which: str = "nuclear") -> DataFrame:
    """Joint calls after an import and an update of the cohort."""
    path = new_output_dir(spark, "cohort")
    _import(spark, data_dir, path, which)
    _update(spark, data_dir, path)
    return _joint(spark, path)


def joint_vcf(spark: SparkSession, cohort_path: str, lengths: DataFrame, out: str) -> DataFrame:
    """Joint-genotype a stored cohort, write one VCF with the standard annotations;
    returns the written lines."""
    rows = CS.scan_cohort(spark, cohort_path)
    calls = joint_genotype(rows)
    site = ["contig", "pos"]
    sites = calls.select(*site, "ref", "alts", "qual").dropDuplicates(site)
    g = calls
    ac = AN.allele_counts(g, site, []).select(*site, "ac", "an", "af", "dp")
    qd = AN.quality_by_depth(g.withColumn("ad", F.array(F.col("dp"))), site, [])
    mq = AN.rms_mapping_quality(rows)
    sb = AN.strand_bias(rows)
    het = AN.heterozygosity(g.where(F.size("alts") == 1), site, []).select(*site, "inbreeding", "excess_het")
    sums = AN.median_rank_sums(rows.where(~F.col("is_block")).withColumnRenamed("start", "pos"), site)
    info = (sites.join(ac, site, "left").join(qd, site, "left").join(mq, site, "left")
            .join(sb.select(*site, "fs", "sor"), site, "left").join(het, site, "left").join(sums, site, "left"))

    def fmt(c):
        return F.when(F.col(c).isNotNull(), F.format_string("%.3f", c)) if isinstance(c, str) else F.format_string("%.3f", c)

    info = info.select(*site, "ref", "alts", "qual", F.create_map(
        F.lit("AC"), F.array_join("ac", ","), F.lit("AF"), F.array_join(F.transform("af", fmt), ","),
        F.lit("AN"), F.col("an").cast("string"), F.lit("DP"), F.col("dp").cast("string"),
        F.lit("FS"), fmt("fs"), F.lit("MQ"), fmt("mq"), F.lit("QD"), fmt("qd"),
        F.lit("SOR"), fmt("sor"), F.lit("InbreedingCoeff"), fmt("inbreeding"), F.lit("ExcessHet"), fmt("excess_het"),
        *[x for name, key in GV.RANK_SUMS.items() for x in (F.lit(key), fmt(name))]).alias("info"))
    info = info.withColumn("info", F.map_filter("info", lambda key, value: value.isNotNull()))
    samples = CS.manifest(spark, cohort_path).select("sample")
    VW.write_vcf(VW.vcf_lines(info, calls, samples, lengths), out)
    return VW.read_vcf_text(spark, out)


def vcf_export(spark: SparkSession, data_dir: str, which: str = "nuclear") -> DataFrame:
    """Import the cohort, joint-genotype it and write one annotated VCF."""
    base = new_output_dir(spark, "joint")
    _import(spark, data_dir, f"{base}/cohort", which)
    lengths = G.stored_lengths(read_table(spark, data_dir, "fasta_lines"))
    return joint_vcf(spark, f"{base}/cohort", lengths, f"{base}/cohort.vcf")
