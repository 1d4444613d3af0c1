"""Reference genome: FASTA lines to contigs and fixed-width tiles.

The genome is stored as ``(contig, start, contig_idx, seq)`` tiles of a
fixed width.  Positions are looked up by an equi-join on
``(contig, tile start)`` plus ``substring``, which works the same whether
the planner broadcasts the tiles (small genomes) or shuffles them
(large ones).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoalgen.functions.columns import items_from
from shoalgen.operators.scan import running_scan

TILE = 1000


def _annotated_lines(lines: DataFrame) -> DataFrame:
    """Each FASTA line with its contig header line and base offset."""
    is_hdr = F.col("line").startswith(">")
    d = lines.select(
        "line_no",
        F.when(is_hdr, F.col("line_no")).alias("hdr_no"),
        F.when(is_hdr, F.lit("")).otherwise(
            F.upper(F.regexp_replace("line", r"\s", ""))).alias("bases"),
        (F.length("line") + 1).alias("nbytes"),
    ).withColumn("nb", F.length("bases"))
    d = running_scan(d, "line_no", sums={"cum_bases": "nb", "cum_bytes": "nbytes"},
                     maxes={"hdr": "hdr_no"})
    return d


def contig_headers(lines: DataFrame) -> DataFrame:
    """Contig name and 0-based order from the ``>`` header lines."""
    hdr = lines.where(F.col("line").startswith(">")).select(
        F.col("line_no").alias("hdr"),
        F.regexp_extract("line", r"^>(\S*)", 1).alias("contig"))
    # Each header's order is the count of headers before it: a blocked
    # running sum, so even a genome of many scaffolds is numbered in parallel.
    hdr = running_scan(hdr.withColumn("_one", F.lit(1)), "hdr", sums={"contig_idx": "_one"})
    return hdr.select("hdr", "contig", F.col("contig_idx").cast("int"))


def genome_lines(lines: DataFrame) -> DataFrame:
    """Sequence lines with contig, 0-based base offset and byte offset."""
    d = _annotated_lines(lines)
    hdr = contig_headers(lines)
    heads = d.where(F.col("hdr_no").isNotNull()).select(
        F.col("line_no").alias("hdr"), F.col("cum_bases").alias("hdr_bases"))
    seq = d.where(F.col("hdr_no").isNull() & F.col("hdr").isNotNull())
    seq = seq.join(hdr, "hdr").join(heads, "hdr")
    return seq.select(
        "contig", "contig_idx", "line_no", "bases", "nb",
        (F.col("cum_bases") - F.col("hdr_bases")).alias("offset"),
        F.col("cum_bytes").alias("byte_offset"))


def genome_tiles(lines: DataFrame, tile: int = TILE, glines: DataFrame | None = None) -> DataFrame:
    """Upper-case genome tiles ``contig, start, contig_idx, seq``.

    A line may straddle a tile edge, so each line is cut into pieces per
    tile; a tile is at most ``tile / line width + 1`` pieces, a bounded group.
    """
    g = (glines if glines is not None else genome_lines(lines)).where(F.col("nb") > 0)
    t = g.select(
        "contig", "contig_idx", "bases", "offset", "nb",
        F.explode(F.sequence(F.floor(F.col("offset") / tile),
                             F.floor((F.col("offset") + F.col("nb") - 1) / tile))).alias("t"))
    lo = F.greatest(F.col("offset"), F.col("t") * tile)
    pieces = t.select(
        "contig", "contig_idx", "t",
        (lo - F.col("t") * tile).alias("at"),
        F.expr("substring(bases, 1 + cast(greatest(offset, t * %d) - offset as int), "
               "cast(least(offset + nb, (t + 1) * %d) - greatest(offset, t * %d) as int))"
               % (tile, tile, tile)).alias("piece"))
    return pieces.groupBy("contig", "contig_idx", "t").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "piece"))),
                                 lambda x: x["piece"]), "").alias("seq")
    ).select("contig", (F.col("t") * tile + 1).cast("long").alias("start"),
             "contig_idx", "seq")


def contig_lengths(lines: DataFrame, glines: DataFrame | None = None) -> DataFrame:
    """``contig, contig_idx, length`` for every header, empty contigs included."""
    hdr = contig_headers(lines)
    lens = (glines if glines is not None else genome_lines(lines)).groupBy("contig_idx").agg(
        F.sum("nb").alias("length"))
    return hdr.join(lens, "contig_idx", "left").select(
        "contig", "contig_idx", F.coalesce("length", F.lit(0)).cast("long").alias("length"))


def input_fingerprint(lines: DataFrame) -> str | None:
    """Checksum of the files behind ``lines`` (names, sizes, modification
    times); None when the DataFrame is not read from files."""
    files = sorted(lines.inputFiles())
    if not files:
        return None
    spark = lines.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for f in files:
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        parts.append(f"{f}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.md5("\n".join(parts).encode()).hexdigest()[:16]


def stored_genome(lines: DataFrame, tile: int = TILE) -> tuple[DataFrame, DataFrame]:
    """Genome tiles and contig lengths, built once per FASTA input and kept
    as Parquet below the shared folder.

    The genome is a fixed dimension that almost every job joins against;
    rebuilding it means a running scan over every FASTA line, so jobs read
    the stored tables instead.  Inputs not read from files are built each
    time.
    """
    from shoalgen.session import new_attempt, published_attempt, shared_dir

    fp = input_fingerprint(lines)
    if fp is None:
        return genome_tiles(lines, tile), contig_lengths(lines)
    spark = lines.sparkSession
    base = f"{shared_dir(spark)}/genome-{fp}-t{tile}"
    done = published_attempt(spark, base, "lengths")
    if done is None:
        done = new_attempt(base)
        # Both tables come from the annotated lines: scan the FASTA once.
        genome_lines(lines).write.parquet(f"{done}/lines")
        gl = spark.read.parquet(f"{done}/lines")
        genome_tiles(lines, tile, gl).write.parquet(f"{done}/tiles")
        contig_lengths(lines, gl).coalesce(1).write.parquet(f"{done}/lengths")
    return spark.read.parquet(f"{done}/tiles"), spark.read.parquet(f"{done}/lengths")


def stored_tiles(lines: DataFrame) -> DataFrame:
    return stored_genome(lines)[0]


def stored_lengths(lines: DataFrame) -> DataFrame:
    return stored_genome(lines)[1]


def contig_dictionary(lines: DataFrame, tile: int = TILE) -> DataFrame:
    """Contig names, order, lengths and MD5 of the upper-cased sequence.

    The checksum needs the whole contig in order, so each contig is one
    group here; its size is bounded by the genome, not by the cohort.
    """
    tiles = genome_tiles(lines, tile)
    md5 = tiles.groupBy("contig").agg(F.md5(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("start", "seq"))), lambda x: x["seq"]), "")).alias("md5"))
    return contig_lengths(lines).join(md5, "contig", "left").select(
        "contig", "contig_idx", "length",
        F.coalesce("md5", F.md5(F.lit(""))).alias("md5"))


def fasta_index(lines: DataFrame) -> DataFrame:
    """A ``.fai`` table: name, length, byte offset of the first base, bases
    per line and bytes per line (taken from each contig's first line)."""
    g = genome_lines(lines).where(F.col("nb") > 0)
    first = g.groupBy("contig").agg(F.min_by(F.struct("byte_offset", "nb"), "line_no").alias("f"))
    return contig_lengths(lines).join(first, "contig", "left").select(
        "contig", "length", F.col("f.byte_offset").alias("offset"),
        F.col("f.nb").alias("line_bases"), (F.col("f.nb") + 1).alias("line_width"),
        "contig_idx")


def write_fai(fai: DataFrame, path: str) -> None:
    """Write a ``.fai`` index as tab-separated text, contigs in file order."""
    (fai.orderBy("contig_idx")
        .select(F.concat_ws("\t", "contig", "length", "offset", "line_bases", "line_width"))
        .coalesce(1).write.mode("errorifexists").text(path))


def write_sequence_dictionary(contigs: DataFrame, path: str) -> None:
    """Write a ``.dict`` file: an ``@HD`` line, then one ``@SQ`` line per
    contig (name, length, MD5) in genome order."""
    hd = contigs.sparkSession.createDataFrame([(-1, "@HD\tVN:1.6")], "contig_idx int, value string")
    sq = contigs.select("contig_idx", F.concat_ws(
        "\t", F.lit("@SQ"), F.concat(F.lit("SN:"), "contig"),
        F.concat(F.lit("LN:"), F.col("length").cast("string")),
        F.concat(F.lit("M5:"), "md5")).alias("value"))
    hd.unionByName(sq).orderBy("contig_idx").select("value").coalesce(1) \
        .write.mode("errorifexists").text(path)


def read_fai(spark: SparkSession, path: str) -> DataFrame:
    """Contig names, order and lengths from a ``.fai`` file."""
    t = spark.read.text(path).select(
        F.split("value", "\t").alias("f"), F.monotonically_increasing_id().alias("_o"))
    t = t.where(F.size("f") >= 2)
    return t.select(
        F.col("f")[0].alias("contig"),
        (F.row_number().over(Window.orderBy("_o")) - 1).cast("int").alias("contig_idx"),
        F.col("f")[1].cast("long").alias("length"))


def read_sequence_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Contig names, order and lengths from a ``.dict`` file's ``@SQ`` lines."""
    t = spark.read.text(path).select("value", F.monotonically_increasing_id().alias("_o"))
    t = t.where(F.col("value").startswith("@SQ"))
    kv = F.map_from_entries(F.transform(
        items_from(F.split("value", "\t"), 2),
        lambda s: F.struct(F.substring_index(s, ":", 1).alias("k"),
                           F.substr(s, F.lit(4)).alias("v"))))
    t = t.select("_o", kv.alias("kv"))
    return t.select(
        F.col("kv")["SN"].alias("contig"),
        (F.row_number().over(Window.orderBy("_o")) - 1).cast("int").alias("contig_idx"),
        F.col("kv")["LN"].cast("long").alias("length"),
        F.col("kv")["M5"].alias("md5"))


def tile_of(pos: F.Column, tile: int = TILE) -> F.Column:
    """Start of the tile holding a 1-based position."""
    return (F.floor((pos - 1) / tile) * tile + 1).cast("long")


def attach_reference_base(df: DataFrame, tiles: DataFrame, contig: str = "contig",
                          pos: str = "pos", out: str = "ref_base",
                          tile: int = TILE) -> DataFrame:
    """Add the upper-case genome base at ``(contig, pos)``; null when unknown."""
    t = tiles.select(F.col("contig").alias("_tc"), F.col("start").alias("_ts"),
                     F.col("seq").alias("_tseq"))
    d = df.withColumn("_tile", tile_of(F.col(pos), tile))
    d = d.join(t, (d[contig] == t["_tc"]) & (d["_tile"] == t["_ts"]), "left")
    base = F.expr(f"substring(_tseq, cast({pos} - _ts + 1 as int), 1)")
    return d.withColumn(out, F.when(base != "", base)).drop("_tile", "_tc", "_ts", "_tseq")


def known_stretches(tiles: DataFrame) -> DataFrame:
    """``contig, start, end`` of the runs of bases other than N in every tile."""
    runs = F.expr("""transform(regexp_extract_all(seq, '(N+|[^N]+)', 1), (run, i) -> named_struct(
        'run', run, 'at', aggregate(slice(regexp_extract_all(seq, '(N+|[^N]+)', 1), 1, i), start, (n, x) -> n + length(x))))""")
    d = tiles.select("contig", "start", "seq").select("contig", F.inline(runs)).where(~F.col("run").startswith("N"))
    return d.select("contig", F.col("at").alias("start"), (F.col("at") + F.length("run") - 1).alias("end"))


def attach_reference_window(df: DataFrame, tiles: DataFrame, lengths: DataFrame,
                            contig: str, start: str, length: str, out: str,
                            tile: int = TILE) -> DataFrame:
    """Add the genome bases ``start .. start + length - 1``.

    The tiles of a window's first and last base are joined to it; windows over
    more tiles, which are few, are put together from all of theirs and joined
    as a whole.  The result is null when the contig is unknown or the window
    leaves it.
    """
    a = tiles.select(F.col("contig").alias("_ac"), F.col("start").alias("_as"),
                     F.col("seq").alias("_aseq"))
    b = tiles.select(F.col("contig").alias("_bc"), F.col("start").alias("_bs"),
                     F.col("seq").alias("_bseq"))
    ln = lengths.select(F.col("contig").alias("_lc"), F.col("length").alias("_clen"))
    d = df.withColumn("_t0", tile_of(F.col(start), tile)).withColumn(
        "_t1", tile_of(F.col(start) + F.col(length) - 1, tile))
    wide = (d.where(F.col("_t1") > F.col("_t0") + tile).select(F.col(contig).alias("_wc"), "_t0", "_t1").distinct()
            .select("_wc", F.col("_t0").alias("_w0"), F.col("_t1").alias("_w1"), F.explode(F.sequence("_t0", "_t1", F.lit(tile))).alias("_wt")))
    wide = wide.join(a, (wide["_wc"] == a["_ac"]) & (wide["_wt"] == a["_as"])).groupBy("_wc", "_w0", "_w1").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_as", "_aseq"))), lambda t: t["_aseq"]), "").alias("_wseq"))
    d = d.join(wide, (d[contig] == wide["_wc"]) & (d["_t0"] == wide["_w0"]) & (d["_t1"] == wide["_w1"]), "left")
    d = d.join(ln, d[contig] == ln["_lc"], "left")
    d = d.join(a, (d[contig] == a["_ac"]) & (d["_t0"] == a["_as"]), "left")
    d = d.join(b, (d[contig] == b["_bc"]) & (d["_t1"] == b["_bs"]), "left")
    text = F.when(F.col("_wseq").isNotNull(), F.col("_wseq")).when(F.col("_t0") == F.col("_t1"), F.col("_aseq")).otherwise(
        F.concat(F.col("_aseq"), F.col("_bseq")))
    win = F.expr(f"substring(_txt, cast({start} - _t0 + 1 as int), cast({length} as int))")
    ok = (F.col(start) >= 1) & (F.col(start) + F.col(length) - 1 <= F.col("_clen"))
    d = d.withColumn("_txt", text)
    return d.withColumn(out, F.when(ok & F.col("_clen").isNotNull(), win)).drop(
        "_t0", "_t1", "_wc", "_w0", "_w1", "_wseq", "_lc", "_clen", "_ac", "_as", "_aseq", "_bc", "_bs", "_bseq", "_txt")
