"""Spark session settings and shared output locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "shoalgen",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session tuned for the operators in this package.

    Adaptive execution stays on so that joins against small dimension
    tables (genome tiles, sample maps, interval lists) turn into broadcast
    joins only once their real size is known, and skewed shuffle
    partitions (deep mitochondrial coverage) are split at run time.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.session.timeZone", "UTC")
          .config("spark.ui.enabled", "false")
          .config("spark.ui.showConsoleProgress", "false")
          .config("spark.sql.ansi.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables below it so that every executor (and a rerun
    after a lost executor) sees the same files.  When the setting is absent
    the context's checkpoint folder is used; a local-mode session without
    either gets a fresh folder of its own, while a cluster session fails,
    since a machine-local folder is not shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        base = tempfile.mkdtemp(prefix="shoalgen-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def published_attempt(spark: SparkSession, base: str, last: str) -> str | None:
    """The first ``base/attempt-*`` folder whose ``last`` table finished
    writing (it is written last, so the whole attempt is complete)."""
    if not path_exists(spark, base):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    subs = sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())
    for sub in subs:
        if sub.rsplit("/", 1)[-1].startswith("attempt-") and path_exists(spark, f"{sub}/{last}/_SUCCESS"):
            return sub
    return None


def new_attempt(base: str) -> str:
    """A fresh attempt folder below ``base``; earlier, unfinished attempts
    are left alone and simply never read."""
    return f"{base.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared folder and read it back.

    Used where a plan branches (one intermediate feeds several joins), so
    the branches read stored files instead of each recomputing the whole
    lineage, and a lost executor costs one stage, not the job.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Load one input table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
