"""Prepares a document table for training, stage by stage.

Every stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept; the table is written and read again in between, so a lost
executor or a stopped run costs one stage. ``docs`` has the columns doc_id,
text, lang, source and n_chars; all stages but the last return them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalgen.llm.benchmarks import remove_benchmark_text
from shoalgen.llm.languages import UNKNOWN, fit_languages, identify_languages
from shoalgen.llm.merge_pieces import MergeVocabulary, encode_texts
from shoalgen.llm.near_copies import drop_near_copies
from shoalgen.llm.private_data import mask_private_data
from shoalgen.llm.queries import tokenizer_file
from shoalgen.session import materialize, read_table


TABLE = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_own_columns(stage: Stage) -> Stage:
    """Hides the columns that ``docs`` has beside those of the table while a stage
    runs, so none of its own columns takes the place of a caller's."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        hidden = {f"_extra_{k}": name for k, name in enumerate(docs.columns) if name not in TABLE}
        own = {name: hide for hide, name in hidden.items()}
        done = stage(spark, docs.toDF(*[own.get(name, name) for name in docs.columns]), folder)
        return done.toDF(*[hidden.get(name, name) for name in done.columns])

    return run_stage


@with_own_columns
def identify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a letter
    go. Without any labelled document there is no language to tell, and all stay."""
    model = fit_languages(docs)
    if not model.samples:
        return docs
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


@with_own_columns
def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


@with_own_columns
def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_benchmark_text(docs, read_table(spark, folder, "benchmark"))


@with_own_columns
def mask(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return mask_private_data(docs)


@with_own_columns
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    vocabulary = MergeVocabulary.from_file(tokenizer_file("piece_bpe_32k.model"))
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.equal_null(F.col("decoded"), F.col("text")).alias("decodes"))


STAGES = [
    ("language identification", identify),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("private data", mask),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
