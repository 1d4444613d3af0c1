"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and
returns one row per document of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalgen.llm.benchmarks import mark_benchmark_text
from shoalgen.llm.languages import fit_languages, identify_languages
from shoalgen.llm.licenses import find_licenses
from shoalgen.llm.merge_pieces import MergeVocabulary, encode_texts
from shoalgen.llm.near_copies import group_near_copies
from shoalgen.llm.piece_counts import PieceVocabulary, count_pieces
from shoalgen.llm.private_data import KINDS, find_private_data
from shoalgen.llm.quality import ablations, ledger, passes
from shoalgen.llm.repeats import remove_repeats
from shoalgen.llm.rule_ensemble import fit_rules, score_quality, text_statistics
from shoalgen.llm.sharding import assign_shards
from shoalgen.llm.vector_codes import encode_vectors, fit_codebooks
from shoalgen.session import materialize, read_table

SHARDS = 40
HELD_OUT_PART = 5
LEAST_QUALITY = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _span_list(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 40 shards of near equal size."""
    docs = read_table(spark, folder, "documents")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    slim = docs.select("doc_id", size.alias("size"), F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
                       F.xxhash64("text").alias("text_key"))
    placed = assign_shards(slim, SHARDS, F.col("size"), F.col("text_key"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece token counts of every document."""
    vocabulary = PieceVocabulary.from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return count_pieces(read_table(spark, folder, "documents"), vocabulary, keep=["doc_id"])


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    vocabulary = MergeVocabulary.from_file(tokenizer_file("piece_bpe_32k.model"))
    encoded = encode_texts(read_table(spark, folder, "documents"), vocabulary, keep=["doc_id"])
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document, and whether the current policy keeps it."""
    rows = ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes("base")).alias("base_failed"), passes("2024-2").alias("kept"), "failed")


def quality_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality rule of the current policy does: documents that fail it, that
    fail it alone, and that pass the whole policy."""
    return ablations(ledger(read_table(spark, folder, "documents").select("doc_id", "text")), "2024-2")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"),
                        F.concat_ws(",", F.transform("licenses", lambda m: m["license"])).alias("licenses"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages that earlier documents hold are cut out."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_copies(read_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark."""
    marked = mark_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                                 clean=False, keep=["doc_id"])
    return marked.select("doc_id", "n_words", "n_hit", F.size("benchmark_items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "benchmark_items"), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all places."""
    found = find_private_data(read_table(spark, folder, "documents"), keep=["doc_id"])
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("plain")), 256).alias("base_sha256"),
                        _span_list(F.col("spans")).alias("spans"))


def _held_out() -> Column:
    """The fifth of the documents that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(HELD_OUT_PART)) == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~_held_out()))
    return identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as sixteen bytes, with what the codes lose in all and by label."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = fit_codebooks(vectors)
    coded = encode_vectors(vectors, codebooks, keep=["vec_id", "label"])
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("code_error").alias("label_error"))
    code = F.lower(F.concat_ws("", F.transform("code", lambda number: F.lpad(F.hex(number), 2, "0"))))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", code.alias("code"), F.col("code_error").alias("error"), "label_error",
        F.lit(codebooks.digest() if codebooks else None).alias("codebooks_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document's text is, learned from four fifths of the labelled ones."""
    measured = materialize(text_statistics(read_table(spark, folder, "documents"), keep=["doc_id"]), "text-statistics")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    ensemble = fit_rules(measured.where(~_held_out()).join(labels, "doc_id"))
    return score_quality(measured, ensemble).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))
