"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps the
measurements and one bit for each failed rule; policies are bit masks, so a
new policy, or the question what a policy would keep without one of its rules,
needs the ledger alone and never reads a text again.

All of it is DataFrame expressions. ``let`` binds a value that several places
use to a lambda variable, so it is computed once for each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# [^\x20\x09-\x0D]+ are words, so these separate them.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Rules in the order of their bits: a document fails where the expression over its measurements is true.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_text": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "20 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}
# Versions of what a kept document must not fail. The first is the floor of all others.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_text"],
    "2024-1": ["few_words", "repeated_text", "many_symbols", "repeated_lines"],
    "2024-2": ["few_words", "repeated_text", "many_symbols", "repeated_lines", "short_words", "long_words"],
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that the text holds twice or more.

    Window hashes are sorted with their places; windows that equal a neighbour
    are repeated, and their places, in order, give the words they cover.
    """
    def covered(sorted_: Column) -> Column:
        n = F.size(sorted_)
        same = F.filter(sorted_, lambda w, i: (
            (i > 0) & (F.get(sorted_, i - 1)["h"] == w["h"])) | ((i < n - 1) & (F.get(sorted_, i + 1)["h"] == w["h"])))
        places = F.array_sort(F.transform(same, lambda w: w["at"]))
        start = F.struct(F.lit(0).alias("count"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(places, start, lambda s, at: F.struct(
            (s["count"] + F.least(F.lit(WINDOW), at - s["last"])).alias("count"), at.alias("last")), lambda s: s["count"])

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def counted(own: Column) -> Column:
        placed = F.transform(own, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(own)) == F.size(own), F.lit(0)).otherwise(let(F.sort_array(placed), covered))

    return let(hashes, lambda words: F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(let(windows(words), counted)))


def _line_counts(text: Column) -> Column:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    return let(lines, lambda own: F.struct(F.size(own).cast("long").alias("n_lines"),
                                           (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines")))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements that the rules compare.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` and ``n_repeat_words``.
    A null text counts as an empty one, all of whose measurements are 0.
    Columns of these names in ``docs`` give way.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    counted = let(words, lambda own: F.struct(
        F.size(own).cast("long").alias("n_words"),
        F.aggregate(own, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        _repeated_words(F.transform(own, lambda w: F.xxhash64(w))).cast("long").alias("n_repeat_words")))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")
    parts = docs.select(*kept, counted.alias("_words"), symbols.alias("_symbols"), _line_counts(text).alias("_lines"))
    return parts.select(*kept, "_words.n_words", "_words.word_chars", F.col("_symbols").alias("n_symbols"),
                        "_lines.n_lines", "_lines.n_dup_lines", "_words.n_repeat_words")


def ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``measure(docs)`` with ``failed``: bit k is set where the k-th rule fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(rules.values())]
    failed = F.lit(0)
    for bit in bits:
        failed = failed.bitwiseOR(bit)
    measured = measure(docs)
    return measured.select(*[F.col(f"`{c}`") for c in measured.columns if c.lower() != "failed"], failed.cast("long").alias("failed"))


def mask(policy: str, rules: dict[str, str] = RULES, policies: dict[str, list[str]] = POLICIES) -> int:
    order = list(rules)
    return sum(1 << order.index(name) for name in policies[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each of a policy's rules does, from a ledger: documents that fail it,
    that fail it alone (kept without the rule), and that pass the whole policy.
    One aggregation of bits; an empty ledger gives zeros."""
    whole = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    order = list(RULES)
    counts = [F.count_if(whole == 0).alias("kept")]
    for name in POLICIES[policy]:
        bit = F.lit(1 << order.index(name))
        counts += [F.count_if(whole.bitwiseAND(bit) != 0).alias(f"{name}_failed"), F.count_if(whole == bit).alias(f"{name}_alone")]
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"{name}_failed").alias("failed"),
                               F.col(f"{name}_alone").alias("failed_alone"), F.col("kept")) for name in POLICIES[policy]])
    return rows.agg(*counts).select(F.inline(rules))
