"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Patterns and checksums find the plain cases. Those seed a search by context:
the words before known entities are patterns, patterns that almost always lead
to one kind of entity are trusted, and what stands after a trusted pattern is
taken too, although it has not the plain form. Patterns and instances are
scored in turn over the whole corpus, as a graph in Spark, and what trusted
patterns find serves as seeds again, until no further pattern is trusted.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoalgen.llm.textscan import extend
from shoalgen.session import materialize

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match cannot begin inside a run of digits: it would have begun where the run does.
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be an identifier in another form: a number of six digits or more, or a name at a host.
CANDIDATE = re.compile(r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){5,}|(?<![^\s<(\[\"'])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+")
CONTEXT = re.compile(r"(?:(\S{1,30})\s{1,3}|^\s*)(\S{1,30})\s{0,3}$")
CONTEXT_CHARS = 70

MIN_INSTANCES = 5
MIN_CONFIDENCE = 0.9
ROUNDS = 3

_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                      T.StructField("end", T.IntegerType())])
_FOUND = T.StructType([*_SPAN.fields, T.StructField("pattern", T.StringType()), T.StructField("instance", T.StringType())])


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _emails(text: str):
    free, at = 0, text.find("@")
    while at >= 0:
        reach, start = 64, at
        while start > free:
            low = max(free, start - reach)
            part = text[low:start]
            kept = len(part.rstrip(LOCAL))
            start = low + kept
            if kept or low == free:
                break
            reach *= 2
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", at + 1)


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    """The plain entities of a text: (start, number of the kind, end), in order."""
    text = text or ""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in (m[0].split(".", 1)[0], *m.groups())]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((m.start(), 1, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _pattern(text: str, start: int) -> str | None:
    """The two words before a place, or the only one there is, lower-cased, digits as 0."""
    before = CONTEXT.search(text, max(0, start - CONTEXT_CHARS), start)
    return re.sub("[0-9]", "0", " ".join(filter(None, before.groups())).lower()) if before else None


def _scan(batch: pa.RecordBatch) -> list[pa.Array]:
    base, found = [], []
    for text in batch.column("text").to_pylist():
        spans = plain_spans(text)
        base.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
        own = [{"kind": KINDS[k], "start": a, "end": b, "pattern": _pattern(text, a), "instance": text[a:b]} for a, k, b in spans]
        last, reach = 0, list(accumulate((end for _, _, end in spans), max))
        for m in CANDIDATE.finditer(text or ""):
            while last < len(spans) and reach[last] <= m.start():
                last += 1
            if not any(a < m.end() and m.start() < b for a, _, b in spans[max(0, last - 4):last + 8]):
                own.append({"kind": None, "start": m.start(), "end": m.end(), "pattern": _pattern(text, m.start()), "instance": m[0]})
        found.append([f for f in own if f["pattern"]])
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    full = pa.struct([*span, ("pattern", pa.string()), ("instance", pa.string())])
    return [pa.array(base, pa.list_(span)), pa.array(found, pa.list_(full))]


def _scored(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Patterns (pattern, kind) that ``known`` instances (instance, kind) make trusted."""
    known = known.withColumn("belief", F.lit(1.0))
    belief = known
    for _ in range(ROUNDS):
        scores = (edges.join(belief, "instance").groupBy("pattern", "kind", "n").agg(F.sum("belief").alias("sum"))
                  .select("pattern", "kind", (F.col("sum") / F.col("n")).alias("score")))
        guessed = (edges.where("seed IS NULL").join(scores.where(F.col("score") >= 0.5), "pattern")
                   .groupBy("instance", "kind").agg(F.max("score").alias("belief")))
        belief = known.unionByName(guessed.join(known, "instance", "left_anti"))
    return scores.where(F.col("score") >= MIN_CONFIDENCE).select("pattern", "kind")


def trusted_patterns(found: DataFrame) -> DataFrame:
    """Patterns (pattern, kind) that lead to one kind of entity.

    ``found`` has an edge (pattern, instance, kind) for each occurrence, kind
    null where the plain forms say nothing. An instance is believed to be of a
    kind as far as its best pattern is; a pattern as far as its distinct
    instances are, on average. Plain entities stay fully believed, and so does
    what follows a trusted pattern, which can make further patterns trusted.
    Copies of a text add nothing, as only distinct instances count.
    """
    edges = found.groupBy("pattern", "instance").agg(F.max("kind").alias("seed"))
    # patterns without enough instances can never be trusted
    wide = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_INSTANCES)
    edges = materialize(edges.join(wide, "pattern"), "pattern-edges")
    known = edges.where("seed IS NOT NULL").select("instance", F.col("seed").alias("kind")).distinct()
    trusted = materialize(_scored(edges, known), "trusted-patterns")
    while True:
        followers = edges.where("seed IS NULL").join(trusted, "pattern").select("instance", "kind").distinct()
        more = materialize(followers.join(known, "instance", "left_anti"), "believed-instances")
        if more.isEmpty():
            return trusted
        known = known.union(more)
        trusted = materialize(trusted.union(_scored(edges, known)).distinct(), "trusted-patterns")


def find_private_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``plain`` and ``spans``: arrays of (kind, start, end), places in
    code points, ``end`` exclusive, by start and then kind.

    ``plain`` holds what the patterns and checksums find, ``spans`` also what
    trusted contexts add. Null and empty texts hold nothing. Repeated rows are
    treated alike, and columns of these names in ``docs`` give way. The kept
    columns are written to the shared folder once.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("plain", "spans")]
    fields = [T.StructField("plain", T.ArrayType(_SPAN)), T.StructField("_found", T.ArrayType(_FOUND))]
    scanned = extend(docs, fields, _scan, ["text"], columns).withColumn("_row", F.monotonically_increasing_id())
    scanned = materialize(scanned, "private-data")
    found = scanned.select("_row", F.explode("_found").alias("f")).select("_row", "f.*")
    open_ = found.where("kind IS NULL").select("_row", "pattern", "start", "end")
    more = (open_.join(trusted_patterns(found), "pattern").groupBy("_row")
            .agg(F.collect_set(F.struct("kind", "start", "end")).alias("_more")))
    rank = {kind: k for k, kind in enumerate(KINDS)}

    def place(s):
        order = F.element_at(F.create_map(*[F.lit(x) for pair in rank.items() for x in pair]), s["kind"])
        return F.struct(s["start"].alias("start"), order.alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))

    both = F.array_sort(F.transform(F.concat("plain", "_more"), place))
    spans = F.when(F.col("_more").isNull(), F.col("plain")).otherwise(
        F.transform(both, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return scanned.join(more, "_row", "left").select(*[F.col(f"`{c}`") for c in columns], "plain", spans.alias("spans"))


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<email>``.
    Of spans that overlap, the first and longest gives the name. ``n_chars``, if
    there is one, follows the new text; other documents come back as they are."""
    has_length = "n_chars" in docs.columns

    def mask(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, lengths = [], []
        earlier = batch.column("n_chars").to_pylist() if has_length else [None] * batch.num_rows
        for text, spans, length in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), earlier):
            if spans:
                parts, at = [], 0
                for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= at:
                        parts += [text[at:s["start"]], f"<{s['kind']}>"]
                    at = max(at, s["end"])
                text = "".join([*parts, text[at:]])
                length = len(text)
            texts.append(text)
            lengths.append(length)
        return [pa.array(texts, pa.string())] + ([pa.array(lengths, pa.int64())] if has_length else [])

    fields = [T.StructField("text", T.StringType())] + [T.StructField("n_chars", T.LongType())] * has_length
    found = find_private_data(docs)
    return extend(found, fields, mask, [f.name for f in fields] + ["spans"], docs.columns).select(docs.columns)
