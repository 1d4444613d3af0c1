"""The corpus operators against brute-force versions on small texts.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoalgen.llm import benchmarks, queries, repeats
from shoalgen.llm.automata import factor_automaton
from shoalgen.llm.languages import LanguageModel, fit_languages, identify_languages
from shoalgen.llm.licenses import NOTICES, find_licenses
from shoalgen.llm.links import components
from shoalgen.llm.merge_pieces import MergeVocabulary, encode_texts
from shoalgen.llm.near_copies import drop_near_copies, group_near_copies
from shoalgen.llm.piece_counts import PieceVocabulary, count_pieces
from shoalgen.llm.private_data import find_private_data, mask_private_data, plain_spans
from shoalgen.llm.quality import POLICIES, RULES, ablations, ledger, passes
from shoalgen.llm.repeats import blind_trie_classes, remove_repeats
from shoalgen.llm.sharding import shard_documents

WORDS = "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they".split()
ODD = [None, "", "   ", " \n\t\x0b ", "a", "é", "日本語のテキスト", "🙂 🙂", "x" * 3000, "\x00\x01 b", "A.", "1234", "tail "]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ing", "ed", "\n"]) for _ in range(n))


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    texts = [prose(k, 20 + 7 * k) for k in range(40)]
    texts += [texts[3], texts[3].upper(), texts[3] + " more", texts[30].replace("the", "thee", 1), texts[5] + texts[6], texts[7] * 3]
    texts += [prose(99, 20_000)] + ODD
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names clash with those that operators add, and all nulls in one."""
    extra = [(k, text, None, "old", 5) for k, text in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, lang string, spans string, N_WORDS int")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_shards_are_even_gapless_and_keep_small_groups(spark, docs, none):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("copy " * 9)).otherwise(
        F.repeat(F.concat(F.col("id").cast("string"), F.lit(" ")), (F.col("id") % 40).cast("int"))).alias("text"))
    placed = shard_documents(many, 8).withColumn("size", F.octet_length("text") + 16)
    found = placed.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.countDistinct("slot").alias("slots"),
                                        F.max("slot").alias("last")).collect()
    assert [r["shard"] for r in sorted(found)] == list(range(8))
    assert max(r["bytes"] for r in found) < 1.06 * min(r["bytes"] for r in found)
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in found)
    assert placed.count() == 3000
    assert shard_documents(docs, 3).count() == docs.count()
    assert shard_documents(none, 3).count() == 0


def greedy(text: str | None, pieces: set[bytes]) -> int:
    count = 0
    for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()):
        word = b" " + word
        while word:
            word = word[next(k for k in range(min(len(word), 130), 0, -1) if k == 1 or word[:k] in pieces):]
            count += 1
    return count


def test_piece_counts_equal_greedy_tokenisation(docs, rows, none):
    vocabulary = PieceVocabulary.from_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    counted = count_pieces(docs, vocabulary)
    assert "old" == counted.first()["spans"] and "N_WORDS" not in counted.columns
    pieces = set(vocabulary.pieces)
    assert by_id(counted, "n_pieces") == {k: greedy(text, pieces) for k, text in rows}
    assert count_pieces(none, vocabulary).count() == 0
    tricky = PieceVocabulary([b" ab", b"abcd", b"bcx", b"bc", b" abcde"])
    texts = ["abcdx abcx", "abcdabc", "abcde", "aabcdab"]
    assert tricky.counts(pa.array(texts))[1].tolist() == [greedy(t, set(tricky.pieces)) for t in texts]


def test_encoding_equals_the_library_and_decodes(docs, rows, none):
    vocabulary = MergeVocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = by_id(encode_texts(docs, vocabulary), "ids", "decoded")
    for k, text in rows:
        ids = vocabulary.processor.encode(text or "")
        assert encoded[k] == (ids, vocabulary.processor.decode(ids))
    assert encode_texts(none, vocabulary).count() == 0
    r = random.Random(5)
    texts = ["".join(r.choice("abcdeth in  ▁éè日\n01.,🙂") for _ in range(r.randint(0, 40))) for _ in range(500)] + [" " * k + "a" for k in range(40)]
    ids, bounds = vocabulary.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == vocabulary.processor.encode(texts)


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_quality_ledger(docs, rows, none):
    failed = ledger(docs).cache()
    found = by_id(failed, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert found == {k: measured(text) for k, text in rows}
    kept = failed.where(passes("2024-2")).count()
    report = {r["rule"]: r for r in ablations(failed, "2024-2").collect()}
    assert set(report) == set(POLICIES["2024-2"]) and all(r["kept"] == kept for r in report.values())
    assert report["few_words"]["failed"] == sum(n[0] < 20 for n in found.values())
    assert ledger(none).count() == 0 and ablations(ledger(none), "base").first()["kept"] == 0


def test_licenses(spark, docs, none):
    texts = {-1: f"Some words. {NOTICES[5][1].replace('redistribute', 'share')} and more", -2: "Released under the MIT License!",
             -3: "released under the license of MIT", -4: None}
    found = by_id(find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")), "licenses")
    assert {k: [m["license"] for m in v] for k, v in found.items()} == {-1: ["GPL-3.0-or-later"], -2: ["MIT"], -3: [], -4: []}
    assert 0.8 <= found[-1][0]["share"] < 1
    assert not any(by_id(find_licenses(docs), "licenses").values())
    assert find_licenses(none).count() == 0
    assert by_id(find_licenses(docs, []), "licenses") == {k: [] for k in by_id(docs, "text")}


def without_repeats(rows, length=50):
    seen, out = {}, {}
    for k, text in sorted(rows):
        raw = (text or "").encode()
        gone = set()
        for i in range(len(raw) - length + 1):
            if seen.setdefault(raw[i:i + length], k) < k:
                gone.update(range(i, i + length))
        out[k] = bytes(b for i, b in enumerate(raw) if i not in gone)
    return out


@pytest.mark.parametrize("common", [1, 1024])
def test_repeats_equal_brute_force(docs, rows, none, common, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_BLOCKS", common)
    found = remove_repeats(docs)
    assert {k: bytes(v) for k, v in by_id(found, "kept").items()} == without_repeats(rows)
    assert remove_repeats(none).count() == 0


def test_repeats_travel_packed():
    """Made-up prose: text goes to its meeting place compressed, and anchors lie by block."""
    text = prose(3, 4000)
    batch = pa.record_batch({"doc_id": [1, 2, 3], "text": [text, text + " a", text + " b"], "block": pa.array([0, 1, 0], pa.int64())})
    found = pa.Table.from_batches(repeats._anchors(50, 1)([batch]))
    blocks = found["blocks"][0].as_py()
    assert blocks == sorted(blocks)
    notes = repeats._shared(found)
    notes = notes.filter(pa.compute.equal(notes["block"], 0)).append_column("copies", pa.nulls(1, pa.list_(pa.int64())))
    sent = repeats._send(50, 1)((pa.scalar(0),), pa.Table.from_batches([batch]).take([0, 2]), notes)
    assert 0 < len(sent["stretches"][0].as_py()) < sum(sent["sizes"][0].as_py()) / 2


def test_blind_trie_tells_strings_apart():
    r = random.Random(1)
    strings = [bytes(r.choice(b"ab") for _ in range(6)) for _ in range(200)]
    labels = blind_trie_classes(strings)
    assert len(set(zip(strings, labels))) == len(set(strings)) == len(set(labels))


def test_components(spark):
    r = random.Random(4)
    links = [(k, k + 1) for k in range(50)] + [(100 + r.randint(0, 60), 100 + r.randint(0, 60)) for _ in range(40)] + [(7, 7), (900, 900)]
    reach = {}
    for a, b in links:
        reach.setdefault(a, {a}), reach.setdefault(b, {b})
        whole = reach[a] | reach[b]
        for x in whole:
            reach[x] = whole
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: min(whole) for x, whole in reach.items() if len(whole) > 1}


def near_groups(rows):
    sets = {}
    for k, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_near_copies_equal_all_pairs(spark, docs, rows, none):
    expected = near_groups(rows)
    assert sum(kept for _, _, kept in expected.values()) < len(rows)
    assert by_id(group_near_copies(docs), "n_shingles", "component_id", "kept") == expected
    assert by_id(drop_near_copies(docs), "spans") == {k: "old" for k, v in expected.items() if v[2]}
    assert group_near_copies(none).count() == 0
    lost = group_near_copies(spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c")], "doc_id long, text string"))
    assert sorted((r["component_id"] or 0, r["kept"]) for r in lost.collect()) == [(0, True), (0, True), (1, True)]


def test_near_copies_in_a_large_cluster(spark):
    """Made-up documents from one template, similar at 0.70; every tenth has a copy similar at 0.88."""
    template = prose(-1, 164)
    word = lambda i, k: f"w{i}x{k}"
    texts, expected = {}, {}
    for i in range(4000):
        texts[i] = " ".join([template, *[word(i, k) for k in range(35)]])
        expected[i] = i
        if i % 10 == 0:
            texts[10_000 + i] = " ".join([template, *[word(i if k < 22 else 10_000 + i, k) for k in range(35)]])
            expected[10_000 + i] = i
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert by_id(group_near_copies(docs), "component_id") == expected


def test_equal_texts_share_a_shard_beside_a_hot_text(spark):
    """A third of the rows have one of ten texts; pairs of equal texts lie in the same ranges."""
    rows = [(k, f"hot text {k % 10}" * 9) for k in range(5000)] + [(5000 + k, f"text {k // 2} " * (3 + k // 2 % 7)) for k in range(10_000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()
    homes, sizes = defaultdict(set), Counter()
    for row in placed:
        homes[row.text].add(row.shard)
        sizes[row.shard] += len(row.text) + 16
    assert len(placed) == len(rows) and all(len(shards) == 1 for text, shards in homes.items() if not text.startswith("hot"))
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_private_data_in_a_long_text_takes_linear_time(spark):
    """A made-up archive with 60,000 addresses, and words that could be identifiers between them."""
    text = " ".join(f"write to user{k}@mail{k % 97}.example or ask for ticket AB{k}77" for k in range(60_000))
    start = time.monotonic()
    row, = find_private_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(row.plain) == 60_000 and time.monotonic() - start < 60


def benchmark_hits(rows, items):
    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for name, text in items:
        own = cut(text)
        for i in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows[tuple(own[i:i + 10])].add(name)
    out = {}
    for k, text in rows:
        own, hit, names = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= found
        out[k] = (len(own), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("size", [benchmarks.PASS_BYTES, 400])
def test_benchmark_text(spark, docs, rows, none, size, monkeypatch):
    monkeypatch.setattr(benchmarks, "PASS_BYTES", size)
    items = [("1", prose(8, 40)), ("2", prose(12, 30)), ("3", "日本語のテキスト"), ("4", None), ("5", "!!"), ("6", prose(12, 25)), ("6", prose(12, 25))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    marked = benchmarks.mark_benchmark_text(docs, benchmark)
    expected = benchmark_hits(rows, items)
    assert by_id(marked, "n_words", "n_hit", "benchmark_items") == expected
    cleaned = by_id(benchmarks.remove_benchmark_text(docs, benchmark), "text")
    assert all(cleaned[k] == text for k, text in rows if not expected[k][1])
    assert not any(hit for _, hit, _ in benchmark_hits(list(cleaned.items()), items).values())
    assert benchmarks.mark_benchmark_text(none, benchmark).count() == 0
    assert not any(by_id(benchmarks.mark_benchmark_text(docs, benchmark.where("false")), "n_hit").values())


def test_plain_private_data_equals_plain_patterns():
    def expected(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
            total = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if 12 <= len(digits) <= 19 and total % 10 == 0:
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        return sorted(found)

    r = random.Random(2)
    for letters in ("a@.b1-+ 23(", "0123456789-  .+", "a@b."):
        for _ in range(3000):
            text = "".join(r.choice(letters) for _ in range(r.randint(0, 60)))
            assert plain_spans(text) == expected(text)


def test_contexts_add_private_data(spark, docs, none):
    texts = [f"Please {word} call me: +1 (555) 010-{k:04d} today" for k, word in enumerate(WORDS)]
    texts += ["Please do call me: 555 010 7777 today", "there were 5550107778 of them", None]
    found = find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = by_id(found, "plain", "spans")
    plain, more = spans[len(WORDS)]
    assert plain == [] and [(s["kind"], texts[len(WORDS)][s["start"]:s["end"]]) for s in more] == [("phone", "555 010 7777")]
    assert spans[len(WORDS) + 1] == spans[len(WORDS) + 2] == ([], [])
    assert all(len(plain) == 1 and plain == more for k, (plain, more) in spans.items() if k < len(WORDS))
    masked = by_id(mask_private_data(spark.createDataFrame([(1, "To a.b@example.org!", 19), (2, None, None)], "doc_id long, text string, n_chars long")), "text", "n_chars")
    assert masked == {1: ("To <email>!", 11), 2: (None, None)}
    assert find_private_data(docs).count() == docs.count() and find_private_data(none).count() == 0


def test_found_private_data_leads_to_more(spark):
    """Made-up numbers: plain ones follow only the first context, and each later one shares nine of ten numbers with the one before."""
    number = lambda k: f"555 {k:03} 7777"
    texts = [f"Phone: +1 555 {k:03} 7777" for k in range(200)]
    texts += [f"Phone: {number(k)}" for k in range(10)]
    for step, context in enumerate(["please call", "or dial", "fax to", "then ring", "last try"], 1):
        texts += [f"So {context} {number(k)} now" for k in range(step, step + 10)]
    texts += [f"Order number {number(k)}" for k in range(500, 520)]
    spans = by_id(find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "spans")
    assert {k for k, found in spans.items() if not found} == {k for k, text in enumerate(texts) if text.startswith("Order")}


def test_languages_of_held_out_documents(spark, sf001, docs, none):
    labelled = spark.read.parquet(f"{sf001}/documents.parquet")
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    assert labelled.where("doc_id = 17").select(part).first()[0] == zlib.crc32(b"17") % 5
    model = fit_languages(labelled.where(part != 0))
    found = identify_languages(labelled.where(part == 0), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = identify_languages(docs, model)
    assert {r["text"] for r in odd.where("lang_pred = 'und'").collect()} == {None, "", "   ", " \n\t\x0b ", "🙂 🙂", "1234"}
    assert odd.where("score < 0 OR score > 1").count() == 0
    assert identify_languages(none, model).count() == 0
    assert fit_languages(none).samples == {} and by_id(identify_languages(docs, LanguageModel({})), "lang_pred")[0] == "und"


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert all(f(spark, docs, sf001).schema == docs.schema for _, f in corpus_pipeline.STAGES[:-1])
    out = corpus_pipeline.run(spark, sf001)
    assert out.count() == docs.join(group_near_copies(docs).where("kept").select("doc_id"), "doc_id").count()
    assert out.where("NOT decodes").count() == 0


def test_pipeline_stages_leave_other_columns_alone(spark, tmp_path):
    """Columns named like those that stages add, in odd cases, over made-up documents without labels."""
    import corpus_pipeline
    texts = [prose(k, 60) for k in range(8)] + [None, "", "write to someone@mail.example today please"]
    own = "score string, LANG_PRED int, spans string, Plain int, n_words int, n_hit string, component_id int, kept int"
    rows = [(k, text, None, None, None, "mine", 1, "mine", 2, 3, "mine", 4, 5) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {own}")
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.schema == docs.schema and {row[5:] for row in left.collect()} == {rows[0][5:]}
        assert left.count() == len(rows)
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == len(rows)


def test_factor_automaton_takes_longest_phrases():
    r = random.Random(5)
    sample = bytes(r.choice(b"abcd") for _ in range(300))
    classes = np.zeros(256, np.int64)
    classes[list(b"abcd")] = range(1, 5)
    parser = factor_automaton(sample, classes)
    for text in [bytes(r.choice(b"abcde") for _ in range(n)) for n in (1, 2, 7, 60, 200)]:
        phrases, at = 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at:end + 1] in sample:
                end += 1
            phrases, at = phrases + 1, end
        total, _ = parser.run(np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]))
        assert total[0] == phrases


def test_copies_of_a_text_teach_a_language_once(spark):
    texts = [("aa", "copied words")] * 50 + [("aa", prose(k, 5)) for k in range(5)]
    model = fit_languages(spark.createDataFrame(texts, "lang string, text string"), sample_rows=6)
    assert all(prose(k, 5).split()[0].encode() in model.samples["aa"] for k in range(5))


def test_ablations_follow_from_the_verdicts(spark, odd):
    verdicts = [(r.failed, r.kept) for r in queries.quality_verdicts(spark, odd).select("failed", "kept").collect()]
    bits = {name: 1 << k for k, name in enumerate(RULES)}
    policy = sum(bits[name] for name in POLICIES["2024-2"])
    want = {name: (sum(f & bits[name] > 0 for f, _ in verdicts), sum(f & policy == bits[name] for f, _ in verdicts), sum(kept for _, kept in verdicts))
            for name in POLICIES["2024-2"]}
    assert {r["rule"]: tuple(r)[1:] for r in queries.quality_ablations(spark, odd).collect()} == want
