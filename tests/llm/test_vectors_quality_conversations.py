"""Vector codes, the rule ensemble and conversation repair on small inputs.

All vectors, texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoalgen.llm.conversations import Repairs
from shoalgen.llm.rule_ensemble import STATISTICS, fit_rules, score_quality, text_statistics
from shoalgen.llm.vector_codes import EntryTree, decode_vectors, encode_vectors, fit_codebooks


# vector codes

@pytest.mark.parametrize("size,spread", [(1, 5), (7, 3), (64, 2), (64, 60), (300, 20), (50, 0)])
def test_tree_finds_the_first_nearest_entry(size, spread):
    r = np.random.default_rng(size + spread)
    entries = r.integers(-spread, spread + 1, (size, 4))
    queries = np.concatenate([r.integers(-2 * spread - 1, 2 * spread + 2, (500, 4)), entries])
    number, squares = EntryTree(entries).find(queries)
    every = ((queries[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (squares == every.min(axis=1)).all()


def plain_codes(rows, parts, entries, rounds):
    """Codes by comparing every part with every entry."""
    rows = sorted((k, v) for k, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    values = np.array([[math.floor(256 * x) for x in v] for _, v in rows], np.int64)
    codes, error, books = [], 0, []
    for part in np.split(values, parts, axis=1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            squares = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = squares.argmin(axis=1)
            for k in set(nearest.tolist()) if not last else ():
                book[k] = part[nearest == k].sum(axis=0) // (nearest == k).sum()
        codes.append(nearest)
        error = error + squares.min(axis=1)
        books.append(book)
    return {k: (list(c), int(e)) for (k, _), c, e in zip(rows, np.column_stack(codes).tolist(), error)}, np.stack(books)


def test_codes_equal_plain_search(spark):
    r = random.Random(3)
    rows = [(k, [r.choice([-0.5, 0.0, 0.25, r.uniform(-1, 1)]) for _ in range(8)]) for k in range(300)]
    rows += [(k + 300, rows[k % 7][1]) for k in range(60)]                                    # repeated vectors
    rows += [(400, None), (401, []), (402, [None] * 8), (403, [float("nan")] * 8), (404, [float("inf")] + [0.0] * 7)]
    vectors = spark.createDataFrame([(k, v, "x", None) for k, v in rows], "vec_id long, embedding array<float>, Code string, label int")
    rows = [(k, v and [None if x is None else float(np.float32(x)) for x in v]) for k, v in rows]
    books = fit_codebooks(vectors.repartition(5), parts=4, entries=10)
    codes, plain = plain_codes(rows, 4, 10, 2)
    assert (books.entries == plain).all()
    assert books.digest() == hashlib.sha256(",".join(str(x) for x in plain.ravel()).encode()).hexdigest()
    coded = encode_vectors(vectors, books)
    assert coded.columns == ["vec_id", "embedding", "label", "code", "code_error"]
    assert {row.vec_id: (row.code, row.code_error) for row in coded.collect()} == codes
    for row in decode_vectors(coded, books).limit(20).collect():
        whole = np.floor(np.array(row.embedding, np.float64) * 256)
        assert ((whole - np.array(row.decoded) * 256) ** 2).sum() == row.code_error


def test_codes_without_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert fit_codebooks(none) is None
    assert encode_vectors(none, None).count() == 0


def test_vectors_that_cannot_be_cut_are_named(spark):
    with pytest.raises(ValueError, match="16 equal parts"):
        fit_codebooks(spark.createDataFrame([(1, [0.5] * 10)], "vec_id long, embedding array<float>"))


# rule ensemble

WORDS = "river stone cloud field winter summer bread letter garden window bridge paper silver morning evening harbour island forest".split()


def good(r):
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ed", "ing", ".", ","]) for _ in range(r.randint(30, 400)))


def bad(r):
    text = good(r)
    return r.choice([text.upper().replace(" ", "!! "), text.replace(" ", " $$# "), " ".join(text.split()[:2] * 60)])


def test_held_out_texts_are_told_apart(spark):
    r = random.Random(5)
    rows = [(k, bad(r) if k % 5 == 0 else good(r), int(k % 5 > 0)) for k in range(600)]
    rows += [(600, None, None), (601, "", None), (602, "🙂" * 3000, None), (603, good(r) * 300, None)]
    measured = text_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    ensemble = fit_rules(measured.where("doc_id < 400"))
    assert 0 < len(ensemble.rules) < 60 and str(ensemble.rules[0])
    scores = {row.doc_id: (row.score, row.label) for row in score_quality(measured, ensemble).collect()}
    assert len(scores) == 604 and all(0 <= score <= 1 for score, _ in scores.values())
    hits = [(score >= 0.5) == label for k, (score, label) in scores.items() if 400 <= k < 600]
    assert sum(hits) >= 0.97 * len(hits)
    assert scores[603][0] > 0.5                                                                 # long, but like the others


def test_statistics_by_hand(spark):
    rows = spark.createDataFrame([("Ab ab! | 12\nab ab! |", 1), (None, 2)], "text string, LOG_WORDS int")
    first, empty = text_statistics(rows).collect()
    assert first.log_words == pytest.approx(math.log(8)) and first.word_bytes == pytest.approx(14 / 7)
    assert first.share_exclamations == pytest.approx(2 / 14) and first.share_bare_words == pytest.approx(3 / 7)
    assert first.share_new_words == pytest.approx(4 / 7)                                       # ab, ab!, |, 12
    assert first.share_new_triples == pytest.approx(4 / 5) and first.words_per_line == 3.5
    assert [empty[name] for name in STATISTICS] == [0.0] * len(STATISTICS)


@pytest.mark.parametrize("labels,expected", [([], 0.5), ([None], 0.5), ([1] * 9, 9.5 / 10), ([0] * 4, 0.5 / 5)])
def test_labels_that_teach_nothing(spark, labels, expected):
    measured = text_statistics(spark.createDataFrame([("some text", label) for label in labels], "text string, label int"))
    scored = score_quality(measured, fit_rules(measured))
    assert [row.score for row in scored.collect()] == pytest.approx([expected] * len(labels))


# conversation repair

def plain_repair(turns):
    """The cheapest edits of one conversation, by trying every list with up to three insertions."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("gone" if not bare or (role, text) in seen else "cut" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    for inserts in range(4):
        for edits in set(itertools.permutations("I" * inserts + "T" * len(turns))) if inserts else {("T",) * len(turns)}:
            for choice in itertools.product("DKR", repeat=len(turns)):
                picks, at, cost, audit, lines, roles = iter(choice), 0, 0, "", [], ""
                for edit in edits:
                    wanted = "a" if roles.endswith("u") else "u"
                    full = {"a": "assistant", "u": "user"}[wanted]
                    if edit == "I":
                        cost, audit, roles = cost + 2, audit + "I", roles + wanted
                        lines.append(full + ":")
                        continue
                    pick, (_, role, text), fault = next(picks), turns[at], faults[at]
                    at, audit = at + 1, audit + pick
                    if pick == "D":
                        cost += 3
                        continue
                    cost += (2 if pick == "R" else 0) + (fault == "cut") + (1000 if fault == "gone" else 0)
                    roles += wanted if pick == "R" else (role or " ")[0]
                    lines.append(f"{full if pick == 'R' else role}:{text}")
                pairs = roles.removeprefix("s")
                if cost < 1000 and pairs == "ua" * (len(pairs) // 2) and (pairs or not roles):
                    found = cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
                    best = min(best or found, found)
    return best


@pytest.mark.parametrize("block", [512, 2])
def test_repairs_equal_exhaustive_search(spark, block):
    r, rows = random.Random(11), []
    for conversation in range(60):
        for turn in range(r.randint(1, 5)):
            role = r.choice(["user", "assistant", "user", "assistant", "system", None])
            rows.append((conversation, r.choice([turn, turn, None]) if turn == 0 else turn, role, r.choice(["Yes.", "No", "Why?", " \n", None, "Go!"]), 1))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    found = {row.conv_id: (row.cost, row.audit, row.repaired_sha256) for row in Repairs(frame.repartition(4), block).report().collect()}
    for conversation in range(60):
        turns = [(t, role, text) for c, t, role, text, _ in rows if c == conversation]
        assert found[conversation] == plain_repair(turns), turns


def test_one_long_conversation_spans_blocks(spark):
    """Ten thousand turns in order but for two, one of them repeated many times."""
    rows = [(None, k, "user" if k % 2 == 0 else "assistant", f"Line {k}.") for k in range(10_000) if k != 5000]
    rows += [(None, 7, "assistant", "Line 7.")] * 3000
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repairs = Repairs(frame, 16)
    row, = repairs.report().collect()
    assert (row.conv_id, row.gaps, row.duplicate, row.illegal) == (None, 1, 3000, 3001)
    assert row.audit == "K" * 8 + "D" * 3000 + "K" * 4992 + "I" + "K" * 4999 and row.cost == 9002
    lines = [f"{'user' if k % 2 == 0 else 'assistant'}:" + (f"Line {k}." if k != 5000 else "") for k in range(10_000)]
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert repairs.repaired().where(F.col("edit") == "I").count() == 1


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert Repairs(none).report().count() == 0
