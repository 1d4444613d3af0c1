"""Repairs conversations so that user and assistant take turns.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn. Turns may be kept, given another role,
deleted or inserted, each at a cost; the cheapest list of edits wins, and among
equally cheap ones the first in the alphabet, so a repair is always the same.

The search deduces items "after these turns the conversation is in that
state" in order of (cost, edits). No deduction makes its result smaller than
what it starts from, so an item is final when it comes up first. Long
conversations are cut into blocks. Each block finds its cheapest edits from
every state to every other, and the same search then joins blocks, so that no
task holds a whole conversation's turns.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shoalgen.session import materialize

# A state is the initial of the role before it; "-" where nothing came yet.
STATES = "-sua"
ROLES = {"u": "user", "a": "assistant"}
NEXT = {"-": "u", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = "-a"
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1

BLOCK_TURNS = 512
JOINED_BLOCKS = 64

_BLANKS = " \t\n\x0b\x0c\r"
_WAY = "struct<cost:long, audit:string, entry:string, exit:string, trail:string>"
_TURN = "struct<turn:long, role:string, digest:binary, copies:long, blank:boolean, first:boolean, truncated:boolean>"
_COUNTS = ["blank", "duplicate", "truncated", "illegal", "distinct_turns"]
_EDGES = ["first_initial", "last_initial", "first_turn", "last_turn"]
_SUMMARY = ", ".join([*(f"{c} long" for c in _COUNTS), "first_initial string, last_initial string, first_turn long, last_turn long"])

Item = tuple[int, str]


def lightest(start: Item, goals: set[Item], deduce: Callable[[Item], Iterable[tuple[Item, int, str]]]) -> dict[Item, tuple[int, str, str]]:
    """The least (cost, edits) of every goal that can be deduced, with the states it passes.

    ``deduce`` gives what follows from an item together with one more piece (an
    edit, or the way through a block): the new item, and what the piece adds.
    """
    agenda, final, missing = [(0, "", start, start[1])], {}, set(goals)
    while agenda and missing:
        cost, audit, item, trail = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = cost, audit, trail
        missing.discard(item)
        for head, more, edits in deduce(item):
            if head not in final:
                heapq.heappush(agenda, (cost + more, audit + edits, head, trail + head[1] if head[0] > item[0] else trail))
    return {goal: final[goal] for goal in goals if goal in final}


def _initial(role: str | None) -> str:
    return (role or " ")[0]


def _edits(turns: list[dict], item: Item) -> Iterator[tuple[Item, int, str]]:
    """All edits that may follow an item."""
    at, state = item
    yield (at, NEXT[state]), INSERT, "I"
    if at == len(turns):
        return
    turn = turns[at]
    # copies of a turn follow it and always go
    copies, cost = "D" * (turn["copies"] - 1), DELETE * (turn["copies"] - 1)
    yield (at + 1, state), DELETE + cost, "D" + copies
    if turn["first"] and not turn["blank"]:
        initial, cost = _initial(turn["role"]), cost + LEFT_TRUNCATED * turn["truncated"]
        if initial == NEXT[state] or (state, initial) == ("-", "s"):
            yield (at + 1, initial), cost, "K" + copies
        if initial != NEXT[state]:
            yield (at + 1, NEXT[state]), REROLE + cost, "R" + copies


def _ways(count: int, entries: str, deduce: Callable) -> list[dict]:
    """The cheapest edits over ``count`` pieces from each entry state to each state after them."""
    found = []
    for entry in entries:
        ends = lightest((0, entry), {(count, state) for state in STATES}, deduce)
        found += [{"cost": cost, "audit": audit, "entry": entry, "exit": state, "trail": trail}
                  for (_, state), (cost, audit, trail) in sorted(ends.items())]
    return found


def _sound(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _summary(turns: list[dict]) -> dict:
    """Faults of a block's turns, and what its neighbours need to know of its edges."""
    counts = dict.fromkeys(_COUNTS, 0)
    for k, turn in enumerate(turns):
        initial, copies = _initial(turn["role"]), turn["copies"]
        if turn["blank"]:
            counts["blank"] += copies
        else:
            counts["duplicate"] += copies - turn["first"]
            counts["truncated"] += turn["first"] and turn["truncated"]
        counts["illegal"] += copies - 1 + (k > 0 and not _sound(_initial(turns[k - 1]["role"]), initial))
        counts["distinct_turns"] += turn["turn"] is not None and (k == 0 or turns[k - 1]["turn"] != turn["turn"])
    known = [turn["turn"] for turn in turns if turn["turn"] is not None]
    return counts | {"first_initial": _initial(turns[0]["role"]), "last_initial": _initial(turns[-1]["role"]),
                     "first_turn": known[0] if known else None, "last_turn": known[-1] if known else None}


def _cut_blocks(size: int, schema: T.StructType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts sorted turns into blocks of up to ``size`` turns of one conversation.

    ``whole`` marks blocks that surely hold all of theirs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, done, turns, target = TaskContext.get().partitionId(), 0, [], [], to_arrow_schema(schema)
        conversation, opened, earlier = None, 0, False      # opened: blocks of this conversation; earlier: another came before

        def close(ended: bool) -> None:
            nonlocal number, opened
            entries = "-" if earlier and not opened else STATES
            done.append({"conv_id": conversation, "part": part, "number": number, "whole": ended and earlier and not opened,
                         "turns": list(turns), "ways": _ways(len(turns), entries, lambda item: _edits(turns, item)), **_summary(turns)})
            for way in done[-1]["ways"]:
                way["trail"] = None
            number, opened = number + 1, opened + 1
            turns.clear()

        for batch in batches:
            for row in batch.to_pylist():
                key = row.pop("conv_id")
                if turns and key != conversation:
                    close(ended=True)
                    earlier, opened = True, 0
                elif len(turns) >= size:
                    close(ended=False)
                conversation = key
                turns.append(row)
            if len(done) >= 256:
                yield pa.RecordBatch.from_pylist(done, target)
                done.clear()
        if turns:
            close(ended=False)
        if done:
            yield pa.RecordBatch.from_pylist(done, target)

    return run


def _join_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """One block for consecutive ones of a conversation."""
    blocks = blocks.sort_values(["part", "number"])
    ways = [list(w) for w in blocks["ways"]]

    def through(item: Item) -> Iterator[tuple[Item, int, str]]:
        at, state = item
        for way in ways[at] if at < len(ways) else ():
            if way["entry"] == state:
                yield (at + 1, way["exit"]), way["cost"], way["audit"]

    joined = blocks.iloc[:1].copy()
    joined["ways"] = [_ways(len(ways), "".join(sorted({way["entry"] for way in ways[0]})), through)]
    joined["children"] = [[{"part": int(p), "number": int(n)} for p, n in zip(blocks["part"], blocks["number"])]]
    for name in _COUNTS:
        joined[name] = int(blocks[name].sum())
    edges = list(zip(blocks["last_initial"], blocks["first_initial"].iloc[1:]))
    joined["illegal"] += sum(not _sound(a, b) for a, b in edges)
    known = blocks[blocks["first_turn"].notna()]
    joined["distinct_turns"] -= int((known["last_turn"].to_numpy()[:-1] == known["first_turn"].to_numpy()[1:]).sum())
    joined["last_initial"] = blocks["last_initial"].iloc[-1]
    joined["first_turn"] = known["first_turn"].iloc[0] if len(known) else None
    joined["last_turn"] = known["last_turn"].iloc[-1] if len(known) else None
    return joined


def _best(ways: str = "ways") -> Column:
    """The cheapest way through a whole conversation."""
    return F.array_min(F.filter(ways, lambda w: (w["entry"] == "-") & w["exit"].isin(*SOUND_ENDS)))


def _replay(batch: dict) -> Iterator[dict]:
    """The turns that a block's edits leave."""
    state, place, left = batch["entry"], 0, 0
    turns = iter(batch["turns"])
    for edit in batch["audit"]:
        place += 1
        if edit == "I":
            state = NEXT[state]
            yield {"place": place, "edit": edit, "new_role": ROLES[state], "turn": None, "role": None, "digest": None}
            continue
        if not left:
            turn = next(turns)
            left = turn["copies"]
        left -= 1
        if edit != "D":
            state = NEXT[state] if edit == "R" else _initial(turn["role"])
            yield {"place": place, "edit": edit, "new_role": ROLES[state] if edit == "R" else turn["role"],
                   **{name: turn[name] for name in ("turn", "role", "digest")}}


class Repairs:
    """The cheapest repair of every conversation in ``turns`` (conv_id, turn,
    role, text; other columns are ignored).

    Turns count in the order of ``turn``, nulls first; ties follow role, then
    text. A null text is blank, a null role fits nowhere. Blank turns and
    repeats of an earlier turn's role and text always go. Null conversation
    ids form one conversation. No turns give no conversations.
    """

    def __init__(self, turns: DataFrame, block_turns: int = BLOCK_TURNS):
        self.turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
                                  F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
        self.conversation_type = turns.schema["conv_id"].dataType
        self.blocks = materialize(self._blocks(block_turns), "conversation-blocks")
        self.levels, self.joined = self._join_levels()

    def _blocks(self, size: int) -> DataFrame:
        bare = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_BLANKS))
        last = F.right(bare, F.lit(1))
        identity = ["conv_id", "turn", "role", "opening", "digest", "blank", "truncated"]
        slim = self.turns.select("conv_id", "turn", "role", "digest", F.substring("text", 1, 32).alias("opening"),
                                 (bare == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"))
        counted = slim.groupBy(identity).agg(F.count("*").alias("copies"))
        # Each text's first turn is found by an aggregate and laid over the rows, so a text repeated any number of times needs no join.
        order = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
        firsts = counted.groupBy("conv_id", "role", "opening", "digest", "blank", "truncated").agg(F.min(order)["turn"].alias("turn"))
        marked = (counted.withColumn("first", F.lit(0)).unionByName(firsts.select(*identity, F.lit(0).alias("copies"), F.lit(1).alias("first")))
                  .groupBy(identity).agg(F.sum("copies").alias("copies"), (F.max("first") == 1).alias("first")))
        order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "opening", "digest"]
        rows = marked.repartitionByRange(*order).sortWithinPartitions(*order)
        schema = T.StructType([T.StructField("conv_id", self.conversation_type)]
                              + T._parse_datatype_string(f"part int, number long, whole boolean, turns array<{_TURN}>, ways array<{_WAY}>, {_SUMMARY}").fields)
        return rows.select("conv_id", "turn", "role", "digest", "copies", "blank", "first", "truncated").mapInArrow(_cut_blocks(size, schema), schema)

    def _join_levels(self) -> tuple[list[DataFrame], DataFrame]:
        """Blocks of conversations that have several, joined some dozens at a time until each conversation has one."""
        children = "array<struct<part:int, number:long>>"
        rest = self.blocks.where("not whole").select("conv_id", "part", "number", "ways", *_COUNTS, *_EDGES,
                                                     F.lit(None).cast(children).alias("children"), F.col("part").alias("p"), F.col("number").alias("n"))
        parts, numbers = rest.agg(F.max("p"), F.max("n")).first()
        levels = []
        while parts or numbers:
            slot = "n" if numbers else "p"
            rest = rest.withColumn(slot, F.floor(F.col(slot) / JOINED_BLOCKS).cast(rest.schema[slot].dataType))
            rest = materialize(rest.groupBy("conv_id", "p", "n").applyInPandas(_join_blocks, rest.schema), "joined-blocks")
            levels.append(rest)
            parts, numbers = (parts, numbers // JOINED_BLOCKS) if numbers else (parts // JOINED_BLOCKS, 0)
        return levels, rest

    def summary(self) -> DataFrame:
        """One row for each conversation: its faults (``gaps`` in the turn
        numbers, blank, duplicate and truncated turns, neighbours that may not
        follow each other), the ``cost`` of its repair and the edits in order
        as ``audit`` (Keep, Rerole, Delete, Insert)."""
        columns = ["conv_id", "ways", *_COUNTS, *_EDGES]
        both = self.blocks.where("whole").select(columns).unionByName(self.joined.select(columns)).withColumn("best", _best())
        gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("distinct_turns"), F.lit(0))
        return both.select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "best.cost", "best.audit")

    def _chosen(self) -> DataFrame:
        """Every block with the state it starts from and its edits."""
        chosen = self.joined.select("part", "number", _best().alias("best")).select("part", "number", "best.entry", "best.exit")
        for level in reversed(self.levels):
            way = F.filter("ways", lambda w: (w["entry"] == F.col("entry")) & (w["exit"] == F.col("exit")))[0]
            passed = level.join(chosen, ["part", "number"]).select(way["trail"].alias("trail"), F.posexplode("children").alias("at", "child"))
            chosen = passed.select("child.part", "child.number", F.substring("trail", F.col("at") + 1, F.lit(1)).alias("entry"),
                                   F.substring("trail", F.col("at") + 2, F.lit(1)).alias("exit"))
        way = F.filter("ways", lambda w: (w["entry"] == F.col("entry")) & (w["exit"] == F.col("exit")))[0]
        columns = ["conv_id", "part", "number", "turns", "entry", "audit"]
        rest = self.blocks.where("not whole").join(chosen, ["part", "number"]).withColumn("audit", way["audit"])
        whole = self.blocks.where("whole").withColumn("best", _best()).select("conv_id", "part", "number", "turns", "best.entry", "best.audit")
        return whole.unionByName(rest.select(columns))

    def repaired(self) -> DataFrame:
        """The repaired turns: conv_id, their order (``part``, ``number``,
        ``place``), role, text, and the ``edit`` that each went through.
        Inserted turns have an empty text."""
        schema = T.StructType([T.StructField("conv_id", self.conversation_type)] + T._parse_datatype_string(
            "part int, number long, place long, edit string, new_role string, turn long, role string, digest binary").fields)

        def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    rows = [{name: block[name] for name in ("conv_id", "part", "number")} | turn
                            for block in batch.slice(start, 256).to_pylist() for turn in _replay(block)]
                    yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

        edits = self._chosen().mapInArrow(replay, schema)
        kept, order = edits.where("edit <> 'I'"), ["conv_id", "part", "number", "place"]
        # one text for each kept turn; copies of a turn collapse before they are shuffled
        texts = self.turns.groupBy("conv_id", "turn", "role", "digest").agg(F.first("text").alias("text")).alias("t")
        same = [F.col(f"t.{name}").eqNullSafe(F.col(f"k.{name}")) for name in ("conv_id", "turn", "role", "digest")]
        found = texts.join(kept.alias("k"), same).select(*[f"k.{name}" for name in order], F.col("k.new_role").alias("role"), "t.text", "k.edit")
        return found.unionByName(edits.where("edit = 'I'").select(*order, F.col("new_role").alias("role"), F.lit("").alias("text"), "edit"))

    def digests(self) -> DataFrame:
        """``repaired_sha256`` of each conversation that keeps a turn: the hash of its ``role:text`` lines.

        A hash runs over its input in order, so each conversation passes one
        task, which streams it and holds one batch.
        """
        rows = self.repaired().repartition("conv_id").sortWithinPartitions("conv_id", "part", "number", "place")
        schema = T.StructType([T.StructField("conv_id", self.conversation_type), T.StructField("repaired_sha256", T.StringType())])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            target, open_id, state = to_arrow_schema(schema), None, None
            for batch in batches:
                done = []
                for key, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                    if state is None or key != open_id:
                        if state is not None:
                            done.append({"conv_id": open_id, "repaired_sha256": state.hexdigest()})
                        open_id, state = key, hashlib.sha256()
                    else:
                        state.update(b"\n")
                    state.update(f"{role}:{text}".encode())
                yield pa.RecordBatch.from_pylist(done, target)
            if state is not None:
                yield pa.RecordBatch.from_pylist([{"conv_id": open_id, "repaired_sha256": state.hexdigest()}], target)

        return rows.select("conv_id", "role", "text").mapInArrow(run, schema)

    def report(self) -> DataFrame:
        """``summary`` with ``repaired_sha256``; nothing left hashes like an empty string."""
        digests = self.digests().withColumnRenamed("conv_id", "same")
        return self.summary().join(digests, F.col("conv_id").eqNullSafe(F.col("same")), "left").drop("same").withColumn(
            "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)))
