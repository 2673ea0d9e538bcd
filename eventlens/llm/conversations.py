"""Repair of damaged conversations: the cheapest edits that make the turns follow the grammar `(system? (user assistant)+)?`.

All readings of the turns so far are kept in one graph-structured stack. Its tops are the states of the grammar, so there
are at most four; readings that reach the same state merge into the one that is least by cost, then by its edits. A turn
may be kept (cost 0), get the role user or assistant (1) or be deleted (2), which blank and repeated turns must be; an
empty user or assistant turn may be inserted anywhere (5), and a kept turn that breaks off costs 5.

What a turn does depends only on its kind and on the order of the tops, of which there are few, so each such step is
worked out once, like an entry of a parse table. The stack is a byte for each turn and top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# States: nothing read, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = START, ASSISTANT
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
# Two inserted turns and a deleted one turn the cheapest reading into any other, so a dearer top can't win any more. This
# keeps the number of different steps small.
TOO_DEAR = 2 * INSERT + DELETE
ROLES = {USER: "user", ASSISTANT: "assistant"}

_SEPARATORS = " \t\n\v\f\r"
# Order of the turns of a conversation. With the start and the digest of a text, sorting needn't move the texts.
PLACE = ["turn", "role", "start", "digest"]

# Tops: for each state (cost above the cheapest, rank of the edits so far), or None if it can't be reached.
Tops = tuple[tuple[int, int] | None, ...]
FIRST: Tops = ((0, 0), None, None, None)


def _with_inserts(tops: Tops) -> Iterator[tuple[int, int, str, int, int]]:
    """(state, cost, inserted turns, rank, old state) of every top, before and after up to two inserted turns."""
    for old, top in enumerate(tops):
        if top:
            state, cost = old, top[0]
            yield state, cost, "", top[1], old
            for n in (1, 2):
                state, cost = ASSISTANT if state == USER else USER, cost + INSERT
                yield state, cost, "I" * n, top[1], old


@cache
def step(tops: Tops, initial: str, fault: str) -> tuple[Tops, int, tuple[tuple[int, str] | None, ...]]:
    """Read one turn: the new tops, the cost of the cheapest, and for each top (old state, edits).

    Edits of equally dear readings at the same turn are never the start of one another, so they compare by the rank of
    the old top and then by the new edits alone.
    """
    best: dict[int, tuple] = {}
    for state, cost, inserted, rank, old in _with_inserts(tops):
        moves = [("D", DELETE, state)]
        if fault not in ("blank", "duplicate"):
            extra = BROKEN_OFF if fault == "truncated" else 0
            follows = FOLLOWS[state]
            moves += [("K", extra, follows[initial])] if initial in follows else []
            moves += [("R", REROLE + extra, new) for role, new in follows.items() if role != "s"]
        for edit, price, new in moves:
            reading = cost + price, rank, inserted + edit, old
            if new not in best or reading < best[new]:
                best[new] = reading
    least = min(r[0] for r in best.values())
    best = {state: r for state, r in best.items() if r[0] <= least + TOO_DEAR}
    order = {edits: i for i, edits in enumerate(sorted({r[1:3] for r in best.values()}))}
    return (tuple((best[s][0] - least, order[best[s][1:3]]) if s in best else None for s in range(4)), least,
            tuple((best[s][3], best[s][2]) if s in best else None for s in range(4)))


_EDITS = [i + e for i in ("", "I", "II") for e in "DKR"]


class Parse:
    """The cheapest edits of one conversation, read turn by turn."""

    def __init__(self):
        self.tops, self.cost, self.stack = FIRST, 0, bytearray()

    def read(self, initial: str, fault: str) -> None:
        self.tops, paid, links = step(self.tops, initial, fault)
        self.cost += paid
        self.stack += bytes(link[0] * len(_EDITS) + _EDITS.index(link[1]) if link else 255 for link in links)

    def result(self) -> tuple[int, str]:
        """(cost, edits), the edits as initials of Keep, Rerole, Delete and Insert."""
        cost, _, inserted, state = min((cost, rank, inserted, old) for state, cost, inserted, rank, old in _with_inserts(self.tops) if state in COMPLETE)
        edits = [inserted]
        for i in range(len(self.stack) - 4, -1, -4):
            state, edit = divmod(self.stack[i + state], len(_EDITS))
            edits.append(_EDITS[edit])
        return self.cost + cost, "".join(reversed(edits))


def _by_conversation(new: Callable[[], object], schema: pa.Schema):
    """Read rows sorted by their first column through one object for each of its values.

    `read(row)` and `end(conv_id)` give rows of `schema`. Nothing is gathered, so a conversation may be of any length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, now = None, None
        for batch in batches:
            out: list[tuple] = []
            for conv_id, *row in zip(*[c.to_pylist() for c in batch.columns]):
                if state is None or conv_id != now:
                    out += state.end(now) if state else []
                    state, now = new(), conv_id
                out += state.read(conv_id, *row)
            yield _rows(out, schema)
        if state:
            yield _rows(state.end(now), schema)
    return run


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)], schema=schema)


_REPORT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])


class _Report:
    def __init__(self):
        self.parse, self.counts, self.before = Parse(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), None
        self.turns, self.first, self.last, self.illegal = 0, None, None, 0

    def read(self, conv_id: int, turn: int | None, initial: str, fault: str | None) -> list[tuple]:
        self.parse.read(initial, fault or "")
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.turns, self.first, self.last = self.turns + 1, turn if self.first is None else self.first, turn
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        return []

    def end(self, conv_id: int) -> list[tuple]:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return [(conv_id, gaps, *self.counts.values(), self.illegal, *self.parse.result())]


def _turns(turns: DataFrame) -> DataFrame:
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return known.withColumns({"start": F.substring("text", 1, 32), "digest": F.unhex(F.sha2("text", 256))})


def faults(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for every conversation in `turns`.

    The counts are of missing turn numbers, of turns by their first fault, and of neighbours whose roles can't follow each
    other. `audit` has the initials of the cheapest edits; of equally cheap ones, those least in ASCII. Turns are taken by
    `turn` (nulls first), then by role and text. A null role or text is a blank; turns without a `conv_id` form one
    conversation. Each copy of a repeated row is a turn.
    """
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    said = F.rtrim("text", F.lit(_SEPARATORS))
    kinds = _turns(turns).withColumns({"blank": said == "", "whole": F.substring(said, -1, 1).isin(".", "!", "?")}).drop("text")
    fault = F.when(F.col("blank"), "blank").when(F.row_number().over(same) > 1, "duplicate").when(~F.col("whole"), "truncated")
    kinds = kinds.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", *PLACE)
    return kinds.select("conv_id", "turn", F.substring("role", 1, 1), "fault").mapInArrow(_by_conversation(_Report, _REPORT), _ddl(_REPORT))


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


class _Repair:
    """Applies the edits, which come first, to the turns."""

    def __init__(self):
        self.state, self.place, self.edits = START, 0, iter("")

    def _put(self, conv_id: int, edit: str, turn: int | None, role: str | None, text: str) -> tuple:
        self.state = FOLLOWS[self.state][role[0] if edit == "K" else "a" if self.state == USER else "u"]
        self.place += 1
        return conv_id, self.place, edit, turn, role if edit == "K" else ROLES[self.state], text

    def read(self, conv_id: int, edits: str | None, turn: int | None, role: str, text: str) -> list[tuple]:
        if edits is not None:
            self.edits = iter(edits)
            return []
        out = []
        for edit in self.edits:
            if edit != "I":
                return out if edit == "D" else [*out, self._put(conv_id, edit, turn, role, text)]
            out.append(self._put(conv_id, edit, None, None, ""))
        return out

    def end(self, conv_id: int) -> list[tuple]:
        return [self._put(conv_id, edit, None, None, "") for edit in self.edits]


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, place, edit, turn, role, text): the turns that are left or inserted, by the `audit` in `found`.

    `found` comes from `faults` for the same turns. `edit` is K, R or I; an inserted turn has no number and an empty text.
    The rows of a conversation follow each other in one partition, in order.
    """
    columns = ["conv_id", "edits", *PLACE, "text"]
    edits = found.select("conv_id", F.col("audit").alias("edits"))
    rows = _turns(turns).withColumn("edits", F.lit(None).cast("string")).select(columns).unionByName(edits, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("edits").desc_nulls_last(), *PLACE)
    return ordered.select("conv_id", "edits", "turn", "role", "text").mapInArrow(_by_conversation(_Repair, _REPAIRED), _ddl(_REPAIRED))


_DIGEST = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


class _Digest:
    def __init__(self):
        self.sha, self.between = hashlib.sha256(), ""

    def read(self, conv_id: int, role: str, text: str) -> list[tuple]:
        self.sha.update(f"{self.between}{role}:{text}".encode())
        self.between = "\n"
        return []

    def end(self, conv_id: int) -> list[tuple]:
        return [(conv_id, self.sha.hexdigest())]


def digests(repaired_turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines `role:text` of every conversation that `repaired` has left turns of."""
    return repaired_turns.select("conv_id", "role", "text").mapInArrow(_by_conversation(_Digest, _DIGEST), _ddl(_DIGEST))


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)
