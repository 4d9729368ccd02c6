"""Repair of conversations: the cheapest edits after which the turns alternate again.

A sound conversation is an optional system turn followed by pairs of user and
assistant.  While it is read, it is in one of four states, named by what came
last: nothing, system, user or assistant.  A turn may be kept (cost 0), given
the role that is due (1) or deleted (2), and before it a turn of the role that
is due may be inserted (5).

Turns are read in blocks.  A vector of four costs, one for each state, runs
forward through half of a stretch and another one backward through the other
half; where their sum is least, the stretch is divided, and each half again
in the same way.  Memory stays in proportion to the stretch.  Blocks of one
conversation are joined by what each costs from any state to any other, so a
conversation of any length is spread over many tasks.

Of equally cheap repairs the one whose edits come first in the alphabet is
taken.  Forward vectors therefore also hold the order of the four best
beginnings; two beginnings of different states always differ before either
ends, so their order decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.operators.positions import rank_by_sort

BLOCK = 64  # turns that are held together with their texts

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
INSERT, RETITLE, DELETE = 5, 1, 2
CUT_OFF = 5  # for each truncated turn that stays
NEVER = 10**9

_SPACE = " \t\n\x0b\x0c\r"
_DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_ENDS = {NOTHING: 0, ASSISTANT: 0, USER: INSERT}  # after a user's turn an answer is inserted

# (cost, order among the four) of the best way to each state
Vector = tuple[tuple[int, int], ...]


@lru_cache(maxsize=None)
def _moves(code: int, state: int) -> dict[int, tuple[int, str, tuple]]:
    """Where a turn can lead from a state: (cost, initials, edits), the best for each state after it.

    ``code`` is the turn's role as a state (0 for any other role) and four
    times its fault.  An edit is (kind, role); no role means the turn's own.
    """
    role, fault = code % 4, code // 4
    options: list[tuple[int, int, str, tuple]] = []
    due = _DUE[state]
    for start, cost, initials, edits in ((state, 0, "", ()), (due, INSERT, "I", (("insert", _ROLES[due]),))):
        options.append((start, cost + DELETE, initials + "D", (*edits, ("delete", None))))
        if fault in (SOUND, TRUNCATED):
            cost += CUT_OFF * (fault == TRUNCATED)
            if role and (role == _DUE[start] or (start, role) == (NOTHING, SYSTEM)):
                options.append((role, cost, initials + "K", (*edits, ("keep", None))))
            options.append((_DUE[start], cost + RETITLE, initials + "R", (*edits, ("rerole", _ROLES[_DUE[start]]))))
    best: dict[int, tuple[int, str, tuple]] = {}
    for end, *way in options:
        if end not in best or tuple(way[:2]) < best[end][:2]:
            best[end] = tuple(way)
    return best


def _only(state: int) -> Vector:
    return tuple((0 if s == state else NEVER, 0) for s in range(4))


def _in_order(ways: list[tuple]) -> Vector:
    """Vector of the best (cost, order of the beginning, what follows) for each state."""
    places = {x: i for i, x in enumerate(sorted({w[1:] for w in ways if w[0] < NEVER}))}
    return tuple((w[0], places[w[1:]]) if w[0] < NEVER else (NEVER, 0) for w in ways)


@lru_cache(maxsize=100_000)
def _forward_step(vector: Vector, code: int) -> tuple[int, Vector]:
    """The vector after one more turn, and what was taken off its costs to keep them small."""
    best: list[tuple] = [(NEVER, 0, "")] * 4
    for state, (cost, order) in enumerate(vector):
        if cost < NEVER:
            for end, (more, initials, _) in _moves(code, state).items():
                best[end] = min(best[end], (cost + more, order, initials))
    low = min(x[0] for x in best)
    return low, _in_order([(x[0] - low, *x[1:]) if x[0] < NEVER else x for x in best])


@lru_cache(maxsize=100_000)
def _backward_step(costs: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Least cost from each state before a turn, less the least of them."""
    out = [min((more + costs[end] for end, (more, *_) in _moves(code, state).items()), default=NEVER) for state in range(4)]
    low = min(out)
    return tuple(min(x - low, NEVER) if x < NEVER else NEVER for x in out)


def forward(codes: Sequence[int], vector: Vector) -> tuple[int, Vector]:
    """(cost that all ways share, vector) after the turns."""
    shared = 0
    for code in codes:
        low, vector = _forward_step(vector, code)
        shared += low
    return shared, vector


def cheapest_edits(codes: Sequence[int], start: int, end: int) -> list[tuple]:
    """The edits of each turn on the cheapest way from one state to the other."""
    if len(codes) < 2:
        return [_moves(code, start)[end][2] for code in codes]
    middle = len(codes) // 2
    _, before = forward(codes[:middle], _only(start))
    after = tuple(cost for cost, _ in _only(end))
    for code in reversed(codes[middle:]):
        after = _backward_step(after, code)
    _, _, meet = min((cost + after[s], order, s) for s, (cost, order) in enumerate(before))
    return cheapest_edits(codes[:middle], start, meet) + cheapest_edits(codes[middle:], meet, end)


def join_blocks(blocks: Sequence[tuple[Sequence[int], Sequence[int]]]) -> tuple[int, list[int]]:
    """Least cost of a whole conversation, and the states at which its blocks begin and the last one ends.

    Each block gives 16 costs and orders: from every state to every other.
    """
    vector, shared, came = _only(NOTHING), 0, []
    for costs, orders in blocks:
        ways = [min((vector[p][0] + costs[4 * p + q], vector[p][1], orders[4 * p + q], p) for p in range(4)) for q in range(4)]
        low = min(w[0] for w in ways)
        came.append([w[3] for w in ways])
        vector = _in_order([(w[0] - low if w[0] < NEVER else NEVER, *w[1:3]) for w in ways])
        shared += low
    cost, _, state = min((vector[s][0] + more, vector[s][1], s) for s, more in _ENDS.items())
    states = [state]
    for before in reversed(came):
        states.append(before[states[-1]])
    return shared + cost, states[::-1]


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each block: costs between all states, faults, and roles at both ends."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            codes = row.pop("codes")
            ways = [forward(codes, _only(p)) for p in range(4)]
            row["costs"] = [min(NEVER, shared + cost) for shared, vector in ways for cost, _ in vector]
            row["orders"] = [order for _, vector in ways for _, order in vector]
            for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)):
                row[name] = sum(code // 4 == fault for code in codes)
            row["illegal"] = sum(_misplaced(a % 4, b % 4) for a, b in zip(codes, codes[1:]))
            row["first"], row["last"] = codes[0] % 4, codes[-1] % 4
            out.append(row)
        yield pa.RecordBatch.from_pylist(out, schema=_SUMMARY)


def _misplaced(before: int, role: int) -> bool:
    return not before or role != _DUE[before]


_FAULTS = ("blank", "duplicate", "truncated", "illegal")
_SUMMARY = pa.schema(
    [("conv_id", pa.int64()), ("block", pa.int64()), ("costs", pa.list_(pa.int64())), ("orders", pa.list_(pa.int64()))]
    + [(name, pa.int64()) for name in (*_FAULTS, "first", "last")]
)
_JOINED = pa.schema([(name, pa.int64()) for name in ("conv_id", "block", "start", "end", "closing", *_FAULTS, "cost")])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield from batch.slice(start, BLOCK).to_pylist()


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States at which each block begins and ends; the last block also has what holds for the conversation."""
    out: list[dict] = []
    for conversation, rows in groupby(_rows(batches), lambda row: row["conv_id"]):
        ways, numbers, faults, last = [], [], dict.fromkeys(_FAULTS, 0), None
        for row in rows:
            ways.append((row["costs"], row["orders"]))
            numbers.append(row["block"])
            for name in _FAULTS:
                faults[name] += row[name]
            faults["illegal"] += last is not None and _misplaced(last, row["first"])
            last = row["last"]
        cost, states = join_blocks(ways)
        out += [{"conv_id": conversation, "block": b, "start": s, "end": e} for b, s, e in zip(numbers, states, states[1:])]
        out[-1] |= {**faults, "cost": cost, "closing": int(states[-1] == USER)}
        if len(out) > 10_000:
            yield pa.RecordBatch.from_pylist(out, schema=_JOINED)
            out = []
    yield pa.RecordBatch.from_pylist(out, schema=_JOINED)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("edits", kind)])
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            out = []
            for row in batch.slice(start, BLOCK).to_pylist():
                edits = []
                for turn, own in zip(row["turns"], cheapest_edits(row["codes"], row["start"], row["end"])):
                    for edit, role in own:
                        text = "" if edit == "insert" else turn["text"]
                        edits.append({"edit": edit, "role": role or turn["role"], "text": text})
                if row["closing"]:
                    edits.append({"edit": "insert", "role": _ROLES[ASSISTANT], "text": ""})
                out.append({"conv_id": row["conv_id"], "block": row["block"], "edits": edits})
            yield pa.RecordBatch.from_pylist(out, schema=schema)


def _code(first: Column) -> Column:
    """A turn's role and fault as one number; ``first`` says whether its role and text are new."""
    text = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(text == "", BLANK).when(~first, DUPLICATE).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
    return F.coalesce(role, F.lit(0)) + 4 * F.coalesce(fault, F.lit(SOUND))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, edits) for a table of turns: conv_id, turn, role, text.

    Turns are read by number, those without one first; of equal numbers by
    role and text.  A role counts by its first letter.  A turn is blank if it
    has no visible character, a duplicate if its role and text came before in
    the conversation, and truncated if it doesn't end in ``.``, ``!`` or
    ``?``; the first of these counts.  Blank turns and duplicates are always
    deleted, and keeping a truncated turn costs 5 more.

    ``report`` has one row for each conversation: conv_id, gaps (numbers that
    are missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbours whose roles don't follow each other) and cost.

    ``edits`` has the edits in order, in blocks: conv_id, block, and a list of
    (edit, role, text), where edit is keep, rerole, delete or insert.  All but
    the deleted ones, in order, are the repaired conversation.

    Null roles and texts count as empty.  Rows without a conv_id take no part.
    An empty table gives empty tables.  Other columns are ignored.
    """
    own = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *own)
    # The last column tells copies apart, so that many of them need not stay together.
    rows = rank_by_sort(rows.withColumn("_copy", F.monotonically_increasing_id()), "conv_id", ["turn", "role", "text", "_copy"], "place")

    block = F.floor(F.col("place") / BLOCK).alias("block")
    new = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    new = new.groupBy("conv_id", block).agg(F.collect_list("place").alias("new"))
    held = F.array_sort(F.collect_list(F.struct("place", "role", "text", _code(F.lit(True)).alias("once"), _code(F.lit(False)).alias("again"))))
    blocks = rows.groupBy("conv_id", block).agg(held.alias("turns")).join(new, ["conv_id", "block"], "left")
    code = lambda turn: F.when(F.array_contains(F.coalesce("new", F.array().cast("array<long>")), turn["place"]), turn["once"]).otherwise(turn["again"])
    blocks = blocks.select("conv_id", "block", "turns", F.transform("turns", code).alias("codes")).checkpoint()

    schema = "conv_id long, block long, costs array<long>, orders array<long>, " + ", ".join(f"{x} long" for x in (*_FAULTS, "first", "last"))
    ways = blocks.select("conv_id", "block", "codes").mapInArrow(_summary, schema)
    ways = ways.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    joined = ways.mapInArrow(_join, ", ".join(f"{x} long" for x in _JOINED.names)).checkpoint()

    numbers = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = joined.filter("cost is not null").join(numbers, "conv_id")
    report = report.select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *_FAULTS, "cost")
    edits = blocks.join(joined.select("conv_id", "block", "start", "end", "closing"), ["conv_id", "block"])
    schema = "conv_id long, block long, edits array<struct<edit: string, role: string, text: string>>"
    return report, edits.mapInArrow(_repaired, schema)


def sealed(edits: DataFrame) -> DataFrame:
    """conv_id, audit (initials of all edits) and sha256 of the repaired turns, as ``role:text`` lines.

    Blocks of a conversation pass one after the other, so its texts are never held together.
    """
    left = F.transform(F.filter("edits", lambda e: e["edit"] != "delete"), lambda e: F.concat(e["role"], F.lit(":"), e["text"]))
    initials = F.array_join(F.transform("edits", lambda e: F.upper(F.left(e["edit"], F.lit(1)))), "")
    lines = edits.select("conv_id", "block", initials.alias("audit"), (F.size(left) > 0).alias("some"), F.array_join(left, "\n").alias("lines"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for conversation, rows in groupby(_rows(batches), lambda row: row["conv_id"]):
            digest, audit, begun = hashlib.sha256(), [], False
            for row in rows:
                audit.append(row["audit"])
                if row["some"]:
                    digest.update(b"\n" * begun + row["lines"].encode())
                    begun = True
            out.append((conversation, "".join(audit), digest.hexdigest()))
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["conv_id", "audit", "sha256"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["conv_id", "audit", "sha256"])

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(run, "conv_id long, audit string, sha256 string")
