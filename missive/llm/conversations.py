"""Repairing the order of roles in damaged conversations.

A repaired conversation has an optional system turn and then pairs of a user
and an assistant turn.  Rows are kept, given another role or deleted, and empty
turns are inserted, at the least total cost.  Of equally cheap repairs, the one
whose edits read first in ASCII order is taken.

The costs of what is still to come depend on the role given last alone.  They
are stored at checkpoints only, and the rows between two checkpoints are gone
through again when the edits are chosen.  A block of rows between checkpoints
gets longer with each block before it, so that blocks and their number grow with
the square root of a conversation.  Blocks are independent rows of Spark tables.
What a conversation passes on from block to block is four numbers, so that no
task holds a conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.work import store

SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# Rows of a conversation's first block; each further block has one more.
BLOCK = 64

# States are the role given last, by its place here; 0 stands for none yet.
ROLES = " sua"
_MAY_FOLLOW = ((1, 2), (2,), (3,), (2,))
_INSERTED = (2, 2, 3, 2)
# What empty turns cost that complete a conversation.
_AT_END = [0, 2 * INSERT, INSERT, 0]
_NEVER = 1 << 60

# The code of a row: its role, plus 4 if its text is cut off, 8 if it has to go.
_MUST_GO = 8


def _moves(code: int, state: int) -> list[tuple[str, int, int]]:
    """The edits that use up a row: their sign, cost and the state they lead to, in ASCII order."""
    moves = [("D", DELETE, state)]
    if code < _MUST_GO:
        role, extra = code % 4, TRUNCATED * (code // 4)
        moves += [("K", extra, role)] * (role in _MAY_FOLLOW[state])
        moves += [("R" + ROLES[_INSERTED[state]], REROLE + extra, _INSERTED[state])]
    return moves


_MOVES = [[_moves(code, state) for state in range(4)] for code in range(_MUST_GO + 1)]


def _costs_before(code: int, after: list[int]) -> list[int]:
    """From each state, the least cost of a row and all behind it, which cost ``after``."""
    costs = [min(cost + after[to] for _, cost, to in moves) for moves in _MOVES[code]]
    user, assistant = costs[2:]
    costs[2], costs[3] = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return [min(costs[0], INSERT + costs[2]), min(costs[1], INSERT + costs[2]), *costs[2:]]


def _walk(codes: bytes, costs: list[list[int]], state: int, last: bool) -> tuple[list[str], int]:
    """The first of the cheapest edits for each row, and the state after them."""
    edits = []
    for i, code in enumerate(codes):
        edit = ""
        while True:
            tight = [(sign, to) for sign, cost, to in _MOVES[code][state] if cost + costs[i + 1][to] == costs[i][state]]
            new = _INSERTED[state]
            if (not tight or tight[0][0] != "D") and INSERT + costs[i][new] == costs[i][state]:
                edit, state = edit + "I" + ROLES[new], new
                continue
            edit, state = edit + tight[0][0], tight[0][1]
            break
        edits.append(edit)
    while last and _AT_END[state]:
        state = _INSERTED[state]
        edits[-1] += "I" + ROLES[state]
    return edits, state


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group rows, in order, to blocks, with the costs through each block from state to state."""
    def block(conv_id, codes, places):
        through = []
        for end in range(4):
            costs = [0 if state == end else _NEVER for state in range(4)]
            for code in reversed(codes):
                costs = _costs_before(code, costs)
            through.append(costs)
        return {"conv_id": conv_id, "block": places[0], "codes": bytes(codes), "places": places, "through": through}

    def blocks():
        conv_id, codes, places, size = None, [], [], BLOCK
        for row in _rows(batches):
            if places and (row["conv_id"] != conv_id or len(codes) == size):
                yield block(conv_id, codes, places)
                size = size + 1 if row["conv_id"] == conv_id else BLOCK
                codes, places = [], []
            conv_id = row["conv_id"]
            codes.append(row["code"])
            places.append(row["place"])
        if places:
            yield block(conv_id, codes, places)

    yield from _batches(blocks(), pa.schema([
        ("conv_id", pa.string()), ("block", pa.int64()), ("codes", pa.binary()), ("places", pa.list_(pa.int64())),
        ("through", pa.list_(pa.list_(pa.int64())))]))


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, the costs of all that comes behind it; blocks arrive last first."""
    def costs():
        conv_id, after = object(), []
        for row in _rows(batches):
            last = row["conv_id"] != conv_id
            if last:
                conv_id, after = row["conv_id"], _AT_END
            yield {"block": row["block"], "after": after, "last": last}
            after = [min(row["through"][end][state] + after[end] for end in range(4)) for state in range(4)]
    yield from _batches(costs(), pa.schema([("block", pa.int64()), ("after", pa.list_(pa.int64())), ("last", pa.bool_())]))


def _block_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits within each block, for each state that it may begin with."""
    def edits():
        for row in _rows(batches):
            costs = [row["after"]]
            for code in reversed(row["codes"]):
                costs.append(_costs_before(code, costs[-1]))
            costs.reverse()
            walks = [_walk(row["codes"], costs, state, row["last"]) for state in range(4)]
            yield {"block": row["block"], "places": row["places"],
                   "edits": [edits for edits, _ in walks], "ends": [state for _, state in walks]}
    yield from _batches(edits(), pa.schema([
        ("block", pa.int64()), ("places", pa.list_(pa.int64())), ("edits", pa.list_(pa.list_(pa.string()))),
        ("ends", pa.list_(pa.int32()))]))


def _begins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state that each block begins with; blocks arrive in order."""
    def states():
        conv_id, state = object(), 0
        for row in _rows(batches):
            if row["conv_id"] != conv_id:
                conv_id, state = row["conv_id"], 0
            yield {"block": row["block"], "begin": state}
            state = row["ends"][state]
    yield from _batches(states(), pa.schema([("block", pa.int64()), ("begin", pa.int32())]))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text).

    Returns the rows with ``place`` (their order: by turn, nulls first, then by
    role and text), ``fault`` and ``edits``.  A fault is ``blank`` (no
    characters but white space), ``duplicate`` (role and text as in an earlier
    row of the conversation), ``truncated`` (the last character isn't ``.``,
    ``!`` or ``?``) or null.  Blank and duplicate rows are always deleted.
    ``edits`` holds ``K`` (keep), ``D`` (delete) or ``R`` and the initial of a
    new role, and for each empty turn inserted ``I`` and its role's initial.

    Roles count by their initials.  A null role or text counts as empty, and
    rows without conv_id are one conversation.  Other columns are left out.
    """
    order = [F.col(name).asc_nulls_first() for name in ("conv_id", "turn", "role")]
    rows = (turns.select(F.col("conv_id").cast("string"), "turn", *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")))
            .repartitionByRange(*order).sortWithinPartitions(*order, "text")
            .withColumn("place", F.monotonically_increasing_id()))
    rows = store(rows, "turns")

    firsts = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    role = F.instr(F.lit(ROLES[1:]), F.left("role", F.lit(1)))
    fault = (F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    code = (F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO)
            .otherwise(F.col("initial") + F.when(F.col("fault") == "truncated", 4).otherwise(0)))
    faults = store(rows.select("conv_id", "place", end.alias("end"), F.when(F.col("role") == "", 0).otherwise(role).alias("initial"))
                   .join(firsts, "place", "left").withColumn("fault", fault)
                   .select("conv_id", "place", "fault", code.cast("int").alias("code")), "faults")

    blocks = store(faults.repartitionByRange("place").sortWithinPartitions("place")
                   .mapInArrow(_to_blocks, "conv_id string, block long, codes binary, places array<long>, through array<array<long>>"), "turn-blocks")
    after = (blocks.select("conv_id", "block", "through").repartition("conv_id")
             .sortWithinPartitions("conv_id", F.desc("block")).mapInArrow(_checkpoints, "block long, after array<long>, last boolean"))
    edits = store(blocks.select("block", "codes", "places").join(after, "block")
                  .mapInArrow(_block_edits, "block long, places array<long>, edits array<array<string>>, ends array<int>"), "block-edits")
    begins = (edits.select("block", "ends").join(blocks.select("conv_id", "block"), "block").repartition("conv_id")
              .sortWithinPartitions("conv_id", "block").mapInArrow(_begins, "block long, begin int"))
    chosen = edits.join(begins, "block").select(F.inline(F.arrays_zip(
        F.col("places").alias("place"), F.get("edits", F.col("begin")).alias("edits"))))
    return (rows.join(faults.select("place", "fault"), "place").join(chosen, "place")
            .withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType)))


def repaired_turns(plan: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place, step, role and text; ``step`` orders turns with one place."""
    steps = F.regexp_extract_all("edits", F.lit("(I.|K|R.)"), F.lit(1))
    name = (F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit").endswith("u"), "user").otherwise("assistant"))
    return (plan.select("conv_id", "place", "role", "text", F.posexplode(steps).alias("step", "edit"))
            .select("conv_id", "place", "step", name.alias("role"), F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text")))


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Report:
    """Counts and checksum of one conversation, taken row by row."""

    def __init__(self, row):
        self.row = {"conv_id": row["conv_id"], **dict.fromkeys(_COUNTS, 0)}
        self.audit, self.digest = [], hashlib.sha256()
        self.initial = self.turn = None
        self.lines = 0

    def add(self, row):
        out, edits, initial = self.row, row["edits"], row["role"][:1]
        if row["fault"]:
            out[row["fault"]] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            out["illegal"] += 1
        # In order, the turns missing between two neighbours are the gap.
        if self.turn is not None and row["turn"] > self.turn:
            out["gaps"] += row["turn"] - self.turn - 1
        self.initial, self.turn = initial, row["turn"]
        signs = "".join(c for c in edits if c.isupper())
        out["cost"] += (DELETE * signs.count("D") + INSERT * signs.count("I") + REROLE * signs.count("R")
                        + TRUNCATED * (row["fault"] == "truncated" and "D" not in signs))
        self.audit.append(signs)
        for sign, new in zip(edits, edits[1:] + " "):
            if sign in "IKR":
                role = row["role"] if sign == "K" else {"u": "user", "a": "assistant"}[new]
                line = f"{role}:{'' if sign == 'I' else row['text']}"
                self.digest.update(("\n" * (self.lines > 0) + line).encode())
                self.lines += 1

    def result(self):
        return self.row | {"audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair_report(plan: DataFrame) -> DataFrame:
    """For each conversation of :func:`plan_repairs`, its faults, the edits and a checksum of the result.

    ``gaps`` is how many turn numbers are missing, ``illegal`` how many
    neighbours have roles that can't follow each other.  ``audit`` holds the
    signs of all edits in order, and ``repaired_sha256`` covers the repaired
    turns as ``role:text`` lines.  A checksum has to see a conversation in
    order, so its rows stream through one task, which holds one of them at a time.
    """
    def reports(batches):
        report = None
        for row in _rows(batches):
            if report is None or report.row["conv_id"] != row["conv_id"]:
                if report:
                    yield report.result()
                report = _Report(row)
            report.add(row)
        if report:
            yield report.result()

    schema = pa.schema([("conv_id", pa.string()), *((name, pa.int64()) for name in _COUNTS),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return (plan.select(F.col("conv_id").cast("string"), "place", F.col("turn").cast("long").alias("turn"), "role", "text", "fault", "edits")
            .repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(lambda batches: _batches(reports(batches), schema),
                        f"conv_id string, {', '.join(f'{name} long' for name in _COUNTS)}, audit string, repaired_sha256 string")
            .withColumn("conv_id", F.col("conv_id").cast(plan.schema["conv_id"].dataType)))
