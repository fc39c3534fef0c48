"""Mend conversations whose turns are damaged, by the cheapest edits.

A sound conversation has roles of the form ``(system? (user assistant)+)?`` and
no blank or repeated turns.  The edits are, with their cost: D delete a turn
(3), I insert an empty one (2), K keep one (0), R give one the role user or
assistant (2); a turn that ends in the middle of a sentence costs 1 more unless
it is deleted.  Blank and repeated turns must go.

All that matters of a turn for this choice is its role and its fault.  Of a
conversation the search sees runs of turns that are alike in both.  What such a
run costs is a min-plus matrix from the state before it to the state after it;
the matrices of 1, 2, 4, 8 ... turns are kept, so a run of any length takes few
steps.  From the costs at its end, a run's edits follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatlake.llm.storage import stored

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs
# States: nothing written yet, or the last role written.  An empty conversation or an assistant may be the end.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)  # the state after one more turn of the role that is due
AT_END = (0, 2 * INSERT, INSERT, 0)
SOUND, CUT, GONE = range(3)  # faults as the search sees them
FAR = 1 << 60
# Steps are written in one letter each, which also tells the new role: I and J insert a user or an
# assistant, R and S turn a turn into one.
INSERTED = {USER: "I", ASSISTANT: "J"}
REROLED = {USER: "R", ASSISTANT: "S"}
BLOCK_TURNS = 1 << 16

Costs = tuple[int, ...]


def kept_state(state: int, role: int) -> int | None:
    """The state after keeping a turn of ``role`` (0 for any other role), if it may stand here."""
    fits = role == FOLLOWING[state] or (role == SYSTEM and state == NOTHING)
    return role if role and fits else None


@lru_cache(None)
def alike(symbol: int, doublings: int) -> tuple[Costs, ...]:
    """Least costs from each state to each over 2**doublings turns of one role and fault."""
    if doublings:
        half = alike(symbol, doublings - 1)
        return tuple(tuple(min(a + half[k][j] for k, a in enumerate(row)) for j in range(4)) for row in half)
    role, fault = divmod(symbol, 3)
    costs = []
    for before in range(4):
        row, state = [FAR] * 4, before
        for inserted in range(3):  # more insertions only lead to the same states again
            at = inserted * INSERT
            row[state] = min(row[state], at + DELETE)
            if fault != GONE:
                at += TRUNCATED * (fault == CUT)
                row[FOLLOWING[state]] = min(row[FOLLOWING[state]], at + REROLE)
                if kept := kept_state(state, role):
                    row[kept] = min(row[kept], at)
            state = FOLLOWING[state]
        costs.append(tuple(row))
    return tuple(costs)


def before_turns(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    """Least costs to the end from each state before the turns, given those after them."""
    return tuple(min(a + b for a, b in zip(row, after)) for row in matrix)


def powers(length: int) -> list[int]:
    """The powers of two that a run is cut into, the smallest first."""
    return [k for k in range(length.bit_length()) if length >> k & 1]


def before_run(symbol: int, length: int, after: Costs) -> Costs:
    for k in powers(length):
        after = before_turns(alike(symbol, k), after)
    return after


@lru_cache(1 << 16)
def steps_of(symbol: int, doublings: int, state: int, after: Costs) -> tuple[str, int]:
    """The first in alphabetical order of the cheapest steps over 2**doublings like turns, and the state they end in."""
    if doublings:
        middle = relative(before_turns(alike(symbol, doublings - 1), after))
        first, state = steps_of(symbol, doublings - 1, state, middle)
        second, state = steps_of(symbol, doublings - 1, state, after)
        return first + second, state
    role, fault = divmod(symbol, 3)
    before = before_turns(alike(symbol, 0), after)
    steps = ""
    while before[state] != DELETE + after[state]:
        due, cut = FOLLOWING[state], TRUNCATED * (fault == CUT)
        if before[state] == INSERT + before[due]:
            steps, state = steps + INSERTED[due], due
            continue
        kept = kept_state(state, role)
        if kept and before[state] == cut + after[kept]:
            return steps + "K", kept
        return steps + REROLED[due], due
    return steps + "D", state


def relative(costs: Costs) -> Costs:
    """The same choice of steps follows from costs that differ by a constant, so one of them stands for all."""
    least = min(costs)
    return tuple(c - least for c in costs)


def unroll(runs: list[tuple[int, int]], state: int, after: Costs) -> tuple[str, int]:
    """The steps of consecutive runs (symbol, length) from ``state``, given the costs after them."""
    pieces = []
    for symbol, length in reversed(runs):
        for k in powers(length):
            pieces.append((symbol, k, relative(after)))
            after = before_turns(alike(symbol, k), after)
    steps = []
    for symbol, k, later in reversed(pieces):
        step, state = steps_of(symbol, k, state, later)
        steps.append(step)
    return "".join(steps), state


def runs_of(symbols: list[int]) -> list[tuple[int, int]]:
    return [(symbol, len(list(same))) for symbol, same in groupby(symbols)]


def add_costs_after(schema: pa.Schema):
    """A function for ``mapInArrow`` over blocks, the last of a conversation first: adds the costs after each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, costs = (), AT_END
        for batch in batches:
            after, last = [], []
            for conversation, symbols in zip(batch["conversation"].to_pylist(), batch["symbols"].to_pylist()):
                last.append(conversation != current)
                if conversation != current:
                    current, costs = conversation, AT_END
                after.append(costs)
                for symbol, length in reversed(runs_of(symbols)):
                    costs = before_run(symbol, length, costs)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(after, pa.list_(pa.int64())), pa.array(last)], schema=schema)

    return run


def choose_steps(schema: pa.Schema):
    """A function for ``mapInArrow`` over blocks in order: their steps, those at the end of a conversation included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = (), NOTHING
        for batch in batches:
            found = []
            names = ("conversation", "symbols", "after", "last")
            for conversation, symbols, after, last in zip(*(batch[n].to_pylist() for n in names)):
                if conversation != current:
                    current, state = conversation, NOTHING
                steps, state = unroll(runs_of(symbols), state, tuple(after))
                if last and state in (SYSTEM, USER):
                    steps += "IJ" if state == SYSTEM else "J"
                found.append(steps)
            yield pa.RecordBatch.from_arrays([batch["conversation"], batch["block"], pa.array(found, pa.string())], schema=schema)

    return run


def fault(text: Column, repeated: Column) -> Column:
    """The first fault of a turn: blank, duplicate, truncated, or null."""
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", "blank").when(repeated, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


def repair_conversations(
    conversations: DataFrame,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """The edits that mend every conversation, one row for each different turn of it.

    Columns: ``id_column``; ``block`` and ``place``, by which turns are in order;
    ``turn``, ``role`` and ``text`` as given; ``copies``, how often the row was
    given; ``fault`` of the first copy (blank, duplicate, truncated or null);
    ``edits``, the letters of the edits here, insertions before and after the
    turn and the deletions of its copies included; ``turns``, what takes the
    turn's place, an array of role and text.

    Turns count by number, a missing number first, and at the same number by
    role and text.  A null role or text is an empty one.  Other columns are left
    out.  Among edits of equal cost the first in alphabetical order is taken.

    Long conversations are cut into blocks of turn numbers.  Texts are never
    gathered: only roles and faults of a conversation pass one task, as a stream
    of blocks.
    """
    # A struct equals another one with the same null inside.
    rows = conversations.select(
        F.struct(F.col(id_column).alias("id")).alias("conversation"),
        F.struct(F.col(turn_column).cast("long").alias("turn")).alias("at"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    first = rows.groupBy("conversation", "role", "text").agg(F.min("at").alias("first"))
    rows = rows.join(first, ["conversation", "role", "text"])
    block = F.struct(F.floor(F.col("at.turn") / BLOCK_TURNS).alias("block")).alias("block")
    rows = rows.select("*", block, fault(F.col("text"), F.col("at") != F.col("first")).alias("fault"))
    role = F.element_at(F.create_map(*map(F.lit, ("s", SYSTEM, "u", USER, "a", ASSISTANT))), F.left("role", F.lit(1)))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", CUT).otherwise(SOUND)
    rows = rows.withColumn("symbol", F.coalesce(role, F.lit(0)) * 3 + kind)
    in_block = "row_number() OVER (PARTITION BY conversation, block ORDER BY at, role, text)"
    rows = stored(rows.withColumn("place", F.expr(in_block)), "turns")

    blocks = rows.groupBy("conversation", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda s: s["symbol"]).alias("symbols")
    )
    backwards = blocks.repartition("conversation").sortWithinPartitions("conversation", F.desc("block"))
    with_costs = StructType([*blocks.schema, *StructType.fromDDL("after array<bigint>, last boolean")])
    costed = backwards.mapInArrow(add_costs_after(to_arrow_schema(with_costs)), with_costs)
    with_steps = blocks.drop("symbols").schema.add("steps", "string")
    chosen = costed.sortWithinPartitions("conversation", "block").mapInArrow(choose_steps(to_arrow_schema(with_steps)), with_steps)
    # Every turn ends the steps before it, so the text of all steps falls apart by turns.
    by_turn = chosen.select("conversation", "block", F.posexplode(F.regexp_extract_all("steps", F.lit(r"[IJ]*[DKRS](?:[IJ]+\z)?"), F.lit(0))).alias("place", "steps"))
    by_turn = by_turn.withColumn("place", F.col("place") + 1)

    def written(step: Column) -> Column:
        role = F.when(step.isin("I", "R"), "user").when(step.isin("J", "S"), "assistant").otherwise(F.col("role"))
        return F.struct(role.alias("role"), F.when(step.isin("I", "J"), "").otherwise(F.col("text")).alias("text"))

    steps = F.regexp_extract_all("steps", F.lit("[IJKRS]"), F.lit(0))
    edits = F.translate("steps", "JS", "IR")
    own = F.regexp_instr(edits, F.lit("[DKR]"))
    copies = F.repeat(F.lit("D"), (F.col("copies") - 1).cast("int"))
    return rows.join(by_turn, ["conversation", "block", "place"]).select(
        F.col("conversation.id").alias(id_column),
        F.col("block.block").alias("block"),
        "place",
        F.col("at.turn").alias("turn"),
        "role",
        "text",
        "copies",
        "fault",
        F.concat(F.left(edits, own), copies, F.substring(edits, own + 1, F.length(edits))).alias("edits"),
        F.transform(steps, written).alias("turns"),
    )
