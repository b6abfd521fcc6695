"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, the last one by the assistant. Each row is kept
(cost 0), gets the role user or assistant (R, 1) or is deleted (D, 2), and an
empty turn can be inserted anywhere (I, 5). Blank rows and repeats of an earlier
turn must go; a truncated row that stays costs 5 more.

The edits are found by depth-first branch-and-bound over an explicit stack. A
node is a row and what turn may come next. A backward pass gives a lower bound of
what the remaining rows cost from each node; a branch is cut if its cost and that
bound exceed the incumbent, or if an earlier branch, whose audit is the lesser
one, reached the same node at no more cost. Branches are tried by their bound,
then by letter, so the search proves the cheapest edits and, among equal ones,
the audit that is first in ASCII order. It reads one short code per row, no
texts.

Defined results: rows are ordered by turn (nulls first), then role and text; a
null text is blank, a null role is no known role; rows without conv_id form one
conversation; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postreel.operators.ordered import positions
from postreel.session import save_table, ship_package

RETAG_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."
NOT_SPACE = r"[^\x20\x09-\x0D]"
ENDS_WHOLE = r"[.!?][\x20\x09-\x0D]*\z"

# What may follow: the start allows system or user, then user and assistant take turns.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
ENDS = (START, AFTER_ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")


def _edits(code: str | None, state: int) -> Iterator[tuple[str, int, int, int, str | None]]:
    """Letter, cost, rows used, next state and role given (None: as it is) of each edit."""
    role = "a" if state == AFTER_USER else "u"
    if code:
        yield "D", DELETE_COST, 1, state, None
        if code[1] not in (BLANK, DUPLICATE):
            stays = TRUNCATED_COST if code[1] == TRUNCATED else 0
            if (state, code[0]) in NEXT:
                yield "K", stays, 1, NEXT[state, code[0]], None
            yield "R", stays + RETAG_COST, 1, NEXT[state, role], role
    yield "I", INSERT_COST, 0, NEXT[state, role], role


def _bounds(codes: list[str]) -> list[list[float]]:
    """For each row and state, the least that this row and the later ones cost."""
    later = [0 if state in ENDS else float("inf") for state in range(4)]
    bounds = []
    for code in [None, *reversed(codes)]:
        here = later if code is None else [
            min(cost + later[to] for _, cost, used, to, _ in _edits(code, state) if used) for state in range(4)]
        for _ in range(2):  # up to two turns are worth inserting in one place
            here = [min(here[state], INSERT_COST + here[NEXT[state, "a" if state == AFTER_USER else "u"]])
                    for state in range(4)]
        bounds.append(here)
        later = here
    return bounds[::-1]


@lru_cache(maxsize=50_000)
def cheapest_edits(written: str) -> tuple[int, str, tuple[tuple[int | None, str | None], ...]]:
    """Cost, audit, and the turns that result: each one's row (None: inserted) and
    role (None: as it is). ``written`` has two letters per row: role and fault."""
    codes = [written[i:i + 2] for i in range(0, len(written), 2)]
    bounds = _bounds(codes)
    incumbent: tuple[float, str, tuple] = (float("inf"), "", ())
    reached: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, START, 0, None)]
    while stack:
        at, state, cost, edits = stack.pop()
        if cost + bounds[at][state] > incumbent[0] or reached.get((at, state), cost + 1) <= cost:
            continue
        reached[at, state] = cost
        if at == len(codes) and state in ENDS:
            incumbent = min(incumbent, (cost, *_read(edits)), key=lambda found: found[:2])
            continue
        branches = [(cost + step + bounds[at + used][to], letter, (at + used, to, cost + step, (letter, at, role, edits)))
                    for letter, step, used, to, role in _edits(codes[at] if at < len(codes) else None, state)]
        stack += [node for _, _, node in sorted(branches, key=lambda b: b[:2], reverse=True)]
    return int(incumbent[0]), incumbent[1], incumbent[2]


def _read(edits: tuple | None) -> tuple[str, tuple]:
    letters, turns = [], []
    while edits:
        letter, at, role, edits = edits
        letters.append(letter)
        if letter != "D":
            turns.append((None if letter == "I" else at, role))
    return "".join(reversed(letters)), tuple(reversed(turns))


_ROLES = {None: None, "u": "user", "a": "assistant"}
_FOUND = pa.list_(pa.struct([("row", pa.int64()), ("role", pa.string())]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column("codes").to_pylist()
        found = [cheapest_edits(code) for code in codes]
        initials = [code[::2] for code in codes]
        illegal = [sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:])) for roles in initials]
        turns = [[{"row": row, "role": _ROLES[role]} for row, role in f[2]] for f in found]
        kept = [name for name in batch.schema.names if name != "codes"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in kept), pa.array(illegal, pa.int64()),
             pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string()),
             pa.array(turns, _FOUND)], [*kept, "illegal", "cost", "audit", "edits"])


def _numbered(turns: DataFrame) -> DataFrame:
    """Rows with their place in the conversation and their first fault."""
    source = turns.select(F.struct("conv_id").alias("conv"), F.col("turn").cast("bigint").alias("turn"), "role",
                          F.coalesce("text", F.lit("")).alias("text"))
    # A long conversation is numbered in parts; rows without a turn come first.
    placed = positions(source, ["conv"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")],
                       F.coalesce(F.floor(F.col("turn") / 1000), F.lit(-(1 << 62))), "row")
    same = Window.partitionBy("conv", "role", F.sha2("text", 256)).orderBy("row")
    fault = (F.when(~F.col("text").rlike(NOT_SPACE), BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~F.col("text").rlike(ENDS_WHOLE), TRUNCATED).otherwise(SOUND))
    return placed.withColumn("row", F.col("row") - 1).withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns (``conv_id, number, role, text``), and a report with a row
    per conversation: missing turn numbers, faults, cost and audit of the edits."""
    spark = turns.sparkSession
    ship_package(spark)
    rows = save_table(spark, _numbered(turns), "numbered-turns")
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), "fault")
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faulty = rows.groupBy("conv").agg(
        F.coalesce(numbers, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(name) for f, name in
          ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))],
        F.array_join(F.array_sort(F.collect_list(F.struct("row", code.alias("code"))))["code"], "").alias("codes"))
    searched = faulty.select("conv.conv_id", *faulty.columns[1:])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in searched.schema if f.name != "codes"]
    report = save_table(spark, searched.mapInArrow(_search, ", ".join(
        [*fields, "illegal bigint, cost bigint, audit string, edits array<struct<row: bigint, role: string>>"])),
        "turn-repairs")
    result = report.select(F.struct("conv_id").alias("conv"), F.posexplode("edits").alias("number", "edit"))
    texts = rows.select("conv", "row", F.col("role").alias("own"), "text")
    repaired = result.select("conv", "number", "edit.*").join(texts, ["conv", "row"], "left")
    return (repaired.select("conv.conv_id", "number", F.coalesce("role", "own").alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")), report.drop("edits"))


def summarise_repairs(repaired: DataFrame, report: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report for every id in ``conversations``, with a digest of its repaired
    turns; an id without rows has no faults and an empty result."""
    line = F.concat("role", F.lit(":"), "text")
    whole = repaired.groupBy(F.struct("conv_id").alias("conv")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("number", line.alias("line"))))["line"], "\n").alias("whole"))
    ids = conversations.select(F.struct("conv_id").alias("conv")).distinct()
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (ids.join(report.withColumn("conv", F.struct("conv_id")).drop("conv_id"), "conv", "left")
            .join(whole, "conv", "left")
            .select("conv.conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.sha2(F.coalesce("whole", F.lit("")), 256).alias("repaired_sha256")))
