"""Repair conversations whose turns were dropped, emptied, repeated, cut short or mislabelled, with the cheapest edits.

Repaired roles read `system`, if at all, then `user` and `assistant` in turn, ending with `assistant`. The cheapest way
to get there is a shortest path (Viterbi): from the last turn back, each turn has one cost per role that may come before
it. Long conversations are cut into chunks that work on this at once.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roadlake.llm.common import numbered
from roadlake.sources.tables import stored

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1
SPACE, FULL_STOPS = " \t\n\x0b\f\r", (".", "!", "?")
# Roles by initial, after nothing, a system, a user or an assistant turn: those that may follow, and the one that edits give.
ROLES = {"s": "system", "u": "user", "a": "assistant"}
STATES = ("", "s", "u", "a")
MAY_FOLLOW = ("su", "u", "a", "u")
GIVEN = ("u", "u", "a", "u")
# Cost of what is missing at the end in each state, and the edits that add it.
AT_END, LAST_EDITS = (0, 2 * INSERT, INSERT, 0), ("", "II", "I", "")
# Turns that are worked on in a row. Their numbers start anew at a multiple of this in each partition.
CHUNK_BITS = 12
ROWS_AT_ONCE = 1000

Costs = tuple[int, ...]


@lru_cache(maxsize=None)
def costs_before(code: str, after: Costs) -> Costs:
    """Cheapest cost from a turn on, by state, given those after it. A turn is coded by the initial of its role, or x
    for another role, in upper case if it is cut short; - is a turn that has to go."""
    costs = []
    for state, rest in enumerate(after):
        ways = [DELETE + rest]
        if code != "-":
            ways.append(REROLE + CUT_SHORT * code.isupper() + after[STATES.index(GIVEN[state])])
            if code.lower() in MAY_FOLLOW[state]:
                ways.append(KEEP + CUT_SHORT * code.isupper() + after[STATES.index(code.lower())])
        costs.append(min(ways))
    for _ in STATES:
        costs = [min(cost, INSERT + costs[STATES.index(GIVEN[state])]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def level(costs: Costs) -> Costs:
    """Costs without what they have in common, which no choice depends on. There are few such vectors."""
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def edits(code: str, after: Costs, state: int) -> tuple[str, int, int]:
    """The cheapest edits at a turn, of equal ones the first by initial, with the state after them and their cost."""
    here, done, spent = costs_before(code, after), "", 0
    while True:
        given = STATES.index(GIVEN[state])
        if DELETE + after[state] == here[state]:
            return done + "D", state, spent + DELETE
        if INSERT + here[given] == here[state]:
            done, state, spent = done + "I", given, spent + INSERT
            continue
        cut = CUT_SHORT * code.isupper()
        if code.lower() in MAY_FOLLOW[state] and KEEP + cut + after[STATES.index(code.lower())] == here[state]:
            return done + "K", STATES.index(code.lower()), spent + KEEP + cut
        return done + "R", given, spent + REROLE + cut


def costs_from(codes: str, after: Costs, known: tuple[Costs, Costs] | None = None) -> Costs:
    """Costs at the start of a chunk, given those after it. `known` holds an earlier pair of both: where the two differ
    only by a constant on the way, the rest is as it was."""
    old = known and known[0]
    for code in reversed(codes):
        after = level(costs_before(code, after))
        if known:
            old = level(costs_before(code, old))
            if old == after:
                return known[1]
    return after


def streamed(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """Apply a generator to the rows of each partition in their order, a batch at a time."""
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while part := list(islice(made, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), types)], schema=types)

    return rows.mapInArrow(run, schema)


def settled(chunks: Iterator[tuple], span: int) -> Iterator[tuple]:
    """One pass over chunks that come from last to first within each span of neighbours."""
    previous = None
    for conv_id, number, codes, after, before, ahead in chunks:
        known = after and (tuple(after), tuple(before))
        after = tuple(ahead or AT_END)
        if previous and previous[:2] == (conv_id, number + 1) and (number + 1) // span == number // span:
            after = previous[2]
        before = costs_from(codes, after, known)
        previous = conv_id, number, before
        yield conv_id, number, codes, after, before


def with_costs_after(chunks: DataFrame) -> DataFrame:
    """Add to each chunk (`conv_id`, `number`, `codes`) the costs `after` it, up to a constant.

    At first every chunk takes the end of the conversation to follow. Passes then start again from what the chunk
    behind really gave, and stop within a chunk as soon as old and new costs differ only by a constant, which ordinary
    turns bring about at once. Spans of chunks that are worked off in one go double with each pass, so the number of
    passes grows with the logarithm of the length even where costs never meet.
    """
    span, vector = 1, F.lit(None).cast("array<int>")
    chunks = chunks.select("conv_id", "number", "codes", vector.alias("after"), vector.alias("before"))
    while True:
        behind = chunks.select(F.col("conv_id").alias("c"), (F.col("number") - 1).alias("n"), F.col("before").alias("ahead"))
        seen = chunks.join(behind, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("number") == F.col("n")), "left").drop("c", "n")
        wrong = F.col("after").isNull() | (F.col("ahead").isNotNull() & (F.col("ahead") != F.col("after")))
        if seen.where(wrong).isEmpty():
            return chunks.select("conv_id", "number", "codes", "after")
        spans = seen.repartition("conv_id", F.floor(F.col("number") / span)).sortWithinPartitions("conv_id", F.desc("number"))
        chunks = stored(streamed(spans, partial(settled, span=span), chunks.schema), "turn-costs")
        span *= 2


def planned_turns(turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns by conversation and order, each chunk of them headed by a row with their codes and the costs after it."""
    said = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text"))
    said = said.withColumn("said", F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)))
    end, initial = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)), F.left("role", F.lit(1))
    code = F.when(initial.isin(*ROLES), initial).otherwise("x")
    code = F.when(end == "", "-").when(end.isin(*FULL_STOPS), code).otherwise(F.upper(code))
    ordered = numbered(said.select("conv_id", "turn", "said", code.alias("code")).orderBy("conv_id", "turn", "said"), "place", "turn-order")
    first = ordered.where("code != '-'").groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    chunk = ordered.join(first, "place", "left").groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("place", F.when(F.col("first"), F.col("code")).otherwise("-").alias("code")))).alias("codes"),
        F.min(F.struct("place", "turn", "said")).alias("start"))
    order = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = stored(chunk.select("conv_id", "start.turn", "start.said", F.array_join("codes.code", "").alias("codes"),
                                 F.row_number().over(order).alias("number"), F.lead("chunk").over(order).isNull().alias("last")), "turn-chunks")
    several = chunks.where("number > 1").select("conv_id").distinct()
    same = lambda one, other: one["conv_id"].eqNullSafe(other["conv_id"])
    costs = with_costs_after(chunks.join(several, same(chunks, several), "left_semi"))
    costs = costs.select(F.col("conv_id").alias("c"), F.col("number").alias("n"), "after")
    plan = chunks.join(costs, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("number") == F.col("n")), "left")
    rows = said.withColumn("number", F.lit(0)).unionByName(
        plan.select("conv_id", "turn", "said", "codes", "after", (-F.col("number")).alias("number")), allowMissingColumns=True)
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_id).alias("conv_id")).distinct(), allowMissingColumns=True)
    # Heads have numbers -1, -2, ... and turns 0, so a head comes before equal turns, and heads come in order.
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said", F.col("number") == 0, F.desc("number"))
            .select("conv_id", "turn", "role", "text", "number", "codes", "after"))


def traced(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Go through planned turns and choose the edits. Yields (conv_id, turn, role, text, code, edits, state before,
    cost) per turn; a conversation starts with code None and ends with code "" and the edits behind its last turn."""
    nothing, ahead, state = object(), deque(), 0
    current = nothing
    for conv_id, turn, role, text, number, codes, after in rows:
        if current is nothing or conv_id != current:
            if current is not nothing:
                yield current, None, None, None, "", LAST_EDITS[state], state, AT_END[state]
            current, state = conv_id, 0
            yield conv_id, None, None, None, None, "", 0, 0
        if codes is not None:
            costs, heads = tuple(after or AT_END), []
            for code in reversed(codes):
                heads.append((code, costs))
                costs = level(costs_before(code, costs))
            ahead.extend(reversed(heads))
        elif number is not None:
            code, costs = ahead.popleft()
            done, then, cost = edits(code, costs, state)
            yield conv_id, turn, role, text, code, done, state, cost
            state = then
    if current is not nothing:
        yield current, None, None, None, "", LAST_EDITS[state], state, AT_END[state]


def written(initials: str, state: int, role: str | None, text: str | None) -> Iterator[tuple[str, str]]:
    """Roles and texts that edits give."""
    for edit in initials:
        given = GIVEN[state]
        if edit == "K":
            yield role, text
        elif edit != "D":
            yield ROLES[given], text if edit == "R" else ""
            state = STATES.index(given)


def new_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, _, role, text, code, done, state, _ in traced(rows):
        place = 0 if code is None else place
        for new_role, new_text in written(done, state, role, text):
            yield conv_id, place, new_role, new_text
            place += 1


def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turn, role, text, code, done, state, cost in traced(rows):
        if code is None:
            faults, turns, total, audit, digest, before = [0, 0, 0, 0], [None, None, 0], 0, [], hashlib.sha256(), None
            between = b""
        total += cost
        audit.append(done)
        for new_role, new_text in written(done, state, role, text):
            digest.update(between + f"{new_role}:{new_text}".encode())
            between = b"\n"
        if code == "":
            first, last, distinct = turns
            yield (conv_id, last - first + 1 - distinct if distinct else 0, *faults, total, "".join(audit), digest.hexdigest())
        elif code is not None:
            blank = not text.strip(SPACE)
            faults[0] += blank
            faults[1] += code == "-" and not blank
            faults[2] += code.isupper()
            faults[3] += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of each conversation after the cheapest repair: `conv_id`, `turn` (counted from 0), `role` and `text`.

    A blank turn and one whose role and text came before are deleted (3 each). Others may be kept, given the role user
    or assistant (2) or deleted (3); kept ones whose text does not end with a full stop, exclamation or question mark
    cost 1. Empty turns of a user or assistant may be inserted anywhere (2). Of equally cheap repairs, that whose
    edits come first in the alphabet is taken (see `repair_report`).

    Turns are ordered by number, NULL first; equal numbers by a digest of role and text. Repeated rows are duplicates
    of the first. NULL roles and texts count as empty, and NULL conversation ids form one conversation. Other columns are
    not looked at. A conversation of which nothing remains has no rows, and an empty table gives an empty result.
    """
    schema = T.StructType().add("conv_id", turns.schema[conv_id].dataType).add("turn", "long").add("role", "string").add("text", "string")
    return streamed(planned_turns(turns, None, conv_id, turn, role, text), new_turns, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                  role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation on what `repair_turns` finds and does, also for those listed in `conversations` that have no turns.

    `gaps` counts turn numbers missing between the first and last one. `blank`, `duplicate` and `truncated` count turns
    by their first such fault, and `illegal` neighbouring turns whose roles may not follow one another. `cost` is the
    price of all edits and `audit` their initials in order (Delete, Insert, Keep, Rerole). `repaired_sha256` is a digest of
    the repaired turns as lines of `role:text`. It has to read a conversation in order, so each one is streamed through
    one task a batch at a time; only its initials are held.
    """
    schema = T.StructType().add("conv_id", turns.schema[conv_id].dataType)
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    return streamed(planned_turns(turns, conversations, conv_id, turn, role, text), reports, schema.add("audit", "string").add("repaired_sha256", "string"))
