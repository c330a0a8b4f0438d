"""Repair of conversations: the cheapest edits that leave an optional system message and then
turns of user and assistant in pairs, found by depth-first branch and bound.

A search state is how many rows have been dealt with and whose turn came last. A lower bound on the
cost of the remaining rows cuts off what cannot beat the best repair so far; a table per state cuts
off a way to reach it that is no better than an earlier one. What is left when the stack is empty is
proved to be best, equal costs included.

A conversation of any length is searched in segments, once for each pair of states in which a segment
may begin and end; the cheapest chain of segments is the repair of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.words import ship_by_value
from clinigrid.operators.ranking import rank_within_groups
from clinigrid.session import checkpointed

SEGMENT = 500  # rows searched together
START, SYSTEM, USER, ASSISTANT, END = range(5)  # whose turn came last; END is only a goal
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
KEPT, CUT_SHORT, GONE = "-", "t", "x"  # marks: sound, truncated, must be deleted
BLANK_SIGNS = r"\x20\x09-\x0D"


class Repair(NamedTuple):
    """``conversations`` has one row each; ``messages`` holds the repaired conversations."""

    conversations: DataFrame
    messages: DataFrame


def _after(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _least_costs(roles: str, marks: str) -> list[int]:
    """For every row, a cost that the rows from it on have at least once a turn has been taken.

    Every row counts by itself; besides, of two neighbours with one role at least one is
    edited, or something is inserted between them. Such pairs count if they share no row.
    """
    own, pairs, following = [0] * (len(roles) + 1), [0] * (len(roles) + 2), None
    for k in range(len(roles) - 1, -1, -1):
        role, mark = roles[k], marks[k]
        pairs[k] = pairs[k + 1]
        own[k] = own[k + 1] + (3 if mark == GONE else (mark == CUT_SHORT) + (0 if role in "ua" else 2))
        if mark != GONE:
            if following is not None and role in "ua" and roles[following] == role:
                pairs[k] = max(pairs[k], 1 + pairs[following + 1])
            following = k
    return [a + 2 * b for a, b in zip(own, pairs)]


@lru_cache(maxsize=50_000)
def cheapest_edits(roles: str, marks: str, start: int = START, goal: int = END) -> tuple[int, str] | None:
    """Least cost and edits that lead from ``start`` over all rows to ``goal``; ``None`` if nothing does.

    Edits: ``K`` keep (free), ``R`` give the row the role whose turn it is (2), ``D`` delete (3), ``I``
    insert an empty message (2); a truncated row that stays costs 1 more. Of equally cheap edits the
    first in ASCII order are returned. Only at the end of a conversation may the last edit be ``I``.
    """
    least, systems = _least_costs(roles, marks), [False] * (len(roles) + 1)
    for k in range(len(roles) - 1, -1, -1):
        systems[k] = systems[k + 1] or (roles[k] == "s" and marks[k] != GONE)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        k, state, cost, edits = stack.pop()
        bound = cost + least[k] - (2 if state == START and systems[k] else 0)
        if best and (bound, edits) > (best[0], best[1][:len(edits)]):
            continue
        if reached.get((k, state), (cost + 1, "")) <= (cost, edits):
            continue
        reached[k, state] = cost, edits
        if k == len(roles) and (state == goal or goal == END and state in (START, ASSISTANT)):
            if best is None or (cost, edits) < best:
                best = cost, edits
            continue
        turn, steps = _after(state), []
        if k < len(roles):
            steps.append((k + 1, state, cost + 3, edits + "D"))
            if marks[k] != GONE:
                worn = cost + (marks[k] == CUT_SHORT)
                own = STATE_OF.get(roles[k])
                if own == turn or own == SYSTEM and state == START:
                    steps.append((k + 1, own, worn, edits + "K"))
                steps.append((k + 1, turn, worn + 2, edits + "R"))
        if k < len(roles) or goal == END:
            steps.append((k, turn, cost + 2, edits + "I"))
        stack += sorted(steps, key=lambda s: (s[2] + least[s[0]], s[3]), reverse=True)  # the most promising comes off first
    return best


def segment_plans(roles: str, marks: str, first: bool, full: bool) -> list[dict]:
    """Cheapest edits of one segment for every state before and after it, in ASCII order of the edits."""
    plans = []
    for start in (START,) if first else range(END):
        for goal in (*range(END), END) if full else (END,):
            found = cheapest_edits(roles, marks, start, goal)
            if found:
                plans.append({"start": start, "goal": goal, "cost": found[0], "edits": found[1]})
    return sorted(plans, key=lambda p: p["edits"])


def cheapest_chain(segments: list[list[dict]]) -> tuple[int, list[int]]:
    """Total cost, and the plan to take for every segment of a conversation."""
    costs = [{END: 0}]  # least cost from a state to the end, from the last segment backwards
    for plans in reversed(segments):
        onward: dict[int, int] = {}
        for p in plans:
            if p["goal"] in costs[-1]:
                onward[p["start"]] = min(onward.get(p["start"], 1 << 62), p["cost"] + costs[-1][p["goal"]])
        costs.append(onward)
    state, chain = START, []
    for plans, here, onward in zip(segments, costs[:0:-1], costs[-2::-1]):
        chain.append(next(k for k, p in enumerate(plans) if p["start"] == state and p["goal"] in onward
                          and p["cost"] + onward[p["goal"]] == here[state]))
        state = plans[chain[-1]]["goal"]
    return costs[-1][START], chain


def edited_rows(edits: str, start: int, roles: str) -> list[dict]:
    """The messages that edits leave: the row they come from (none if inserted) and a new role, if any."""
    state, row, out = start, 0, []
    for edit in edits:
        if edit != "D":
            state = STATE_OF[roles[row]] if edit == "K" else _after(state)
            out.append({"row": None if edit == "I" else row, "role": None if edit == "K" else ROLE_OF[state]})
        row += edit != "I"
    return out


def _plans(roles: Column, marks: Column, first: Column, full: Column) -> Column:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("goal", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))

    @F.arrow_udf("array<struct<start:int,goal:int,cost:long,edits:string>>")
    def of(roles: pa.Array, marks: pa.Array, first: pa.Array, full: pa.Array) -> pa.Array:
        return pa.array(map(segment_plans, *(c.to_pylist() for c in (roles, marks, first, full))), kind)

    return of(roles, marks, first, full)


def _chain(segments: Column) -> Column:
    @F.arrow_udf("struct<cost:long,chain:array<int>>")
    def of(segments: pa.Array) -> pa.Array:
        found = (cheapest_chain([s["plans"] for s in own]) for own in segments.to_pylist())
        return pa.array([{"cost": cost, "chain": chain} for cost, chain in found],
                        pa.struct([("cost", pa.int64()), ("chain", pa.list_(pa.int32()))]))

    return of(segments)


def _messages(edits: Column, start: Column, roles: Column) -> Column:
    @F.arrow_udf("array<struct<row:int,role:string>>")
    def of(edits: pa.Array, start: pa.Array, roles: pa.Array) -> pa.Array:
        return pa.array(map(edited_rows, *(c.to_pylist() for c in (edits, start, roles))),
                        pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())])))

    return of(edits, start, roles)


def _joined(parts: Column, field: str) -> Column:
    """The strings ``field`` of an array of structs, in order of the structs, as one string."""
    return F.array_join(F.transform(F.sort_array(parts), lambda p: p[field]), "")


def repair_conversations(turns: DataFrame, segment: int = SEGMENT, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> Repair:
    """Judge and repair every conversation.

    Its rows count in the order of turn (null first), role and text. A row's first fault counts:
    ``blank`` (nothing but white space), ``duplicate`` (role and text occurred before) or ``truncated`` (does not end
    in ``.``, ``!`` or ``?``). Blank rows and duplicates must go; see :func:`cheapest_edits` for the costs.

    ``conversations``: ``conv``, ``gaps`` (turns missing between the first and the last), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbouring roles that may not follow each other), ``cost`` and ``audit``, the edits
    in order. ``messages``: ``conv``, ``place`` (ascending, with gaps), ``role`` and ``text`` of what is left.

    A null role or text counts as empty. Rows without a conversation id are left out; a conversation
    whose turns are all null has no gaps. Roles go by their first letter: s, u or a.
    """
    empty = F.lit("")
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, empty).alias("role"),
        F.coalesce(text_col, empty).alias("text"))
    rows = rank_within_groups(rows, ["conv"], ["turn", "role", "text"]).withColumn("seq", F.col("seq") - 1)
    key = F.struct(F.xxhash64("role", "text"), F.xxhash64("text", "role", F.lit(1)))
    again = rows.groupBy("conv", key.alias("key")).agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n")).filter(
        "n > 1").drop("n")
    fault = F.when(~F.col("text").rlike(f"[^{BLANK_SIGNS}]"), "blank").when(F.col("seq") > F.col("first"), "duplicate").when(
        ~F.col("text").rlike(rf"[.!?][{BLANK_SIGNS}]*\z"), "truncated")
    letter = F.left("role", F.lit(1))
    judged = rows.withColumn("key", key).join(again, ["conv", "key"], "left").select(
        "conv", "turn", "seq", fault.alias("fault"), F.when(letter.isin(*STATE_OF), letter).otherwise("-").alias("letter"))
    mark = F.when(F.col("fault") == "truncated", CUT_SHORT).when(F.col("fault").isNotNull(), GONE).otherwise(KEPT)

    def counted(name: str) -> Column:
        return F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name)

    judged = checkpointed(judged)
    counts = judged.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *map(counted, ("blank", "duplicate", "truncated")))
    segments = judged.withColumn("row", F.struct("seq", "letter", mark.alias("mark"))).groupBy(
        "conv", F.floor(F.col("seq") / segment).alias("segment")).agg(F.collect_list("row").alias("rows")).select(
        "conv", "segment", _joined(F.col("rows"), "letter").alias("letters"), _joined(F.col("rows"), "mark").alias("marks"))
    planned = checkpointed(segments.withColumn("plans", _plans(
        F.col("letters"), F.col("marks"), F.col("segment") == 0, F.length("letters") == segment)))
    # Choosing a chain takes the costs alone; the edits are looked up for the plans chosen.
    costs = F.transform("plans", lambda p: F.struct(p["start"].alias("start"), p["goal"].alias("goal"), p["cost"].alias("cost")))
    chains = checkpointed(planned.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("segment", costs.alias("plans")))).alias("all")).select(
        "conv", _chain(F.col("all")).alias("best")))
    chosen = chains.select("conv", F.posexplode("best.chain").alias("segment", "nth")).withColumn("segment", F.col("segment").cast("long"))
    taken = checkpointed(planned.join(chosen, ["conv", "segment"]).select("conv", "segment", "letters", F.get("plans", F.col("nth")).alias("plan")))
    audits = taken.groupBy("conv").agg(F.collect_list(F.struct("segment", "letters", F.col("plan.edits").alias("edits"))).alias("all")).select(
        "conv", _joined(F.col("all"), "letters").alias("letters"), _joined(F.col("all"), "edits").alias("audit"))
    legal = F.regexp_count("letters", F.lit("(?=su|ua|au)"))
    conversations = counts.join(chains, "conv").join(audits, "conv").select(
        "conv", "gaps", "blank", "duplicate", "truncated", (F.length("letters") - 1 - legal).cast("long").alias("illegal"),
        F.col("best.cost").alias("cost"), "audit")
    left = taken.select("conv", "segment", F.posexplode(_messages(F.col("plan.edits"), F.col("plan.start"), F.col("letters"))).alias("nth", "to"))
    left = left.select("conv", (F.col("segment") * 4 * segment + F.col("nth")).alias("place"),
                       (F.col("segment") * segment + F.col("to.row")).alias("seq"), F.col("to.role").alias("new"))
    messages = left.join(rows.select("conv", "seq", "role", "text"), ["conv", "seq"], "left").select(
        "conv", "place", F.coalesce("new", "role").alias("role"), F.coalesce("text", empty).alias("text"))
    return Repair(conversations, messages)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """``conv`` and ``sha256`` of its messages as ``role:text``, joined by newlines.

    A conversation is hashed as its messages stream by, so it need not fit in memory.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        name, running, conv_type = None, None, None
        for batch in batches:
            done, conv_type = [], batch["conv"].type
            for conv, line in zip(batch["conv"].to_pylist(), batch["line"].to_pylist()):
                if running is None or conv != name:
                    if running is not None:
                        done.append((name, running.hexdigest()))
                    name, running = conv, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], conv_type), pa.array([d for _, d in done], pa.string())],
                                             ["conv", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name], conv_type), pa.array([running.hexdigest()])], ["conv", "sha256"])

    lines = messages.select("conv", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = messages.schema["conv"].dataType.simpleString()
    return lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line").mapInArrow(
        digests, f"conv {kind}, sha256 string")


ship_by_value(__name__)
