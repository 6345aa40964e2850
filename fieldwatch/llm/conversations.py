"""Repairing the structure of conversations by the cheapest edits.

A conversation is in order when an optional system turn is followed by pairs of a user's and an
assistant's turn. Edits keep a turn, change its role, delete it or insert an empty one. The turns
consumed so far and the last role form a lattice in which a repair is a path. Two searches
walk it, one from the beginning and one from the end, until they have met on every cheapest path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
#: Last characters of a complete text.
STOPS = ".!?"
#: Costs of the edits; an unfinished text that stays costs one more.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1

#: What has been written last: nothing, a system turn, a user's turn, an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: Where a conversation may end.
ENDS = (EMPTY, ASSISTANT)
#: The roles, by initial, that may follow.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: What a new or changed turn becomes.
MADE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: A turn as the search sees it: the initial of its role, and its first fault.
Turn = tuple[str, str]
Node = tuple[int, int]

RESULT = (
    "turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def edits(turns: tuple[Turn, ...], node: Node) -> Iterator[tuple[str, int, Node]]:
    """The edits that are possible at a node of the lattice: letter, cost and next node."""
    at, last = node
    if at < len(turns):
        initial, fault = turns[at]
        yield "D", DELETE, (at + 1, last)
        if fault not in ("blank", "duplicate"):
            extra = UNFINISHED if fault == "truncated" else 0
            yield "R", REROLE + extra, (at + 1, MADE[last])
            if initial in FOLLOWS[last]:
                yield "K", KEEP + extra, (at + 1, FOLLOWS[last][initial])
    yield "I", INSERT, (at, MADE[last])


def edits_to(turns: tuple[Turn, ...], node: Node) -> Iterator[tuple[int, Node]]:
    """Cost and origin of the edits that lead to a node."""
    for at in range(max(0, node[0] - 1), node[0] + 1):
        for last in range(4):
            yield from ((cost, (at, last)) for _, cost, target in edits(turns, (at, last)) if target == node)


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """Least cost of a repair, and the edits' initials; of equal costs, those that sort first.

    Both searches go on until the sum of their next costs exceeds the best path's. Then each
    node of a cheapest path has been settled by one of them, with equal costs on all of them,
    and the initials are read off from the beginning, the least possible one at each step.
    """
    ahead, behind = {}, {}  # settled nodes: cost from the beginning, cost to the end
    seen_ahead, seen_behind = {(0, EMPTY): 0}, {(len(turns), last): 0 for last in ENDS}
    queue_ahead, queue_behind = [(0, (0, EMPTY))], [(0, node) for node in seen_behind]
    best = min((seen_behind[node] for node in seen_ahead if node in seen_behind), default=float("inf"))
    while queue_ahead and queue_behind and queue_ahead[0][0] + queue_behind[0][0] <= best:
        forward = queue_ahead[0][0] <= queue_behind[0][0]
        queue, settled, seen, met = (queue_ahead, ahead, seen_ahead, seen_behind) if forward else (queue_behind, behind, seen_behind, seen_ahead)
        cost, node = heappop(queue)
        if node in settled:
            continue
        settled[node] = cost
        for step, other in ((x[1:] for x in edits(turns, node)) if forward else edits_to(turns, node)):
            if cost + step < seen.get(other, float("inf")):
                seen[other] = cost + step
                heappush(queue, (cost + step, other))
                best = min(best, cost + step + met.get(other, float("inf")))
    # Cost to the end along cheapest paths: known behind the crossings, and traced back before them.
    rest = {node: cost for node, cost in behind.items() if not queue_behind or cost < queue_behind[0][0]}
    for node in sorted(ahead, key=lambda x: (ahead[x], x[0]), reverse=True):
        left = best - ahead[node]
        if seen_behind.get(node) == left or any(step + rest.get(other, float("inf")) == left for _, step, other in edits(turns, node)):
            rest[node] = left
    node, audit = (0, EMPTY), []
    while rest[node] or node[0] < len(turns):
        letter, _, node = min(x for x in edits(turns, node) if x[1] + rest.get(x[2], float("inf")) == rest[node])
        audit.append(letter)
    return best, "".join(audit)


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults and cheapest repair of one conversation, given as (turn, role, text) in order."""
    seen, codes = set(), []
    for _, role, text in turns:
        visible = VISIBLE.findall(text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in STOPS else "truncated"
        seen.add((role, text))
        codes.append((role[:1], fault))
    cost, audit = cheapest_edits(tuple(codes))
    given, last, repaired = iter(turns), EMPTY, []
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else next(given)
        if letter != "D":
            last = FOLLOWS[last][role[:1]] if letter == "K" else MADE[last]
            repaired.append({"role": role if letter == "K" else ROLES[last], "text": text})
    numbers = {turn for turn, *_ in turns if turn is not None}
    faults = [fault for _, fault in codes]
    return {
        "turns": len(turns), "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
        "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(codes, codes[1:])),
        "cost": cost, "audit": audit, "repaired": repaired,
    }


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation of ``rows``: its faults, and the turns after the repair.

    Turns are taken in order of ``turn``, nulls first, and of equal ones by role and text. A turn's
    first fault counts: blank, duplicate of an earlier one (role and text), or truncated (it doesn't end with a
    full stop, exclamation or question mark). ``gaps`` counts the missing turn numbers, ``illegal`` the
    neighbours whose roles don't fit, ``cost`` and ``audit`` tell the edits: K keep, R change the role,
    D delete, I insert. A null role or text is empty; rows with a null key are one conversation.
    """
    chosen = rows.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    kind = T.StructType([T.StructField("key", chosen.schema["key"].dataType), *T._parse_datatype_string(RESULT).fields])
    arrow = to_arrow_schema(kind)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("key", "turn", "role", "text"))))
        out, size = [], 0
        for name, group in groupby(stream, itemgetter(0)):
            turns = [row[1:] for row in group]
            out.append({"key": name, **repair(turns)})
            size += sum(len(text) + 100 for *_, text in turns)
            if size > 1 << 20:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, arrow)

    ordered = chosen.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
    return ordered.mapInArrow(run, kind).withColumnRenamed("key", key)
