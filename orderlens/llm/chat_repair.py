"""Conversation repair: the cheapest edits that bring turns into a legal order of roles.

A legal conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Places between turns, crossed with the role said last, form a
lattice whose edges are edits: keep a turn, give it another role, delete it, or insert
an empty one. A bidirectional Dijkstra search runs from the start and from the ends
until the two frontiers have settled every cheapest path, and the path with the least
string of edits is taken. Spark groups the turns; only a code and a hash of each turn
reach Python, and the texts stay where they are.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}

#: The role said last, ``-`` before the first turn, and what may follow it.
FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}
ENDS = "-a"

Node = tuple[int, str]
Edge = tuple[str, Node, int]


def _edges(turns: list[tuple[str, str]], node: Node) -> list[Edge]:
    """Edits possible at ``node``, in the order of their letters: (letter, next node, cost)."""
    place, last = node
    new = FOLLOWS[last][-1]
    edges = [("I", (place, new), INSERT)]
    if place < len(turns):
        role, fault = turns[place]
        edges.insert(0, ("D", (place + 1, last), DELETE))
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF if fault == "truncated" else 0
            if role and role in FOLLOWS[last]:
                edges.append(("K", (place + 1, role), extra))
            if role != new:
                edges.append(("R", (place + 1, new), RELABEL + extra))
    return edges


def _sources(turns: list[tuple[str, str]], node: Node) -> list[tuple[Node, int]]:
    """Nodes with an edge to ``node``, and its cost."""
    place, _ = node
    near = [(p, last) for p in (place - 1, place) if p >= 0 for last in FOLLOWS]
    return [(n, cost) for n in near for _, target, cost in _edges(turns, n) if target == node]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost to repair ``turns`` (first letter of the role, fault or nothing), and its edits.

    The edits are letters: K keep, R give another role, D delete, I insert. Of equally
    cheap repairs the one whose letters sort first is taken.
    """
    start = (0, "-")
    ahead: dict[Node, int] = {}
    behind: dict[Node, int] = {}
    forward = [(0, 0, start)]
    backward = [(0, 0, (len(turns), last)) for last in ENDS]
    best = DELETE * len(turns)  # deleting everything is always a repair
    # Going on while the frontiers can still meet at the best cost settles every cheapest path.
    while forward and backward and forward[0][0] + backward[0][0] <= best:
        if forward[0][0] <= backward[0][0]:
            cost, _, node = heappop(forward)
            if node in ahead:
                continue
            ahead[node] = cost
            for _, target, step in _edges(turns, node):
                best = min(best, cost + step + behind.get(target, best))
                if target not in ahead:
                    heappush(forward, (cost + step, target[0], target))
        else:
            cost, _, node = heappop(backward)
            if node in behind:
                continue
            behind[node] = cost
            for source, step in _sources(turns, node):
                best = min(best, cost + step + ahead.get(source, best))
                if source not in behind:
                    heappush(backward, (cost + step, -source[0], source))

    crossing: set[Node] = set()  # nodes ahead of the meeting point from which a cheapest path goes on

    def goes_on(cost: int, edge: Edge) -> bool:
        _, target, step = edge
        if target in behind:
            return cost + step + behind[target] == best
        return target in crossing and ahead[target] == cost + step

    for node in reversed(ahead):  # settled after everything that leads to it
        if ahead[node] + behind.get(node, best + 1) == best or any(goes_on(ahead[node], e) for e in _edges(turns, node)):
            crossing.add(node)
    letters, node, cost = [], start, 0
    while node[0] < len(turns) or node[1] not in ENDS or cost < best:
        letter, node, step = next(e for e in _edges(turns, node) if goes_on(cost, e))
        letters.append(letter)
        cost += step
    return best, "".join(letters)


def _result(roles: list[str], endings: list[str], keys: list[int]) -> dict:
    """Faults of one conversation, its cheapest edits, and the turns that they leave."""
    seen: set[int] = set()
    turns = []
    for role, ending, key in zip(roles, endings, keys, strict=True):
        fault = "blank" if not ending else "duplicate" if key in seen else "" if ending in ".!?" else "truncated"
        seen.add(key)
        turns.append((role, fault))
    cost, audit = cheapest_edits(turns)
    left, place, last = [], 0, "-"
    for letter in audit:
        if letter != "D":
            new = turns[place][0] if letter == "K" else FOLLOWS[last][-1]
            left.append({"row": None if letter == "I" else place, "role": None if letter == "K" else ROLES[new]})
            last = new
        place += letter != "I"
    faults = [fault for _, fault in turns]
    return {"cost": cost, "audit": audit, "left": left} | {f: faults.count(f) for f in ("blank", "duplicate", "truncated")}


REPAIR_DDL = "cost long, audit string, left array<struct<row: int, role: string>>, blank long, duplicate long, truncated long"


def _repair(roles: pa.Array, endings: pa.Array, keys: pa.Array) -> pa.Array:
    found = [_result(*turns) for turns in zip(roles.to_pylist(), endings.to_pylist(), keys.to_pylist(), strict=True)]
    left = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
    kinds = [("cost", pa.int64()), ("audit", pa.string()), ("left", left), *[(f, pa.int64()) for f in ("blank", "duplicate", "truncated")]]
    return pa.array(found, pa.struct(kinds))


def repair_chats(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (id, turn, role, text) with its faults and its repair.

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault: no text,
    role and text said before, no full stop, exclamation or question mark at the end.
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles don't
    follow each other. ``cost`` and ``audit`` describe the repair (``cheapest_edits``) and
    ``repaired`` holds its turns (role, text). Blank and duplicate turns are always deleted.

    Null roles and texts are empty; a turn without a role can't be kept as it is. Turns
    go by number, null first, then by role and text. Rows with a null id are one
    conversation. With ``ids``, a table of ids, its conversations without turns are
    listed too, as empty ones. A conversation has to fit into one value.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    if ids is not None:
        listed = ids.select(F.col(id_col).alias("listed")).distinct()
        talks = listed.join(talks, F.col("listed").eqNullSafe(F.col("id")), "left").select(F.col("listed").alias("id"), "turns")
        talks = talks.withColumn("turns", F.coalesce("turns", F.array().cast(talks.schema["turns"].dataType)))

    def each(make) -> Column:
        return F.transform("turns", make)

    ending = each(lambda t: F.right(F.rtrim(t["text"], F.lit(BLANKS)), F.lit(1)))
    initials = each(lambda t: F.left(t["role"], F.lit(1)))
    keys = each(lambda t: F.xxhash64(t["role"], t["text"]))
    read = talks.select("id", "turns", initials.alias("initials"), F.arrow_udf(_repair, REPAIR_DDL)(initials, ending, keys).alias("found"))

    numbers = F.array_compact(F.array_distinct(F.col("turns.turn")))
    span = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    before = F.slice("initials", F.lit(1), F.greatest(F.size("initials") - 1, F.lit(0)))
    pairs = F.zip_with(before, F.slice("initials", F.lit(2), F.greatest(F.size("initials") - 1, F.lit(0))), lambda a, b: F.concat(a, b))
    turn = F.col("turns")
    repaired = F.transform(
        "found.left",
        lambda s: F.struct(
            F.coalesce(s["role"], turn[s["row"]]["role"]).alias("role"),
            F.when(s["row"].isNull(), "").otherwise(turn[s["row"]]["text"]).alias("text"),
        ),
    )
    return read.select(
        F.col("id").alias(id_col),
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.col(f"found.{name}") for name in ("blank", "duplicate", "truncated")],
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "found.cost",
        "found.audit",
        repaired.alias("repaired"),
    )
