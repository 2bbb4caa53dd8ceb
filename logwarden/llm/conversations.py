"""Repairing conversations whose turns are missing, blank, repeated, cut off or misattributed.

A well-formed conversation is an optional system turn followed by pairs of a user and an
assistant turn. Every row of a damaged one can be kept, given the other role or deleted,
and empty turns can be inserted anywhere; each edit has a cost. The states of a
conversation so far (nothing, system, user, assistant) by its rows form a lattice, in which
the cheapest repair is a shortest path. It is searched from both ends (bidirectional
Dijkstra): where a path from the start and one to the end meet, they make a repair, and of
all repairs of the least cost the one whose edits spell the smallest text is taken.

A conversation may hold any share of all rows, so it is cut into stretches of bounded length.
Each stretch is searched on its own, from every state it may begin in to every state it
may end in, and the stretches' paths are then joined.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.operators.materialize import materialize

#: Rows of a stretch; a conversation within one stretch, as nearly all are, is one search.
STRETCH_ROWS = 128

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
_TRUNCATED_COST = 1
#: By state: the state after each role that may come next, by its initial.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
#: By state: the role that an inserted or reassigned turn gets.
_MISSING = ("user", "user", "assistant", "user")
_COMPLETE = (_START, _ASSISTANT)
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _row_edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a row in ``state``, each with its cost and the state after it.

    ``symbol`` is the initial of the row's role, in upper case if its text is cut off, or ``-`` if
    the row has to go.
    """
    edits = [(DELETE, _COST[DELETE], state)]
    if symbol != "-":
        extra = _TRUNCATED_COST if symbol.isupper() or symbol == "!" else 0
        edits.append((REROLE, _COST[REROLE] + extra, _NEXT[state][_MISSING[state][0]]))
        if (kept := _NEXT[state].get(symbol.lower())) is not None:
            edits.append((KEEP, _COST[KEEP] + extra, kept))
    return edits


def _edges(symbols: str, closing: bool) -> tuple[dict, dict]:
    """The lattice's edges by the node they leave and by the node they enter.

    A node is a number of rows dealt with and a state. Turns are inserted before a row, and behind the last
    row only if ``closing``, so that joined stretches spell every repair in one way.
    """
    leaving: dict[tuple, list] = {(row, state): [] for row in range(len(symbols) + 1) for state in range(4)}
    entering: dict[tuple, list] = {node: [] for node in leaving}
    for row, state in leaving:
        edits = []
        if row < len(symbols) or closing:
            edits.append((INSERT, _COST[INSERT], (row, _NEXT[state][_MISSING[state][0]])))
        if row < len(symbols):
            edits += [(edit, cost, (row + 1, after)) for edit, cost, after in _row_edits(symbols[row], state)]
        for edit, cost, node in edits:
            leaving[row, state].append((edit, cost, node))
            entering[node].append((edit, cost, (row, state)))
    return leaving, entering


class _Search:
    """Dijkstra's search from one end: the cheapest way to each settled node and its least text.

    Nodes of equal cost are settled in the order of their rows, since only steps to another row can be free.
    """

    def __init__(self, origins: list[tuple], edges: dict, forward: bool):
        self.settled: dict[tuple, tuple[int, str]] = {}
        self._edges, self._forward = edges, forward
        self._best = {node: (0, "") for node in origins}
        self._heap = [(0, self._order(node), node) for node in origins]
        heapq.heapify(self._heap)

    def _order(self, node: tuple) -> int:
        return node[0] if self._forward else -node[0]

    def next_cost(self) -> float:
        while self._heap and self._heap[0][2] in self.settled:
            heapq.heappop(self._heap)
        return self._heap[0][0] if self._heap else float("inf")

    def settle(self) -> Iterator[tuple[tuple, str, int, tuple]]:
        """Settle the nearest open node and yield its edges: its way, the edit, the cost, the other node."""
        node = heapq.heappop(self._heap)[2]
        way = self.settled[node] = self._best[node]
        for edit, cost, other in self._edges[node]:
            yield way, edit, cost, other
            made = (way[0] + cost, way[1] + edit if self._forward else edit + way[1])
            if other not in self.settled and made < self._best.get(other, (float("inf"),)):
                self._best[other] = made
                heapq.heappush(self._heap, (made[0], self._order(other), other))


def cheapest_edits(symbols: str, start: int, goals: tuple[int, ...], closing: bool) -> tuple[int, str] | None:
    """Cost and edits that lead from ``start`` past all ``symbols`` into one of the states ``goals``; None if none do.

    Of equally cheap repairs, the one whose edits are least as a text.
    """
    leaving, entering = _edges(symbols, closing)
    ahead = _Search([(0, start)], leaving, True)
    back = _Search([(len(symbols), goal) for goal in goals], entering, False)
    found: tuple[float, str] = (0, "") if not symbols and start in goals else (float("inf"), "")
    # searching on while the sum equals the best cost finishes every crossing of that cost
    while (total := ahead.next_cost() + back.next_cost()) <= found[0] and total < float("inf"):
        near, far = (ahead, back) if ahead.next_cost() <= back.next_cost() else (back, ahead)
        for way, edit, cost, other in near.settle():
            if other in far.settled:
                rest = far.settled[other]
                text = way[1] + edit + rest[1] if near is ahead else rest[1] + edit + way[1]
                found = min(found, (way[0] + cost + rest[0], text))
    return None if found[0] == float("inf") else (int(found[0]), found[1])


@lru_cache(maxsize=10_000)
def _stretch_paths(symbols: str, opening: bool, closing: bool) -> list[tuple[int, int, int, str]]:
    """Begin state, end state, cost and edits of the cheapest way through a stretch, for each pair of states."""
    ends = [_COMPLETE] if closing else [(state,) for state in range(4)]
    paths = []
    for start in (_START,) if opening else range(4):
        for goals in ends:
            if (way := cheapest_edits(symbols, start, goals, closing)) is not None:
                paths.append((start, goals[0], *way))
    return paths


def _join_paths(stretches: list[list[tuple]]) -> list[tuple[int, int, str]]:
    """The path through each stretch (begin state, cost, edits) that together are cheapest, with the least text.

    Goes back from the last stretch. Equally cheap paths through one stretch from one state never spell the
    beginning of another, so the first difference decides whatever follows.
    """
    onward = {goal: 0 for goal in range(4)}
    choices = []
    for paths in reversed(stretches):
        best: dict[int, tuple] = {}
        for start, end, cost, edits in paths:
            if end in onward:
                option = (cost + onward[end], edits, end, cost)
                best[start] = min(best.get(start, option), option)
        choices.append(best)
        onward = {start: option[0] for start, option in best.items()}
    state, joined = _START, []
    for best in reversed(choices):
        _, edits, end, cost = best[state]
        joined.append((state, cost, edits))
        state = end
    return joined


def _remaining_turns(
    places: list[int], symbols: str, state: int, edits: str
) -> list[tuple[int, int, str, str | None]]:
    """The turns that ``edits`` leave of a stretch: place, number of the edit, edit and new role (null if kept).

    An inserted turn has the place of the row behind it, or of the stretch's last row.
    """
    made, row = [], 0
    for number, edit in enumerate(edits):
        if edit != DELETE:
            role = None if edit == KEEP else _MISSING[state]
            made.append((places[min(row, len(places) - 1)], number, edit, role))
            state = _NEXT[state][role[0] if role else symbols[row].lower()]
        row += edit != INSERT
    return made


def _blank_nulls(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def place_turns(turns: DataFrame) -> DataFrame:
    """The rows of all conversations as a written table, with ``place``, which rises in their order.

    Within a conversation rows are ordered by turn, nulls first, then by role and text. Null roles and
    texts become one space.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", _blank_nulls("role").alias("role"), _blank_nulls("text").alias("text"))
    # ranges of rows, not whole conversations, go to one task
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ordered.withColumn("place", F.monotonically_increasing_id()), "conversation-rows")


def find_faults(placed: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``initial`` of the role and first ``fault`` of every row of :func:`place_turns`.

    ``fault`` is ``blank`` (only white space), ``duplicate`` (role and text of an earlier row of the
    conversation), ``truncated`` (the last character is no ``.``, ``!`` or ``?``) or null.
    """
    words = F.rtrim("text", F.lit(_WHITE_SPACE))
    # two hashes of different seeds, as one would collide among very many texts
    same = ["conv_id", "role", F.xxhash64("text"), F.xxhash64(F.lit(1), "text")]
    first = placed.groupBy(*same).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    initial = F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial")
    rows = placed.select("conv_id", "place", initial, F.right(words, F.lit(1)).alias("last"))
    return rows.join(first, "place", "left").select("conv_id", "place", "initial", fault.alias("fault"))


def _stretches(faults: DataFrame) -> DataFrame:
    """Rows gathered in stretches: ``places``, ``symbols``, ``initials`` and whether one opens or closes its conversation."""
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?")
    cut_off = F.when(letter == "?", "!").otherwise(F.upper(letter))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", cut_off)
    row = F.struct("place", F.coalesce(symbol, letter).alias("symbol"), "initial")
    gathered = faults.groupBy("conv_id", F.floor(F.col("place") / STRETCH_ROWS).alias("stretch")).agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    in_order = Window.partitionBy("conv_id").orderBy("stretch")
    return gathered.select(
        "conv_id",
        F.col("rows.place").alias("places"),
        F.array_join("rows.symbol", "").alias("symbols"),
        F.array_join("rows.initial", "").alias("initials"),
        F.lag("stretch").over(in_order).isNull().alias("opening"),
        F.lead("stretch").over(in_order).isNull().alias("closing"),
        "blank",
        "duplicate",
        "truncated",
    )


def _illegal_pairs(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def repair(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation: a report, and the turns that it leaves.

    ``placed`` comes from :func:`place_turns`. Keeping a row costs nothing, giving it the role ``user`` or
    ``assistant`` 2, deleting it 3 and inserting an empty turn 2; a truncated row that stays adds 1. Blank and
    duplicate rows are always deleted.

    The report has one row per conversation: ``conv_id``, ``conversation`` (a number for it), ``gaps`` (turn numbers
    missing between its first and last, 0 if all are null), rows by first fault (``blank``, ``duplicate``,
    ``truncated``), ``illegal`` (neighbouring rows whose roles may not follow each other), ``cost`` and ``audit``, the
    initials of the edits in order: Keep, Rerole, Delete, Insert. The turns have ``conversation``, ``place`` and
    ``number`` (their order), ``edit``, ``role`` and ``text``. Rows with a null ``conv_id`` are one conversation;
    an empty table yields none.
    """
    stretches = _stretches(find_faults(placed))

    @F.pandas_udf("array<struct<start: int, end: int, cost: int, edits: string>>")
    def paths(symbols: pd.Series, opening: pd.Series, closing: pd.Series) -> pd.Series:
        found = (_stretch_paths(*stretch) for stretch in zip(symbols, opening, closing))
        return pd.Series([[dict(zip(("start", "end", "cost", "edits"), p)) for p in own] for own in found], dtype="object")

    stretches = materialize(stretches.withColumn("paths", paths("symbols", "opening", "closing")), "conversation-stretches")

    @F.pandas_udf("array<struct<first: long, state: int, cost: int, edits: string>>")
    def join_paths(all_stretches: pd.Series) -> pd.Series:
        joined = []
        for own in all_stretches:
            ways = _join_paths([[(p["start"], p["end"], p["cost"], p["edits"]) for p in s["paths"]] for s in own])
            joined.append([dict(zip(("first", "state", "cost", "edits"), (s["first"], *w))) for s, w in zip(own, ways)])
        return pd.Series(joined, dtype="object")

    @F.pandas_udf("long")
    def illegal(initials: pd.Series) -> pd.Series:
        return initials.map(_illegal_pairs).astype("int64")

    # pairs across a border are counted with the stretch behind it
    first = F.element_at("places", 1)
    before = F.lag(F.right("initials", F.lit(1)), 1, "").over(Window.partitionBy("conv_id").orderBy(first))
    counted = stretches.withColumns({"first": first, "illegal": illegal(F.concat(before, "initials"))})
    totals = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")]
    gathered = counted.groupBy("conv_id").agg(*totals, F.sort_array(F.collect_list(F.struct("first", "paths"))).alias("all"))
    joined = materialize(gathered.withColumn("ways", join_paths("all")).drop("all"), "conversation-repairs")

    conversation = F.element_at("ways", 1)["first"].alias("conversation")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = placed.groupBy("conv_id").agg(F.min("place").alias("conversation"), F.coalesce(missing, F.lit(0)).alias("gaps"))
    report = joined.select("conv_id", conversation, "blank", "duplicate", "truncated", "illegal", "ways").join(
        gaps.drop("conv_id"), "conversation"
    )
    report = report.select(
        "conv_id",
        "conversation",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        F.aggregate("ways", F.lit(0).cast("long"), lambda sum_, way: sum_ + way["cost"]).alias("cost"),
        F.array_join("ways.edits", "").alias("audit"),
    )

    @F.pandas_udf("array<struct<place: long, number: int, edit: string, role: string>>")
    def remaining(places: pd.Series, symbols: pd.Series, states: pd.Series, edits: pd.Series) -> pd.Series:
        left = (_remaining_turns(*row) for row in zip(places, symbols, states, edits))
        return pd.Series([[dict(zip(("place", "number", "edit", "role"), t)) for t in turns] for turns in left], dtype="object")

    ways = joined.select(conversation, F.inline("ways"))
    edits = ways.join(stretches.withColumn("first", first).select("first", "places", "symbols"), "first")
    left = edits.select("conversation", F.inline(remaining("places", "symbols", "state", "edits")))
    turns = left.withColumnRenamed("role", "new_role").join(placed.select("place", "role", "text"), "place")
    text = F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text")
    return report, turns.select("conversation", "place", "number", "edit", F.coalesce("new_role", "role").alias("role"), text)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conversation`` and ``sha256`` (lower-case hex) of its turns, each as ``role:text``, joined by line feeds.

    A conversation's digest needs its turns one after the other; they stream through one task, which
    holds none of them.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conversation, role, text in zip(batch["conversation"], batch["role"], batch["text"]):
                if conversation != current:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conversation", "sha256"])
        if current is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conversation", "sha256"])

    in_order = turns.repartition("conversation").sortWithinPartitions("conversation", "place", "number")
    return in_order.select("conversation", "role", "text").mapInPandas(digest, "conversation long, sha256 string")
