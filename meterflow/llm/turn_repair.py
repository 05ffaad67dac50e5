"""Repairing the structure of conversations with the least costly edits.

A sound conversation is empty, or an optional system turn and then turns of user and assistant
that alternate, from a user's to an assistant's. A turn may be kept, given the role of user or
assistant, or deleted, and turns without text may be inserted; blank and repeated turns must go,
and a cut-off text that stays has its price too. The edit lattice has a node for every number of
turns read and every state of that pattern. Dijkstra's algorithm searches it from both ends at
once until every path that costs as little as the best one has been met; of all cheapest edit
scripts, the first in ASCII order is taken.

The search sees two characters a turn; texts are never gathered, and only pass by in order when
they are hashed. Turns are ordered by ``turn`` (NULL first), then role and text, so equal rows
are neighbours and the second one is a duplicate. A NULL role or text counts as one space: such
a turn can't keep its role, or is blank. Rows with a NULL id form one conversation. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import settled

#: White space that doesn't count as text, and the characters that end one.
SPACE, FULL_STOPS = " \t\n\v\f\r", (".", "!", "?")
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: State after a role's initial: 0 nothing yet, 1 system, 2 user, 3 assistant.
STATES = 4
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND_ENDS = (0, 3)
NEW_ROLES = {"u": "user", "a": "assistant"}
REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, result array<struct<place: int, role: string>>"

#: Edits as state before, state after, cost and letter.
Edit = tuple[int, int, int, str]
INSERTS: list[Edit] = [(before, after, INSERT, "I") for (before, role), after in NEXT.items() if role in NEW_ROLES]


@lru_cache(maxsize=1000)
def _edits(role: str, fault: str) -> list[Edit]:
    """What can be done with a turn of this initial and fault (b blank, d duplicate, t truncated, else a space)."""
    found = [(state, state, DELETE, "D") for state in range(STATES)]
    if fault not in "bd":
        price = CUT_OFF if fault == "t" else 0
        found += [(before, after, price, "K") for (before, initial), after in NEXT.items() if initial == role]
        found += [(before, after, price + REROLE, "R") for before, after, _, _ in INSERTS]
    return found


def _steps(turns: str, node: int, ahead: bool) -> Iterator[tuple[int, int, str]]:
    """Neighbour, cost and letter of every edit from ``node``, or to it if not ``ahead``.

    A node's number is the number of turns read times ``STATES``, plus the state.
    """
    read, state = divmod(node, STATES)
    turn = 2 * (read if ahead else read - 1)
    options = [(read, INSERTS)]
    if 0 <= turn < len(turns):
        options.append((read + 1 if ahead else read - 1, _edits(*turns[turn : turn + 2])))
    for row, edits in options:
        for before, after, cost, letter in edits:
            if state == (before if ahead else after):
                yield row * STATES + (after if ahead else before), cost, letter


@lru_cache(maxsize=1000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the best edit script.

    ``turns`` has two characters a turn, its role's initial and its fault.
    """
    size = (len(turns) // 2 + 1) * STATES
    unknown = best = size * DELETE
    from_start, to_end = [unknown] * size, [unknown] * size
    heaps: dict[bool, list[tuple[int, int]]] = {True: [(0, 0)], False: [(0, size - STATES + state) for state in SOUND_ENDS]}
    from_start[0] = 0
    for _, end in heaps[False]:
        to_end[end] = 0
        best = min(best, from_start[end])
    while heaps[True] and heaps[False] and heaps[True][0][0] + heaps[False][0][0] <= best:
        ahead = heaps[True][0] <= heaps[False][0]
        here, there = (from_start, to_end) if ahead else (to_end, from_start)
        cost, node = heappop(heaps[ahead])
        if cost == here[node]:
            for other, price, _ in _steps(turns, node, ahead):
                if cost + price < here[other]:
                    here[other] = cost + price
                    heappush(heaps[ahead], (cost + price, other))
                    best = min(best, here[other] + there[other])
    # From every crossing of a cheapest path, what is left to pay is carried back to the start.
    crossings = [node for node in range(size) if from_start[node] + to_end[node] == best]
    while crossings:
        node = crossings.pop()
        for before, price, _ in _steps(turns, node, ahead=False):
            if from_start[before] + price == from_start[node] and to_end[before] != best - from_start[before]:
                to_end[before] = best - from_start[before]
                crossings.append(before)
    # No cheapest script is the beginning of another one, so the least next letter decides.
    letters, nodes, left = [], {0}, best
    while left or min(nodes) < size - STATES:
        options = [
            (letter, other, price)
            for node in nodes
            for other, price, letter in _steps(turns, node, ahead=True)
            if price + to_end[other] == left
        ]
        letter, _, price = min(options)
        letters.append(letter)
        nodes, left = {other for found, other, _ in options if found == letter}, left - price
    return best, "".join(letters)


def repaired(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the result, its place in the original (None if new) and its new role (None if kept)."""
    found, place, state = [], 0, 0
    for letter in audit:
        if letter == "K":
            state = NEXT[state, turns[2 * place]]
            found.append((place + 1, None))
        elif letter != "D":
            role = "a" if state == 2 else "u"
            state = NEXT[state, role]
            found.append((place + 1 if letter == "R" else None, NEW_ROLES[role]))
        place += letter != "I"
    return found


def report(turns: str) -> tuple:
    """Counts of faults and of neighbours out of order, then the cheapest edits and their result."""
    roles, faults = turns[::2], turns[1::2]
    illegal = sum(first + second not in ("su", "ua", "au") for first, second in zip(roles, roles[1:]))
    cost, audit = cheapest_edits(turns)
    return *map(faults.count, "bdt"), illegal, cost, audit, repaired(turns, audit)


def repair(conversations: DataFrame, conversation: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns of the repaired conversations.

    The report has ``gaps`` (numbers missing between the first and last turn), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours out of order), ``cost`` and ``audit``, the initials
    of the edits. The turns have ``place``, ``role`` and ``text``.
    """
    rows = conversations.select(
        F.col(conversation).alias("id"), "turn", *(F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text"))
    )
    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("id", "role", "text").orderBy("place")
    trimmed = F.btrim("text", F.lit(SPACE))
    fault = (
        F.when(trimmed == "", "b").when(F.row_number().over(alike) > 1, "d").when(~F.right(trimmed, F.lit(1)).isin(*FULL_STOPS), "t")
    )
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))
    placed = rows.withColumns({"place": F.row_number().over(in_order), "new_turn": new_turn.cast("long")})
    placed = settled(placed.withColumn("code", F.concat(initial, F.coalesce(fault, F.lit(" ")))))

    @F.pandas_udf(REPORT)
    def reports(turns: pd.Series) -> pd.DataFrame:
        names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "result"]
        found = pd.DataFrame(list(map(report, turns)), columns=names)
        found["result"] = [[{"place": place, "role": role} for place, role in turn] for turn in found["result"]]
        return found

    codes = F.array_sort(F.collect_list(F.struct("place", "code")))["code"]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.sum("new_turn"), F.lit(0)).cast("long")
    joined = placed.groupBy("id").agg(gaps.alias("gaps"), F.array_join(codes, "").alias("turns"))
    found = settled(joined.select("id", "gaps", reports("turns").alias("report")).select("id", "gaps", "report.*"))
    result = found.select(F.col("id").alias("of"), F.posexplode("result").alias("at", "turn"))
    source = placed.select("id", F.col("place").alias("source"), F.col("role").alias("old_role"), "text")
    turns = result.join(source, F.col("of").eqNullSafe(F.col("id")) & (F.col("turn.place") == F.col("source")), "left").select(
        F.col("of").alias(conversation),
        F.col("at").alias("place"),
        F.coalesce("turn.role", "old_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return found.drop("result").withColumnRenamed("id", conversation), turns


def text_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation, written as lines of ``role:text``, in ``repaired_sha256``."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch["key"], batch["line"]):
                if running and key == current:
                    running.update(b"\n")
                else:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = key, sha256()
                running.update(line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["key", "digest"])
        if running:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["key", "digest"])

    id_type = turns.schema[conversation].dataType
    lines = turns.select(
        F.coalesce(F.col(conversation).cast("string"), F.lit("")).alias("key"), "place", F.concat("role", F.lit(":"), "text").alias("line")
    )
    hashed = lines.repartition("key").sortWithinPartitions("key", "place").mapInPandas(digest, "key string, digest string")
    return hashed.select(F.when(F.col("key") != "", F.col("key")).cast(id_type).alias(conversation), F.col("digest").alias("repaired_sha256"))


def repair_report(conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The report of ``repair`` with a digest of every repaired conversation; an empty one has that of an empty text."""
    found, turns = repair(conversations, conversation)
    digests = text_digests(turns, conversation).withColumnRenamed(conversation, "of")
    joined = found.join(digests, F.col(conversation).eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
