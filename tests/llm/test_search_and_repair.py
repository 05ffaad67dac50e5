"""Benchmark passages, lexical search and conversation repair against brute force, odd rows included.

All texts and chat turns here are made up for these tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from meterflow.llm import contamination, lexical_search, turn_repair

#: Extra columns bear names that the operators use themselves.
DOCUMENT = "doc_id long, text string, id long, word string, n_words long, query long, score string"
ITEM = "item_id long, text string, item string, words string, id string"
SHIFT = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SHIFT))


@pytest.fixture(scope="module")
def corpus():
    """Documents and items over few words, so that they share passages, copies and ties."""
    pick = random.Random(5)
    stock = ["the", "The", "of", "É", "é", "x1", "pipe", "well", "gas", "flow", "a", "b", "c", "d", "e"]
    items = [" ".join(pick.choices(stock, k=pick.choice([1, 4, 10, 11, 25]))) for _ in range(12)]
    texts = [", ".join(pick.choices(stock[2:], k=pick.randint(1, 40))) for _ in range(60)]
    texts += [f"{texts[i]} {items[i % len(items)].upper()}\n{texts[i + 1]}" for i in range(20)]
    texts += [*texts[:5] * 6, None, "", " .,-", "gas_flow", " ".join(pick.choices(stock, k=20_000))]
    return texts, [*items, items[0], None, "", "?!", "unheard of words here"]


def tables(spark, texts, items):
    docs = spark.createDataFrame([(i, text, -i, "own", 0, 0, "own") for i, text in enumerate(texts)], DOCUMENT)
    return docs, spark.createDataFrame([(i, text, "own", "own", "own") for i, text in enumerate(items)], ITEM)


@pytest.mark.parametrize("block_windows", [500_000, 40])
def test_benchmark_passages_equal_brute_force(spark, corpus, block_windows):
    texts, items = corpus
    windows: dict[tuple, set] = {}
    for number, item in enumerate(items):
        found = words(item)
        for start in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[start : start + 10]), set()).add(str(number))
    got = {row.doc_id: row for row in contamination.contaminated(*tables(spark, texts, items), block_windows=block_windows).collect()}
    assert len(got) == len(texts)
    for number, text in enumerate(texts):
        found, hit, names = words(text), set(), set()
        for size in set(map(len, windows)):
            for start in range(len(found) - size + 1):
                if holders := windows.get(tuple(found[start : start + size])):
                    hit.update(range(start, start + size))
                    names |= holders
        assert (got[number].n_words, got[number].n_hit, got[number]["items"]) == (len(found), len(hit), sorted(names))


def test_benchmark_passages_of_repeated_rows_and_empty_tables(spark):
    docs, items = tables(spark, ["gas flow", None], ["flow"])
    twice = contamination.contaminated(docs.unionByName(docs), items).orderBy("doc_id").collect()
    assert [tuple(row) for row in twice] == [(0, 2, 1, ["0"]), (1, 0, 0, [])]
    assert contamination.contaminated(docs.limit(0), items).count() == 0
    assert [row.n_hit for row in contamination.contaminated(docs, items.limit(0)).collect()] == [0, 0]


@pytest.mark.parametrize("block_terms", [500_000, 20])
def test_search_equals_brute_force(spark, corpus, block_terms):
    texts, items = corpus
    bags = {i: bag for i, text in enumerate(texts) if (bag := Counter(words(text)))}
    n_docs, n_terms = len(bags), sum(map(Counter.total, bags.values()))
    held = Counter(term for bag in bags.values() for term in bag)
    want = []
    for item, text in enumerate(items):
        ranked = []
        for number, bag in bags.items():
            m = 75 + 25 * bag.total() * n_docs // n_terms
            score = sum(
                repeats * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1))) * (10**9 * bag[term] // (1000 * bag[term] + 12 * m))
                for term, repeats in Counter(words(text)).items()
                if bag[term]
            )
            ranked += [(-score, number)] if score > 0 else []
        want += [(item, rank, number, -score) for rank, (score, number) in enumerate(sorted(ranked)[:20], 1)]
    got = lexical_search.search(*tables(spark, texts, items), block_terms=block_terms)
    assert sorted(map(tuple, got.collect())) == want


def test_search_of_copies_ties_and_empty_tables(spark):
    docs, items = tables(spark, ["gas"] * 30 + ["oil"] * 40, ["gas"])
    found = lexical_search.search(docs, items).orderBy("rank").collect()
    assert [row.doc_id for row in found] == list(range(20)) and len({row.score for row in found}) == 1
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def cheapest_by_rows(turns: str) -> tuple[int, str]:
    """The best cost and script by going through the turns once, keeping the best script for every state."""

    def keep(found, state, value):
        found[state] = min(found.get(state, value), value)

    def insert(found):
        for _ in range(3):
            for (before, role), after in turn_repair.NEXT.items():
                if role != "s" and before in found:
                    keep(found, after, (found[before][0] + 3, found[before][1] + "I"))
        return found

    found = insert({0: (0, "")})
    for role, fault in zip(turns[::2], turns[1::2]):
        after_turn: dict = {}
        for state, (cost, script) in found.items():
            keep(after_turn, state, (cost + 4, script + "D"))
            for (before, wanted), after in turn_repair.NEXT.items() if fault not in "bd" else ():
                price = cost + 3 * (fault == "t")
                if before == state and wanted == role:
                    keep(after_turn, after, (price, script + "K"))
                if before == state and wanted != "s":
                    keep(after_turn, after, (price + 3, script + "R"))
        found = insert(after_turn)
    return min(found[state] for state in (0, 3) if state in found)


def test_edits_are_the_cheapest_and_least():
    pick = random.Random(1)
    for _ in range(3000):
        turns = "".join(pick.choice("suuaax") + pick.choice("    btd") for _ in range(pick.randint(0, 9)))
        assert turn_repair.cheapest_edits(turns) == cheapest_by_rows(turns)


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 4, "assistant", "cut of"),
        (3, None, "assistant", None), (3, None, None, "\t "),
        (4, 1, "assistant", "Yes."), (None, 1, None, "Who?"), (None, None, "user", "Me."),
    ]
    table = spark.createDataFrame([(*row, 0, "own") for row in rows], "conv_id long, turn long, role string, text string, place long, id string")
    found = {row.conv_id: row for row in turn_repair.repair_report(table).collect()}

    def digest(*lines):
        return sha256("\n".join(lines).encode()).hexdigest()

    want = {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Why?", "assistant:So.")),
        2: (3, 0, 1, 1, 1, 7, "KDK", digest("user:Hello.", "assistant:cut of")),
        3: (0, 2, 0, 0, 1, 8, "DD", digest()),
        4: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Yes.")),
        None: (0, 0, 0, 0, 1, 3, "KR", digest("user:Me.", "assistant:Who?")),
    }
    assert {key: tuple(row)[1:] for key, row in found.items()} == want
    turns = turn_repair.repair(table)[1].filter("conv_id = 4").orderBy("place").collect()
    assert [tuple(row) for row in turns] == [(4, 0, "user", ""), (4, 1, "assistant", "Yes.")]
    assert turn_repair.repair_report(table.limit(0)).count() == 0


def test_a_long_conversation_is_repaired():
    assert turn_repair.cheapest_edits("u a " * 20_000 + "u ") == (3, "K" * 40_001 + "I")
