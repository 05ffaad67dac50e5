"""The parallel running maximum against a brute-force computation, with a hot group."""

from __future__ import annotations

import random

from meterflow.operators.scans import max_before


def brute_force(rows):
    out = {}
    for group, order, value in rows:
        earlier = [v for g, o, v in rows if g == group and o < order and v is not None]
        out[(group, order)] = max(earlier) if earlier else None
    return out


def test_max_before_matches_brute_force(spark):
    rng = random.Random(7)
    # Group "hot" holds most rows; a few values are NULL.
    rows = [("hot" if rng.random() < 0.8 else f"g{rng.randrange(3)}", i, None if i % 17 == 0 else rng.randrange(1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "grp string, ord int, val int")
    for parts in (1, 3, 16):
        got = {(r.grp, r.ord): r.max_before for r in max_before(df, "val", ["ord"], ["grp"], parts=parts).collect()}
        assert got == brute_force(rows)


def test_max_before_without_groups(spark):
    rows = [(i, (i * 37) % 101) for i in range(200)]
    df = spark.createDataFrame(rows, "ord int, val int")
    got = {r.ord: r.max_before for r in max_before(df, "val", ["ord"], parts=7).collect()}
    expected = {o: (max(v for oo, v in rows if oo < o) if o else None) for o, _ in rows}
    assert got == expected
