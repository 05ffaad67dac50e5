"""The corpus operators against brute force, round trips and hand-made cases, odd rows included.

All texts, secrets and personal data here are made up for these tests.
"""

from __future__ import annotations

import base64
import bz2
import gzip
import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm import (
    byte_bpe,
    context_tree,
    embedding_groups,
    graph,
    line_runs,
    mixing,
    ngram_join,
    pseudonyms,
    quality_rules,
    secret_scan,
    weak_labels,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, id long"


def documents(spark, texts):
    """One row per text, with columns whose names the operators also use."""
    rows = [(i, text, None if i % 7 == 3 else "en", f"s{i % 2}", 0, "own", -i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random sentences with copies, near copies, an empty, a NULL and a very long text."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(400)]
    base = [" ".join(pick.choices(words, k=120)) for _ in range(25)]
    near = [" ".join([*text.split()[:-2], "changed", str(i)]) for i, text in enumerate(base[:8])]
    return [*base, *near, *base[:3], *near[:1], "", None, "one", "shared line\nown " + words[0], " ".join(pick.choices(words, k=30_000))]


def test_encoding_equals_the_tokenizer_and_decodes_back(spark, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["  two  spaces ", "a \n b\n\n c", "x\x1c y \x85 z", "don't 's 12½ Ⅷ", "😀 é́ "]
    docs = documents(spark, [*texts, *odd])
    encoded = byte_bpe.encode(docs, ranks).withColumn("plain", byte_bpe.decode("ids", ranks)).collect()
    assert len(encoded) == len(texts) + len(odd)
    for row in encoded:
        text = [*texts, *odd][row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(text) and row.plain == text.encode()


def test_similar_documents_equal_brute_force(spark, texts):
    sets = [set(ngram_join.ngram_set(text).tolist()) for text in texts]
    alike = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= 0.8
    found = {row.doc_id: row for row in ngram_join.similar_documents(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(sets):
        assert found[i].n_links == sum(alike(own, other) for k, other in enumerate(sets) if k != i)
    kept = ngram_join.keep_one_of_each(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert {row.doc_id for row in kept.collect()} == {i for i, row in found.items() if row.component == i}


def test_band_plan_reaches_its_recall():
    bands, rows = ngram_join.band_plan(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= ngram_join.MAX_HASHES


def checkpointed_files(spark):
    return {*Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("part-*")}


@pytest.fixture()
def scattered(spark):
    """Many shuffle partitions that stay as they are, however little they hold; returns their number."""
    conf = {"spark.sql.shuffle.partitions": str(40 + 4 * spark.sparkContext.defaultParallelism), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield int(conf["spark.sql.shuffle.partitions"])
    for key, value in before.items():
        spark.conf.set(key, value)


def test_components_of_few_links_make_few_files(spark, scattered):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)], "a long, b long")
    before = checkpointed_files(spark)
    found = graph.components(links)
    assert len(checkpointed_files(spark) - before) < scattered
    assert {(row.node, row.component) for row in found.collect()} == {(i, 0) for i in range(31)}


def test_components_are_the_same_in_several_partitions(spark, monkeypatch):
    monkeypatch.setattr(graph, "PART", 7)
    links = spark.createDataFrame([(i, i + 3) for i in range(40)], "a long, b long")
    assert {(row.node, row.component) for row in graph.components(links).collect()} == {(i, i % 3) for i in range(43)}


def test_stages_write_no_more_files_than_they_read(spark, scattered, texts, scratch):
    documents(spark, texts).repartition(3).write.parquet(f"{scratch}/read")
    for name, stage in (("lines", corpus_pipeline.shared_lines), ("one_of_each", corpus_pipeline.near_duplicates)):
        docs = spark.read.parquet(f"{scratch}/read")
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        assert len([*Path(scratch, name).glob("part-*")]) <= docs.rdd.getNumPartitions()


def test_workers_keep_no_memory_of_finished_batches():
    def held():
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    def batches():
        for batch in range(2):
            yield pd.Series([f"{batch} {i} " + "made up text " * 400 for i in range(5_000)])

    for work in (quality_rules.measures, line_runs.hash_lines):
        before = held()
        for _ in work(batches()):
            top = held()
        assert top - before > 30
        assert held() - before < 15


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {row.node: row.component for row in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("cell, block", [(512, 4096), (30, 16)])
def test_near_vectors_equal_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(embedding_groups, "CELL", cell)
    monkeypatch.setattr(embedding_groups, "BLOCK", block)
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 8))
    rows[100:200] = rows[:100] + rng.normal(size=(100, 8)) * 0.2
    rows[200:240] = rows[0] + rng.normal(size=(40, 8)) * 0.05
    rows[240:260] = rows[1]
    rows[260], rows[261] = [0.0, *rows[2][1:]], [-0.0, *rows[2][1:]]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [])]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    found = {row.vec_id: row for row in embedding_groups.near_vectors(table).collect()}
    assert [found[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(300)] == graph.local_roots(linked, np.arange(300)).tolist()
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _ in odd)


def test_vectors_of_every_length_are_compared(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "CELL", 20)
    rng = np.random.default_rng(7)
    rows = [row for width, count in ((8, 120), (5, 60), (11, 60)) for row in rng.normal(size=(count // 2, width)) for row in (row, row + rng.normal(size=width) * 0.05)]
    unit = [row / np.linalg.norm(row) for row in rows]
    n_links = [sum(len(a) == len(b) and a @ b >= 0.95 for b in unit) - 1 for a in unit]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {row.vec_id: row.n_links for row in embedding_groups.near_vectors(table).collect()}
    assert [found[i] for i in range(len(rows))] == n_links and sum(n_links) >= 200


def test_cells_miss_no_neighbour():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(2000, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows + rng.normal(size=rows.shape) * 0.07
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    centres = embedding_groups.fit_centres(rows, 20)
    common = embedding_groups.cells_of(near, centres, 0.95) & embedding_groups.cells_of(rows, centres, 0.95)
    close = (rows * near).sum(axis=1) >= 0.95
    assert close.sum() > 500 and common[close].any(axis=1).all()


def test_near_vectors_with_few_main_directions(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "CELL", 50)
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(3000, 4)) @ rng.normal(size=(4, 64)) + rng.normal(size=(3000, 64)) * 0.05
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {row.vec_id: row.n_links for row in embedding_groups.near_vectors(table).collect()}
    assert [found[i] for i in range(len(rows))] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


def test_shared_lines_go_everywhere(spark):
    texts = [f" Shared LINE\t\nown {i}\n" for i in range(10)] + ["shared line", None, "", "a\nb"]
    batches = [documents(spark, texts[:5]), documents(spark, texts[5:9]), documents(spark, texts[9:])] + [documents(spark, [])] * 3
    found = {row.doc_id: row._stripped for row in line_runs.strip_shared_lines(documents(spark, texts), batches).collect()}
    assert [tuple(found[i]) for i in (0, 10, 11, 12, 13)] == [("own 0\n", 3, 1), ("", 1, 1), ("", 1, 0), ("", 1, 0), ("a\nb", 2, 0)]


def test_finished_lines_are_not_counted_again(spark, scratch):
    runs = line_runs.LineRuns(spark, f"{scratch}/runs", min_docs=3, fan_in=3)
    brute, texts = Counter(), []
    for batch in range(7):
        texts.append([f"common\nline {batch % 5}\nline {i}\nonly {batch} {i}" for i in range(4)])
        runs.add(documents(spark, texts[-1]))
        brute.update(line for text in texts[-1] for line in set(text.split("\n")))
    newest = spark.read.parquet(runs.levels[0][-1])
    assert newest.filter(F.col("line") == bytearray(line_runs.line_hash(b"common"))).count() == 0
    expected = {line_runs.line_hash(line.encode()) for line, n_docs in brute.items() if n_docs >= 3}
    assert {bytes(row.line) for row in runs.shared().collect()} == expected


def test_lines_of_a_stored_table_with_a_space_in_its_path(spark, scratch):
    docs = documents(spark, [f"shared\nown {i}" for i in range(40)]).withColumns({"_doc": F.lit(1), "_id": F.lit(2), "_row": F.lit(3)})
    docs.repartition(20).write.parquet(f"{scratch}/a table")
    stored = spark.read.parquet(f"{scratch}/a table")
    batches = line_runs.file_batches(stored)
    assert 1 < len(batches) <= line_runs.BATCHES and sum(batch.count() for batch in batches) == 40
    stripped = line_runs.strip_shared_lines(stored, batches)
    assert stripped.columns == [*docs.columns, "_stripped"]
    assert {tuple(row._stripped) + (row._id,) for row in stripped.collect()} == {(f"own {i}", 2, 1, 2) for i in range(40)}


def test_operators_keep_columns_and_accept_empty_tables(spark):
    clashing = {name: F.lit(9) for name in ("_cell", "_tokens", "_lang", "_source", "_limits", "_votes", "_measures_")}
    docs = documents(spark, ["some words", None, ""]).withColumns(clashing)
    for operate in (mixing.mix, quality_rules.judge, weak_labels.classify, line_runs.strip_shared_lines):
        rows = operate(docs).collect()
        assert len(rows) == 3 and all(row[name] == 9 for row in rows for name in clashing)
        assert operate(docs.limit(0)).count() == 0


def test_limits_change_little_with_one_more_document(spark, texts):
    plain = [text for text in texts if text and len(text.split()) >= 60]
    marked = [" ".join(word + "#" * (i % 3 == 0) for i, word in enumerate(text.split())) for text in plain]

    def limit(size):
        rows = [(text, "en", source) for source, group in (("a", marked), ("b", plain), ("c", marked)) for text in (group * 20)[:size if source == "a" else 250]]
        measured = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("m", F.pandas_udf(quality_rules.measures, quality_rules.MEASURES)("text"))
        return quality_rules.thresholds(measured, "m").filter("_source = 'a'").first()._limits.symbol_share

    assert abs(limit(199) - limit(200)) < 0.005


def test_quality_measures():
    words = "a b c a b c d".split()
    assert quality_rules.repeated_words([word.encode() for word in words]) == 6
    assert quality_rules.measure("é# B\n\nx\nx") == (4, 5, 1, 1, 3, 1, 0)
    assert quality_rules.measure(None) == (0,) * 7


def test_quality_thresholds_follow_the_group(spark, texts):
    plain = [text for text in texts if text and len(text.split()) >= 60]
    loud = " ".join(f"{word}###" for word in plain[0].split())
    found = {row.doc_id: row._kept for row in quality_rules.judge(documents(spark, [*plain, loud, None])).collect()}
    assert found == {i: True for i in range(len(plain))} | {len(plain): False, len(plain) + 1: False}


def test_junk_does_not_set_its_own_limits(spark, texts, monkeypatch):
    monkeypatch.setattr(quality_rules, "HALF_WEIGHT", 10)
    plain = next(text for text in texts if text and len(text.split()) >= 60)
    junk = " ".join(f"{word}###" for word in plain.split())
    groups = [(f"s{i}", 12, 8) for i in range(4)] + [("hot", 5, 95)]
    rows = [(source, text) for source, good, bad in groups for text in [plain] * good + [junk] * bad]
    judged = quality_rules.judge(spark.createDataFrame([(text, "en", source) for source, text in rows], "text string, lang string, source string"))
    assert {(row.text == plain, row._kept) for row in judged.collect()} == {(True, True), (False, False)}


def test_raking_meets_its_targets(spark):
    cells = [(s, l, t, 100 * n + 50) for n, (s, l, t) in enumerate((s, l, t) for s in "ab" for l in ("x", None) for t in "pq")]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.4), ("b", 0.6)], "source string, share double")}
    targets["lang"] = spark.createDataFrame([("x", 0.5), (None, 0.5)], "lang string, share double")
    rows = mixing.rake(cells, targets, keep=0.4).collect()
    total, kept = sum(row.tokens for row in rows), sum(row.tokens * row.weight for row in rows)
    assert math.isclose(kept, 0.4 * total, rel_tol=0.01)
    assert math.isclose(sum(row.tokens * row.weight for row in rows if row.source == "a"), 0.4 * kept, rel_tol=0.01)
    assert math.isclose(sum(row.tokens * row.weight for row in rows if row.lang is None), 0.5 * kept, rel_tol=0.01)


def test_pseudonyms_keep_format_links_and_validity():
    key = b"key"
    assert sorted(pseudonyms.permute(i, 1000, key) for i in range(1000)) == list(range(1000))
    text = "4845168114407329 on 2024-02-29, 97.51.17.173 or ann.90@mail2.example.com; 1234567890123456"
    new, changed = pseudonyms.pseudonymised(text, key)
    number, day = new.split()[0], new.split()[2]
    assert changed == 4 and pseudonyms.check_digit(number[:-1]) == number[-1] and new.endswith("1234567890123456")
    assert len(day) == 11 and pseudonyms.pseudonymised("x 4845168114407329", key)[0] == f"x {number}"


def test_names_of_any_script_and_length_change_whole():
    names = ["иван", "johnathanlivingstoneseagullthethird", "a" * 20_000, "zoë.müller"]
    for key in (b"key", b"long" * 40):
        for name in names:
            new, changed = pseudonyms.pseudonymised(f"to {name}@mail.example, from 97.51.17.173", key)
            new_name = new[3:].split("@")[0]
            assert changed == 2 and len(new_name) == len(name) and "97.51.17.173" not in new
            assert all(new_name[start : start + 4] != name[start : start + 4] for start in range(0, min(len(name), 32), 4))
    assert len({pseudonyms.mailbox(f"{a}{b}@x.yz", b"key") for a in "абвгд" for b in "xyz"}) == 15


def test_many_values_in_one_text():
    text = "2024-03-25 " * 3_000
    new, changed = pseudonyms.pseudonymised(text, b"key")
    assert changed == 3_000 and len(set(new.split())) == 1


def test_one_phone_number_has_one_pseudonym():
    for written in (["+1 (017) 555-7713", "+10175557713"], ["+44 20 7946 0958", "+442079460958"], ["+353 20 913 1234", "+353209131234"]):
        new = {"".join(filter(str.isdigit, pseudonyms.pseudonymised(text, b"key")[0])) for text in written}
        assert len(new) == 1 and new != {written[1][1:]}


def test_dates_in_any_order_change_alike():
    year_first, day_first, month_first = (pseudonyms.pseudonymised(text, b"key")[0] for text in ("2024-03-25", "25.03.2024", "03/25/2024"))
    year, month, day = year_first.split("-")
    assert year_first != "2024-03-25" and (day_first, month_first) == (f"{day}.{month}.{year}", f"{month}/{day}/{year}")


def test_secrets_in_inner_layers():
    secret = 'token = "abcdefghijklmnop"'
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for hidden in (packed, base64.b64encode(packed.encode()).decode()):
        assert secret_scan.scan(f"x {hidden} y") == ([], [("assign", 2, 2 + len(hidden.rstrip('=')) + hidden.count('='))])
    assert secret_scan.scan("a token%20%3D%20abcdefghijklmnop")[1] == [("assign", 2, 32)]
    assert secret_scan.scan("secret: password: abcdefghijklmnop")[0] == []
    assert secret_scan.scan(None) == ([], [])


def test_every_copy_of_an_encoded_secret_is_found():
    inner = base64.b64encode(b"token = abcdefghijklmnop").decode()
    outer = base64.b64encode(f"see {inner}".encode()).decode().rstrip("=")
    text = f"{inner} {outer} {inner}"
    places = [(0, len(inner)), (len(inner) + 1, len(inner) + 1 + len(outer)), (len(text) - len(inner), len(text))]
    assert secret_scan.scan(text) == ([], [("assign", *place) for place in places])


@pytest.mark.parametrize(
    "data",
    [
        gzip.compress(gzip.compress(b"token = abcdefghijklmnop")),
        gzip.compress(bz2.compress(b"token = abcdefghijklmnop")),
        *(mark + b"token = abcdefghijklmnop" for mark in (b"\xef\xbb\xbf", b"\x1b[1m ", b"\0", b"\xff ")),
    ],
)
def test_packed_twice_or_unprintable_layers_hide_no_secret(data):
    hidden = base64.b64encode(data).decode()
    assert secret_scan.scan(hidden) == ([], [("assign", 0, len(hidden))])


@pytest.mark.parametrize("before", ["", "/data/", "/dat/", "x-", "abc"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, bz2.compress, lambda data: gzip.compress(b"first part ") + gzip.compress(data)])
def test_text_before_a_run_and_further_parts_hide_no_secret(before, pack):
    hidden = before + base64.b64encode(pack(b"token = abcdefghijklmnop")).decode()
    ((kind, _, last),) = secret_scan.scan(hidden)[1]
    assert (kind, last) == ("assign", len(hidden))


@pytest.mark.parametrize("place", [0, 3_000, 9_990])
def test_large_packed_data_is_scanned_in_pieces(monkeypatch, place):
    monkeypatch.setattr(secret_scan, "MAX_LAYER", 1_000)
    lines = ["x, y"] * 10_000
    lines[place] = "token = abcdefghijklmnop"
    hidden = base64.b64encode(gzip.compress("\n".join(lines).encode())).decode()
    assert secret_scan.scan(hidden)[1] == [("assign", 0, len(hidden))]


def test_word_probabilities_are_a_distribution_and_learn(spark):
    counts = {"": 50, "the": 400, "then": 60, "they": 60, "zzz": 0}
    docs = documents(spark, [word for word, count in counts.items() for _ in range(count or 1)]).withColumn("trains", F.col("text") != "zzz")
    scores = docs.join(context_tree.score(docs, "trains").drop("trains"), "doc_id").select("text", "score").distinct().collect()
    found = {row.text: 10**row.score for row in scores}
    assert len(found) == 5 and sum(found.values()) <= 1 and found["the"] > 0.5 and found["zzz"] < found["then"]


def test_the_order_of_words_counts(spark):
    """Texts made up for the test, of the same words in usual and unusual order."""
    texts = ["the cat sat on the mat"] * 20 + ["the cat sat on the mat", "mat the on sat cat the"]
    docs = documents(spark, texts).withColumn("trains", F.col("doc_id") < 20)
    found = {row.doc_id: row for row in context_tree.score(docs, "trains").collect()}
    assert math.isclose(found[20].base_score, found[21].base_score)
    assert found[20].score > found[21].score + 3 and math.isclose(found[20].score, found[0].score)


@pytest.mark.parametrize("texts", [["ab ba", "abab", "b"], ["the then", "", "th\u00e9 the"]])
def test_scores_equal_a_tree_built_node_by_node(spark, texts):
    """The mixture of all context lengths, worked out by recursion over the bytes seen in each context."""
    depth, seen = context_tree.DEPTH, Counter()
    streams = [bytes(depth) + b"".join(word + b" " for word in context_tree.words_of(text.encode())) for text in texts]
    for stream in streams:
        seen.update((stream[at - depth : at], stream[at]) for at in range(depth, len(stream)))

    def node(context, bit, path):
        """Log probability of the decisions under a context, and the chance of a one after a longer context."""
        here = {key: n for key, n in seen.items() if key[0].endswith(context) and key[1] >> 8 - bit == path}
        ones = sum(n for (_, byte), n in here.items() if byte >> 7 - bit & 1)
        zeros = sum(here.values()) - ones
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        chance = (ones + 0.5) / (zeros + ones + 1)
        if len(context) == depth:
            return own, lambda full: chance
        below = {start: node(start + context, bit, path) for start in {key[0][depth - len(context) - 1 :][:1] for key in here}}
        longer = sum(total for total, _ in below.values())
        share = 1 / (1 + math.exp(longer - own))
        total = math.log(0.5 * math.exp(own) + 0.5 * math.exp(longer))
        return total, lambda full: share * chance + (1 - share) * below[full[depth - len(context) - 1 :][:1]][1](full)

    roots = {(bit, byte >> 8 - bit): None for _, byte in seen for bit in range(8)}
    roots = {key: node(b"", *key)[1] for key in roots}

    def log10(stream):
        total = 0
        for at in range(depth, len(stream)):
            for bit in range(8):
                one = roots[bit, stream[at] >> 8 - bit](stream[at - depth : at])
                total += math.log10(one if stream[at] >> 7 - bit & 1 else 1 - one)
        return total

    found = context_tree.score(documents(spark, texts).withColumn("trains", F.lit(True)), "trains").orderBy("doc_id").collect()
    assert [row.score for row in found] == pytest.approx([log10(stream) for stream in streams], rel=1e-6)


def test_scores_count_tokens_of_odd_texts(spark):
    docs = documents(spark, ["The the END", None, "new"]).withColumn("trains", F.col("doc_id") < 2)
    found = {row.doc_id: row for row in context_tree.score(docs, "trains").collect()}
    assert [(found[i].n_tokens, found[i].n_known, found[i].train_tokens) for i in range(3)] == [(4, 4, 5), (1, 1, 5), (2, 1, 5)]
    assert math.isclose(found[1].base_score, math.log10(2.1 / (5 + 0.1 * 4)))


def test_votes_become_labels():
    patterns = np.array([[1, 1, 1], [1, 1, -1], [-1, 1, 1], [0, 0, 0]])
    good = weak_labels.estimate(patterns, np.array([900.0, 50, 50, 20]))
    assert good[0] > 0.5 and good[1] < 0.5 and good[2] < 0.5


@pytest.mark.parametrize("doc_id", [None, 7])
def test_training_sample_is_bounded_without_distinct_ids(spark, monkeypatch, doc_id):
    sizes, train = [], weak_labels.train
    monkeypatch.setattr(weak_labels, "SAMPLE", 40)
    monkeypatch.setattr(weak_labels, "train", lambda rows, targets: sizes.append(len(rows)) or train(rows, targets))
    docs = spark.createDataFrame([(doc_id, f"text number {i}") for i in range(400)], "doc_id long, text string")
    assert weak_labels.classify(docs).count() == 400
    assert 10 < sizes[0] <= 40


def test_counted_words_return_to_their_block_packed(spark):
    docs = documents(spark, ["one two", "two three"]).withColumn("trains", F.lit(True))
    plan = context_tree.score(docs, "trains")._jdf.queryExecution().optimizedPlan().toString()
    sent_back = plan[plan.index("FlatMapCoGroupsInPandas") :].splitlines()
    assert any("MapInPandas packed(" in line for line in sent_back)
