"""Finding benchmark passages in documents.

A benchmark item is seen as the set of its windows of ``window`` consecutive words; an item with
fewer words is one window. A document holds a window if all its words stand there in order, so
of the words of a window, ordered by rarity in the documents, the first is enough to look for:
documents are joined on that word, its place must leave room for the window on both sides, and
the window is then compared word by word. Windows that share a common word with most documents
thus cost nothing unless their rarest word is there too.

Words are runs of ASCII letters and digits and of any characters beyond ASCII; only A-Z are
lower-cased. A NULL text has no words, and an item without words has no windows. Rows equal in
id and text count as one document. A NULL item id is written as an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import settled

WINDOW = 10
#: Windows are broadcast in blocks of about this many.
BLOCK_WINDOWS = 500_000
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The words of a text in order; none for NULL."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def item_windows(items: DataFrame, text: str = "text", item_id: str = "item_id", window: int = WINDOW) -> DataFrame:
    """``item`` and ``words`` of every distinct window."""
    found = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), words(text).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (window - 1), F.lit(1)))
    cut = found.filter(F.size("all") > 0).select("item", "all", F.explode(starts).alias("start"))
    return cut.select("item", F.slice("all", F.col("start"), F.lit(window)).alias("words")).distinct()


def _with_rarest(docs: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    """``windows`` with their rarest word and its ``place`` in them; without those whose words the documents lack."""
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    seen = docs.select(F.explode(F.array_distinct(words(text))).alias("word")).join(F.broadcast(vocabulary), "word", "left_semi")
    held = F.broadcast(seen.groupBy("word").agg(F.count("*").alias("docs")))
    placed = windows.select("item", "words", F.posexplode("words").alias("place", "word")).join(held, "word", "left")
    rarest = F.min(F.struct(F.coalesce("docs", F.lit(0)).alias("docs"), "word", "place")).alias("rarest")
    return placed.groupBy("item", "words").agg(rarest).filter("rarest.docs > 0").select("item", "words", "rarest.word", "rarest.place")


def _covered(spans: Column) -> Column:
    """Number of places inside at least one of the spans ``(start, end)``, which are sorted by start."""
    nothing = F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("places"))

    def add(done: Column, span: Column) -> Column:
        until = F.greatest(done["until"], span["end"])
        return F.struct(until.alias("until"), (done["places"] + until - F.greatest(done["until"], span["start"])).alias("places"))

    return F.aggregate(spans, nothing, add, lambda done: done["places"])


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    item_text: str = "text",
    item_id: str = "item_id",
    window: int = WINDOW,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside a window of an item) and
    ``items``, the ids of the items with such windows as sorted texts."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    windows = settled(item_windows(items, item_text, item_id, window))
    blocks = 1 + windows.count() // block_windows
    # The empty word, which no text holds, ends every document and brings it into the result.
    end = windows.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("item"), F.array().cast("array<string>").alias("words"), F.lit("").alias("word"), F.lit(0).alias("place")
    )
    all_words = texts.select("id", F.md5("text").alias("digest"), words("text").alias("all"))
    placed = all_words.select("id", "digest", "all", F.posexplode(F.concat("all", F.array(F.lit("")))).alias("at", "word"))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.size("words") <= F.size("all"))
    same = F.when(fits, F.slice("all", start + 1, F.size("words")) == F.col("words"))
    found = None
    for block in range(blocks):
        part = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        anchors = _with_rarest(texts, part, "text").unionByName(end)
        hits = placed.join(F.broadcast(anchors), "word").filter((F.col("word") == "") | same).select(
            "id", "digest", F.size("all").alias("n_words"), "item",
            F.when(F.col("item").isNotNull(), F.struct(start.alias("start"), (start + F.size("words")).alias("end"))).alias("span"),
        )
        found = hits if found is None else found.unionByName(hits)
    per_document = found.groupBy("id", "digest").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("item").alias("items")
    )
    return per_document.select(
        F.col("id").alias(id_column), "n_words", _covered(F.sort_array("spans")).alias("n_hit"), F.sort_array("items").alias("items")
    )
