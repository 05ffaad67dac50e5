"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Tokens are summed per cell of source, language and topic. Every cell starts with the share of
tokens to keep as its weight. Raking multiplies the weights until each margin keeps its
target share of the tokens, one margin after the other. No weight goes above 1: the weight is
the probability with which the cell's documents are kept, so no document is repeated, and a
value too rare for its target is kept whole.

NULL sources, languages and topics are margins of their own. A NULL or empty text has no
tokens and does not move the weights. Whether a document is kept depends on its id and
the seed alone, so repeated rows share one fate and a lost task decides alike again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import BROADCAST_ROWS, broadcast_if_small, cores, settled, unused_names

WORD = r"[^\x20\x09-\x0D]+"
#: Topics by words that mark them; the first that fits counts, else ``OTHER_TOPIC``.
TOPICS = {
    "licences": r"(?i)licen[sc]e|copyright|warranty",
    "contacts": r"@\w|\+\d",
    "technical": r"(?i)password|secret|token|https?:",
    "tables": r" \| ",
}
OTHER_TOPIC = "prose"

MARGINS = ("source", "lang", "topic")
#: Targets flatten the shares found: share ** FLATTEN, scaled to a sum of 1.
FLATTEN = 0.8
#: Share of all tokens to keep.
KEEP = 0.5
ROUNDS, MAX_ROUNDS, TOLERANCE = 4, 40, 1e-3


def topic_of(text: str, topics: dict[str, str] = TOPICS) -> Column:
    """The topic of a text by its marker words."""
    found = F.lit(OTHER_TOPIC)
    for topic, pattern in reversed(topics.items()):
        found = F.when(F.col(text).rlike(pattern), topic).otherwise(found)
    return found


def flattened_targets(cells: DataFrame, margin: str, flatten: float = FLATTEN) -> DataFrame:
    """Target shares for one margin: the shares of its values in ``cells``, flattened."""
    shares = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    flat = F.pow("tokens", F.lit(flatten))
    return shares.select(margin, (flat / F.sum(flat).over(Window.partitionBy(F.lit(1)))).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = KEEP) -> DataFrame:
    """``cells`` (one row each, with ``tokens``) with the ``weight`` that brings the kept tokens to their target shares.

    ``targets`` has one table per margin: its values and their ``share``. Values that a
    table leaves out are not moved by that margin.
    """
    wanted = keep * F.sum("tokens").over(Window.partitionBy(F.lit(1)))
    fitted = cells.withColumn("weight", F.lit(keep)).withColumn("_wanted", wanted)
    for margin, table in targets.items():
        table = table.select(F.col(margin).alias("_value"), F.col("share").alias(f"_{margin}"))
        fitted = fitted.join(table, F.col(margin).eqNullSafe(F.col("_value")), "left").drop("_value")
    fitted = settled(fitted, cores(cells))
    if fitted.count() <= BROADCAST_ROWS:
        fitted = fitted.coalesce(1)  # the windows below then need no shuffle
    for _ in range(0, MAX_ROUNDS, ROUNDS):
        for _ in range(ROUNDS):
            fitted = fitted.withColumn("_before", F.col("weight"))
            for margin in targets:
                kept = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(margin))
                step = F.try_divide(F.col(f"_{margin}") * F.col("_wanted"), kept)
                fitted = fitted.withColumn("weight", F.least(F.lit(1.0), F.col("weight") * F.coalesce(step, F.lit(1.0))))
        fitted = settled(fitted, cores(cells))
        if (fitted.agg(F.max(F.abs(F.col("weight") - F.col("_before")))).first()[0] or 0) < TOLERANCE:
            break
    return fitted.drop("_wanted", "_before", *(f"_{margin}" for margin in targets))


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, text: str = "text", id_column: str = "doc_id", seed: int = 1) -> DataFrame:
    """``docs`` with the struct ``_mix``: topic, tokens, probability and whether the document is kept."""
    cell, tokens, of, weight = unused_names(docs, "_cell", "_tokens", "_of", "_weight")
    source, lang, topic = (F.col(f"{cell}.{margin}") for margin in MARGINS)
    described = docs.withColumn(cell, F.struct(F.col("source"), F.col("lang"), topic_of(text).alias("topic")))
    described = described.withColumn(tokens, F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
    cells = settled(described.groupBy(source, lang, topic).agg(F.sum(tokens).alias("tokens")), cores(docs))
    weighted = rake(cells, targets or {margin: flattened_targets(cells, margin) for margin in MARGINS})
    weights = broadcast_if_small(weighted.select(F.struct(*MARGINS).alias(of), F.col("weight").alias(weight)))
    draw = F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(1 << 53)) / float(1 << 53)
    return (
        described.join(weights, F.col(cell).eqNullSafe(F.col(of)), "left")
        .withColumn(
            "_mix",
            F.struct(
                topic.alias("topic"),
                F.col(tokens).alias("n_tokens"),
                F.col(weight).alias("probability"),
                (draw < F.col(weight)).alias("kept"),
            ),
        )
        .drop(cell, tokens, of, weight)
    )


def sample(docs: DataFrame) -> DataFrame:
    """The documents kept by ``mix`` towards flattened shares, with their own columns."""
    return mix(docs).filter("_mix.kept").select(*(F.col(f"`{name}`") for name in docs.columns))
