"""Quality rules whose thresholds follow each language and source.

Every document is measured once. Mergeable quantile sketches of the measures are kept per
language and source, and merged for each language and for the whole corpus. The smaller a group,
the more its limits lean on those of its language, and these on those of all. A document fails a
rule if its measure lies far above the median of its group. The allowed distance follows the
spread below the median, which junk does not reach, and no limit is higher than that of most
groups, so that a source full of junk does not set its own standard.

An empty table gives an empty result. Columns named ``_measures``, ``_base_failed`` or ``_kept``
are replaced; all others stay.

Documents without text have no words and fail the minimum length. NULL languages and
sources form groups of their own. Repeated rows are measured and judged alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.memory import leaves_no_memory
from meterflow.llm.storage import broadcast_if_small, cores, settled, unused_names

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Shares that are high in junk, with the distance above a group's median that is
#: always allowed, so that a group without any spread does not reject harmless documents.
SHARES = {"symbol_share": 0.05, "capital_share": 0.2, "duplicate_line_share": 0.5, "repeated_word_share": 0.3}
#: Allowed distance from the median, in widths between the lowest twentieth and the lower quartile.
#: For normally distributed measures, that is six standard deviations.
SPREADS = 6.2
#: The rank among all groups' limits that bounds every limit: of two equal groups, the stricter one counts.
USUAL = 0.49
#: A group of so many documents has limits halfway between its own and those of the next larger group.
HALF_WEIGHT = 200

MEASURES = "n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a 3-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, covered)
            covered = start + 3
    return total


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text or "") - len(data) + len(data.translate(None, WHITE_SPACE)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(data) - len(data.translate(None, CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@leaves_no_memory
def measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in MEASURES.split(", ")]
    for batch in texts:
        yield pd.DataFrame([measure(text) for text in batch], columns=names)


def shares(found: str) -> dict[str, Column]:
    """The measures that thresholds are drawn for, each relative to the text's length."""
    part = lambda above, below: F.coalesce(F.try_divide(F.col(f"{found}.{above}"), F.col(f"{found}.{below}")), F.lit(0.0))
    return {
        "symbol_share": part("n_symbols", "word_chars"),
        "capital_share": part("n_capitals", "word_chars"),
        "duplicate_line_share": part("n_dup_lines", "n_lines"),
        "repeated_word_share": part("n_repeat_words", "n_words"),
    }


def thresholds(docs: DataFrame, found: str, lang: str = "lang", source: str = "source") -> DataFrame:
    """Highest accepted shares per language and source: one row for each group in ``docs``."""
    sketches = [F.kll_sketch_agg_double(share).alias(name) for name, share in shares(found).items()]
    groups = settled(
        docs.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(F.count("*").alias("_n"), *sketches),
        cores(docs),
    )
    merged = [F.kll_merge_agg_double(name).alias(name) for name in SHARES]
    languages = groups.groupBy("_lang").agg(F.sum("_n").alias("_n"), *merged)
    everything = groups.agg(F.sum("_n").alias("_n"), *merged)

    def limits(sketched: DataFrame, *keys: str) -> DataFrame:
        def limit(name: str, always: float) -> Column:
            quantile = lambda rank: F.kll_sketch_get_quantile_double(name, F.lit(rank))
            return quantile(0.5) + F.greatest(F.lit(always), SPREADS * (quantile(0.25) - quantile(0.05)))

        return sketched.select(*keys, "_n", F.struct(*(limit(n, a).alias(n) for n, a in SHARES.items())).alias("limits"))

    of_language = limits(languages, "_lang").withColumnsRenamed({"_lang": "_l", "_n": "_ln", "limits": "_ll"})
    of_all = limits(everything).select(F.lit(1).alias("_all"), F.col("limits").alias("_al"))
    of_groups = limits(groups, "_lang", "_source")
    # A group counts by its documents up to HALF_WEIGHT; rounding keeps the number of distinct limits small.
    usual = lambda name: F.percentile(F.round(f"limits.{name}", 4), USUAL, F.least("_n", F.lit(HALF_WEIGHT)))
    bounds = of_groups.agg(F.struct(*(usual(name).alias(name) for name in SHARES)).alias("_bounds"))

    def leaning(own: str, size: str, name: str, wider: Column) -> Column:
        return (F.col(f"{own}.{name}") * F.col(size) + wider * HALF_WEIGHT) / (F.col(size) + HALF_WEIGHT)

    limit = {name: leaning("limits", "_n", name, leaning("_ll", "_ln", name, F.col(f"_al.{name}"))) for name in SHARES}
    return (
        of_groups
        .join(of_language, F.col("_lang").eqNullSafe(F.col("_l")))
        .withColumn("_all", F.lit(1))
        .join(of_all, "_all")
        .join(bounds.withColumn("_all", F.lit(1)), "_all")
        .select(
            "_lang",
            "_source",
            F.struct(*(F.least(limit[name], f"_bounds.{name}").alias(name) for name in SHARES)).alias("_limits"),
        )
    )


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` with ``_measures``, ``_base_failed`` and ``_kept``; every row stays."""
    measured = docs.withColumn("_measures", F.pandas_udf(measures, MEASURES)(text))
    own = dict(zip(("_lang", "_source", "_limits"), unused_names(measured, "_lang", "_source", "_limits")))
    limits = broadcast_if_small(settled(thresholds(measured, "_measures", lang, source).withColumnsRenamed(own), cores(docs)))
    inside = F.lit(True)
    for name, share in shares("_measures").items():
        inside &= share <= F.col(f"{own['_limits']}.{name}")
    n_words = F.col("_measures.n_words")
    failed = (n_words < MIN_WORDS) | (100 * F.col("_measures.n_repeat_words") > MAX_REPEATED_PERCENT * n_words)
    same = F.col(lang).eqNullSafe(F.col(own["_lang"])) & F.col(source).eqNullSafe(F.col(own["_source"]))
    return (
        measured.join(limits, same, "left")
        .withColumn("_base_failed", failed)
        .withColumn("_kept", ~F.col("_base_failed") & inside)
        .drop(*own.values())
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return judge(docs).filter("_kept").select(*(F.col(f"`{name}`") for name in docs.columns))
