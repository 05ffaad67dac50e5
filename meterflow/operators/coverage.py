"""Daily summaries of the reading messages that answer for any span of days.

A summary holds a record count and two sketches: which meters sent, and how long after the
end of the period. Sketches of several days merge into that of the whole span, so a meter that
sends daily counts once, and the messages are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import utc_day
from meterflow.operators.messages import SKETCH_BITS
from meterflow.operators.readings import has_meter

SPANS = (1, 7, 30)
QUANTILES = {"p50_delay": 0.5, "p95_delay": 0.95}
#: Size of the delay sketches; ranks are then off by about 0.3%.
DELAY_SKETCH = 1_000
HOUR_MICROS = 3_600_000_000


def daily_summaries(messages: DataFrame) -> DataFrame:
    """One row per UTC day of ``msg_time``, from decoded records: ``records``, ``meters`` and ``delays`` sketches."""
    delay = (F.unix_micros("msg_time") - F.unix_micros("date_fin_consommation")) / F.lit(HOUR_MICROS)
    known = messages.where(has_meter(messages)).select(utc_day(F.col("msg_time")).alias("day_utc"), "num_pce", delay.alias("delay"))
    return known.groupBy("day_utc").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_agg("num_pce", F.lit(SKETCH_BITS)).alias("meters"),
        F.kll_sketch_agg_double("delay", F.lit(DELAY_SKETCH)).alias("delays"),
    )


def coverage_spans(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Records, distinct meters and delay quantiles (hours) over the ``span_days`` days that end with each day."""
    lengths = F.explode(F.array(*map(F.lit, spans))).alias("span_days")
    ahead = F.explode(F.sequence(F.lit(0), F.col("span_days") - 1))
    counted = summaries.select("*", lengths).withColumn("ahead", ahead).withColumn("day_utc", F.date_add("day_utc", F.col("ahead")))
    merged = counted.groupBy("day_utc", "span_days").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("meters")).cast("double").alias("meters"),
        F.kll_merge_agg_double("delays").alias("delays"),
        F.max(F.col("ahead") == 0).alias("present"),
    )
    some = F.kll_sketch_get_n_double("delays") > 0
    quantiles = [F.when(some, F.kll_sketch_get_quantile_double("delays", F.lit(at))).alias(name) for name, at in QUANTILES.items()]
    return merged.where("present").select("day_utc", "span_days", "records", "meters", *quantiles)
