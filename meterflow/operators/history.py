"""The history of the meter table: what each meter's row was at any time.

At any time a meter's row is the one a load would keep from the export rows revised until then:
the latest period, then the latest revision. Only rows that replaced the meter's row when they
were revised can ever be part of the history. They are stored, and every further export adds its
own, in any order; which of them still count is found again when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.readings import DATE_COLUMNS, METER_COLUMNS, has_meter, normalize_readings, revision_time
from meterflow.operators.scans import max_before, next_after
from meterflow.plans.workspace import stored

VALUES = METER_COLUMNS[1:]
RANK = (DATE_COLUMNS[0], "revised_at", *VALUES)


def _replacing(revisions: DataFrame) -> DataFrame:
    """Rows that rank above all of their meter's rows revised earlier, as ``row``, with the best of those as ``before``."""
    rank = F.struct(*(F.col(name).alias(f"r{number}") for number, name in enumerate(RANK[:2])), *VALUES)
    best = revisions.groupBy("num_pce", "revised_at").agg(F.max(rank).alias("row"))
    scanned = max_before(stored(best, "meter_rows"), "row", ["revised_at"], ["num_pce"], out="before")
    return scanned.where(F.col("before").isNull() | (F.col("row") > F.col("before")))


def meter_revisions(export: DataFrame) -> DataFrame:
    """The export's rows that replaced their meter's row at their revision: ``num_pce``, ``revised_at`` and six values."""
    normalized = normalize_readings(export.where(has_meter(export)))
    revised = normalized.withColumn("revised_at", revision_time(normalized)).where(F.col("revised_at").isNotNull())
    return _replacing(revised.select("num_pce", "revised_at", *VALUES)).select("num_pce", "revised_at", *(f"row.{name}" for name in VALUES))


def meter_versions(revisions: DataFrame) -> DataFrame:
    """Every version of each meter's row with ``valid_from`` and ``valid_to`` (NULL for the current one).

    ``revisions`` are rows of ``meter_revisions``, of one or many exports. A revision that
    changes none of the six values starts no version.
    """

    def values(row: str) -> F.Column:
        return F.struct(*(F.col(f"{row}.{name}") for name in VALUES))

    changes = _replacing(revisions).where(F.col("before").isNull() | ~values("row").eqNullSafe(values("before")))
    started = stored(changes.select("num_pce", F.col("revised_at").alias("valid_from"), "row"), "meter_versions")
    dated = next_after(started, "valid_from", ["num_pce"], "valid_to")
    return dated.select("num_pce", "valid_from", "valid_to", *(f"row.{name}" for name in VALUES))


def messages_with_known_reading(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Each decoded message beside the version of its meter's row that was valid at its ``msg_time``.

    Versions and messages are put in one order of time, in which the last version before a
    message is a running maximum; no meter's rows ever gather in one task.
    """
    record = ["topic", "partition_no", "msg_offset"]
    sent = messages.where(has_meter(messages)).select(
        "num_pce", F.col("msg_time").alias("at"), F.lit(1).alias("kind"), *record, *DATE_COLUMNS, "volume_brut"
    )
    version = F.struct("valid_from", *DATE_COLUMNS, "volume_brut").alias("version")
    known = versions.select("num_pce", F.col("valid_from").alias("at"), F.lit(0).alias("kind"), version)
    both = stored(sent.unionByName(known, allowMissingColumns=True), "sent_and_known")
    joined = max_before(both, "version", ["at", "kind", *record], ["num_pce"], out="known").where("kind = 1")
    return joined.select(
        *record, F.col("at").alias("msg_time"), "num_pce", *DATE_COLUMNS, "volume_brut",
        F.col("known.valid_from").alias("known_since"),
        F.col(f"known.{DATE_COLUMNS[0]}").alias("known_start"),
        F.col(f"known.{DATE_COLUMNS[1]}").alias("known_end"),
        F.col("known.volume_brut").alias("known_volume_brut"),
    )
