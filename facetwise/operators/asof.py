"""As-of joins: the latest earlier row of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def latest_before(moments: DataFrame, marks: DataFrame, key: str, value: str) -> DataFrame:
    """For every (``key``, time_stamp) of ``moments``, the ``value`` of the latest of the key's
    ``marks`` at or before that time; moments without one are left out.

    Times are epoch seconds, and each second of a key has one mark at most.  Returns one row per
    distinct moment, to be joined back on key and time.  Marks are carried forward inside each
    day of a key, and across days over one row per day, so a key with a very long history is not
    one task's work."""
    times = moments.select(key, "time_stamp", F.lit(None).cast(marks.schema[value].dataType).alias(value), F.lit(True).alias("asked"))
    both = times.distinct().unionByName(marks.select(key, "time_stamp", value, F.lit(False).alias("asked"))).withColumn(
        "day", F.floor(F.col("time_stamp") / DAY_SECONDS)
    )
    up_to_now = Window.partitionBy(key, "day").orderBy("time_stamp", "asked").rowsBetween(Window.unboundedPreceding, 0)
    earlier_days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    closing = both.groupBy(key, "day").agg(F.max_by(value, F.when(~F.col("asked"), F.col("time_stamp"))).alias("closing"))
    carried = closing.select(key, "day", F.last("closing", ignorenulls=True).over(earlier_days).alias("carried"))
    found = both.withColumn("found", F.last(value, ignorenulls=True).over(up_to_now)).where("asked")
    return (
        found.join(carried, [key, "day"])
        .select(key, "time_stamp", F.coalesce("found", "carried").alias(value))
        .where(F.col(value).isNotNull())
    )
