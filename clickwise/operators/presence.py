"""How many visitors are on the site at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def peak_visitors(clicks: DataFrame, stay_ms: int) -> DataFrame:
    """Per UTC hour the largest number of users present at one millisecond, and the first such moment.

    A user is present from each click until ``stay_ms`` after it (an hour at most). Each stay is cut at the hour, so hours
    are worked out apart from each other: an hour holds at most one row per millisecond and user, and one per
    millisecond over all users, however busy the site. Clicks without user or time are left out, as are hours whose
    start does not fit a long."""
    at = F.pmod("ts_ms", F.lit(HOUR_MS))
    over = at + stay_ms - HOUR_MS
    stays = clicks.where("user_name IS NOT NULL AND ts_ms IS NOT NULL").select(
        "user_name",
        F.inline(F.array(
            F.struct(F.try_subtract("ts_ms", at).alias("hour"), at.alias("start"), F.least(at + stay_ms, F.lit(HOUR_MS)).alias("end")),
            F.struct(F.when(over > 0, F.try_add("ts_ms", HOUR_MS - at)).alias("hour"), F.lit(0).cast("long").alias("start"), over.alias("end")),
        )),
    )
    stays = stays.where("hour IS NOT NULL").groupBy("hour", "user_name", "start").agg(F.max("end").alias("end"))

    # Stays that touch count as one: the user comes once and leaves once.
    in_order = Window.partitionBy("hour", "user_name").orderBy("start")
    stays = stays.withColumn("until", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    before, following = F.lag("until").over(in_order), F.lead("start").over(in_order)
    stays = stays.select("hour", "start", "until", before.alias("before"), following.alias("following"))
    comes = F.when(F.col("before").isNull() | (F.col("start") > F.col("before")), F.struct(F.col("start").alias("at"), F.lit(1).alias("change")))
    leaves = F.when(F.col("following").isNull() | (F.col("following") > F.col("until")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))
    changes = stays.select("hour", F.inline(F.array_compact(F.array(comes, leaves)))).groupBy("hour", "at").agg(F.sum("change").alias("change"))

    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    present = changes.select("hour", F.struct(F.sum("change").over(so_far).alias("visitors"), (-F.col("at")).alias("earlier")).alias("moment"))
    peaks = present.groupBy("hour").agg(F.max("moment").alias("peak"))
    return peaks.select(
        F.col("hour").alias("hour_start_ms"), F.col("peak.visitors").alias("peak_visitors"), (F.col("hour") - F.col("peak.earlier")).alias("peak_at_ms")
    )
