"""Ordered steps within a limited time: which product views lead to the cart and on to the checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = "./prod?id="
CART = "./cart"
CHECKOUT = "./checkout"


def _outcomes(clicks: DataFrame, within_ms: int) -> DataFrame:
    """Per user and millisecond: is there a later cart click in time, and a checkout after it.

    If any cart click leads to a checkout in time, the next one does, so only that one is looked at. Time is
    cut into slots of ``within_ms``; cart clicks and checkouts are shown to the slot before as well. A slot
    holds at most twice ``within_ms`` moments of a user, however busy."""
    moments = clicks.groupBy("user_name", "ts_ms").agg(
        F.bool_or(F.col("url") == CART).alias("cart"), F.bool_or(F.col("url") == CHECKOUT).alias("checkout"),
        F.bool_or(F.startswith("url", F.lit(PRODUCT))).alias("viewed"),
    )
    own = F.col("ts_ms") - F.pmod("ts_ms", F.lit(within_ms))
    slots = F.when(F.col("cart") | F.col("checkout"), F.array(own, own - within_ms)).otherwise(F.array(own))
    seen = moments.where("cart OR checkout OR viewed").withColumn("slot", F.explode(slots))
    later = Window.partitionBy("user_name", "slot").orderBy(F.desc("ts_ms")).rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("paid_ms", F.min(F.when(F.col("checkout"), F.col("ts_ms"))).over(later))
    seen = seen.withColumn("next", F.min(F.when(F.col("cart"), F.struct("ts_ms", "paid_ms"))).over(later))
    in_time = lambda time: F.coalesce(time - F.col("ts_ms") <= within_ms, F.lit(False))
    return seen.where(F.col("viewed") & (F.col("slot") == own)).select(
        "user_name", "ts_ms", in_time(F.col("next.ts_ms")).alias("to_cart"), in_time(F.col("next.paid_ms")).alias("to_checkout")
    )


def conversion_funnel(clicks: DataFrame, within_ms: int = 3_600_000) -> DataFrame:
    """Per product page its viewers, and how many of them went on to the cart and to a checkout within the time."""
    known = clicks.where("user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL").select("user_name", "url", "ts_ms")
    views = known.where(F.startswith("url", F.lit(PRODUCT))).distinct()
    users = views.join(_outcomes(known, within_ms), ["user_name", "ts_ms"]).groupBy("url", "user_name").agg(
        F.bool_or("to_cart").alias("to_cart"), F.bool_or("to_checkout").alias("to_checkout")
    )
    return users.groupBy("url").agg(
        F.count("*").alias("viewers"), F.count_if("to_cart").alias("cart_users"), F.count_if("to_checkout").alias("checkout_users")
    )
