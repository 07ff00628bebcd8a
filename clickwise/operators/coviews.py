"""Which products share their audience: viewers in common for pairs of product pages.

The number of products is the catalogue's and stays the same while users grow. Most users view few products;
their pairs are counted by Spark, which adds equal pairs up before any shuffle. The pairs of a user who
views many grow with the square of that number, so such users are counted together: blocks of them are written
as matrices (users by products), whose product holds the common viewers of all pairs at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.funnel import PRODUCT
from clickwise.session import scratch_path

# Users with more products than this are counted by matrices.
FEW_PRODUCTS = 100
# Users and products on the sides of a matrix: one fits a task, with its rows, in some 100 MB.
BLOCK_USERS = 256
BLOCK_PRODUCTS = 512

PAIRS = "url string, other_url string, common_viewers long"


def _pairs_of_light_users(baskets: DataFrame) -> DataFrame:
    """Every pair of products in a user's short list, smaller url first, counted over users."""
    pairs = baskets.select("urls", F.explode("urls").alias("url")).select("url", F.explode("urls").alias("other_url"))
    return pairs.where("url < other_url").groupBy("url", "other_url").agg(F.count("*").alias("common_viewers"))


def _common_viewers(views: pd.DataFrame) -> pd.DataFrame:
    """Pairs between the products of a matrix's left and right side, with the users who viewed both."""
    user, users = pd.factorize(views["user_name"])
    sides = []
    for left in (True, False):
        of_side = (views["left"] == left).to_numpy()
        product, products = pd.factorize(views["url"][of_side])
        seen = np.zeros((len(users), len(products)), np.float32)
        seen[user[of_side], product] = 1
        sides.append((seen, np.asarray(products, object)))
    (a, urls), (b, others) = sides
    common = a.T @ b
    i, j = np.nonzero(common)
    ordered = urls[i] < others[j]
    i, j = i[ordered], j[ordered]
    return pd.DataFrame({"url": urls[i], "other_url": others[j], "common_viewers": common[i, j].astype("int64")})


def _pairs_of_heavy_users(baskets: DataFrame, users: int, products: int, block_users: int, block_products: int) -> DataFrame:
    """The same counts, by matrices over blocks of users and two blocks of products each."""
    sides = math.ceil(products / block_products)
    views = baskets.select(
        "user_name", F.pmod(F.xxhash64("user_name"), F.lit(math.ceil(users / block_users))).alias("crowd"), F.explode("urls").alias("url")
    ).withColumn("own", F.pmod(F.xxhash64("url"), F.lit(sides)))
    facing = views.withColumn("facing", F.explode(F.sequence(F.lit(0), F.lit(sides - 1)).cast("array<long>")))
    columns = ["crowd", "user_name", "url"]
    left = facing.select(*columns, F.col("own").alias("i"), F.col("facing").alias("j"), F.lit(True).alias("left"))
    right = facing.select(*columns, F.col("facing").alias("i"), F.col("own").alias("j"), F.lit(False).alias("left"))
    return left.unionByName(right).groupBy("crowd", "i", "j").applyInPandas(_common_viewers, PAIRS)


def most_similar_audiences(
    clicks: DataFrame, n: int = 5, few: int = FEW_PRODUCTS, block_users: int = BLOCK_USERS, block_products: int = BLOCK_PRODUCTS
) -> DataFrame:
    """For each product the ``n`` others with the largest share of common viewers among the viewers of either.

    Ties go to more common viewers, then to the smaller url. A user counts once per product, however often
    and whenever it was viewed; clicks without a user are left out. Products without common viewers give no row.
    The users' lists are written to the shared scratch folder once, since every count reads them."""
    spark, lists = clicks.sparkSession, scratch_path(clicks.sparkSession, "product-lists")
    seen = clicks.where(F.col("user_name").isNotNull() & F.startswith("url", F.lit(PRODUCT))).select("user_name", "url")
    seen.groupBy("user_name").agg(F.collect_set("url").alias("urls")).write.parquet(lists)
    baskets = spark.read.schema("user_name string, urls array<string>").parquet(lists)
    viewers = baskets.select(F.explode("urls").alias("url")).groupBy("url").agg(F.count("*").alias("viewers"))
    heavy = baskets.where(F.size("urls") > few)
    common = _pairs_of_light_users(baskets.where(F.size("urls") <= few))
    heavy_users = heavy.count()
    if heavy_users:
        common = common.unionByName(_pairs_of_heavy_users(heavy, heavy_users, viewers.count(), block_users, block_products))
    common = common.groupBy("url", "other_url").agg(F.sum("common_viewers").alias("common_viewers"))
    other = viewers.select(F.col("url").alias("other_url"), F.col("viewers").alias("other_viewers"))
    way = lambda a, b: F.struct(F.col(a).alias("url"), F.col(b).alias("other_url"), "common_viewers")
    common = common.select(F.inline(F.array(way("url", "other_url"), way("other_url", "url"))))
    either = F.col("viewers") + F.col("other_viewers") - F.col("common_viewers")
    scored = common.join(viewers, "url").join(other, "other_url").withColumn("similarity", F.col("common_viewers") / either)
    best = Window.partitionBy("url").orderBy(F.desc("similarity"), F.desc("common_viewers"), "other_url")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("url", "rank", "other_url", "common_viewers", "similarity")
