"""Stateless row transforms of clicks: projections, filters and row expansion.

They hold no state, so each works unchanged on a batch or a streaming DataFrame.
Expansion uses ``posexplode`` over an array built per row, so it stays inside
whole-stage code generation; a null array yields no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.render import or_null_text, render_click


def project_fields(clicks: DataFrame) -> DataFrame:
    """One row per click: its user, its URL and the constant 1 that later sums count."""
    return clicks.select("seq", "user_name", "url", F.lit(1).cast("int").alias("one"))


def filter_by_user(clicks: DataFrame, user_name: str) -> DataFrame:
    """Clicks whose user equals ``user_name`` exactly (case, spaces and Unicode matter)."""
    return clicks.where(F.col("user_name") == F.lit(user_name))


def _explode_values(clicks: DataFrame, values: Column) -> DataFrame:
    return clicks.select("seq", F.posexplode(values).alias("pos", "value")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def flatten_fields(clicks: DataFrame) -> DataFrame:
    """Three rows per click: user (pos 0), URL (pos 1), timestamp in decimal (pos 2)."""
    return _explode_values(clicks, F.array("user_name", "url", F.col("ts_ms").cast("string")))


def conditional_flatten(clicks: DataFrame, url_user: str, all_fields_user: str) -> DataFrame:
    """The URL for clicks of ``url_user``, all three fields for ``all_fields_user``,
    nothing for anyone else (null users included)."""
    user = F.col("user_name")
    values = F.when(user == F.lit(url_user), F.array("url")).when(
        user == F.lit(all_fields_user), F.array("user_name", "url", F.col("ts_ms").cast("string"))
    )
    return _explode_values(clicks, values)


def process_expand(clicks: DataFrame, narrated_user: str, doubled_user: str) -> DataFrame:
    """Per click, user-dependent extra rows followed by the click rendered as text:
    ``<user> clicks <url>`` for ``narrated_user``, the user name twice for
    ``doubled_user``, then ``Event{...}`` for every click."""
    user = F.col("user_name")
    extras = (
        F.when(user == F.lit(narrated_user), F.array(F.concat(user, F.lit(" clicks "), or_null_text(F.col("url")))))
        .when(user == F.lit(doubled_user), F.array(user, user))
        .otherwise(F.array().cast("array<string>"))
    )
    rendered = F.array(render_click(user, F.col("url"), F.col("ts_ms")))
    return _explode_values(clicks, F.concat(extras, rendered))


SIDE_PREFIX = "side-output: "


def side_output_rows(clicks: DataFrame) -> DataFrame:
    """Both outputs in one frame, tagged: ``main`` carries the user, ``side`` the
    tagged URL. Write it partitioned by ``output`` to get two tables in one pass."""
    tagged = F.array(
        F.struct(F.lit("main").alias("output"), F.col("user_name").alias("value")),
        F.struct(F.lit("side").alias("output"), F.concat(F.lit(SIDE_PREFIX), or_null_text(F.col("url"))).alias("value")),
    )
    return clicks.select("seq", F.inline(tagged))


def side_output_split(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The main output (users) and the side output (tagged URLs) as two frames."""
    rows = side_output_rows(clicks)
    main = rows.where(F.col("output") == "main").select("seq", "value")
    side = rows.where(F.col("output") == "side").select("seq", "value")
    return main, side


def url_length(clicks: DataFrame) -> DataFrame:
    """URL length in Unicode code points (a character outside the BMP counts 1)."""
    return clicks.select("seq", F.length("url").cast("int").alias("url_len"))
