"""Validation and parsing of raw click log lines ``user, url, millis``.

A line splits on commas with trailing empty fields dropped; it needs at least three
fields and ignores any after the third. Each of the first three fields loses every
character from U+0000 to U+0020 at both ends. The time, after one trailing ``L`` is
dropped, must be an optional sign and ASCII digits within signed 64-bit range.
Empty user or URL fields are accepted. There is no quoting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Anchors use \z (the very end of the text): "$" would also match before a final "\r".
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

REASON_FIELDS = "fewer than three fields"
REASON_TIME = "time is not a signed 64-bit integer"


def _field(fields: Column, i: int) -> Column:
    return F.regexp_replace(F.get(fields, i), CONTROL_EDGES, "")


def parse_click_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``user_name``, ``url``, ``ts_ms`` and ``reject_reason`` (null when accepted).

    The columns pass through a generator of one row, so that later filters on them use what was parsed
    instead of parsing each line again."""
    fields = F.split(F.regexp_replace(F.col(value_col), r",+\z", ""), ",", -1)
    parsed = (
        lines.withColumn("_fields", fields)
        .withColumn("_raw_time", F.regexp_replace(_field(F.col("_fields"), 2), r"L\z", ""))
        .withColumn(
            "ts_ms",
            F.when(F.col("_raw_time").rlike(SIGNED_DIGITS), F.expr("try_cast(_raw_time AS BIGINT)")),
        )
        .withColumn(
            "reject_reason",
            F.when(F.size("_fields") < 3, F.lit(REASON_FIELDS)).when(F.col("ts_ms").isNull(), F.lit(REASON_TIME)),
        )
        .withColumn("user_name", F.when(F.col("reject_reason").isNull(), _field(F.col("_fields"), 0)))
        .withColumn("url", F.when(F.col("reject_reason").isNull(), _field(F.col("_fields"), 1)))
        .withColumn("ts_ms", F.when(F.col("reject_reason").isNull(), F.col("ts_ms")))
    )
    return parsed.select(*lines.columns, F.inline(F.array(F.struct("user_name", "url", "ts_ms", "reject_reason"))))


def accepted_clicks(parsed: DataFrame) -> DataFrame:
    """Accepted lines as clicks, with their file and line number."""
    return parsed.where(F.col("reject_reason").isNull()).select("file_name", "line_no", "user_name", "url", "ts_ms")


def rejected_lines(parsed: DataFrame, value_col: str = "value") -> DataFrame:
    """Rejected lines unchanged, with their file, line number and the reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", value_col, F.col("reject_reason").alias("reason")
    )
