"""Word counts over text lines: tokens, totals, per-file counts, top words and
running counts in reading order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.tokens import space_tokens
from clickwise.operators.scan import DEFAULT_MAX_GROUP_ROWS, DEFAULT_ROWS_PER_RANGE, Ranged, running_many, value_ranges
from clickwise.session import scratch_path

# Lines of a file that are counted together, so that even one huge file splits into ranges.
LINES_PER_BLOCK = 100_000


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: file_name, line_no, pos (0-based) and token."""
    return lines.select(
        "file_name", "line_no", F.posexplode(space_tokens(F.col("value"))).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct token over all lines (partial counts merge map-side)."""
    return lines.select(F.explode(space_tokens(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def word_counts_per_file(lines: DataFrame) -> DataFrame:
    """Occurrences per file and token."""
    return (
        lines.select("file_name", F.explode(space_tokens(F.col("value"))).alias("word"))
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent words, count descending then word by code point.

    ``orderBy().limit()`` plans as a per-partition top-n merged once, so no task sees
    more than n rows per input partition."""
    top = counts.orderBy(F.col("cnt").desc(), F.col("word")).limit(n)
    # At most n rows remain, so a single ordered window numbers them.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("word"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "cnt")


def _reading_ranges(tokens: DataFrame, rows_per_range: int, lines_per_block: int) -> Ranged:
    """Cut the reading order into ranges of about ``rows_per_range`` tokens, each of many small files or part of a large one.

    Tokens are counted per block of lines in a file. Spark sorts these counts over its tasks, and they are written, so that the
    order of the parts is fixed; totals of the parts and a running sum inside each give every block its place."""
    spark, rows = tokens.sparkSession, tokens.count()
    if rows <= rows_per_range:
        return value_ranges(tokens, F.lit(0).cast("long"), 1, rows)
    block = F.floor(F.col("line_no") / F.lit(lines_per_block)).cast("long")
    tokens = tokens.withColumn("_block", block)
    counts = tokens.groupBy("file_name", "_block").agg(F.count("*").alias("_n"))
    folder = scratch_path(spark, "reading-order")
    counts.repartitionByRange("file_name", "_block").withColumn("_part", F.spark_partition_id().cast("long")).write.parquet(folder)
    placed = running_many(
        value_ranges(spark.read.schema("file_name string, _block long, _n long, _part long").parquet(folder), F.col("_part"),
                     int(spark.conf.get("spark.sql.shuffle.partitions")), rows),
        [(F.col("_n"), "sum", "_end")], order_cols=["file_name", "_block"],
    )
    ranges = placed.select("file_name", "_block", F.floor((F.col("_end") - 1) / rows_per_range).cast("long").alias("_range"))
    return value_ranges(tokens.join(ranges, ["file_name", "_block"]).drop("_block"), F.col("_range"), rows // rows_per_range + 1, rows)


def running_word_count(lines: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
                       rows_per_range: int = DEFAULT_ROWS_PER_RANGE, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Each token with the number of equal tokens at or before it in reading order
    (file_name, line_no, pos). Frequent words are split into ranges of that order, whose number follows the
    tokens and not the files, so the most common word never lands in one task."""
    out = running_many(
        _reading_ranges(tokenize(lines).withColumnRenamed("token", "word"), rows_per_range, lines_per_block),
        [(F.lit(1).cast("long"), "sum", "cnt")],
        order_cols=["file_name", "line_no", "pos"],
        keys=["word"],
        max_group_rows=max_group_rows,
    )
    return out.select("file_name", "line_no", "pos", "word", "cnt")
