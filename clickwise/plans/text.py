"""Word-count jobs over the text-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import words as W
from clickwise.sources.tables import read_text_lines


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every text line, with its position."""
    return W.tokenize(read_text_lines(spark, tables_dir))


def file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each token occurs over all text lines."""
    return W.word_counts(read_text_lines(spark, tables_dir))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each token occurs in each file."""
    return W.word_counts_per_file(read_text_lines(spark, tables_dir)).select("file_name", "word", "cnt")


def top_words(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent tokens."""
    return W.top_words(W.word_counts(read_text_lines(spark, tables_dir)), n)


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token with how often it has occurred so far in reading order."""
    return W.running_word_count(read_text_lines(spark, tables_dir))
