"""From raw documents to training pieces, in five stages.

Each stage takes (spark, docs, tables folder) and works on all rows that the one before has
kept. Between stages, documents are written to the shared checkpoint folder and read again,
so a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwise.llm import decontaminate, ngram_join, pieces, quality, secret_scan
from clickwise.llm.grouping import stored
from clickwise.session import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality network, fitted to ``labels``, rejects."""
    return quality.good_documents(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose word shingles are at least 80 % alike."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``, also with other numbers or names."""
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind; all documents stay."""
    return secret_scan.mask_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every text, with the model in the folder TOKENIZER_DIR."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), "stage")
    return docs
