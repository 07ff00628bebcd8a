"""Text quality scored by a small convolutional network over bytes.

The network sees a text's UTF-8 bytes and nothing else. Each byte becomes a learned vector;
learned filters look at overlapping chunks of eight bytes, from the first to the last byte
of the document; each filter's strongest response anywhere is kept, and these are combined
into one probability. Everything is plain numpy, so scoring runs in batches on executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clickwise.llm.text_arrays import text_blocks
from clickwise.session import table_path

CHUNK = 8
STRIDE = 4
WIDTH = 6
FILTERS = 24

#: Labelled texts the network is fitted on: at most so many rows, and none longer than this.
#: Texts of any length are scored.
TRAINING_ROWS = 4096
TRAINING_CHARS = 20_000
STEPS = 700
BATCH = 32

#: From this score on a text counts as good.
GOOD_FROM = 0.7

#: Scored at a time.
BLOCK_BYTES = 1 << 19


class Network(NamedTuple):
    """Byte vectors (256, WIDTH), filters (CHUNK * WIDTH, FILTERS) with bias, output weights with bias."""

    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    constant: np.ndarray


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte indexes (chunks, CHUNK) that cover every text whole, and each text's first chunk.

    The last chunk ends at or after the last byte; what lies beyond reads as byte 0, which
    sits at index len(data).
    """
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-(lengths - CHUNK) // STRIDE) + 1)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(lengths)), counts)
    start = offsets[:-1][owner] + STRIDE * (np.arange(firsts[-1]) - firsts[:-1][owner])
    at = start[:, None] + np.arange(CHUNK)
    return np.where(at < offsets[1:][owner][:, None], at, len(data)), firsts


def _responses(net: Network, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, firsts = _chunks(data, offsets)
    seen = np.append(data, np.uint8(0))[at]
    return seen, net.bytes[seen].reshape(len(seen), -1) @ net.filters + net.bias, firsts


def score_texts(net: Network, column: pa.Array) -> np.ndarray:
    """The probability of good quality for each text, null and empty ones included."""
    scores = [np.zeros(0)]
    for _, data, offsets in text_blocks(column, BLOCK_BYTES):
        best = np.full((len(offsets) - 1, FILTERS), -np.inf, np.float32)
        if len(best) == 1 and len(data) > BLOCK_BYTES:  # one long text: by parts that overlap
            for a in range(0, len(data), BLOCK_BYTES):
                part = data[a : a + BLOCK_BYTES + CHUNK - STRIDE]
                best = np.maximum(best, _responses(net, part, np.array([0, len(part)]))[1].max(0))
        else:
            _, responses, firsts = _responses(net, data, offsets)
            best = np.maximum.reduceat(responses, firsts[:-1])
        scores.append(1 / (1 + np.exp(-(np.tanh(best) @ net.output + net.constant[0]).astype(np.float64))))
    return np.concatenate(scores)


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> Network:
    """Train on texts and 0/1 labels by Adam; equal input gives an equal network.

    Only the chunk with a filter's strongest response gets that filter's gradient.
    """
    pick = np.random.default_rng(seed)
    start = lambda *shape, scale: pick.normal(0, scale, shape).astype(np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    net = Network(
        start(256, WIDTH, scale=0.5), start(CHUNK * WIDTH, FILTERS, scale=0.15), np.zeros(FILTERS, np.float32),
        start(FILTERS, scale=0.3), np.array([np.log(share / (1 - share))], np.float32),
    )
    if not texts:
        return net
    first, second = ([np.zeros_like(p) for p in net] for _ in range(2))
    for step in range(1, STEPS + 1):
        rows = pick.integers(0, len(texts), BATCH)
        data = np.frombuffer(b"".join(texts[r] for r in rows), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(texts[r]) for r in rows])])
        seen, responses, firsts = _responses(net, data, offsets)
        at = np.array([a + responses[a:b].argmax(0) for a, b in zip(firsts[:-1], firsts[1:])])
        kept = np.tanh(responses[at, np.arange(FILTERS)])
        error = 1 / (1 + np.exp(-(kept @ net.output + net.constant[0]))) - labels[rows]
        inner = (error[:, None] * net.output * (1 - kept**2) / BATCH).astype(np.float32)
        strongest = seen[at]  # (BATCH, FILTERS, CHUNK)
        vectors = net.bytes[strongest].reshape(BATCH, FILTERS, -1)
        to_bytes = np.zeros_like(net.bytes)
        np.add.at(to_bytes, strongest, (inner[:, :, None] * net.filters.T[None]).reshape(BATCH, FILTERS, CHUNK, WIDTH))
        gradients = [to_bytes, np.einsum("bf,bfv->vf", inner, vectors), inner.sum(0), error @ kept / BATCH, np.array([error.mean()])]
        rate = 0.01 * min(1, 2 * (1 - step / (STEPS + 1)))
        for p, g, m, v in zip(net, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_labelled(docs: DataFrame, labels: DataFrame) -> Network:
    """A network fitted to ``labels`` (doc_id, quality) of ``docs`` (doc_id, text).

    Takes up to TRAINING_ROWS labels that are not held out, those first by a hash of doc_id.
    Rows without a text or label are not used. Without any, all texts get the same score.
    """
    marked = labels.where("quality IN (0, 1)").select("doc_id", "quality").where(~is_held_out(F.col("doc_id")))
    marked = marked.orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", "text").where(F.length("text").between(1, TRAINING_CHARS)).join(F.broadcast(marked), "doc_id")
    taken = rows.orderBy(F.xxhash64("doc_id"), "text", "quality").limit(TRAINING_ROWS).toArrow()
    return fit([t.encode() for t in taken["text"].to_pylist()], np.array(taken["quality"].to_pylist(), np.float32))


def score_documents(docs: DataFrame, net: Network, name: str = "quality_score") -> DataFrame:
    """``docs`` with a column of scores called ``name``; an empty table gives an empty result.

    A column of that name is replaced. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    docs = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score_texts(shared.value, batch.column(batch.schema.get_field_index("text"))))
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(name, DoubleType())]))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a network fitted to ``labels`` takes for good text."""
    name = "quality_score"
    while name in docs.columns:
        name += "_"
    return score_documents(docs, fit_labelled(docs, labels), name).where(F.col(name) >= GOOD_FROM).select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, from a network fitted to those with labels."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    net = fit_labelled(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return score_documents(docs.select("doc_id", "text"), net).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
