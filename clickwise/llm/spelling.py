"""Groups of spelling variants: words that differ by a single inserted, deleted or replaced character.

Two words are one edit apart if their common prefix and common suffix together reach the longer word's
length minus one. One of the two then covers half of the rest, so words only need comparing with
those that begin or end alike: each word is listed under its first and its last half, once
as the longer word of a pair and once as the shorter one. Under a heading, words form matrices of code
points, and tiles of two blocks of rows are compared at once, column by column.

A heading with very many words is dealt out: its words fall into blocks, and every pair of blocks is a heading of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.grouping import key_runs, stored

LETTERS = "a-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a variant of a near one that is so many times as frequent.
TIMES = 10

#: Rows on each side of a tile.
TILE = 128
#: Words under one heading that one task compares with each other.
HEADING = 4096

_HEADING = ["at_end", "length", "heading", "low", "high"]
_SCHEMA = "word string, n_near long, near_n long, near_word string"


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n of the words in the texts of ``docs``: runs of LETTERS, A-Z counting as a-z.

    Words with fewer than ``min_length`` characters or ``min_count`` occurrences are left out. Null texts have none.
    """
    upper = "".join(map(chr, range(65, 91)))
    found = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _headings(words: DataFrame) -> DataFrame:
    """The rows of ``words`` (word, n) under all headings that they may share with a near word."""
    length = F.length("word")
    places = [F.struct(F.lit(end).alias("at_end"), (length + more).alias("length")) for end in (0, 1) for more in (0, 1)]
    listed = words.select("word", "n", F.inline(F.array(*places)))
    half = F.expr("length div 2").cast("int")  # one character of the longer word taken away, half of the rest, rounded up
    part = F.when(F.col("at_end") == 0, F.substr("word", F.lit(1), half)).otherwise(F.right("word", half))
    listed = listed.withColumn("heading", F.xxhash64(part))
    crowded = listed.groupBy(_HEADING[:3]).agg(F.count("*").alias("size")).where(F.col("size") > HEADING)
    # written first, so that Spark knows its size when it plans the join
    listed = listed.join(stored(words.sparkSession, crowded, "crowded"), _HEADING[:3], "left")
    listed = listed.withColumn("blocks", F.coalesce(F.ceil(F.col("size") / (HEADING // 2)), F.lit(1)))
    listed = listed.withColumn("block", F.pmod(F.xxhash64("word", F.lit(1)), "blocks"))
    listed = listed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return listed.select(*_HEADING[:3], F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n")


def _code_points(words: list[str], width: int, at_end: bool) -> np.ndarray:
    """One row per word, padded with zeros; if ``at_end``, read backwards."""
    padded = "".join([w[::-1].ljust(width, "\0") if at_end else w.ljust(width, "\0") for w in words])
    points = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), width)
    return points.astype(np.uint8) if points.max(initial=0) < 256 else points


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and each of ``b``, how many columns agree before the first that differs."""
    agree = np.ones((len(a), len(b)), bool)
    count = np.zeros(agree.shape, np.uint8 if a.shape[1] < 128 else np.int32)
    for x, y in zip(a.T, b.T):
        agree &= x[:, None] == y
        if not agree.any():
            break
        count += agree
    return count


def near_rows(run: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that are one edit apart, in a run of rows with equal at_end and length, sorted by heading."""
    at_end, longer = run.column("at_end")[0].as_py(), run.column("length")[0].as_py()
    words = run.column("word").to_pylist()
    fronts, backs = (_code_points(words, longer, end) for end in (False, True))
    short = np.fromiter(map(len, words), np.int64, len(words)) < longer
    keys = np.column_stack([run.column(c).to_numpy() for c in ("heading", "low", "high")])
    group = np.cumsum(np.concatenate([[0], (keys[1:] != keys[:-1]).any(1)]))
    block, whole = run.column("block").to_numpy(), keys[:, 1] == keys[:, 2]
    found = [(np.zeros(0, np.int64),) * 2]
    for a in range(0, len(words), TILE):
        rows = slice(a, a + TILE)
        last = int(np.searchsorted(group, group[rows][-1], "right"))
        for b in range(a, last, TILE):
            others = slice(b, min(b + TILE, last))
            front = _common(fronts[rows], fronts[others])
            near = front + _common(backs[rows], backs[others]) >= longer - 1
            near &= group[rows][:, None] == group[others]
            # words that begin alike are found under their first half, so they are passed over under their last one
            near &= front < longer // 2 if at_end else front >= longer // 2
            near &= ~(short[rows][:, None] & short[others])
            near &= whole[rows][:, None] | (block[rows][:, None] != block[others])
            i, j = np.nonzero(np.triu(near, 1) if a == b else near)
            found.append((i + a, j + b))
    return tuple(map(np.concatenate, zip(*found)))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a run, how many words are near it there, and the most frequent of these."""
    for run in key_runs(batches, ["at_end", "length"]):
        i, j = near_rows(run)
        i, j = np.concatenate([i, j]), np.concatenate([j, i])
        by_rank = pc.sort_indices(run.select(["word", "n"]), [("n", "descending"), ("word", "ascending")]).to_numpy()
        rank = np.empty(len(by_rank), np.int64)
        rank[by_rank] = np.arange(len(by_rank))
        order = np.lexsort([rank[j], i])
        rows, firsts, counts = np.unique(i[order], return_index=True, return_counts=True)
        best = j[order][firsts]
        columns = [run.column("word").take(pa.array(rows)), pa.array(counts), run.column("n").take(pa.array(best)), run.column("word").take(pa.array(best))]
        yield pa.record_batch(columns, ["word", "n_near", "near_n", "near_word"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) out of (word, root), where a root that is a word in turn gives way to its own root.

    A root is TIMES as frequent as its word at least, so chains are short, and each pass halves them.
    """
    spark = forms.sparkSession
    while True:
        forms = stored(spark, forms, "roots")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = forms.join(further, "root", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return forms
        forms = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """word, n, n_near, form, form_n and root for every row of ``words`` (word, n), whose words are distinct.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it is TIMES as
    frequent as the word, else null. ``root`` is where the forms lead to in the end, or the word itself.
    An empty table gives an empty result.
    """
    spark = words.sparkSession
    words = stored(spark, words.where("word IS NOT NULL").select("word", "n"), "words")
    near = _headings(words).repartition(*_HEADING).sortWithinPartitions(*_HEADING).mapInArrow(_near_words, _SCHEMA)
    most = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), most.alias("most"))
    frequent = -F.col("most.less") >= TIMES * F.col("n")
    variants = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("most.word")).alias("form"), F.when(frequent, -F.col("most.less")).alias("form_n"),
    )
    variants = stored(spark, variants, "variants")
    roots = _roots(variants.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return variants.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts of ``docs``."""
    return spelling_variants(word_counts(docs)).select("word", "form", "root", "n", "n_near", "form_n")
