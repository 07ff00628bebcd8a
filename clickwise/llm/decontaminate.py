"""Benchmark questions inside training documents, also where their numbers or names were changed.

Texts are reduced to templates: numbers, units after numbers, and names within a sentence
become typed placeholders, and all other words are taken without case and punctuation.
Windows of six template words of documents and benchmark are joined by hash. Only their case
tells names from other words, so windows with names are also joined with the names spelled
out; that finds copies in capitals or small letters. Where windows
of one alignment agree, the placeholders' contents are compared: a question is the same if
each value of the benchmark stands for one value of the document throughout, whatever it is.
Different values may get the same new one. A passage in which a value is replaced in some places
only still counts as a copy if all the rest of it is word for word.

Items too short for windows, or with too few ordinary words, are found where all their words
stand in a row unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.grouping import stored
from clickwise.llm.text_arrays import fold_case, powers, running_sums, span_hashes, text_blocks, window_hashes, words
from clickwise.session import table_path

WINDOW = 6
#: A window needs so many ordinary words; placeholders alone say too little.
LITERALS = 3
#: An item counts as found once so much of it is covered by agreeing windows.
COVERED = 0.5

#: Units of measurement, recognised right after a number.
UNITS = """
mm cm m km inch inches ft feet foot yard yards mile miles mg g kg gram grams kilogram kilograms ton tons oz lb pound pounds
ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month
months year years mph kmh percent dollar dollars euro euros cent cents usd eur gbp degree degrees w kw v a hz khz mhz
""".split()

#: Numbers in words, in English, German, French and Spanish; those that are also articles stay ordinary words.
NUMBER_WORDS = """
zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
null zwei drei vier fünf sechs sieben acht neun zehn elf zwölf zwanzig dreißig vierzig fünfzig sechzig siebzig achtzig neunzig hundert tausend
deux trois quatre cinq sept huit neuf dix onze douze vingt trente quarante cinquante soixante mille
cero dos tres cuatro cinco seis siete ocho nueve diez doce veinte treinta cuarenta cincuenta sesenta setenta ochenta noventa cien mil
""".split()

#: Window hashes are first looked up in a table of so many bits, 512 KB, on every executor.
FILTER_BITS = 1 << 22

_NUMBER, _UNIT, _NAME = (np.uint64(x) for x in (1, 2, 3))
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[0x41:0x5B] = True
_SMALL = np.zeros(256, bool)
_SMALL[0x61:0x7B] = True
_WORD = _DIGIT | _CAPITAL | _SMALL
_WORD[0x80:] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:")] = True


def _hash_words(texts: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in texts])
    return span_hashes(running_sums(data), np.concatenate([[0], ends[:-1]]), ends)


_UNIT_HASHES = np.sort(_hash_words(UNITS))
_NUMBER_HASHES = np.sort(_hash_words([word.casefold() for word in NUMBER_WORDS]))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _word_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to letters and digits; signs such as € and quotation marks do not, in any block of Unicode."""
    inside = _WORD[data]
    latin = np.flatnonzero(data[:-1] == 0xC2)  # U+0080 to U+00BF, where only ª, µ and º are letters
    latin = latin[~np.isin(data[latin + 1], [0xAA, 0xB5, 0xBA])]
    inside[latin] = inside[latin + 1] = False
    signs = np.flatnonzero(data[:-2] == 0xE2)  # U+2000 to U+2FFF
    point = (data[signs + 1].astype(np.int64) & 0x3F) << 6 | data[signs + 2] & 0x3F
    signs = signs[(point < 0x70) | (point >= 0xA0) & (point < 0xD0) | (point >= 0x190) & (point < 0xC00)]
    for k in range(3):  # punctuation, currencies, arrows and other symbols
        inside[signs + k] = False
    return inside


def _bare_words(data: np.ndarray, offsets: np.ndarray, symbols: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word without punctuation around, its end with punctuation, and each row's first word.

    Signs that stand alone, such as * and +, are words only with ``symbols``.
    """
    starts, ends, firsts = words(data, offsets)
    inside = _word_bytes(data)
    before = np.concatenate([[0], np.cumsum(inside)])
    places = np.append(np.flatnonzero(inside), 0)
    kept = before[ends] > before[starts]
    a, b = np.where(kept, places[before[starts]], starts), np.where(kept, places[before[ends] - 1] + 1, ends)
    if symbols:
        return a, b, ends, firsts
    return a[kept], b[kept], ends[kept], np.concatenate([[0], np.cumsum(kept)])[firsts]


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template code of each word, the hash of the word itself, and each row's first word."""
    a, b, ends, firsts = _bare_words(data, offsets)
    folded, places = fold_case(data, offsets)
    small, small_ends = _bare_words(folded, places)[:2]
    values = span_hashes(running_sums(folded), small, small_ends)
    if not len(values):
        return values, values, firsts
    number = _DIGIT[data[a]] | _among(values, _NUMBER_HASHES)
    follows = np.ones(len(a), bool)
    follows[firsts[:-1][firsts[:-1] < len(a)]] = False
    previous = np.arange(len(a)) - 1
    unit = follows & number[previous] & ~number & _among(values, _UNIT_HASHES)
    byte = lambda text, at: text[np.minimum(at, len(text) - 1)]
    # a letter beyond A-Z is a capital if it is another one in small letters
    capital = _CAPITAL[data[a]] | (data[a] >= 0xC3) & ((data[a] != folded[small]) | (byte(data, a + 1) != byte(folded, small + 1)))
    second = a + 1 + (data[a] >= 0xC0) + (data[a] >= 0xE0) + (data[a] >= 0xF0)
    lower = (second < b) & (_SMALL[byte(data, second)] | (byte(data, second) >= 0x80))
    name = follows & ~number & capital & lower & ~_SENTENCE_END[data[ends[previous] - 1]]
    return np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], values), values, firsts


def _forms(codes: np.ndarray, values: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Window hashes and which of them count, by template and then with names spelled out."""
    whole = owner[: 1 - WINDOW] == owner[WINDOW - 1 :]
    names = np.concatenate([[0], np.cumsum(codes == _NAME)])
    named = names[WINDOW:] > names[:-WINDOW]
    for form, keep in ((codes, whole), (np.where(codes == _NAME, values, codes), whole & named)):
        plain = np.concatenate([[0], np.cumsum(form > _NAME)])
        yield window_hashes(form, WINDOW), keep & (plain[WINDOW:] - plain[:-WINDOW] >= LITERALS)


def _windows(table: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """key, place, n_words, window and its slots for each text, once by template and once with names spelled out.

    With ``wanted``, only the windows in it, and slots hold all words; else those behind placeholders, and 0.
    """
    shared = table.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                codes, values, firsts = template(data, offsets)
                if len(codes) < WINDOW:
                    continue
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                for hashes, keep in _forms(codes, values, owner):
                    if shared.value is not None:
                        bit = hashes & np.uint64(FILTER_BITS - 1)
                        keep &= (shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    at = np.flatnonzero(keep)
                    rows = owner[at]
                    slots = values if shared.value is not None else np.where(codes > _NAME, np.uint64(0), values)
                    slots = slots[at[:, None] + np.arange(WINDOW)].view(np.int64)
                    yield pa.record_batch(
                        [
                            batch.column(0).take(pa.array(rows + row)), pa.array(at - firsts[rows], pa.int64()), pa.array(np.diff(firsts)[rows], pa.int64()),
                            pa.array(hashes[at].view(np.int64)),
                            pa.ListArray.from_arrays(pa.array(np.arange(0, len(at) * WINDOW + 1, WINDOW, dtype=np.int32)), pa.array(slots.ravel())),
                        ],
                        [key, "place", "n_words", "window", "slots"],
                    )

    return table.select(key, "text").mapInArrow(cut, f"{key} long, place long, n_words long, window long, slots array<long>")


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums over the words, from which span_hashes gives the hash of any run of them, and each row's first word."""
    folded, places = fold_case(data, offsets)
    a, b, _, firsts = _bare_words(folded, places, symbols=True)
    sums = np.zeros(len(a) + 1, np.uint64)
    np.cumsum(span_hashes(running_sums(folded), a, b) * powers(len(sums))[0][:-1], out=sums[1:])
    return sums, firsts


def _short_items(benchmark: DataFrame) -> DataFrame:
    """item_id, size and sequence, a hash of all words, of the items that windows cannot cover enough of."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                codes, values, firsts = template(data, offsets)
                n = np.diff(firsts)
                edges = np.zeros(len(codes) + 1, np.int64)
                for _, keep in _forms(codes, values, np.repeat(np.arange(len(n)), n)):
                    at = np.flatnonzero(keep)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + WINDOW, -1)
                reached = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])[firsts]
                rows = np.flatnonzero((n > 0) & (np.diff(reached) < COVERED * n))
                sums, firsts = _sequences(data, offsets)
                hashes = span_hashes(sums, firsts[rows], firsts[rows + 1]).view(np.int64)
                ids = batch.column(0).take(pa.array(rows + row))
                yield pa.record_batch([ids, pa.array(np.diff(firsts)[rows], pa.int64()), pa.array(hashes)], ["item_id", "size", "sequence"])

    return benchmark.select("item_id", "text").mapInArrow(find, "item_id long, size long, sequence long")


def _whole_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id and item_id where all words of a short item stand in a row in a document."""
    known = items.select("size", "sequence").distinct().toArrow()
    sizes, sequences = known["size"].to_numpy(), known["sequence"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast({int(n): np.sort(sequences[sizes == n]) for n in np.unique(sizes)})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                sums, firsts = _sequences(data, offsets)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                for n, wanted in shared.value.items():
                    at = np.flatnonzero(owner[: max(0, len(owner) - n + 1)] == owner[n - 1 :])
                    hashes = span_hashes(sums, at, at + n).view(np.int64)
                    found = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
                    ids = batch.column(0).take(pa.array(owner[at[found]] + row))
                    yield pa.record_batch([ids, pa.array(hashes[found])], ["doc_id", "sequence"])

    copies = docs.select("doc_id", "text").mapInArrow(find, "doc_id long, sequence long").distinct()
    return copies.join(items, "sequence").select("doc_id", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, covered and changed for each benchmark item found in a document.

    ``covered`` is the share of the item's words within agreeing windows, COVERED at least;
    ``changed`` says that values behind placeholders differ. Items with few words or little but
    values are found only whole and unchanged, even those of a single word. Null and empty texts and rows without an id take no part;
    repeated rows count once. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    docs, benchmark = docs.where("doc_id IS NOT NULL"), benchmark.where("item_id IS NOT NULL")
    items = stored(spark, _windows(benchmark, "item_id"), "items")
    bits = items.select(F.col("window").bitwiseAND(FILTER_BITS - 1).alias("bit")).distinct().toArrow()["bit"].to_numpy()
    wanted = np.zeros(FILTER_BITS, np.uint8)
    wanted[bits] = 1
    hits = _windows(docs, "doc_id", np.packbits(wanted, bitorder="little"))
    items = items.select("item_id", F.col("place").alias("at"), F.col("n_words").alias("length"), "window", F.col("slots").alias("given"))
    both = hits.join(items, "window").withColumn("shift", F.col("place") - F.col("at"))
    pairs = F.filter(F.arrays_zip("given", "slots"), lambda p: p["given"] != 0)
    aligned = both.groupBy("doc_id", "item_id", "length", "shift").agg(F.collect_set(F.struct("at", pairs.alias("pairs"))).alias("windows"))
    aligned = aligned.withColumn("pairs", F.array_distinct(F.flatten("windows.pairs")))
    differs = lambda p: p["given"] != p["slots"]
    torn = F.size(F.array_distinct("pairs.given")) < F.size("pairs")
    rivals = lambda p: F.exists("pairs", lambda q: (q["given"] == p["given"]) & (q["slots"] != p["slots"]))
    aligned = aligned.withColumn("torn", F.when(torn, F.filter("pairs", lambda p: differs(p) & rivals(p))).otherwise(F.slice("pairs", 1, 0)))
    aligned = aligned.withColumn("windows", F.filter("windows", lambda w: ~F.arrays_overlap(w["pairs"], "torn")))
    aligned = aligned.where((F.size("torn") == 0) | ~F.exists(F.flatten("windows.pairs"), differs))
    reached = F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_set("windows.at")), lambda at: F.sequence(at, at + WINDOW - 1))))
    changed = F.max(F.exists("pairs", differs))
    found = aligned.groupBy("doc_id", "item_id", "length").agg((F.size(reached) / F.col("length")).alias("covered"), changed.alias("changed"))
    found = found.where(F.col("covered") >= COVERED).select("doc_id", "item_id", "covered", "changed")
    short = stored(spark, _short_items(benchmark), "short_items")
    if short.isEmpty():
        return found
    return found.unionByName(_whole_copies(docs, short).withColumns({"covered": F.lit(1.0), "changed": F.lit(False)}))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found; rows without a doc_id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    tables = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return find_leaks(*tables)
