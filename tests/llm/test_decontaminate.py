"""Benchmark leaks planted in documents. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from clickwise.llm import decontaminate
from clickwise.llm.text_arrays import text_blocks

DOCS = "doc_id long, text string, item_id string, place string"
ITEM = "If a train leaves the station with Marta at 40 km per hour and Marta rides for 3 hours, how far from the station is she?"
CHANGED = ITEM.replace("Marta", "Olaf").replace("40", "75").replace("3 hours", "8 days")
BROKEN = ITEM.replace("with Marta", "with Olaf").replace("40", "75")


def _noise(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(n))


def test_exact_changed_and_inconsistent(spark):
    docs = [
        (1, f"{_noise(1)} {ITEM} {_noise(2)}", None, "x"), (2, f"{_noise(3)} {CHANGED}", None, "x"), (3, f"{_noise(4)} {BROKEN}", None, "x"),
        (4, _noise(5, 5000), None, "x"), (5, None, None, None), (6, "", None, None), (7, ITEM.upper().replace(" ", " \n ") + _noise(6, 3), None, None),
        (8, " ".join(ITEM.split()[:8]) + _noise(7), None, None), (None, ITEM, None, None), (1, f"{_noise(1)} {ITEM} {_noise(2)}", None, "x"),
        (9, f"{ITEM} {CHANGED}", None, None),
    ]
    items = spark.createDataFrame([(70, ITEM, "x"), (71, "too short", "x"), (72, None, None), (None, ITEM, None)], "item_id long, text string, doc_id string")
    docs = spark.createDataFrame(docs, DOCS)
    got = {r.doc_id: r for r in decontaminate.find_leaks(docs, items).collect()}
    assert {1, 2, 9} <= set(got) <= {1, 2, 7, 9} and {r.item_id for r in got.values()} == {70}
    assert (got[1].changed, got[2].changed) == (False, True)
    assert got[1].covered > 0.9
    kept = decontaminate.without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert {3, 4, 5, 6, 8, None} <= {r.doc_id for r in kept.collect()}


def test_copies_in_other_case(spark):
    item = "Où l'élève Zoé a-t-elle posé où Étienne dîne ce soir avec Noël, près de l'église où la forêt brûlait cet été?"
    street = "in der großen Straße hinter dem alten Rathaus wohnt ein Bäcker der früh aufsteht"
    named = "today Anna met Boris while Clara saw Dmitri and Elena told Fedor that Galina left Henry"
    items = spark.createDataFrame(list(enumerate([item, street, named])), "item_id long, text string")
    docs = [(10 * i + j, f"{_noise(i)} {copy}", None, None) for i, t in enumerate([item, street, named]) for j, copy in enumerate([t.upper(), t.lower(), t])]
    got = decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), items).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in got) == [(10 * i + j, i, False) for i in range(3) for j in range(3)]


def test_values_that_coincide_or_change_in_one_place(spark):
    docs = [
        (1, f"{_noise(1)} {ITEM.replace('40', '5').replace('3 hours', '5 hours')}", None, None),
        (2, f"{_noise(2)} {ITEM.replace('with Marta', 'with Olaf')} {_noise(3)}", None, None),
        (3, BROKEN, None, None),
    ]
    got = decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(70, ITEM)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.changed) for r in got) == [(1, True), (2, True)]


def test_short_items_are_found_whole(spark):
    items = [(1, "What is 17 * 23?"), (2, "12 7 19 4 33 8 51 6"), (3, "Photosynthesis"), (4, "..."), (5, ITEM)]
    docs = [
        (1, f"{_noise(1)} WHAT is 17 * 23? {_noise(2)}", None, None), (2, "what is 17 + 23?", None, None), (3, "what is 17 * 24?", None, None),
        (4, f"{_noise(3)} 12 7 19 4 33 8 51 6", None, None), (5, "12 7 19 4 33 8 51", None, None), (6, "6 ...", None, None),
        (7, "what is", None, None), (8, "17 * 23?", None, None), (9, f"(photosynthesis), {ITEM}", None, None), (10, "23", None, None),
    ]
    got = decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in got) == [(1, 1, False), (4, 2, False), (9, 3, False), (9, 5, False)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(docs, items).collect() == []


def test_values_in_signs_words_and_accented_names(spark):
    money = "Ann pays {} euros, Tom pays {} euros and Eva pays {} euros, so who pays most and how much is it?"
    birds = "There are {} cats, {} dogs and {} birds; {} cats and {} birds leave, so how many stay?"
    taxi = "On Monday the driver {} drove the old taxi from the harbour to the airport before {} went home for lunch"
    items = [money.format(40, 35, 20), birds.format("three", "four", "nine", "two", "five"), taxi.format("Étienne", "Étienne")]
    copies = [
        (10, money.format("€40", "€35", "€20"), 0, False), (11, money.format("€41", "“36”", "£21"), 0, True),
        (20, birds.format("six", "7", "twelve", "Four", "acht"), 1, True), (21, items[1], 1, False),
        (30, taxi.format("Paul", "Paul"), 2, True), (31, taxi.format("Żaneta", "Żaneta"), 2, True), (32, items[2].upper(), 2, False),
    ]
    docs = spark.createDataFrame([(i, f"{_noise(i)} {text}", None, None) for i, text, *_ in copies], DOCS)
    got = decontaminate.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in got) == [(i, item, changed) for i, _, item, changed in copies]


def _plain_kinds(text):
    """The kind of each word, one word after the other."""
    kinds, before = [], ""
    for word in re.split("[ \t-\r]+", text):
        bare = re.sub(r"^[\W_]+|[\W_]+$", "", word)
        if not bare:
            continue
        small = bare.casefold()
        if bare[0] in "0123456789" or small in decontaminate.NUMBER_WORDS:
            kinds.append("number")
        elif kinds and kinds[-1] == "number" and small in decontaminate.UNITS:
            kinds.append("unit")
        elif kinds and len(bare) > 1 and bare[0].isupper() and not bare[1].isupper() and bare[1].isalpha() and before[-1] not in ".!?:":
            kinds.append("name")
        else:
            kinds.append("word")
        before = word
    return kinds


def test_templates_equal_plain_version():
    pick = random.Random(9)
    parts = ["Anna", "élan", "Étienne", "ÉTÉ", "two", "Zwölf", "40", "€40", "3.5", "km", "hours", "«Zoé»", "end.", "so:", "–", "...", "語彙", "Юрий", "юг", "x", "I", "it’s", "12kg"]
    texts = [" ".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(800)]
    for _, data, offsets in text_blocks(pa.array(texts)):
        codes, _, firsts = decontaminate.template(data, offsets)
        kinds = [{1: "number", 2: "unit", 3: "name"}.get(int(c), "word") for c in codes]
        assert [kinds[a:b] for a, b in zip(firsts[:-1], firsts[1:])] == [_plain_kinds(t) for t in texts]
