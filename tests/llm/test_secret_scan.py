"""Secrets found against plain pattern search. All credentials are made up for the test."""

from __future__ import annotations

import random
import re
import zlib

from clickwise.llm import secret_scan

SCHEMA = "doc_id long, text string, secrets string, n_chars long"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)


def _expected(text):
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[2])))


def _checked(body: str) -> str:
    value, digits = zlib.crc32(body.encode()), ""
    while len(digits) < 6:
        value, rest = divmod(value, 62)
        digits = secret_scan._BASE62[rest] + digits
    return "ghp_" + body + digits


def test_random_texts_equal_plain_search():
    pick = random.Random(3)
    parts = ["password", "PassWD", "secret", "token", "api_key", "APIKEY", "apikey=", '"', "'", " ", "  ", ":", "=", "AKIA", "akia", "ABCD1234", "0123456789abcdef", "ſecret", "İ", "K", "日本", "\n", "x.y/z+", "beef"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randrange(1, 14)))
        assert secret_scan.find_secrets(text) == _expected(text), text


def test_only_right_checksums_are_reported():
    good = _checked("aB3" * 10)
    assert secret_scan.find_secrets(f"use {good} now") == [(4, 44, "checked")]
    assert secret_scan.find_secrets(f"use {good[:-1]}{'1' if good[-1] != '1' else '2'} now") == []


def test_masking_keeps_clean_rows(spark):
    rows = [(1, "my token = abcdefghijklmnop!", "s", 28), (2, "clean", "s", 5), (3, None, None, None), (None, "", "s", 0), (2, "clean", "s", 5)]
    got = secret_scan.mask_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert tuple(got[0]) == (1, "my [assign]!", "s", 12)
    assert [tuple(r) for r in got[1:]] == rows[1:]
    found = secret_scan.scan_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [len(r.secrets) for r in found] == [1, 0, 0, 0, 0]


def test_empty_table(spark):
    assert secret_scan.scan_texts(spark.createDataFrame([], SCHEMA)).collect() == []
