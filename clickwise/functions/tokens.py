"""Tokenizing text lines on the single space character.

Leading and inner empty tokens are kept and trailing ones dropped, so an empty line
gives one empty token and a line of only spaces gives none. Nothing else is split,
trimmed or case-folded: tabs, carriage returns and punctuation stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Array of the line's tokens (see the module notes)."""
    trimmed = F.rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))
