"""Reference SQL for the batch jobs, one file per job, as stated results to test against.

Each file is plain SQL over views named after the input tables (``click_events``,
``click_log_lines``, ``text_lines``, ``number_feed``) and spells out, row by row and
without any distribution tricks, what the job of the same name returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
