"""Chats folded, rendered and read back. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib

from clickwise.llm import chat

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string, reset string"
TURNS = "conv_id long, turn long, role string, text string, segments string"


def test_deltas_edits_and_regenerations(spark):
    log = [
        (1, 1, 1, "delta", "user", "Hi"), (1, 2, 2, "delta", "assistant", "Hel"), (1, 3, 2, None, "assistant", "lo"),
        (1, 4, 3, "delta", "user", "old question"), (1, 5, 2, "regenerate", "assistant", None),
        (1, 7, 2, "delta", "assistant", "morning"), (1, 6, 2, "delta", "assistant", "Good "),
        (2, 1, 1, "delta", "user", "frist"), (2, 2, 1, "edit", "user", "first"), (2, 3, 2, "delta", None, None),
    ]
    got = chat.final_messages(spark.createDataFrame([(*e, None) for e in log], EVENTS)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "user", "Hi"), (1, 2, "assistant", "Good morning"), (2, 1, "user", "first"), (2, 2, "", "")]


def test_digests_equal_the_given_turns(spark):
    odd = ["\\### Assistant: </turn> ok", "</turn>\n<turn>user\n", "\\e \\b \\\\n", "", None, "日本 é 😀\n\n", "a" * 70_000, "\\", "$1 \\1 (", "x</turn"]
    rows = [(c, i, ["user", "assistant", "sys\ntem\\n", None][(i + c) % 4], t) for c in range(4) for i, t in enumerate(odd)]
    rows += [(9, 0, "assistant", "twice"), (9, 0, "assistant", "twice"), (9, None, "user", "no turn")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame([(*r, "x") for r in rows], TURNS)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {r[0] for r in rows}
    for c, r in got.items():
        turns = sorted((x for x in rows if x[0] == c), key=lambda x: (x[1] is not None, x[1]))
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns))
        loss = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_empty_table(spark):
    assert chat.conversation_digests(spark.createDataFrame([], TURNS)).collect() == []
