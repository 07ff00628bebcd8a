"""The deduplicating stream: what a micro-batch leaves as state."""

from __future__ import annotations

from datetime import datetime, timedelta

from clickwise.sources.tables import CLICK_SCHEMA
from clickwise.streaming import dedup


def test_state_keeps_recent_ids_without_holding_the_batch(spark, tmp_path, monkeypatch):
    start = datetime(2024, 3, 4)
    rows = [(i, i % 20, "u", "/", 0, start + timedelta(minutes=i)) for i in range(30)]
    batch, held = spark.createDataFrame(rows, CLICK_SCHEMA), []
    monkeypatch.setattr(type(batch), "persist", lambda self, *_: held.append(self) or self)
    dedup.process_batch(batch, 0, str(tmp_path / "state"), str(tmp_path / "out"), "10 minutes")
    state = spark.read.schema(dedup.STATE_SCHEMA).parquet(str(tmp_path / "state" / "v=0"))
    assert sorted(r.event_id for r in state.collect()) == sorted(i % 20 for i in range(19, 30))
    assert dedup.read_kept(spark, str(tmp_path / "out")).count() == 30
    assert not held
