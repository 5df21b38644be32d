"""Revised window counts: a first count when the window closes, then updates from late rows."""

from datetime import datetime, timedelta, timezone
from kerbside.session import fresh_folder
from kerbside.sources import tables
from kerbside.streaming.revisions import read_revisions, revise_counts

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_first_then_updated_then_dropped(spark):
    table, steps = fresh_folder(spark, "revisions"), []

    def add(*seconds, batch=None):
        """Count made-up rows of one key at the given event times; ``batch`` replays an earlier one."""
        rows = spark.createDataFrame([("k", BASE + timedelta(seconds=s)) for s in seconds], "key string, ts timestamp")
        if batch is None:
            steps.append(seconds)
        revise_counts(rows, table, len(steps) - 1 if batch is None else batch, "key", "ts", size="10 seconds", slide="10 seconds", lateness="10 seconds")
        return sorted((int((r.window_start.replace(tzinfo=timezone.utc) - BASE).total_seconds()), r.revision, r["count"], r.tag)
                      for r in read_revisions(spark, table).collect())

    assert add() == []
    assert add(1, 4) == []
    first = [(0, 0, 2, "first")]
    assert add(12) == first
    assert add(12, batch=2) == first
    updated = first + [(0, 1, 3, "updated")]
    assert add(5) == updated
    assert add(5, batch=3) == updated
    closed = updated + [(10, 0, 1, "first")]
    assert add(31) == closed
    assert add(6, 9.5) == closed  # too late for the window
    late = sorted(closed + [(10, 1, 2, "updated")])
    assert add(31, 41, 12) == late  # just in time for its window, though a later row comes with it
    assert add(60) == late + [(30, 0, 2, "first"), (40, 0, 1, "first")]
