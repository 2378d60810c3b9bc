"""Runs that publish in one place: all outputs switch together, and failed runs change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantwatch import jobs
from plantwatch.operators import summaries
from plantwatch.plans import change_feed
from plantwatch.sources.tables import read_csv_lines
from tests.compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_changes_lead_from_one_summary_to_the_next(spark, odd_dir):
    silver = jobs.silver_table(spark, odd_dir)
    old, new = (summaries.equipment_summary(silver.where(c)) for c in ("voltage_v % 5 > 0 or equipment_id < 'EQ-05'", "voltage_v % 7 > 0 or equipment_id < 'EQ-05'"))
    changes = change_feed.table_changes(old, new, summaries.EQUIPMENT_KEYS).collect()
    applied = {tuple(r)[:2]: tuple(r) for r in old.collect()}
    for r in changes:
        key = (r.equipment_id, r.equipment_criticality)
        assert (r.change == "insert") == (key not in applied)
        if r.change == "delete":
            del applied[key]
        else:
            applied[key] = tuple(r[c] for c in new.columns)
    assert len({r.change for r in changes}) > 1
    assert_same_rows(applied.values(), rows(new))


def test_change_feed_job(spark, tmp_path, small_dir):
    store = str(tmp_path / "feed")
    changes = jobs.gold_change_feed(spark, small_dir, store)
    lines = read_csv_lines(spark, small_dir)
    first = lines.where(F.col("landed_at") < dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))
    before, after = ({tuple(r)[:2]: tuple(r)[2:] for r in summaries.equipment_summary(jobs._silver_from_lines(x)).collect()} for x in (first, lines))
    expected = [
        (*key, "update" if key in before else "insert", before.get(key, [None])[0], *row) for key, row in after.items() if before.get(key) != row
    ]
    assert_same_rows(rows(changes), expected)
    again = change_feed.refresh_with_changes(spark, jobs._silver_from_lines(lines), store)
    assert again.isEmpty()
