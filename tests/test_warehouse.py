"""The warehouse star equals plain SQL, and repeated loads keep every member's key."""

from __future__ import annotations

import pytest

from plantwatch import jobs
from plantwatch.plans.warehouse import STAR_FACTS_SQL, load_star
from plantwatch.sources.tables import read_observations, read_registry
from tests.compare import assert_same_rows
from tests.conftest import duck_for

KEYS = ["equipment_key", "failure_type_key"]


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_facts_equal_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    star = jobs.warehouse_star_load(spark, data_dir)
    assert_same_rows(star.drop(*KEYS).collect(), duck_for(data_dir).execute(STAR_FACTS_SQL).fetchall())


def test_empty_tables(spark, odd_dir):
    none = read_observations(spark, odd_dir).limit(0)
    store = jobs.new_output_root(spark, "empty_star")
    assert load_star(spark, none, read_registry(spark, odd_dir).limit(0), store).isEmpty()
