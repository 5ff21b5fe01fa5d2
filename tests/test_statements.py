"""Check that every query with a reference SQL statement returns the same result as that statement."""

import pytest

from hooplake.catalog import all_queries
from hooplake.statements import has_statement
from tests.compare import assert_matches_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

ROUTED_BY_KEY_SIZE = [
    "below_median_players",
    "efficiency_season_change",
    "inefficient_minutes_share",
    "player_rolling_form",
    "silver_merge_reverts",
    "stat_version_intervals",
    "stream_silver_versions",
    "team_benchmark_gaps",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_league_data(spark, small_dir, name):
    original_conf = spark.conf.getAll
    assert_matches_statement(QUERIES[name](spark, small_dir), small_dir, name)
    assert spark.conf.getAll == original_conf
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    ), "nothing may live on executors alone"


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_matches_statement(QUERIES[name](spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize("name", ROUTED_BY_KEY_SIZE)
def test_matches_sql_with_groups_too_large_for_one_task(
    spark, odd_dir, tiny_tasks, name
):
    assert_matches_statement(QUERIES[name](spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize(
    "name",
    ["silver_batch", "gold_player_stats", "box_score_rule_checks", "game_results"],
)
def test_matches_sql_with_ansi_mode_disabled(spark, odd_dir, setting, name):
    with setting("spark.sql.ansi.enabled", False):
        assert_matches_statement(QUERIES[name](spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if has_statement(name):
        assert_matches_statement(result, empty_dir, name)
    else:
        assert result.count() == (name == "approx_distinct_counts")
