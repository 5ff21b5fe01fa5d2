"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from hooplake.catalog import all_queries
from hooplake.operators.ordering import with_row_number
from hooplake.operators.skew import (
    MAX_GROUP_ROWS_KEY,
    BucketedTable,
    deduplicate_within_batches,
)
from hooplake.plans.gold.players import (
    PLAYER_COLUMNS,
    compute_stats_for_season,
    player_season_stats,
)
from hooplake.plans.gold.publish import season_table
from hooplake.plans.reports.players import get_roster_efficiency
from hooplake.plans.silver.versions import get_current_lines_partitioned_by
from hooplake.sources.inputs import read_history
from tests.compare import rows
from tests.plans import get_exchange_columns
from tests.samples import history, line

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "name",
    [
        "qualified_players",
        "player_split_stats",
        "player_rolling_form",
        "team_game_totals",
    ],
)
def test_deduplication_and_aggregation_share_one_shuffle(
    spark, small_dir, plan_of, name
):
    assert plan_of(QUERIES[name](spark, small_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["latest_stat_lines", "game_results", "season_top_teams", "season_leaders"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of, name):
    assert re.search(
        r"Exchange hash.*\n.*WindowGroupLimit.*Partial",
        plan_of(QUERIES[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["silver_batch", "team_vs_benchmarks", "snapshot_diff", "score_reconciliation"],
)
def test_core_jobs_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, small_dir, plan_of, setting, name
):
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|Broadcast",
            plan_of(QUERIES[name](spark, small_dir)),
        )


def test_fingerprint_blind_spots_query_shuffles_stats_and_fingerprints_once_each(
    spark, small_dir, plan_of, setting
):
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        shuffles = get_exchange_columns(
            plan_of(QUERIES["fingerprint_blind_spots"](spark, small_dir), "formatted")
        )
    assert sum("pts" in columns for columns in shuffles) == 1
    assert [columns for columns in shuffles if "player_id" not in columns] == [
        {"digest", "source_key", "variant"}
    ]


def test_unused_nested_fields_are_pruned(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["silver_batch"](spark, small_dir), "formatted")
    assert (
        "ReadSchema: struct<snapshot_date:date,record:struct<id:bigint,team:struct<full_name:string>>>"
        in plan
    )
    assert "height_feet" not in plan


def test_report_uses_partition_pruning_and_predicate_pushdown(
    spark, small_dir, plan_of, tmp_path
):
    table = season_table(spark, str(tmp_path / "players"), PLAYER_COLUMNS)
    table.create(player_season_stats(read_history(spark, small_dir)))
    plan = plan_of(get_roster_efficiency(table.read(), 2023, "Team 1"), "formatted")
    assert re.search(r"PartitionFilters: .*game_season#\d+ = 2023", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThan\(mpg,2.0\).*EqualTo\(team_full_name_current,Team 1\)",
        plan,
    )


@pytest.mark.parametrize(
    "name", ["qualified_players", "active_player_summary", "team_vs_benchmarks"]
)
def test_single_season_report_pushes_season_filter_to_stat_scans(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir), "formatted")
    scans = re.findall(r"Scan parquet.*?ReadSchema: \S+", plan, re.DOTALL)
    stat_scans = [
        scan for scan in scans if re.search(r"ReadSchema: \S*(min|pts):int", scan)
    ]
    assert stat_scans and all(
        "EqualTo(game_season,2023)" in scan for scan in stat_scans
    )


def test_single_season_report_excludes_line_reassigned_to_another_season(spark):
    versions = history(
        spark, line(1, 1), line(1, 2), line(1, 2, load=2, game_season=None)
    )
    assert rows(compute_stats_for_season(versions, 2023), "game_season", "gp") == [
        (2023, 1)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "below_median_players",
        "deviation_thresholds",
        "efficiency_season_change",
        "team_benchmark_gaps",
    ],
)
def test_no_join_is_shuffled_by_season_alone(spark, medium_dir, plan_of, setting, name):
    with setting("spark.sql.autoBroadcastJoinThreshold", "8k"):
        plan = plan_of(QUERIES[name](spark, medium_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.fixture
def hot_player(spark, setting):
    """Yield a skewed DataFrame of 30,000 versions, a third of which belong to one player."""
    with setting(MAX_GROUP_ROWS_KEY, 1000), setting(
        "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        yield spark.range(30_000).selectExpr(
            "IF(id % 3 = 0, 0, id) AS player_id",
            "id AS game_id",
            "id",
            "0 AS ingestion_date",
        )


def test_current_lines_distribute_hot_key_across_partitions(hot_player):
    lines = get_current_lines_partitioned_by(hot_player, "player_id")
    assert lines.count() == 30_000
    assert get_max_partition_size(lines) < 5000


def test_row_number_window_distributes_hot_key_across_partitions(hot_player):
    numbered_df = with_row_number(hot_player, ["player_id"], [F.asc("game_id")], "n")
    correctly_numbered_df = numbered_df.where("player_id = 0 AND n = game_id / 3 + 1")
    assert correctly_numbered_df.count() == 10_000
    assert get_max_partition_size(correctly_numbered_df) < 5000


def test_bucketed_join_avoids_reshuffling_table_and_distributes_hot_key(
    hot_player, plan_of, setting
):
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        joined_df = BucketedTable(hot_player, ["player_id"]).join(
            hot_player.select("player_id").distinct()
        )
        assert re.search(
            r"SortMergeJoin.*\n.*Sort .*\n.*Filter.*\n.*FileScan.*Bucketed: true",
            plan_of(joined_df),
        )
        assert joined_df.count() == 30_000
        assert get_max_partition_size(joined_df) < 10_000


def test_deduplicate_within_batches_does_not_shuffle(spark, plan_of):
    deduped_df = deduplicate_within_batches(
        spark.range(0, 8000, 1, 4).selectExpr("IF(id % 2 = 0, 'a', NULL) AS x")
    )
    assert (
        sorted(map(str, (row.x for row in deduped_df.collect())))
        == ["None"] * 4 + ["a"] * 4
    )
    assert "Exchange" not in plan_of(deduped_df)
