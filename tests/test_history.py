"""Tests for building batches and merging them into the history table under each merge policy."""

from datetime import datetime

import pytest

from hooplake.operators.quality import DuplicateKeyError
from hooplake.plans.audits.loads import check_id_uniqueness
from hooplake.plans.silver.batch import build_backlog_batch, build_batch
from hooplake.plans.silver.history import (
    validate_loads,
    get_history_table,
    merge_backlog,
    merge_loads,
    merge_loads_with_quarantine,
    merge_loads_with_reverts,
)
from hooplake.sources.table import Table
from tests.compare import rows
from tests.plans import get_exchange_columns, get_plan_text
from tests.samples import make_input_df, listing, midnight, make_snapshot, stat

REVERTED_STATS_BY_DAY = {
    1: [stat(1, pts=10)],
    2: [stat(1, pts=12)],
    3: [stat(1, pts=10)],
}


@pytest.fixture
def history(spark, tmp_path):
    return get_history_table(spark, str(tmp_path / "history"))


@pytest.fixture
def appended_plans(history, monkeypatch):
    """Capture the query plan of each DataFrame appended to the history table."""
    original_append, plans = Table.append, []

    def record_and_append(table, df):
        if table is history:
            plans.append(get_plan_text(df))
        original_append(table, df)

    monkeypatch.setattr(Table, "append", record_and_append)
    return plans


@pytest.fixture
def nothing_is_small(setting):
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def snapshots(spark, stats_by_day, listed=(listing(1),)):
    stats = [
        row
        for day_number, records in stats_by_day.items()
        for row in make_snapshot(day_number, *records)
    ]
    players = [
        row for day_number in stats_by_day for row in make_snapshot(day_number, *listed)
    ]
    return make_input_df(spark, "stat_records", stats), make_input_df(
        spark, "player_records", players
    )


def batch(spark, stats_by_day):
    return build_batch(*snapshots(spark, stats_by_day))


def test_build_batch_deduplicates_after_casting(spark):
    batch_df = batch(spark, {1: [stat(1, min="07"), stat(1, min="7.5")]})
    assert rows(batch_df, "id", "min", "source_key") == [("1", 7, "1|1")]


def test_build_batch_drops_unmatched_players_unless_left_joined_and_accepts_timestamp(
    spark,
):
    inputs = snapshots(spark, {1: [stat(1), stat(2, player=2)]})
    assert rows(build_batch(*inputs), "id") == [("1",)]
    ingested_at = datetime(2024, 5, 1, 12, 30)
    batch_df = build_batch(*inputs, at=ingested_at, how="left")
    assert rows(batch_df, "id", "team_full_name_current", "ingestion_date") == [
        ("1", "Team 1", ingested_at),
        ("2", None, ingested_at),
    ]


def test_player_listed_with_two_teams_fails_id_uniqueness_check(spark):
    inputs = snapshots(
        spark, {1: [stat(1)]}, listed=[listing(1, team=1), listing(1, team=2)]
    )
    assert rows(check_id_uniqueness(*inputs), "n_rows", "n_ids", "is_unique") == [
        (2, 1, False)
    ]
    with pytest.raises(DuplicateKeyError):
        check_id_uniqueness(*inputs, stop_on_repeats=True)


def test_load_report_counts_duplicates_and_null_hashes(spark):
    valid_df = batch(spark, {1: [stat(1), stat(2, season=2022)]})
    null_hash_df = valid_df.filter("id = '2'").replace(
        valid_df.filter("id = '2'").first().hashed, None
    )
    (report,) = validate_loads(valid_df.union(valid_df).union(null_hash_df))
    assert (report.n_rows, report.n_ids, report.accepted) == (5, 2, False)
    assert (report.repeated_rows, report.repeated_hashes, report.null_hashes) == (
        2,
        2,
        1,
    )


def test_merge_stores_each_version_once_and_is_idempotent(spark, history):
    for _ in range(2):
        merge_loads(history, batch(spark, REVERTED_STATS_BY_DAY))
        assert rows(history.read(), "ingestion_date", "pts") == [
            (midnight(1), 10),
            (midnight(2), 12),
        ]


def test_rejected_load_writes_nothing_and_does_not_block_later_loads(
    spark, history, caplog
):
    stats_by_day = {1: [stat(1), stat(None), stat(None, pts=1)], 2: [stat(1)]}
    assert [
        report.accepted for report in merge_loads(history, batch(spark, stats_by_day))
    ] == [False, True]
    assert rows(history.read(), "id", "ingestion_date") == [("1", midnight(2))]
    assert "refused" in caplog.text


def test_quarantine_stores_full_conflicting_rows_and_is_idempotent(
    spark, history, tmp_path
):
    quarantine = get_history_table(spark, str(tmp_path / "quarantine"))
    batch_df = batch(
        spark,
        {
            1: [stat(1, ast=3, blk=None), stat(1, ast=None, blk=3), stat(2)],
            2: [stat(1), stat(2)],
        },
    )
    outcomes_df = merge_loads_with_quarantine(history, quarantine, batch_df)
    assert [
        outcome for *_, outcome in rows(outcomes_df, "ingestion_date", "id", "outcome")
    ] == [
        "quarantined",
        "quarantined",
        "inserted",
        "inserted",
        "known",
    ]
    merge_loads_with_quarantine(history, quarantine, batch_df)
    assert rows(history.read(), "id") == [("1",), ("2",)]
    assert rows(quarantine.read(), "ast", "blk") == [(3, None), (None, 3)]


def test_merge_with_reverts_stores_reverts_and_is_idempotent(spark, history):
    initial_df = batch(
        spark, {day_number: REVERTED_STATS_BY_DAY[day_number] for day_number in (1, 2)}
    )
    assert rows(merge_loads_with_reverts(history, initial_df), "pts", "is_revert") == [
        (10, False),
        (12, False),
    ]
    assert rows(
        merge_loads_with_reverts(history, batch(spark, REVERTED_STATS_BY_DAY)),
        "pts",
        "is_revert",
    ) == [(10, True)]
    assert merge_loads_with_reverts(history, initial_df).isEmpty()
    assert [pts for _, pts in rows(history.read(), "ingestion_date", "pts")] == [
        10,
        12,
        10,
    ]


def test_backlog_keeps_latest_record_without_falling_back_to_older_versions(
    spark, history
):
    stats_by_day = {
        1: [stat(1, pts=1), stat(2), stat(3, pts=3)],
        2: [stat(1, pts=2), stat(2, player=9)],
    }
    merge_backlog(history, build_backlog_batch(*snapshots(spark, stats_by_day)))
    assert rows(history.read(), "id", "pts") == [("1", 2), ("3", 3)]
    assert history.read().select("ingestion_date").distinct().count() == 1


def test_backlog_after_team_change_adds_version_with_later_ingestion_date(
    spark, history
):
    merge_loads(history, batch(spark, {1: [stat(1)]}))
    merge_backlog(
        history,
        build_backlog_batch(
            *snapshots(spark, {1: [stat(1)]}, [listing(1, team=2)]), midnight(9)
        ),
    )
    assert rows(history.read(), "ingestion_date", "team_full_name_current") == [
        (midnight(1), "Team 1"),
        (midnight(9), "Team 2"),
    ]


def test_merge_detects_existing_hash_across_seasons(spark, history, tmp_path):
    same_hash_record = {
        **stat(1),
        "game": {**stat(1)["game"], "period": 2023, "season": None},
    }
    merge_loads(history, batch(spark, {1: [stat(1)]}))
    merge_loads(history, batch(spark, {2: [same_hash_record]}))
    quarantine = get_history_table(spark, str(tmp_path / "quarantine"))
    assert rows(
        merge_loads_with_quarantine(
            history, quarantine, batch(spark, {3: [same_hash_record]})
        ),
        "outcome",
    ) == [("known",)]
    assert rows(history.read(), "game_season") == [(2023,)]


def test_build_batch_shuffles_stats_once(spark, nothing_is_small):
    assert (
        sum(
            "pts" in columns
            for columns in get_exchange_columns(
                get_plan_text(batch(spark, REVERTED_STATS_BY_DAY))
            )
        )
        == 1
    )


def test_build_batch_deduplicates_skewed_and_unskewed_player_keys(spark, tiny_tasks):
    records = [
        *[stat(1)] * 20,
        stat(2),
        *[stat(3, player=2)] * 2,
        *[stat(4, player=None)] * 20,
    ]
    inputs = snapshots(spark, {1: records}, [listing(1), listing(2)])
    assert rows(build_batch(*inputs), "id") == [("1",), ("2",), ("3",)]
    assert rows(build_batch(*inputs, how="left"), "id") == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]


def test_merge_with_quarantine_inserts_without_shuffling_stats(
    spark, history, tmp_path, appended_plans, nothing_is_small
):
    merge_loads_with_quarantine(
        history,
        get_history_table(spark, str(tmp_path / "quarantine")),
        batch(spark, REVERTED_STATS_BY_DAY),
    )
    assert not any(
        "pts" in columns for columns in get_exchange_columns(*appended_plans)
    )
    assert rows(history.read(), "pts") == [(10,), (12,)]


def test_merge_with_reverts_avoids_shuffling_stats_and_pushes_down_date_filter(
    spark, history, appended_plans
):
    merge_loads(
        history,
        batch(
            spark,
            {day_number: REVERTED_STATS_BY_DAY[day_number] for day_number in (1, 2)},
        ),
    )
    inserted_df = merge_loads_with_reverts(
        history, batch(spark, {3: REVERTED_STATS_BY_DAY[3]})
    )
    assert not any(
        "pts" in columns for columns in get_exchange_columns(get_plan_text(inserted_df))
    )
    assert "EqualTo(ingestion_date,2024-01-03" in appended_plans[-1]
    assert rows(inserted_df, "pts", "is_revert") == [(10, True)]


def test_merge_does_not_shuffle_stats_or_hex_hashes(
    spark, history, appended_plans, nothing_is_small
):
    merge_loads(history, batch(spark, {1: REVERTED_STATS_BY_DAY[1]}))
    merge_loads(history, batch(spark, REVERTED_STATS_BY_DAY))
    assert not any(
        {"pts", "hashed"} & columns
        for plan in appended_plans
        for columns in get_exchange_columns(plan)
    )
    assert rows(history.read(), "pts") == [(10,), (12,)]


def test_player_listings_and_stored_hashes_are_not_broadcast(
    spark, history, appended_plans
):
    batch_df = batch(spark, REVERTED_STATS_BY_DAY)
    assert not get_exchange_columns(get_plan_text(batch_df), "BroadcastExchange")
    for _ in range(2):
        merge_loads(history, batch_df)
    assert not any(
        {"hashed", "digest"} & columns
        for columns in get_exchange_columns(appended_plans[-1], "BroadcastExchange")
    )
