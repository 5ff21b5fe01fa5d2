"""Tests for how the streaming queries handle late data, corrections and restarts."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hooplake.plans.silver.history import get_history_table
from hooplake.sources.landing import LandingFolder
from hooplake.sources.replay import TableReplay
from hooplake.sources.table import Table
from hooplake.streaming import corrections, ingest, seasons
from hooplake.streaming.control import drain_stream, build_stateful_session
from tests.compare import rows
from tests.samples import (
    make_input_df,
    line,
    listing,
    midnight,
    make_page_body,
    request_log,
    make_scoreline,
    make_snapshot,
    stat,
)


@pytest.fixture
def replay(spark, tmp_path):
    """Return a factory that builds a TableReplay of an input table from one list of rows per batch."""

    def build_replay(table_name, *batches):
        batch_col = {"stat_history": "game_time", "api_pages": "error"}.get(
            table_name, "file_name"
        )
        tagged_rows = [
            {**row, batch_col: str(batch_id)}
            for batch_id, batch in enumerate(batches)
            for row in batch
        ]
        return TableReplay(
            make_input_df(spark, table_name, tagged_rows),
            F.col(batch_col),
            str(tmp_path / table_name),
        )

    return build_replay


@pytest.fixture
def drain_and_stop_after(monkeypatch):
    """Return a helper that runs a stream and fails it after a table write, before the checkpoint commit."""

    def run_until_failure(writer, method_name):
        original_write = getattr(Table, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, method_name, write_then_fail)
            drain_stream(writer)

    return run_until_failure


def test_stateful_session_inherits_config_without_modifying_parent(spark, setting):
    join_format_key = "spark.sql.streaming.join.stateFormatVersion"
    with setting("spark.sql.shuffle.partitions", 5000), setting(join_format_key, 2):
        session = build_stateful_session(spark)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert session.conf.get(join_format_key) == "2"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    (tmp_path / "in" / "processed").mkdir(parents=True)
    landing = LandingFolder(spark, str(tmp_path / "in"))
    first = {"a-season.json": 1, "b[1]-season.json": 2, "_c+%41-season.json": 3}
    later = {"d-season-10:30.json": 4}
    for files in (
        {},
        {**first, "processed/season.json": 8, "notes:old.txt": 9},
        {},
        later,
    ):
        for file_name, stat_id in files.items():
            (tmp_path / "in" / file_name).write_text(json.dumps([stat(stat_id)]))
        drain_stream(
            ingest.ingest_files(
                landing, "stats", str(tmp_path / "raw"), str(tmp_path / "progress")
            )
        )
    assert rows(
        spark.read.parquet(str(tmp_path / "raw")), "file_path", "record.id"
    ) == sorted((first | later).items())


def test_corrections_replace_earlier_versions_after_restart(
    replay, drain_and_stop_after, tmp_path
):
    versions = replay(
        "stat_history",
        [
            line(1, 1, load=2, pts=10),
            line(2, 1, load=2, game_season=None),
            line(3, 1),
            line(4, 1),
        ],
        [
            line(1, 1, load=1, pts=99),
            line(2, 1, load=3),
            line(3, 1, load=2, pts=None),
            line(4, 2, pts=2),
        ],
    )
    live_stats = seasons.build_live_player_stats(
        versions.stream(), str(tmp_path / "live")
    )
    columns = ["player_id", "game_season", "gp", "ppg"]
    versions.deliver(0)
    drain_stream(live_stats.writer())
    assert set(rows(live_stats.read(), *columns)) == {
        ("1", 2023, 1, 10),
        ("2", None, 1, 22),
        ("3", 2023, 1, 22),
        ("4", 2023, 1, 22),
    }

    versions.deliver(1)
    drain_and_stop_after(live_stats.writer(), "rewrite")
    drain_stream(live_stats.writer())
    assert set(rows(live_stats.read(), *columns)) == {
        ("1", 2023, 1, 10),
        ("2", 2023, 1, 22),
        ("3", 2023, 1, None),
        ("4", 2023, 2, 12),
    }


@pytest.mark.parametrize("group_rows", [7, 100_000])
def test_bulk_mode_applies_corrections_without_state_store(
    replay, drain_and_stop_after, setting, tmp_path, group_rows
):
    versions = replay(
        "stat_history",
        [
            *(line(1, 1, load=n, pts=n) for n in range(2, 11)),
            line(2, 1, game_season=None),
            line(3, None),
            line(4, 1),
        ],
        [
            line(1, 1, pts=99),
            line(2, 1, load=3),
            line(3, None, load=2, pts=None),
            line(4, 1),
            line(4, 2, pts=2),
        ],
    )
    live_stats = seasons.build_live_player_stats(
        versions.stream(), str(tmp_path / "live"), bulk=True
    )
    with setting("spark.hooplake.maxGroupRows", group_rows):
        versions.deliver(0)
        drain_stream(live_stats.writer())
        versions.deliver(1)
        drain_and_stop_after(live_stats.writer(), "rewrite")
        drain_stream(live_stats.writer())
    assert rows(live_stats.read(), "player_id", "game_season", "gp", "sum_pts") == [
        ("1", 2023, 1, 10),
        ("2", 2023, 1, 22),
        ("3", 2023, 0, 0),
        ("4", 2023, 2, 24),
    ]
    assert not (tmp_path / "live" / "progress" / "state").exists()
    with pytest.raises(ValueError, match="bulk=True"):
        seasons.build_live_player_stats(
            versions.stream(), str(tmp_path / "live")
        ).writer()


def test_batch_updates_only_its_own_keys_and_increments_are_compacted(
    replay, tmp_path, monkeypatch, setting
):
    monkeypatch.setattr(corrections, "FOLD_FROM_BATCHES", 8)
    batches = [
        [line(1, game), line(2, game), line(2, game - 1, load=2, pts=0)]
        for game in range(1, 21)
    ]
    versions = replay("stat_history", *batches)
    live_stats = seasons.build_live_player_stats(
        versions.stream(), str(tmp_path / "live")
    )
    original_read, read_calls = Table.read, []
    with monkeypatch.context() as patch, setting("spark.sql.shuffle.partitions", 1):
        patch.setattr(
            Table,
            "read",
            lambda *args: read_calls.append("fold") or original_read(*args),
        )
        query = live_stats.writer().start()
        for batch_id in range(len(batches)):
            versions.deliver(batch_id)
            query.processAllAvailable()
        query.stop()
    progress = [batch for batch in query.recentProgress if batch.numInputRows]
    assert [
        (batch.numInputRows, batch.stateOperators[0].numRowsUpdated)
        for batch in progress
    ] == [(3, 3)] * 20
    assert read_calls == ["fold"] * 2
    assert sorted(live_stats.increments.partitions()) == [
        (15,),
        (16,),
        (17,),
        (18,),
        (19,),
    ]
    assert rows(live_stats.read(), "player_id", "gp", "ppg") == [
        ("1", 20, 22),
        ("2", 21, 22 / 21),
    ]


def test_skewed_join_key_is_spread_across_partitions_from_first_batch(spark, setting):
    stats_df = make_input_df(
        spark, "stat_records", make_snapshot(1, *(stat(n, game=n) for n in range(800)))
    )
    players_df = make_input_df(spark, "player_records", make_snapshot(1, listing(1)))
    with setting("spark.sql.adaptive.enabled", False), setting(
        "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        joined_df = ingest.join_stats_with_players(stats_df, players_df, shards=32)
        partition_counts = rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(n for (n,) in partition_counts) == 800
    assert max(partition_counts) < (250,)


def test_score_correction_retracts_previous_result(replay, tmp_path):
    batches = [
        [line(1, 1), line(2, 1)],
        [line(2, 1, load=2, **make_scoreline("1", 90, "2", 100))],
        [line(1, 1, load=3, game_status="Halftime")],
    ]
    versions = replay("stat_history", *batches)
    standings = seasons.live_standings(versions.stream(), str(tmp_path / "live"))
    for batch_id, expected in enumerate(
        [[("1", 1, 0), ("2", 0, 1)], [("1", 0, 1), ("2", 1, 0)], []]
    ):
        versions.deliver(batch_id)
        drain_stream(standings.writer())
        assert rows(standings.read(), "team_id", "wins", "losses") == expected


def test_stats_join_late_players_without_duplicates_after_restart(
    spark, replay, drain_and_stop_after, tmp_path
):
    stats = replay(
        "stat_records",
        [*make_snapshot(1, stat(1), stat(1)), *make_snapshot(5, stat(1))],
        make_snapshot(5, stat(2)),
    )
    players = replay(
        "player_records",
        [],
        [*make_snapshot(1, listing(1), listing(1)), *make_snapshot(5, listing(1))],
    )
    history = get_history_table(spark, str(tmp_path / "history"))
    writer = ingest.store_versions(
        stats.stream(), players.stream(), history, str(tmp_path / "progress")
    )
    stats.deliver(0)
    drain_stream(writer)
    assert history.read().isEmpty()

    stats.deliver(1)
    players.deliver(1)
    drain_and_stop_after(writer, "append")
    drain_stream(writer)
    assert rows(history.read(), "id", "ingestion_date") == [
        ("1", midnight(1)),
        ("2", midnight(5)),
    ]


def test_records_join_across_batches_without_state_store(spark, replay, tmp_path):
    stats = replay(
        "stat_records",
        make_snapshot(1, stat(1), stat(2, player=2)),
        make_snapshot(1, stat(1), stat(3)),
    )
    players = replay(
        "player_records",
        make_snapshot(1, listing(1)),
        make_snapshot(1, listing(1, team=2), listing(2)),
    )
    history = get_history_table(spark, str(tmp_path / "history"))
    writer = ingest.store_versions(
        stats.stream(), players.stream(), history, str(tmp_path / "progress")
    )
    for batch_id in range(2):
        stats.deliver(batch_id)
        players.deliver(batch_id)
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert rows(history.read(), "id", "team_full_name_current") == [
        ("1", "Team 1"),
        ("1", "Team 2"),
        ("2", "Team 1"),
        ("3", "Team 1"),
        ("3", "Team 2"),
    ]


def test_late_request_is_counted_once_and_exceeds_rate_limit(
    spark, replay, drain_and_stop_after, tmp_path
):
    success = {"requested_at": midnight(1), "body": make_page_body([])}
    log = request_log(
        *[success] * 60,
        {**success, "requested_at": midnight(30)},
        {**success, "http_status": 429},
    )
    requests = replay("api_pages", log[:-1], log[-1:])
    health = ingest.get_health_table(spark, str(tmp_path / "health"))
    writer = ingest.monitor_requests(
        requests.stream(), health, str(tmp_path / "progress")
    )
    requests.deliver(0)
    drain_stream(writer)
    assert not health.read().filter("over_limit").count()

    requests.deliver(1)
    drain_and_stop_after(writer, "rewrite")
    drain_stream(writer)
    assert rows(health.read().drop("day")) == [
        (midnight(1), 61, 1, 1, True),
        (midnight(30), 1, 0, 0, False),
    ]
