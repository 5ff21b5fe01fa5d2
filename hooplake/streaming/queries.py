"""Run the streaming jobs against a replay of the tables in a data folder.

Input is delivered in several batches (waves). The stream stops after each wave and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hooplake.operators.ranking import first_per_key
from hooplake.plans.gold.players import PLAYER_SEASON_KEY
from hooplake.plans.silver.history import get_history_table
from hooplake.schemas import STAT_RECORD_SCHEMA
from hooplake.sources.inputs import read_history, read_input, read_snapshots
from hooplake.sources.landing import LandingFolder
from hooplake.sources.replay import (
    TableReplay,
    assign_chronological_wave,
    restore_files,
    assign_scattered_wave,
)
from hooplake.streaming import ingest, seasons
from hooplake.streaming.control import drain_stream, build_stateful_session
from hooplake.workspace import run_concurrently, new_scratch_path

WAVES = 3

# Use bulk mode up to this many waves, where rescanning earlier waves costs only a few passes over the input.
MAX_BULK_WAVES = 5


def stream_ingest_once(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Ingest each landed stat file exactly once and summarize the raw table by source file."""
    folder = new_scratch_path(spark, "ingest")
    archive = read_input(spark, data_dir, "landing_files")
    landing = LandingFolder(spark, f"{folder}/landing")
    file_wave = assign_chronological_wave(archive, num_waves, "modified_at", "SECOND")
    for wave in range(num_waves):
        restore_files(archive.filter(file_wave == wave), landing)
        drain_stream(
            ingest.ingest_files(landing, "stats", f"{folder}/raw", f"{folder}/progress")
        )
    raw = spark.read.schema(f"file_path string, record {STAT_RECORD_SCHEMA}").parquet(
        f"{folder}/raw"
    )
    return raw.groupBy("file_path").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("record.id").alias("n_ids"),
        F.sum("record.pts").alias("total_pts"),
    )


def stream_silver_versions(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Join the stat and player streams into a history table and return one row per version hash."""
    folder = new_scratch_path(spark, "versions")
    stat_records, player_records = read_snapshots(spark, data_dir)

    def build_chronological_replay(records: DataFrame, name: str) -> TableReplay:
        wave = assign_chronological_wave(
            records, num_waves, "snapshot_date", "DAY", "record.id"
        )
        return TableReplay(records, wave, f"{folder}/{name}")

    stats, players = run_concurrently(
        spark,
        lambda: build_chronological_replay(stat_records, "stats"),
        lambda: build_chronological_replay(player_records, "players"),
    )
    history = get_history_table(spark, f"{folder}/history")
    session = build_stateful_session(spark)
    writer = ingest.store_versions(
        stats.stream(session), players.stream(session), history, f"{folder}/progress"
    )
    _replay_waves(writer, num_waves, stats, players)
    versions = history.read().select("hashed", "id", "source_key", "ingestion_date")
    return first_per_key(
        versions, ["hashed"], [F.asc_nulls_last("id"), F.asc("source_key")]
    )


def stream_player_gold(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Return the live player stats after replaying the full history out of order."""
    folder = new_scratch_path(spark, "live-players")
    replay = _build_shuffled_replay(
        read_history(spark, data_dir).select(*seasons.PLAYER_INPUT_COLUMNS),
        num_waves,
        folder,
    )
    player_stats = seasons.build_live_player_stats(
        replay.stream(build_stateful_session(spark)),
        folder,
        bulk=num_waves <= MAX_BULK_WAVES,
    )
    _replay_waves(player_stats.writer(), num_waves, replay)
    return player_stats.read().select(*PLAYER_SEASON_KEY, "gp", "mpg", "ppg", "per")


def stream_team_wins(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Return the live standings after replaying the full history out of order."""
    folder = new_scratch_path(spark, "live-standings")
    replay = _build_shuffled_replay(
        read_history(spark, data_dir).select(*seasons.GAME_INPUT_COLUMNS),
        num_waves,
        folder,
    )
    standings = seasons.live_standings(
        replay.stream(build_stateful_session(spark)), folder
    )
    _replay_waves(standings.writer(), num_waves, replay)
    return standings.read().select("game_season", "team_id", "wins", "losses")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Replay the request log and return per-minute request counts, failures and rate limit violations."""
    folder = new_scratch_path(spark, "fetch-health")
    replay = TableReplay(
        read_input(spark, data_dir, "api_pages"),
        assign_scattered_wave(num_waves, "request_id"),
        f"{folder}/input",
    )
    health_table = ingest.get_health_table(spark, f"{folder}/health")
    _replay_waves(
        ingest.monitor_requests(
            replay.stream(build_stateful_session(spark)),
            health_table,
            f"{folder}/progress",
        ),
        num_waves,
        replay,
    )
    return health_table.read().drop("day")


def _build_shuffled_replay(
    history: DataFrame, num_waves: int, folder: str
) -> TableReplay:
    return TableReplay(
        history,
        assign_scattered_wave(num_waves, "id", "ingestion_date"),
        f"{folder}/input",
    )


def _replay_waves(
    writer: DataStreamWriter, num_waves: int, *replays: TableReplay
) -> None:
    for wave in range(num_waves):
        for replay in replays:
            replay.deliver(wave)
        drain_stream(writer)
