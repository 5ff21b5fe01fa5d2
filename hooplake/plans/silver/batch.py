"""Transform nested snapshot records into history table rows.

Inputs have a `snapshot_date` column and a nested `record` column.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.clock import ingestion_timestamp, utc_to_local
from hooplake.functions.keys import build_composite_key, hash_row
from hooplake.operators.joins import enrich
from hooplake.operators.ranking import first_per_key
from hooplake.operators.shape import conform_schema, flatten_nested
from hooplake.operators.skew import route_by_key_size
from hooplake.schemas import HISTORY_COLUMNS, VALUE_COLUMNS

STAT_COLUMNS = {
    name: type_
    for name, type_ in VALUE_COLUMNS.items()
    if name != "team_full_name_current"
}


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten `record` into one column per leaf field, named by its path within the record."""
    return flatten_nested(records.select("*", "record.*").drop("record"))


def cast_stat_records(stats: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Conform stat records to the history's column names and types, keeping `snapshot_date` and `carry` columns."""
    flattened = flatten_records(stats).selectExpr(
        "snapshot_date", *STAT_COLUMNS, *carry
    )
    return conform_schema(flattened, STAT_COLUMNS)


def extract_player_teams(players: DataFrame) -> DataFrame:
    """Extract the player's team as of `snapshot_date` from each player record."""
    return players.selectExpr(
        "snapshot_date",
        "CAST(record.id AS STRING) AS player_id",
        "record.team.full_name AS team_full_name_current",
    )


def with_source_key(versions: DataFrame) -> DataFrame:
    """Add `source_key`, the business key shared by all versions of a stat line."""
    return versions.withColumn(
        "source_key", build_composite_key("player_id", "game_id")
    )


def with_key_and_hash(versions: DataFrame) -> DataFrame:
    """Add `source_key` and `hashed`, the row hash that identifies the version."""
    return with_source_key(versions).withColumn(
        "hashed", hash_row([*VALUE_COLUMNS, "source_key"])
    )


def to_history_rows(
    enriched_stats: DataFrame,
    at: datetime | None = None,
    zone: str = "UTC",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the source key, row hash and ingestion timestamp to typed stats.

    The timestamp defaults to midnight UTC on the snapshot date. Pass `at` if a day may be loaded more
    than once, so that versions from the later load count as newer. The timestamp is stored as local
    time in `zone`; all loads into the same history table must use the same time zone.
    """
    ingestion_ts = (
        ingestion_timestamp(at, zone)
        if at
        else utc_to_local(F.col("snapshot_date").cast("timestamp_ntz"), zone)
    )
    return (
        with_key_and_hash(enriched_stats)
        .withColumn("ingestion_date", ingestion_ts)
        .selectExpr(*HISTORY_COLUMNS, *carry)
    )


def build_batch(
    stats: DataFrame,
    players: DataFrame,
    at: datetime | None = None,
    how: str = "inner",
    zone: str = "UTC",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build typed, deduplicated history rows enriched with each player's team on the snapshot date.

    Stats for players missing from that day's snapshot are dropped unless `how` is "left".
    Deduplication reuses the join's partitioning, so the stats are shuffled once. Only hot keys are
    deduplicated before the join, so heavily duplicated records collapse before any shuffle. `carry`
    lists additional columns of `stats` to pass through.
    """
    join_keys = ["snapshot_date", "player_id"]
    typed_stats = cast_stat_records(stats, carry)
    # Avoid a broadcast join: Spark greatly underestimates the size of fields projected from nested, compressed records.
    teams = extract_player_teams(players).hint("shuffle_hash")
    enriched_stats = route_by_key_size(
        typed_stats.filter("player_id IS NOT NULL") if how == "inner" else typed_stats,
        join_keys,
        lambda df: enrich(df, teams, join_keys, how).distinct(),
        lambda df: enrich(df.distinct(), teams, join_keys, how),
    )
    return to_history_rows(enriched_stats, at, zone, carry)


def build_backlog_batch(
    stats: DataFrame, players: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Build one history row per stat ID across snapshots, using its latest record and the player's latest team.

    Ties within the latest snapshot are broken by the smallest row hash. All rows form a single load,
    timestamped with `at` or the current time. Each row also keeps its record's `snapshot_date`.
    """
    player_teams = (
        extract_player_teams(players).filter("player_id IS NOT NULL").distinct()
    )
    latest_dates = player_teams.groupBy("player_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    latest_teams = player_teams.join(
        latest_dates, ["player_id", "snapshot_date"], "left_semi"
    ).selectExpr("player_id", "team_full_name_current", "true AS listed")
    # Keep unmatched players until after deduplication, so an older record cannot replace an unmatched latest one.
    enriched_stats = with_key_and_hash(
        cast_stat_records(stats)
        .filter("id IS NOT NULL")
        .join(latest_teams, "player_id", "left")
    )
    sort_order = [
        F.desc("snapshot_date"),
        F.desc_nulls_last("listed"),
        F.asc("hashed"),
        F.asc("source_key"),
    ]
    return (
        first_per_key(enriched_stats, ["id"], sort_order)
        .filter("listed")
        .withColumn("ingestion_date", ingestion_timestamp(at))
        .selectExpr(*HISTORY_COLUMNS, "snapshot_date")
    )
