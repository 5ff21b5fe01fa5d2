"""Streaming jobs for file ingestion, record versioning and download health monitoring."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hooplake.functions.documents import parse_page_envelope
from hooplake.functions.keys import digest
from hooplake.operators.merge import merge_upsert
from hooplake.operators.ranking import first_per_key
from hooplake.operators.shape import union_batches
from hooplake.operators.skew import deduplicate_within_batches
from hooplake.operators.staging import ROW, StagedRows
from hooplake.plans.silver.batch import (
    STAT_COLUMNS,
    to_history_rows,
    extract_player_teams,
    cast_stat_records,
)
from hooplake.sources.landing import LandingFolder, explode_file_records, parse_files
from hooplake.sources.table import Table
from hooplake.workspace import COMPACT_PARQUET_OPTIONS, IterationState

# Players with this fraction of a batch's stats are hot keys, salted across this many shards to reduce join skew.
HOT_KEY_FRACTION = 0.01
SHARDS_PER_PLAYER = 8


def ingest_files(
    landing: LandingFolder, dataset: str, raw_path: str, checkpoint: str
) -> DataStreamWriter:
    """Append each new file's complete records and its `file_path` to a raw table exactly once.

    The checkpoint tracks processed files, so they do not need to be moved or deleted.
    """
    records = explode_file_records(
        parse_files(landing.arrivals(dataset), [dataset]), dataset
    )
    return records.writeStream.format("parquet").options(
        path=raw_path, checkpointLocation=checkpoint
    )


def join_stats_with_players(
    stats: DataFrame, players: DataFrame, shards: int = SHARDS_PER_PLAYER
) -> DataFrame:
    """Join stat and player records on snapshot date and player ID to produce history rows.

    Stats for hot player keys are salted across `shards` shards, and their player records are replicated to each.
    """
    typed_stats = cast_stat_records(stats).filter("player_id IS NOT NULL")
    hot_player_ids = typed_stats.stat.freqItems(
        ["player_id"], HOT_KEY_FRACTION
    ).first()[0]
    shard_count = F.when(F.col("player_id").isin(hot_player_ids), shards).otherwise(1)
    salted_stats = deduplicate_within_batches(typed_stats).withColumn(
        "shard", F.pmod(F.hash(*STAT_COLUMNS), shard_count)
    )
    salted_teams = (
        extract_player_teams(players)
        .distinct()
        .withColumn("shard", F.explode(F.sequence(F.lit(0), shard_count - 1)))
    )
    return to_history_rows(
        salted_stats.join(
            salted_teams.hint("shuffle_hash"), ["snapshot_date", "player_id", "shard"]
        )
    )


def store_versions(
    stats: DataFrame,
    players: DataFrame,
    history: Table,
    checkpoint: str,
    shards: int = SHARDS_PER_PLAYER,
) -> DataStreamWriter:
    """Join two streams with `join_stats_with_players` and append each new version to the history once.

    Each stream must arrive in ascending date order. The join must buffer a full day of records,
    too many for per-key state store writes, so they are kept in a table under `checkpoint`.
    """
    date_exprs = ["snapshot_date", "unix_date(snapshot_date) AS day"]
    records = union_batches(
        [
            stats.selectExpr(*date_exprs, "true AS is_stat", "record AS stat"),
            players.selectExpr(*date_exprs, "false AS is_stat", "record AS listing"),
        ]
    )
    schema = records.selectExpr("*", "0L AS batch_id").schema
    buffer_table = Table(history.spark, f"{checkpoint}/records", schema, ["batch_id"])
    staging_state = IterationState(
        history.spark, "arrived-versions", COMPACT_PARQUET_OPTIONS
    )

    def join_and_append(batch_df: DataFrame, batch_id: int) -> None:
        buffer_table.recover()
        buffer_table.rewrite(
            [(batch_id,)], batch_df.withColumn("batch_id", F.lit(batch_id))
        )
        if joined_dfs := _join_new_records(buffer_table.read(), batch_id, shards):
            _append_new_versions(
                history, StagedRows(union_batches(joined_dfs), staging_state)
            )

    return records.writeStream.foreachBatch(join_and_append).option(
        "checkpointLocation", checkpoint
    )


def _join_new_records(
    buffered_records: DataFrame, batch_id: int, shards: int
) -> list[DataFrame]:
    """Join new stats to all player records so far, and earlier stats to new player records. Skip unaffected days."""
    is_new = F.col("batch_id") == batch_id
    is_earlier = F.col("batch_id") < batch_id

    def collect_days(records: DataFrame) -> tuple[set[int], set[int]]:
        rows = records.select("is_stat", "day").dropna().distinct().collect()
        return {day for is_stat, day in rows if is_stat}, {
            day for is_stat, day in rows if not is_stat
        }

    def join_records(
        stat_filter: Column, player_filter: Column, days: set[int]
    ) -> DataFrame:
        records = buffered_records.filter(F.col("day").isin(days))
        stats = records.filter(stat_filter & F.col("is_stat")).selectExpr(
            "snapshot_date", "stat AS record"
        )
        players = records.filter(player_filter & ~F.col("is_stat")).selectExpr(
            "snapshot_date", "listing AS record"
        )
        return join_stats_with_players(stats, players, shards)

    stat_days, player_days = collect_days(buffered_records.filter(is_new))
    earlier_stat_days, _ = collect_days(
        buffered_records.filter(is_earlier & F.col("day").isin(player_days))
    )
    join_specs = [
        (is_new, is_new | is_earlier, stat_days),
        (is_earlier, is_new, earlier_stat_days),
    ]
    return [
        join_records(stat_filter, player_filter, days)
        for stat_filter, player_filter, days in join_specs
        if days
    ]


def _append_new_versions(history: Table, staged: StagedRows) -> None:
    if not staged.count:
        return
    history.recover()
    key_columns = [digest(), "id", "source_key", "ingestion_date"]
    existing_keys = history.read().select(*key_columns).hint("merge")
    # Keep distinct same-day rows that share a digest, consistent with the batch load.
    is_duplicate = F.expr(
        """new.digest = old.digest AND (
            old.ingestion_date < new.ingestion_date OR (old.id <=> new.id AND old.source_key = new.source_key))"""
    )
    date_rank = F.rank().over(Window.partitionBy("digest").orderBy("ingestion_date"))
    new_keys = (
        staged.rows.select(*key_columns, ROW)
        .alias("new")
        .join(existing_keys.alias("old"), is_duplicate, "left_anti")
    )
    earliest_keys = new_keys.withColumn("_day", date_rank).filter("_day = 1")
    history.append(
        staged.pick(
            first_per_key(earliest_keys, ["digest", "id", "source_key"], [F.asc(ROW)])
        )
    )


def get_health_table(spark: SparkSession, path: str) -> Table:
    """Return the table maintained by `monitor_requests`, partitioned by day."""
    columns = "minute_start timestamp_ntz, n_requests bigint, n_throttled bigint, n_failed bigint, over_limit boolean"
    return Table(spark, path, f"{columns}, day date", ["day"])


def monitor_requests(
    requests: DataFrame,
    health_table: Table,
    checkpoint: str,
    calls_per_minute: int = 60,
) -> DataStreamWriter:
    """Count total, throttled and failed requests per clock minute, and flag minutes over the rate limit.

    There is no watermark, so late data is never dropped. State is one small row per minute regardless
    of traffic. Batches upsert totals rather than increments, so replaying a batch is idempotent.
    """
    minute_start = F.expr(
        "timestampadd(MINUTE, 60 * hour(requested_at) + minute(requested_at), to_timestamp_ntz(date(requested_at)))"
    )
    minute_counts = (
        requests.groupBy(minute_start.alias("minute_start"))
        .agg(
            F.count("*").alias("n_requests"),
            F.expr("count_if(http_status = 429) AS n_throttled"),
            F.count_if(parse_page_envelope().isNull()).alias("n_failed"),
        )
        .selectExpr(
            "*",
            f"n_requests > {calls_per_minute} AS over_limit",
            "date(minute_start) AS day",
        )
    )
    updates = IterationState(health_table.spark, "updated-minutes")

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        merge_upsert(
            health_table, updates.advance(batch_df), ["minute_start"], known_unique=True
        )

    return (
        minute_counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
