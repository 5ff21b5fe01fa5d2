"""Publish and incrementally refresh the gold season tables."""

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.clock import ingestion_timestamp
from hooplake.operators.joins import join_groups
from hooplake.operators.merge import merge_upsert
from hooplake.operators.quality import find_duplicate_keys
from hooplake.plans.gold.players import (
    PLAYER_COLUMNS,
    PLAYER_SEASON_KEY,
    build_player_rows,
    stat_totals,
    with_player_name,
)
from hooplake.plans.silver.versions import (
    get_current_lines_partitioned_by,
    find_affected_seasons,
)
from hooplake.schemas import SUMMED_STATS, to_ddl
from hooplake.sources.table import Table
from hooplake.workspace import materialize, create_small_df

log = logging.getLogger(__name__)

# Player schema plus the tracking columns that `refresh_player_table` uses for change detection.
TRACKED_PLAYER_COLUMNS = {
    **PLAYER_COLUMNS,
    "stat_totals": "array<bigint>",
    "newest_load": "timestamp_ntz",
}


def season_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> Table:
    """Return a table with the given `columns`, partitioned by season."""
    return Table(spark, path, to_ddl(columns), ["game_season"])


def report_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return duplicate `source_key` values with their row counts in `copies`.

    If any are found, write them to a new directory next to the table and log a warning.
    """
    schema = "source_key string, copies bigint"
    duplicates = find_duplicate_keys(df, ["source_key"])
    if not (example := duplicates.first()):
        return create_small_df(table.spark, [], schema)
    report_path = f"{table.path}_repeated_keys/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    duplicates.write.parquet(report_path)
    log.warning(
        "source keys such as %r occur more than once; all are listed in %s",
        example.source_key,
        report_path,
    )
    return table.spark.read.schema(schema).parquet(report_path)


def publish(table: Table, df: DataFrame) -> DataFrame:
    """Upsert `df` into `table` on `source_key` without deleting any rows.

    Duplicate keys are reported and skipped, leaving their existing rows unchanged.
    Returns the duplicate keys.
    """
    df = materialize(df)
    duplicate_keys = report_duplicate_keys(df, table)
    merge_upsert(
        table,
        df.join(duplicate_keys, "source_key", "left_anti"),
        ["source_key"],
        known_unique=True,
    )
    return duplicate_keys


def publish_in_two_runs(
    table: Table,
    history: DataFrame,
    first_run_at: datetime,
    build_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish data ingested before `first_run_at`, then the full `history`, and return the table.

    If the table has a `last_run` column, it records which run last upserted each key.
    """
    initial_history = history.filter(
        F.col("ingestion_date") < ingestion_timestamp(first_run_at)
    )
    for run_number, snapshot in enumerate([initial_history, history], start=1):
        publish(table, build_rows(snapshot).withColumn("last_run", F.lit(run_number)))
    return table.read()


def build_tracked_player_rows(history: DataFrame) -> DataFrame:
    """Build player-season rows with the `TRACKED_PLAYER_COLUMNS` schema."""
    lines = with_player_name(get_current_lines_partitioned_by(history, "player_id"))
    totals = stat_totals(
        lines, PLAYER_SEASON_KEY, F.max("ingestion_date").alias("newest_load")
    )
    return build_player_rows(
        totals, F.array(*SUMMED_STATS).alias("stat_totals"), "newest_load"
    )


def refresh_player_table(table: Table, history: DataFrame) -> DataFrame:
    """Recompute only the seasons affected by new loads and return the changed rows.

    `table` must have `TRACKED_PLAYER_COLUMNS`, and matches a full rebuild after the refresh. Unchanged
    season partitions are not rewritten. Loads must be appended to the history in ingestion timestamp order.
    """
    table.recover()
    if watermark := table.read().agg(F.max("newest_load")).first()[0]:
        affected_seasons, input_seasons = find_affected_seasons(
            history, F.col("ingestion_date") > ingestion_timestamp(watermark)
        )
        existing = table.read(affected_seasons)
        recomputed = table.within(
            build_tracked_player_rows(table.within(history, input_seasons)),
            affected_seasons,
        )
    else:
        existing = table.read()
        recomputed = build_tracked_player_rows(history)

    changes = materialize(
        join_groups(
            existing.selectExpr(*PLAYER_SEASON_KEY, "struct(*) AS before"),
            recomputed.selectExpr(*PLAYER_SEASON_KEY, "struct(*) AS after"),
            PLAYER_SEASON_KEY,
            "full",
        ).filter(
            "NOT (before.gp <=> after.gp AND before.stat_totals <=> after.stat_totals)"
        )
    )

    changed_seasons = table.partitions_of(changes)
    unchanged = join_groups(
        table.read(changed_seasons),
        changes.select(*PLAYER_SEASON_KEY),
        PLAYER_SEASON_KEY,
        "left_anti",
    )
    table.rewrite(
        changed_seasons,
        unchanged.unionByName(changes.filter("after IS NOT NULL").select("after.*")),
    )
    return changes.selectExpr(
        *PLAYER_SEASON_KEY,
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'updated' END AS change",
        "before.gp AS gp_before",
        "after.gp AS gp_after",
        "before.per AS per_before",
        "after.per AS per_after",
    )
