"""Audits of pending snapshots: data that a load would reject, drop or fail to detect as changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.casts import lenient_cast
from hooplake.functions.keys import digest
from hooplake.operators.quality import require_unique, summarize_uniqueness
from hooplake.plans.silver.batch import build_batch
from hooplake.schemas import PERCENTAGES, SUMMED_STATS, VALUE_COLUMNS


def check_id_uniqueness(
    stats: DataFrame, players: DataFrame, stop_on_repeats: bool = False
) -> DataFrame:
    """Report whether stat ids are unique within each snapshot date's load.

    With `stop_on_repeats`, raises RepeatedKeyError instead of reporting a failure.
    """
    batch = build_batch(stats, players).selectExpr(
        "date(ingestion_date) AS snapshot_date", "id"
    )
    if stop_on_repeats:
        require_unique(batch, ["snapshot_date", "id"])
    uniqueness = summarize_uniqueness(
        batch, ["id"], by=["snapshot_date"]
    ).withColumnRenamed("n_keys", "n_ids")
    dates = stats.select("snapshot_date").distinct()
    return dates.join(uniqueness, "snapshot_date", "left").fillna(
        {"n_rows": 0, "n_ids": 0, "is_unique": True}
    )


def count_cast_failures(stats: DataFrame) -> DataFrame:
    """Count non-null raw values and how many become null when cast, per snapshot date and stat field."""
    fields = (*SUMMED_STATS, *PERCENTAGES)
    raw = stats.select("snapshot_date", "record.*")
    raw_types = dict(raw.dtypes)
    counts = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count(name).alias("n_given"),
            F.count(lenient_cast(name, raw_types[name], VALUE_COLUMNS[name])).alias(
                "n_kept"
            ),
        )
        for name in fields
    ]
    return (
        raw.groupBy("snapshot_date")
        .agg(F.array(*counts).alias("fields"))
        .selectExpr("snapshot_date", "inline(fields)")
        .selectExpr(
            "snapshot_date", "field_name", "n_given", "n_given - n_kept AS n_lost"
        )
        .withColumn("lost_share", F.try_divide("n_lost", "n_given"))
    )


def find_unmatched_players(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Return players with stats who are missing from that day's player list, with their `next_listed` date."""
    stat_counts = stats.groupBy(
        "snapshot_date", F.col("record.player.id").alias("player_id")
    ).agg(
        F.count("*").alias("n_records"),
        F.count_distinct("record.game.id").alias("n_games"),
    )
    # Each player's set is bounded to one entry per snapshot date, even if the lists contain duplicates.
    listed_dates = players.groupBy(F.col("record.id").alias("player_id")).agg(
        F.collect_set("snapshot_date").alias("listed_on")
    )
    return (
        stat_counts.join(listed_dates, "player_id", "left")
        .filter("array_contains(listed_on, snapshot_date) IS NOT TRUE")
        .selectExpr(
            *stat_counts.columns,
            "array_min(filter(listed_on, day -> day > snapshot_date)) AS next_listed",
        )
    )


def find_row_hash_collisions(versions: DataFrame) -> DataFrame:
    """Return row hashes shared by different rows, which can hide a correction from change detection."""
    # Rows with the same hash have the same concatenated string and differ only in column boundaries.
    # Null flags and string lengths identify those boundaries, so the values need not be shuffled.
    boundary_exprs = ", ".join(
        (
            f"coalesce(octet_length({name}), -1)"
            if type_ == "string"
            else f"isnull({name})"
        )
        for name, type_ in VALUE_COLUMNS.items()
    )
    # Repartition first: nearly all hashes in a task are distinct, so map-side aggregation would only sort and spill.
    return (
        versions.select(
            digest(), "source_key", F.expr(f"xxhash64({boundary_exprs}) AS variant")
        )
        .repartition("digest")
        .groupBy("digest")
        .agg(
            F.min("source_key").alias("source_key"),
            F.count_distinct("variant").alias("n_variants"),
            F.count("*").alias("n_rows"),
        )
        .filter("n_variants > 1")
        .selectExpr(
            "lower(hex(digest)) AS hashed", "source_key", "n_variants", "n_rows"
        )
    )
