"""What changed from one snapshot day to the next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hooplake.functions.keys import hash_row
from hooplake.workspace import materialize_as_parquet


def diff_snapshots(stats: DataFrame) -> DataFrame:
    """The stat ids that were added, removed or changed since their season's previous snapshot."""
    # Fingerprints stand in for the records, which keeps the shuffles narrow.
    records = stats.select(
        F.col("record.game.season").alias("game_season"),
        F.col("snapshot_date").alias("day"),
        F.col("record.id").alias("id"),
        F.unhex(hash_row(["record"], null_safe=True)).alias("variant"),
    ).filter("id IS NOT NULL AND game_season IS NOT NULL")

    # Each day is the newer side of one comparison and the older side of the next. Written down, this
    # calendar is known to be small, so the records are not shuffled by season and day to meet it.
    day_before = F.lag("snapshot_date").over(
        Window.partitionBy("game_season").orderBy("snapshot_date")
    )
    comparisons = materialize_as_parquet(
        records.select("game_season", F.col("day").alias("snapshot_date"))
        .distinct()
        .withColumn("previous_date", day_before)
        .filter("previous_date IS NOT NULL")
        .withColumn("day", F.explode(F.array("snapshot_date", "previous_date"))),
        "snapshot-days",
    )
    compared_id = ["game_season", "snapshot_date", "previous_date", "id"]
    change = """CASE
        WHEN NOT bool_or(in_older) THEN 'added'
        WHEN NOT bool_or(in_newer) THEN 'removed'
        WHEN bool_or(in_older != in_newer) THEN 'changed'
    END AS change"""
    return (
        records.join(comparisons, ["game_season", "day"])
        .groupBy(*compared_id, "variant")
        .agg(
            F.expr("bool_or(day = previous_date) AS in_older"),
            F.expr("bool_or(day = snapshot_date) AS in_newer"),
        )
        .groupBy(*compared_id)
        .agg(F.expr(change))
        .filter("change IS NOT NULL")
    )


def compute_team_stints(players: DataFrame) -> DataFrame:
    """Each player's unbroken runs of listed days with one team, numbered in date order."""
    listed_days = (
        players.filter("record.id IS NOT NULL")
        .groupBy(F.col("record.id").alias("player_id"), "snapshot_date")
        .agg(F.min("record.team.id").alias("team_id"))
    )
    # A player now has one row per day, however often the lists repeat them.
    by_day = Window.partitionBy("player_id").orderBy("snapshot_date")
    moved = ~F.lag("team_id").over(by_day).eqNullSafe(F.col("team_id"))
    return (
        listed_days.withColumns(
            {
                "begins": (F.row_number().over(by_day) == 1) | moved,
                "last_day": F.lead("snapshot_date").over(by_day).isNull(),
            }
        )
        .withColumn("spell_no", F.count_if("begins").over(by_day).cast("int"))
        .groupBy("player_id", "spell_no", "team_id")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            F.bool_or("last_day").alias("is_latest"),
        )
    )
