"""The data lake layers under one root, and the daily pipeline that refreshes them.

    <root>/requests/             log of page requests and responses
    <root>/bronze/               gzipped raw snapshots and the failed page log
    <root>/silver/history/       every version of every stat line
    <root>/gold/player_stats/    player-season table
    <root>/gold/team_stats/      team-season table
    <root>/gold/published/       checkpoint of the history state published by each run

Stages communicate only through storage, and each is idempotent. After a failure at any point,
rerun the same date.
"""

import json
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.operators.joins import join_groups
from hooplake.plans.bronze.snapshots import SnapshotStore
from hooplake.plans.gold.games import get_top_teams
from hooplake.plans.gold.players import PLAYER_COLUMNS, player_season_stats
from hooplake.plans.gold.publish import publish, season_table
from hooplake.plans.gold.teams import (
    LEAGUE_OVERALL,
    LEAGUE_TOP_FIVE,
    TEAM_COLUMNS,
    team_season_stats,
)
from hooplake.plans.reports.players import filter_below_median
from hooplake.plans.silver.batch import build_batch
from hooplake.plans.silver.history import LoadReport, get_history_table, merge_loads
from hooplake.plans.silver.versions import find_affected_seasons
from hooplake.sources.inputs import INPUT_SCHEMAS
from hooplake.sources.landing import PROCESSED, REFUSED
from hooplake.sources.storage import Storage
from hooplake.sources.table import Partition, Table
from hooplake.workspace import run_concurrently, create_small_df


class Lake:
    """The data lake layers under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._published = f"{root}/gold/published"
        self.request_log = Table(
            spark, f"{root}/requests", INPUT_SCHEMAS["api_pages"], ["run_date"]
        )
        self.snapshots = SnapshotStore(spark, f"{root}/bronze", compressed=True)
        self.history = get_history_table(spark, f"{root}/silver/history")
        self.player_stats = season_table(
            spark, f"{root}/gold/player_stats", PLAYER_COLUMNS
        )
        self.team_stats = season_table(spark, f"{root}/gold/team_stats", TEAM_COLUMNS)

    def load_snapshots(
        self, snapshot_date: date, ingested_at: datetime | None = None
    ) -> list[LoadReport]:
        """Merge a date's pending snapshots into the history as one load, then archive them."""
        stats, players = (
            self.snapshots.read(name).filter(F.col("snapshot_date") == snapshot_date)
            for name in ("stats", "players")
        )
        reports = merge_loads(self.history, build_batch(stats, players, ingested_at))
        self.snapshots.archive(
            snapshot_date,
            PROCESSED if all(report.accepted for report in reports) else REFUSED,
        )
        return reports

    def publish_season_tables(self) -> None:
        """Recompute and upsert the seasons that have changed since the last complete run, if any.

        The history is append-only, so changed files identify changed seasons. Seasons that share a game
        with them are rebuilt too, as are team seasons whose top five changed because of a new team name.
        For all other seasons, only the columns that identify games and teams are read.
        """
        self.history.recover()
        runs = self._storage.folder_names(self._published)
        last_state = (
            json.loads(
                self._storage.read_text(f"{self._published}/{runs[-1]}/state.json")
            )
            if runs
            else {}
        )
        file_stats = [
            [*season, *usage] for season, usage in self.history.usage().items()
        ]
        if not (
            changed_seasons := _find_changed_seasons(
                file_stats, last_state.get("files", [])
            )
        ):
            return
        history = self.history.read()

        def rebuild(
            table: Table,
            seasons: set[Partition],
            transform: Callable[[DataFrame], DataFrame],
        ) -> None:
            input_seasons = seasons
            if len(seasons) < len(file_stats):
                seasons, input_seasons = find_affected_seasons(
                    history, table.belongs_in(seasons)
                )
            publish(
                table,
                table.within(transform(table.within(history, input_seasons)), seasons),
            )

        def rebuild_teams() -> list[list]:
            cohort = [
                list(team)
                for team in get_top_teams(history)
                .select("game_season", "team_full_name")
                .collect()
            ]
            top_five = create_small_df(
                self._spark, cohort, "game_season int, team_full_name string"
            )
            changed_cohort_seasons = _find_changed_seasons(
                cohort, last_state.get("cohort", [])
            )
            rebuild(
                self.team_stats,
                changed_seasons | changed_cohort_seasons,
                partial(team_season_stats, cohort=top_five),
            )
            return cohort

        rebuild_players = partial(
            rebuild, self.player_stats, changed_seasons, player_season_stats
        )
        _, cohort = run_concurrently(self._spark, rebuild_players, rebuild_teams)
        staging_dir = self._storage.working_folder(f"{self._published}_drafts")
        self._storage.write_text(
            f"{staging_dir}/state.json",
            json.dumps({"files": file_stats, "cohort": cohort}),
        )
        self._storage.move(
            staging_dir, f"{self._published}/{int(runs[-1]) + 1 if runs else 0:08}"
        )

    def watch_list(self, season: int) -> DataFrame:
        """Return a season's below-median players, with team, league and top-five points per game."""
        teams = self.team_stats.read([(season,)])
        benchmarks = teams.groupBy("game_season").agg(
            F.max(
                F.when(F.col("team_full_name") == LEAGUE_OVERALL, F.col("ppg"))
            ).alias("league_ppg"),
            F.max(
                F.when(F.col("team_full_name") == LEAGUE_TOP_FIVE, F.col("ppg"))
            ).alias("top5_ppg"),
        )
        team_ppg = teams.selectExpr(
            "team_full_name AS team_full_name_current", "ppg AS team_ppg"
        )
        players = filter_below_median(self.player_stats.read([(season,)])).join(
            team_ppg, "team_full_name_current", "left"
        )
        return join_groups(players, benchmarks, ["game_season"], "left").drop(
            "game_season"
        )


def refresh(
    spark: SparkSession,
    root: str,
    run_date: date,
    request_log: DataFrame | None = None,
    ingested_at: datetime | None = None,
) -> list[LoadReport]:
    """Run the pipeline for one date: land its pages, load them, and update the season tables.

    Earlier dates that were landed but never loaded are processed first. Without a `request_log`, the run
    starts from the snapshots already landed. The load for `run_date` is timestamped `ingested_at`,
    which defaults to midnight.
    """
    lake = Lake(spark, root)
    if request_log is not None:
        lake.snapshots.land(request_log.filter(F.col("run_date") == run_date))
    reports = []
    for snapshot_date in lake.snapshots.pending_days():
        if snapshot_date <= run_date:
            reports += lake.load_snapshots(
                snapshot_date, ingested_at if snapshot_date == run_date else None
            )
    lake.publish_season_tables()
    return reports


def _find_changed_seasons(current: list[list], previous: list[list]) -> set[Partition]:
    """Return the seasons whose entries differ between the two lists. Each entry starts with its season."""
    return {entry[:1] for entry in set(map(tuple, current)) ^ set(map(tuple, previous))}
