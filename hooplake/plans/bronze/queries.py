"""Download, snapshot and landing file queries over the request log and file archive in a data directory."""

from datetime import UTC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.documents import parse_page_envelope
from hooplake.operators.shape import ensure_parallelism
from hooplake.plans.bronze import files, pages
from hooplake.plans.bronze.snapshots import SnapshotStore
from hooplake.plans.silver.batch import flatten_records
from hooplake.sources.inputs import read_input
from hooplake.sources.landing import LandingFolder, route_files
from hooplake.sources.paged_api import PAGE_KEY, download, build_recorded_source
from hooplake.sources.replay import restore_files
from hooplake.workspace import new_scratch_path


def paged_api_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged download against the recorded responses, rate-limited and in parallel.

    Returns one row per requested page: its scheduled time, record count, whether it was skipped as
    failed, and the reason its download was aborted, if any.
    """
    return _replay_downloads(read_input(spark, data_dir, "api_pages"))


def backfill_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a rerun of long backfill downloads, handling bursts of rejected requests and growing or invalid totals."""
    return pages.plan_rerun(read_input(spark, data_dir, "backfill_pages"))


def bronze_land_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stats pages as raw snapshots per season and day, and read their records back."""
    return _land_and_read_records(spark, data_dir, "stats").select(
        "feed",
        "season",
        "snapshot_date",
        "id",
        "player_id",
        "game_id",
        "team_id",
        "min",
        "pts",
    )


def bronze_land_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the players pages as one raw snapshot per day, and read their records back."""
    return _land_and_read_records(spark, data_dir, "players").select(
        "feed",
        "snapshot_date",
        "id",
        "first_name",
        "last_name",
        "team_id",
        "team_full_name",
    )


def failed_page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed request, its failure reason, and whether a rerun recovered the page."""
    return pages.failed_pages(read_input(spark, data_dir, "api_pages"))


def download_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download received all expected pages."""
    return pages.summarize_completeness(read_input(spark, data_dir, "api_pages"))


def missing_page_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing page ranges for each incomplete download."""
    return pages.missing_pages(read_input(spark, data_dir, "api_pages"))


def landing_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landed file to its dataset based on the file name."""
    return route_files(read_input(spark, data_dir, "landing_files")).selectExpr(
        "file_path",
        "dataset",
        "date(modified_at) AS landed_on",
        "bigint(octet_length(content)) AS n_bytes",
    )


def landing_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing folder and read its pending stat files as one dataset, skipping corrupt files."""
    fields = [
        "id",
        "min",
        "pts",
        "fg_pct",
        "game_id",
        "game_season",
        "game_time",
        "player_id",
        "player_last_name",
    ]
    return _read_pending_records(spark, data_dir, "stats").select(
        "file_path", *fields, "team_full_name"
    )


def landing_player_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing folder and read its pending player lists as one dataset, skipping corrupt files."""
    fields = ["id", "first_name", "last_name", "position", "team_id", "team_full_name"]
    return _read_pending_records(spark, data_dir, "players").select(
        "file_path", *fields
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the pending stat files."""
    return files.detect_schema_drift(
        ensure_parallelism(read_input(spark, data_dir, "landing_files")), "stats"
    )


def _replay_downloads(request_log: DataFrame) -> DataFrame:
    last_requested_at = request_log.agg(F.max("requested_at")).first()[0]
    start = (
        last_requested_at.replace(tzinfo=UTC).timestamp() if last_requested_at else 0.0
    )
    replay_log = download(
        request_log, build_recorded_source(request_log), not_before=start
    )
    return replay_log.withColumn("records", parse_page_envelope()["data"]).selectExpr(
        *PAGE_KEY,
        "requested_at",
        "http_status",
        "zeroifnull(array_size(records)) AS n_records",
        "records IS NULL AS skipped",
        "download_failure",
    )


def _read_pending_records(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    landing = LandingFolder(spark, new_scratch_path(spark, "landing"))
    restore_files(read_input(spark, data_dir, "landing_files"), landing)
    return flatten_records(
        files.scan_pending(
            landing, dataset, new_scratch_path(spark, "unreadable-files")
        )
    )


def _land_and_read_records(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    store = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    store.land(read_input(spark, data_dir, "api_pages"), [dataset])
    return flatten_records(store.read(dataset))
