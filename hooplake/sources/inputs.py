"""Readers for the input tables, each stored as `<name>.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from hooplake.schemas import (
    PLAYER_RECORD_SCHEMA,
    STAT_RECORD_SCHEMA,
    VALUE_COLUMNS,
    to_ddl,
)

_REQUEST_LOG_SCHEMA = """
    request_id bigint, feed string, endpoint string, season int, run_date date, run_no int,
    page int, requested_at timestamp_ntz, http_status int, error string, body string"""

INPUT_SCHEMAS = {
    # Paginated API request/response logs for the daily runs and for a backfill.
    "api_pages": _REQUEST_LOG_SCHEMA,
    "backfill_pages": _REQUEST_LOG_SCHEMA,
    # An archive of a landing folder, one row per file.
    "landing_files": "file_path string, modified_at timestamp_ntz, content string",
    # Parsed snapshots pending ingestion.
    "stat_records": f"file_name string, snapshot_date date, record {STAT_RECORD_SCHEMA}",
    "player_records": f"file_name string, snapshot_date date, record {PLAYER_RECORD_SCHEMA}",
    # Versions stored by earlier loads, without their source keys and row hashes.
    "stat_history": f"{to_ddl(VALUE_COLUMNS)}, ingestion_date timestamp_ntz",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored versions of all stat lines."""
    return read_input(spark, data_dir, "stat_history")


def read_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the pending stat records and player records."""
    return read_input(spark, data_dir, "stat_records"), read_input(
        spark, data_dir, "player_records"
    )
