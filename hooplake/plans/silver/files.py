"""Daily ingestion of JSON files from a landing folder."""

from datetime import date, datetime

from pyspark.sql import functions as F

from hooplake.plans.silver.batch import build_batch
from hooplake.plans.silver.extras import expand_extras, with_extras
from hooplake.plans.silver.history import LoadReport, merge_loads
from hooplake.sources.landing import (
    PROCESSED,
    REFUSED,
    UNREADABLE,
    LandingFolder,
    feeds_dataset,
    explode_file_records,
    parse_files,
)
from hooplake.sources.table import Table
from hooplake.workspace import materialize_as_parquet


def load_landed_files(
    landing: LandingFolder,
    history: Table,
    snapshot_date: date,
    at: datetime | None = None,
    zone: str = "UTC",
    keep_extras: bool = False,
) -> list[LoadReport]:
    """Load pending files as the snapshot for `snapshot_date`, then move them to status subfolders.

    Each file is read once. Files are moved only after the write and the merge is insert-only, so a run
    that fails at any point is safe to retry. This is a no-op if no files are pending. See
    `to_history_rows` for `at` and `zone`. With `keep_extras`, undeclared stat record fields become
    history columns and are included in the row hash.
    """
    landing.finish_moves()
    contents = landing.contents()
    if keep_extras:
        contents = contents.withColumn(
            "json",
            F.when(feeds_dataset("stats"), F.from_json("content", "array<string>")),
        )
    files = materialize_as_parquet(parse_files(contents), "landed-files")
    if files.isEmpty():
        return []

    snapshot_columns = {"snapshot_date": F.lit(snapshot_date)}
    players = explode_file_records(files, "players").withColumns(snapshot_columns)
    if keep_extras:
        stats, extra_names = with_extras(
            files.selectExpr("inline(arrays_zip(stats, json)) AS (record, json)")
        )
        batch = expand_extras(
            build_batch(
                stats.withColumns(snapshot_columns),
                players,
                at,
                zone=zone,
                carry=["extras"],
            ),
            extra_names,
        )
        history = history.with_schema(batch.schema)
    else:
        batch = build_batch(
            explode_file_records(files, "stats").withColumns(snapshot_columns),
            players,
            at,
            zone=zone,
        )
    reports = merge_loads(history, batch)

    readable_subfolder = (
        PROCESSED if all(report.accepted for report in reports) else REFUSED
    )
    subfolder = F.when(F.col("readable"), readable_subfolder).otherwise(UNREADABLE)
    landing.move(files.select("file_path", subfolder.alias("subfolder")))
    return reports
