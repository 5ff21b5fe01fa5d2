"""File scanning and schema drift detection for a landing folder before it is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hooplake.functions.documents import is_object_array
from hooplake.operators.json_fields import count_leaf_fields
from hooplake.operators.shape import field_paths
from hooplake.schemas import RECORD_SCHEMAS
from hooplake.sources.landing import (
    LandingFolder,
    feeds_dataset,
    explode_file_records,
    parse_files,
)
from hooplake.workspace import materialize_as_parquet


def scan_pending(
    landing: LandingFolder, dataset: str, quarantine_path: str
) -> DataFrame:
    """Read a dataset's pending files as `file_path` and `record`, using the declared schema.

    Unreadable files produce no records, and their paths are appended to `quarantine_path`.
    """
    files = materialize_as_parquet(
        parse_files(landing.contents([dataset]), [dataset]), "landed-files"
    )
    files.filter("NOT readable").select("file_path").write.mode("append").parquet(
        quarantine_path
    )
    return explode_file_records(files, dataset)


def detect_schema_drift(files: DataFrame, dataset: str) -> DataFrame:
    """List the fields and JSON types in a dataset's readable files, flagging fields `declared` in the schema."""
    schema = StructType.fromDDL(RECORD_SCHEMAS[dataset])
    declared_paths = [".".join(path) for path in field_paths(schema, leaves_only=False)]
    return (
        count_leaf_fields(
            files.filter(feeds_dataset(dataset) & is_object_array("content")), "content"
        )
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.count("*").alias("n_files"),
            F.min("modified_at").alias("first_seen"),
        )
        .withColumn("declared", F.col("field_path").isin(declared_paths))
    )
