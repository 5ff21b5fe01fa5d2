"""Document readers and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.workspace import materialize_as_parquet

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

# Maximum size of the bitmap filter in `join_documents`, in 64-bit words.
FILTER_WORDS = 1 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary `quality` and `toxic` labels, which cover a subset of the documents."""
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def deduplicate_by_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return `doc_id` and `columns` with one row per non-null id, keeping the duplicate that sorts highest.

    Only the ids are shuffled unless there are duplicates.
    """
    df = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *columns).filter(
        "doc_id IS NOT NULL"
    )
    if df.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return df
    return (
        df.groupBy("doc_id")
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select("doc_id", "row.*")
    )


def sample_labelled_documents(
    docs: DataFrame, labels_df: DataFrame, label_column: str, max_docs: int
) -> DataFrame:
    """Sample up to `max_docs` labelled documents, returning `doc_id`, `text` and a boolean `label`.

    Null labels are ignored, and conflicting labels resolve to 1. Sampling uses a hash of the id.
    Capping the sample size allows the labels to be broadcast, which avoids shuffling the text.
    """
    labelled_df = labels_df.filter(F.col(label_column).isNotNull())
    sample_key = hash_to_uniform(F.col("doc_id"))
    # Downsample first so that the final sort sees only a small multiple of `max_docs` ids.
    candidates_df = labelled_df.filter(sample_key * labelled_df.count() < 2 * max_docs)
    doc_labels_df = candidates_df.groupBy("doc_id").agg(
        F.max(F.col(label_column) == 1).alias("label")
    )
    sample_df = materialize(
        doc_labels_df.orderBy(sample_key, "doc_id").limit(max_docs), "labels"
    )
    return docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")


def join_documents(
    docs: DataFrame, metadata_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join large document rows to a materialized `metadata_df` on `doc_id`, shuffling as few as possible.

    `how` is "inner", "left", "left_semi" or "left_anti". The metadata grows with the corpus and is never
    broadcast. A bitmap filter of its ids, capped at `FILTER_WORDS`, is broadcast instead, and rows that
    cannot match skip the shuffle. The filter saturates at tens of millions of ids and then passes all rows.
    """
    block_hash = "xxhash64(shiftright(doc_id, 6))"
    word_index = F.expr(f"pmod({block_hash}, {FILTER_WORDS}) AS _word")
    bit_index = f"int((doc_id ^ shiftright({block_hash}, 32)) & 63)"
    bitmap_df = metadata_df.groupBy(word_index).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_index})) AS _mask")
    )
    with_mask_df = docs.select("*", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    might_match = F.expr(f"getbit(_mask, {bit_index}) <=> 1")
    joined_df = (
        with_mask_df.filter(might_match)
        .select(*docs.columns)
        .join(metadata_df.hint("shuffle_hash"), "doc_id", how)
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        with_mask_df.filter(~might_match).select(*docs.columns),
        allowMissingColumns=True,
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared directory and read it back, cleaning up its upstream shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so a multi-step job would need disk
    space for all its steps at once. Shuffle cleanup is enabled only for the duration of the write.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY, None)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_as_parquet(df, name)
    finally:
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP_KEY)
        else:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses the much faster built-in `lower`."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def hash_to_uniform(*keys: Column) -> Column:
    """Hash `keys` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element when used in an array lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
