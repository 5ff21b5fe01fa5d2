"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return the columns of `documents`; other columns are dropped. See `hooplake.llm` for how
null ids, duplicate ids and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.corpus import (
    DOCUMENT_COLUMNS,
    deduplicate_by_id,
    join_documents,
    read_documents,
    read_labels,
    materialize,
)
from hooplake.llm.line_dedup import drop_frequent_lines
from hooplake.llm.mixing import mix_to_targets, profile_documents
from hooplake.llm.near_dedup import find_near_duplicates
from hooplake.llm.queries import MIX_BUDGET, MIX_TARGETS, held_out, build_packing_plan
from hooplake.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Keeps null and empty texts, or everything if there are no labels."""
    model = train_toxicity(docs, read_labels(spark, sf_dir).filter(~held_out()))
    return _filter_kept_documents(
        docs, score_toxicity(docs, model).withColumn("kept", F.col("score") < 0.5)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute `n_chars` for changed documents.

    Documents that lose all their words are dropped. Already blank ones are kept, and null text becomes empty.
    """
    stripped_df = drop_frequent_lines(
        docs, min_docs=10, carry=("lang", "source", "n_chars")
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    became_blank = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    return (
        stripped_df.filter(~became_blank)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are all kept."""
    return _filter_kept_documents(
        docs, find_near_duplicates(docs, threshold=0.8, width=5)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to rebalance sources, languages and topics. A null source or language is its own group."""
    return _filter_kept_documents(
        docs, mix_to_targets(profile_documents(docs), MIX_TARGETS, MIX_BUDGET)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text yields only its end-of-document token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, *DOCUMENT_COLUMNS[1:])


def _filter_kept_documents(docs: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    rejected_df = materialize(
        keep_flags_df.filter("NOT kept").select("doc_id"), "rejected"
    )
    return join_documents(_select_documents(docs), rejected_df, "left_anti")
