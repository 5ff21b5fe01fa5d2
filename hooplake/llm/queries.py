"""Queries that run the corpus operators with production settings on a data directory's `documents` table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.corpus import (
    ascii_lower,
    deduplicate_by_id,
    read_documents,
    read_labels,
    text_or_empty,
)
from hooplake.llm.exact_dedup import find_exact_duplicates
from hooplake.llm.licenses import scan_licenses
from hooplake.llm.line_dedup import drop_frequent_lines
from hooplake.llm.mixing import TemperedTarget, mix_to_targets, profile_documents
from hooplake.llm.near_dedup import find_near_duplicates
from hooplake.llm.packing import pack_pieces
from hooplake.llm.passage_dedup import remove_repeated_passages
from hooplake.llm.quality import assess_quality, train_line_model
from hooplake.llm.sharding import assign_shards
from hooplake.llm.tokens import tokenize_pieces
from hooplake.llm.toxicity import score_toxicity, train_toxicity

# Temperature sampling: square-root smoothing for sources and topics, and milder smoothing for languages.
MIX_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.5),
}
MIX_BUDGET = 0.6
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(
        read_documents(spark, data_dir), threshold=0.85, width=5
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses from explicit mentions and matching license notices.

    The score is 1 for an explicit mention, otherwise the highest notice containment, or 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "matches.label")).alias("labels"),
        F.greatest(
            (F.size("places") > 0).cast("double"), F.array_max("matches.containment")
        ).alias("score"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The document with the largest ID in each group is the one to keep."""
    docs = read_documents(spark, data_dir)
    digests = deduplicate_by_id(docs, "text").select(
        "doc_id", F.sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs, ignore_case=True).join(digests, "doc_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size, co-locating identical texts."""
    checksum = {"text_crc32": F.crc32(text_or_empty())}
    return assign_shards(
        read_documents(spark, data_dir), shards=24, row_overhead=8, carry=checksum
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after keeping only the first occurrence of each 100-byte substring."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass the length, repetition and content-share filters."""
    docs = read_documents(spark, data_dir)
    assessed = assess_quality(
        docs, train_line_model(docs, read_labels(spark, data_dir).filter(~held_out()))
    )
    fails_heuristics = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select(
        "doc_id",
        *count_columns,
        fails_heuristics.alias("base_failed"),
        (~fails_heuristics & F.col("kept")).alias("kept"),
        "content_share"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a mix rebalanced by source, language and topic."""
    return mix_to_targets(
        profile_documents(read_documents(spark, data_dir)), MIX_TARGETS, MIX_BUDGET
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity(docs, read_labels(spark, data_dir).filter(~held_out()))
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in 4096-token training sequences."""
    return build_packing_plan(read_documents(spark, data_dir))


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after dropping lines that occur in ten or more documents."""
    return drop_frequent_lines(
        read_documents(spark, data_dir), min_docs=10, min_chars=1
    ).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's token IDs with a checksum.

    `tokenizer_dir` defaults to the environment variable `TOKENIZER_DIR`.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
