"""Exact deduplication using composable polynomial fingerprints.

The fingerprint of bytes `s` is the sum of `s[i] * base ** i` modulo a prime, so
`f(s + t) = f(s) + base ** len(s) * f(t)`. Each chunk of a large document can therefore be hashed
independently, in any task, and shifted by its byte offset; summing the results gives the document's
fingerprint. Documents with equal fingerprints are compared chunk by chunk, so a hash collision costs
an extra pass but never merges different texts.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import (
    SLICE_BYTES,
    fold_case,
    segment_sums,
    slice_batches,
    to_text_buffer,
)
from hooplake.llm.corpus import (
    ascii_lower,
    deduplicate_by_id,
    join_documents,
    let,
    materialize,
    text_or_empty,
)
from hooplake.operators.skew import HotKeys

# The two largest primes below 2 ** 31, so the product of two residues fits in a 64-bit integer.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_000_007
CHUNK_BYTES = 1 << 16
MAX_CHUNK_BYTES = 1 << 22


def find_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
) -> DataFrame:
    """Return each `doc_id` with `keep_id` (the largest id with identical text), `group_size` and `kept`.

    `ignore_case` applies to ASCII letters only. Null and empty texts form one group. See the package
    docstring for how null and duplicate ids, extra columns and empty tables are handled.
    Groups only go through aggregations and salted joins, so a group of any size is spread across tasks.
    """
    docs = deduplicate_by_id(docs, "text")
    pending = materialize(
        fingerprints(docs, ignore_case, chunk_bytes, primes), "fingerprints"
    )
    resolved = []
    while True:
        groups = pending.groupBy("fingerprint").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("n")
        )
        duplicate_groups = materialize(groups.filter("n > 1"), "keepers")
        candidates = HotKeys(duplicate_groups, ["fingerprint"], "n").join(
            pending, duplicate_groups.drop("n"), "doc_id", "left"
        )
        candidates = materialize(candidates, "claims")
        hot_keys = HotKeys(duplicate_groups, ["keep_id"], "n")
        collisions = _find_hash_collisions(
            docs,
            candidates.filter("keep_id IS NOT NULL"),
            hot_keys,
            ignore_case,
            chunk_bytes,
        )
        if collisions.isEmpty():
            resolved.append(candidates)
            break
        resolved.append(candidates.join(collisions, "doc_id", "left_anti"))
        pending = materialize(
            pending.join(collisions, "doc_id", "left_semi"), "collisions"
        )

    assignments = reduce(DataFrame.unionByName, resolved).select("doc_id", "keep_id")
    duplicates = assignments.filter("keep_id IS NOT NULL")
    group_sizes = materialize(
        duplicates.groupBy("keep_id").agg(F.count("*").alias("group_size")),
        "group-sizes",
    )
    singletons = assignments.filter("keep_id IS NULL").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size"
    )
    grouped = HotKeys(group_sizes, ["keep_id"], "group_size").join(
        duplicates, group_sizes, "doc_id"
    )
    return singletons.unionByName(grouped).withColumn(
        "kept", F.expr("doc_id = keep_id")
    )


def fingerprints(
    docs: DataFrame,
    ignore_case: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint`: the byte length followed by one residue per prime.

    The result does not depend on the chunk size.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be from 1 to {MAX_CHUNK_BYTES}")
    is_large = F.octet_length(text_or_empty()) > chunk_bytes
    small_docs = docs.filter(~is_large).select(
        "doc_id", F.lit(0).alias("start"), text_or_empty().cast("binary").alias("text")
    )
    chunks = _split_into_chunks(
        docs.filter(is_large), text_or_empty(), chunk_bytes
    ).repartition("doc_id", "start")

    fingerprint_cols = ["length", *(f"residue_{prime}" for prime in primes)]
    schema = ", ".join(f"{name} bigint" for name in ["doc_id", *fingerprint_cols])
    hash_chunks = partial(
        _compute_partial_fingerprints, ignore_case=ignore_case, primes=primes
    )
    sums = [F.sum("length"), *(F.sum(f"residue_{prime}") % prime for prime in primes)]
    combined = (
        chunks.mapInArrow(hash_chunks, schema)
        .groupBy("doc_id")
        .agg(F.array(*sums).alias("fingerprint"))
    )
    return (
        small_docs.mapInArrow(hash_chunks, schema)
        .select("doc_id", F.array(*fingerprint_cols).alias("fingerprint"))
        .union(combined)
    )


def _split_into_chunks(docs: DataFrame, text: Column, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk, with its `start` offset and its bytes as `text`. Empty text yields one empty chunk."""

    def split_bytes(data: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.length(data) - 1, F.lit(0)), F.lit(chunk_bytes)
        )
        chunks = F.transform(
            starts, lambda start: F.substring(data, start + 1, chunk_bytes)
        )
        return F.arrays_zip(starts.alias("start"), chunks.alias("text"))

    return docs.select(
        *(name for name in docs.columns if name != "text"),
        F.inline(let(text.cast("binary"), split_bytes)),
    )


def _find_hash_collisions(
    docs: DataFrame,
    candidates: DataFrame,
    hot_keys: HotKeys,
    ignore_case: bool,
    chunk_bytes: int,
) -> DataFrame:
    """Return the ids of candidates that differ from their `keep_id` document in any chunk.

    Equal fingerprints imply equal lengths, so the chunks always align.
    """
    text = ascii_lower(text_or_empty()) if ignore_case else text_or_empty()
    candidate_docs = join_documents(docs, candidates.select("doc_id", "keep_id"))
    chunks = materialize(
        _split_into_chunks(candidate_docs, text, chunk_bytes), "chunks"
    )
    canonical_chunks = chunks.filter("doc_id = keep_id").select(
        "keep_id", "start", F.col("text").alias("original")
    )
    chunk_pairs = hot_keys.join(
        chunks.filter("doc_id != keep_id"),
        canonical_chunks,
        "doc_id",
        also_on=["start"],
    )
    return materialize(
        chunk_pairs.filter("text != original").select("doc_id").distinct(), "refuted"
    )


def _compute_partial_fingerprints(
    batches: Iterator[pa.RecordBatch], ignore_case: bool, primes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's contribution to its document's fingerprint."""
    power_tables = {prime: np.ones(1, np.int64) for prime in primes}
    for batch in slice_batches(batches, SLICE_BYTES // 4):
        chunks = (
            fold_case(to_text_buffer(batch["text"]))
            if ignore_case
            else to_text_buffer(batch["text"])
        )
        columns = {"doc_id": batch["doc_id"], "length": np.diff(chunks.bounds)}
        # Weight bytes by their offset in the batch, then shift them to their offset in the document.
        shifts = batch["start"].to_numpy() - chunks.bounds[:-1]
        for prime, powers in power_tables.items():
            while len(powers) < len(chunks.data):
                powers = power_tables[prime] = np.concatenate(
                    [powers, powers * pow(BASE, len(powers), prime) % prime]
                )
            sums = (
                segment_sums(chunks.data * powers[: len(chunks.data)], chunks.bounds)
                % prime
            )
            columns[f"residue_{prime}"] = (
                sums * _base_powers(shifts % (prime - 1), prime) % prime
            )
        yield pa.record_batch(columns)


def _base_powers(exponents: np.ndarray, prime: int) -> np.ndarray:
    return np.array(
        [pow(BASE, exponent, prime) for exponent in exponents.tolist()], np.int64
    )
