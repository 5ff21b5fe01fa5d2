"""Line-level deduplication across documents, using levels of sorted runs of line hashes.

A *run* stores line hashes with their document frequencies, bucketed and sorted by hash. Each new
batch of documents is sort-merge anti-joined against the runs to skip lines already known to be
frequent, and the rest is written as a new run. Whenever a level has `fanout` runs, they are
compacted into one run at the next level, so the number of runs stays logarithmic. Because the runs
are bucketed, a batch shuffles only its own lines.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.corpus import (
    ascii_lower,
    deduplicate_by_id,
    join_documents,
    let,
    materialize,
    text_or_empty,
)
from hooplake.operators.skew import HotKeys
from hooplake.sources.buckets import MAX_BUCKETS, read_bucketed, write_bucketed
from hooplake.sources.storage import Storage
from hooplake.workspace import new_scratch_path

WHITESPACE = " \t\n\x0b\x0c\r"
LINES_PER_BUCKET = 4_000_000

# Use two 64-bit hashes, since a single one would have collisions on a large corpus.
_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high bigint, low bigint, n_docs bigint"


class Run(NamedTuple):
    """A sorted run of document frequencies for batches `first` (inclusive) to `end` (exclusive)."""

    first: int
    end: int
    buckets: int
    path: str


class LineIndex:
    """A line frequency index stored as runs in one directory. It can be reopened to add more batches.

    Each document must appear in only one batch, and `min_docs` must not change. A run becomes visible
    only once fully written, so an interrupted `add` is safe to retry. Runs superseded by compaction
    are ignored but not deleted. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int,
        buckets: int,
        fanout: int = 4,
    ):
        if fanout < 2:
            raise ValueError("a compaction must merge at least two runs")
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder
        self._min_docs = min_docs
        self._buckets = buckets
        self._fanout = fanout

    def runs(self) -> list[Run]:
        """Return the active runs, oldest and largest first."""
        committed_runs = [
            Run(*map(int, name.split("-")[1:4]), f"{self._folder}/{name}")
            for name in self._storage.folder_names(self._folder)
            if name.startswith("run-")
        ]
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.end)):
            if not active_runs or run.first >= active_runs[-1].end:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of `hash_lines` output to the index. Batch ids start at 0, and replays are idempotent."""
        runs = self.runs()
        next_batch_id = runs[-1].end if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} must be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            counts = self._summed(
                lines.filter("counted").select(*_HASH_COLUMNS, F.lit(1).alias("n_docs"))
            )
            for run in runs:
                counts = counts.join(
                    self._frequent_in(self._read(run)).hint("merge"),
                    _HASH_COLUMNS,
                    "left_anti",
                )
            self._write(counts, batch_id, batch_id + 1)
        self._compact()

    def frequent(self) -> DataFrame:
        """Return the hashes of lines that appear in at least `min_docs` documents across all batches."""
        return self._frequent_in(self._merged(self.runs()))

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self._fanout :]) == self._fanout:
            if len({run.end - run.first for run in latest_runs}) > 1:
                break
            self._write(
                self._merged(latest_runs), latest_runs[0].first, latest_runs[-1].end
            )

    def _frequent_in(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("n_docs") >= self._min_docs).select(*_HASH_COLUMNS)

    def _merged(self, runs: list[Run]) -> DataFrame:
        if len(runs) == 1:
            return self._read(runs[0])
        # Avoid a union of bucketed tables: Spark 4.1 treats it as bucketed too and aggregates each run separately.
        return self._summed(
            self._spark.read.schema(_RUN_SCHEMA).parquet(*(run.path for run in runs))
        )

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*_HASH_COLUMNS).agg(F.sum("n_docs").alias("n_docs"))

    def _write(self, counts: DataFrame, first: int, end: int) -> None:
        staging_path = f"{self._folder}/staged-{uuid.uuid4().hex}"
        write_bucketed(counts, staging_path, _HASH_COLUMNS, self._buckets)
        self._storage.move(
            staging_path, f"{self._folder}/run-{first}-{end}-{self._buckets}"
        )

    def _read(self, run: Run) -> DataFrame:
        return read_bucketed(
            self._spark, run.path, _RUN_SCHEMA, _HASH_COLUMNS, run.buckets
        )


def drop_frequent_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    batches: int = 4,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every line whose key appears in at least `min_docs` documents.

    A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. Lines
    whose key is shorter than `min_chars` characters are always kept. The corpus is loaded into a new
    index in `batches` batches; the batch count does not affect the result.

    Returns `doc_id`, the remaining `text`, the original `n_lines`, `n_dropped`, and the passthrough
    columns in `carry`. Null or empty text counts as one empty line. A line repeated within a document
    counts once, while duplicate documents each count. See the package docstring for how null and
    duplicate ids, extra columns and empty tables are handled.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs, "text", *carry)
    lines = materialize(hash_lines(docs, min_chars), "lines")
    buckets = min(
        max(spark.sparkContext.defaultParallelism, lines.count() // LINES_PER_BUCKET),
        MAX_BUCKETS,
    )
    index = LineIndex(spark, new_scratch_path(spark, "line-index"), min_docs, buckets)
    for batch_id in range(batches):
        index.add(
            lines.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id),
            batch_id,
        )
    return drop_lines_by_hash(docs, lines, index.frequent())


def hash_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Hash every line whose key has at least `min_chars` characters.

    Returns one row per line, with `doc_id`, the 0-based `line` number, the key's hash, and `counted`.
    `counted` flags one occurrence of each key per document, and is computed within the row to avoid a shuffle.
    """

    def hash_line(key: Column, line_number: Column) -> Column:
        entry = F.struct(
            F.xxhash64(key).alias("high"),
            F.xxhash64(F.lit(1), key).alias("low"),
            line_number.alias("line"),
        )
        return F.when(F.length(key) >= min_chars, entry)

    def flag_first_occurrences(entries: Column) -> Column:
        def flag_entry(entry: Column, index: Column) -> Column:
            prev = F.get(entries, index - 1)
            return entry.withField(
                "counted",
                ~(prev.high.eqNullSafe(entry.high) & prev.low.eqNullSafe(entry.low)),
            )

        return F.transform(entries, flag_entry)

    keys = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: F.btrim(ascii_lower(line), F.lit(WHITESPACE)),
    )
    return docs.select(
        "doc_id",
        F.inline(
            let(
                F.sort_array(F.array_compact(F.transform(keys, hash_line))),
                flag_first_occurrences,
            )
        ),
    )


def drop_lines_by_hash(
    docs: DataFrame, lines: DataFrame, hashes: DataFrame
) -> DataFrame:
    """Remove lines whose hash is in `hashes` from `docs`, and add `n_lines` and `n_dropped`.

    `lines` is the output of `hash_lines` for `docs`.
    """
    frequent_hashes = materialize(hashes, "frequent-lines").hint("merge")
    lines_to_drop = HotKeys.sampled(lines, _HASH_COLUMNS).join(
        lines, frequent_hashes, "doc_id", "left_semi"
    )
    dropped_by_doc = lines_to_drop.groupBy("doc_id").agg(
        F.collect_list("line").alias("dropped")
    )
    dropped_indices = F.coalesce(F.col("dropped"), F.array().cast("array<int>"))

    def rebuild_text(text_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), dropped_indices
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: text_lines[index]), "\n"
        )

    text_lines = F.split(text_or_empty(), "\n")
    columns = {
        "text": F.when(F.col("dropped").isNull(), text_or_empty()).otherwise(
            let(text_lines, rebuild_text)
        ),
        "n_lines": F.size(text_lines).cast("bigint"),
        "n_dropped": F.size(dropped_indices).cast("bigint"),
    }
    return (
        join_documents(docs, materialize(dropped_by_doc, "dropped-lines"), "left")
        .withColumns(columns)
        .drop("dropped")
    )
