"""Toxicity scoring with two class-conditional Kneser-Ney bigram models.

One model is trained on toxic documents and one on ordinary documents. A text's evidence is its
log-likelihood ratio plus the prior log odds, divided by its word count. Both models back off to the
same pooled continuation counts, so a bigram unseen in one class still has a small nonzero
probability there.

Toxic examples are scarce and most words carry no class signal, so modelling every word would only add
noise. A word gets its own symbol only if it discriminates between the classes. Otherwise it falls
back to its longest discriminative stem, which covers unseen inflections, and then to a shared
out-of-vocabulary symbol.

The vocabulary size is unbounded. If all symbol pairs fit in one task, the models are a dense matrix
serialized with the tasks. Otherwise they are sparse tables joined to the texts. Both give the same scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import (
    SLICE_BYTES,
    counts_to_bounds,
    to_list_array,
    bounds_to_segment_ids,
    find_run_starts,
    segment_sums,
    slice_batches,
    hash_spans,
    to_text_buffer,
    find_word_spans,
)
from hooplake.llm.corpus import (
    FILTER_WORDS,
    deduplicate_by_id,
    sample_labelled_documents,
    materialize,
)
from hooplake.llm.shingles import shingle_sets
from hooplake.operators.skew import HotKeys, get_max_group_rows

MAX_TRAINING_DOCS = 1_000_000
STEM_BYTES = (7, 6, 5, 4)
# Within an example, a stem is counted once per distinct word that shares it, up to this cap.
VOTES_PER_EXAMPLE = 5
SKETCH_SIZE = 16
DISCOUNT = 0.75
SELECTIVITY = 0.7

_OTHER, _START = 0, 1
_SPECIAL_SYMBOLS = 2
_CLASSES = ("ordinary", "toxic")
_SKETCH_SCHEMA = "doc_id bigint, label boolean, sketch array<bigint>"
_BIGRAM_SCHEMA = (
    "doc_id bigint, previous bigint, symbol bigint, n bigint, forms array<bigint>"
)


@dataclass(frozen=True)
class BigramMatrix:
    """Dense models for a small vocabulary: the word and stem hashes, and each bigram's log-likelihood ratio."""

    terms: np.ndarray
    log_ratios: np.ndarray

    @classmethod
    def counted(cls, examples: DataFrame, vocabulary: DataFrame) -> Self:
        """Fit both models on the labelled `examples`, with one symbol per `term` in `vocabulary`."""
        terms = np.sort(np.array([row.term for row in vocabulary.collect()], np.int64))
        n_symbols = len(terms) + _SPECIAL_SYMBOLS
        partial_counts = examples.mapInArrow(
            partial(_count_bigrams, terms=terms), "cell bigint, n bigint"
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((2, n_symbols, n_symbols))
        counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
        ordinary, toxic = kneser_ney(counts)
        return cls(terms, np.log(toxic / ordinary))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return `n_words` and the log-likelihood ratio `log_ratio` for each `doc_id`, without a shuffle."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                previous, symbols, bounds = _extract_bigrams(batch["text"], self.terms)
                totals = segment_sums(self.log_ratios[previous, symbols], bounds)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_words": np.diff(bounds),
                        "log_ratio": totals,
                    }
                )

        return docs.select("doc_id", "text").mapInArrow(
            score_batches, "doc_id bigint, n_words bigint, log_ratio double"
        )


@dataclass(frozen=True)
class BigramTables:
    """Sparse equivalent of the `kneser_ney` models for any vocabulary size. Term hashes serve as symbols.

    For each class, `counts` holds the observed bigram counts, `contexts` each symbol's total and distinct
    successor counts, and `lower` each symbol's lower-order probability.
    """

    terms: DataFrame
    counts: DataFrame
    contexts: DataFrame
    lower: DataFrame

    @classmethod
    def counted(cls, examples: DataFrame, vocabulary: DataFrame) -> Self:
        """Fit both models on the labelled `examples`, with one symbol per `term` in `vocabulary`."""
        # Use the label as the id so that all examples of a class are counted as one document.
        bigrams = _count_document_bigrams(
            examples.selectExpr("bigint(label) AS doc_id", "text"), vocabulary
        ).filter("n > 0")
        class_sums = [
            F.expr(f"sum(IF(doc_id = {label}, n, 0)) AS {name}")
            for label, name in enumerate(_CLASSES)
        ]
        counts = materialize(
            bigrams.groupBy("previous", "symbol").agg(*class_sums), "bigram-counts"
        )

        continuation_aggs = [
            F.expr(f"sum(IF(previous = {_OTHER}, {name}, least({name}, 1))) {name}")
            for name in _CLASSES
        ]
        continuations = counts.groupBy("symbol").agg(
            F.count("*").alias("pooled"), *continuation_aggs
        )
        symbols = vocabulary.union(
            vocabulary.sparkSession.range(_SPECIAL_SYMBOLS)
        ).toDF("symbol")
        continuations = materialize(
            symbols.join(continuations, "symbol", "left").fillna(0),
            "continuation-counts",
        )
        totals = (
            continuations.agg(
                F.count("*").alias("size"), *_count_aggregates("pooled", *_CLASSES)
            )
            .first()
            .asDict()
        )
        pooled_prob = _interpolated_probability("pooled", 1 / F.col("size"))
        lower_order = continuations.withColumns(
            {name: F.lit(value) for name, value in totals.items()}
        ).select(
            "symbol",
            *(
                _interpolated_probability(name, pooled_prob).alias(f"{name}_lower")
                for name in _CLASSES
            ),
        )
        counts = counts.filter(F.col("previous") != _OTHER)
        return cls(
            vocabulary,
            counts,
            materialize(
                counts.groupBy("previous").agg(*_count_aggregates(*_CLASSES)),
                "contexts",
            ),
            lower_order,
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return `n_words` and the log-likelihood ratio `log_ratio` for each `doc_id`."""
        joined = bigrams = _count_document_bigrams(
            docs.select("doc_id", "text"), self.terms
        )
        for table in (self.counts, self.contexts, self.lower):
            join_keys = [
                name for name in ("previous", "symbol") if name in table.columns
            ]
            joined = HotKeys.sampled(bigrams, join_keys).join(
                joined, table, "doc_id", "left"
            )
        ordinary, toxic = (
            _interpolated_probability(name, F.col(f"{name}_lower")) for name in _CLASSES
        )
        log_ratio = _deterministic_sum(F.col("n") * F.log(toxic / ordinary))
        return (
            joined.fillna(0)
            .groupBy("doc_id")
            .agg(F.sum("n").alias("n_words"), log_ratio.alias("log_ratio"))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The per-class bigram models (None if the classes are indistinguishable) and score calibration parameters.

    The score is 0.5 when both classes are equally likely. `prior` is the log odds of a toxic example,
    `usual` is the per-word evidence of ordinary text (always negative), and `scale` is the evidence
    that multiplies the odds by e.
    """

    bigrams: BigramMatrix | BigramTables | None = None
    prior: float = 0.0
    usual: float = -1.0
    scale: float = 0.25


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> ToxicityModel:
    """Train on the full text of up to `max_docs` documents labelled 0 or 1 in `labels.toxic`.

    Exact and near duplicates count once, so that a heavily duplicated text cannot dominate its class.
    Counts are aggregated in Spark, and every discriminative term is kept. If either class has no
    examples or no term is discriminative, the model classifies nothing as toxic.
    """
    docs = deduplicate_by_id(docs, "text")
    train_labels = F.broadcast(
        materialize(
            _deduplicate_examples(
                sample_labelled_documents(docs, labels, "toxic", max_docs)
            ),
            "examples",
        )
    )
    examples = docs.join(train_labels, "doc_id")
    vocabulary = _select_discriminative_terms(examples)
    if not (n_terms := vocabulary.count()):
        return ToxicityModel()
    fits_in_task = (n_terms + _SPECIAL_SYMBOLS) ** 2 <= get_max_group_rows(
        docs.sparkSession
    )
    bigrams = (BigramMatrix if fits_in_task else BigramTables).counted(
        examples, vocabulary
    )

    scored = bigrams.weigh(examples).filter("n_words > 0").join(train_labels, "doc_id")
    class_stats = (
        scored.groupBy("label")
        .agg(F.count("*"), _deterministic_sum(F.col("log_ratio")) / F.sum("n_words"))
        .collect()
    )
    (_, n_ordinary, ordinary_mean), (_, n_toxic, toxic_mean) = sorted(class_stats)
    if not ordinary_mean < 0 < toxic_mean:
        return ToxicityModel()
    return ToxicityModel(
        bigrams,
        float(np.log(n_toxic / n_ordinary)),
        ordinary_mean,
        scale=(toxic_mean - ordinary_mean) / 16,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a toxicity `score` from 0 to 1 for the full text of each `doc_id`. Identical texts get the same score.

    A score of 0.5 or more is considered toxic. Null and empty texts score below that.
    See the package docstring for the handling of null and duplicate ids, extra columns and empty tables.
    """
    df = deduplicate_by_id(docs, "text")
    evidence = F.lit(model.usual)
    if model.bigrams:
        df = model.bigrams.weigh(df)
        evidence = F.coalesce(
            F.try_divide(model.prior + F.col("log_ratio"), "n_words"), evidence
        )
    return df.select(
        "doc_id", ((1 + F.tanh(evidence / model.scale / 2)) / 2).alias("score")
    )


def kneser_ney(counts: np.ndarray, discount: float = DISCOUNT) -> list[np.ndarray]:
    """Return each class's smoothed matrix of P(symbol | previous), given `counts[class, previous, symbol]`.

    The lower orders use continuation counts: the number of distinct contexts that a symbol follows.
    Symbol 0 represents out-of-vocabulary words. Within a class, each of its occurrences counts as a
    distinct context, and the symbol after it is predicted by the lower order alone.
    """

    def interpolate(observed: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
        totals = observed.sum(axis=-1, keepdims=True)
        backoff_mass = discount * np.count_nonzero(
            observed, axis=-1, keepdims=True
        ).astype(observed.dtype) + (totals == 0)
        return (
            np.maximum(observed - discount, 0) + backoff_mass * lower_order
        ) / np.maximum(totals, 1)

    def count_contexts(observed: np.ndarray) -> np.ndarray:
        return np.count_nonzero(observed, axis=0).astype(counts.dtype)

    pooled_probs = interpolate(
        count_contexts(counts.any(axis=0)),
        np.full(counts.shape[2], 1 / counts.shape[2], counts.dtype),
    )
    lower_orders = [
        interpolate(observed[_OTHER] + count_contexts(observed[1:]), pooled_probs)
        for observed in counts
    ]
    return [
        np.vstack([lower, interpolate(observed[1:], lower)])
        for observed, lower in zip(counts, lower_orders, strict=True)
    ]


def _count_aggregates(*count_cols: str) -> list[Column]:
    """Build aggregates for the sum and the number of positive values in each count column."""
    sums = [F.sum(name).alias(f"{name}_total") for name in count_cols]
    return [
        *sums,
        *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in count_cols),
    ]


def _interpolated_probability(count_col: str, lower_order: Column) -> Column:
    """Return the smoothed probability for `count_col`. Its `_count_aggregates` columns must be present."""
    total = F.col(f"{count_col}_total")
    backoff_mass = DISCOUNT * F.col(f"{count_col}_kinds") + (total == 0).cast("double")
    return (
        F.greatest(F.col(count_col) - DISCOUNT, F.lit(0.0)) + backoff_mass * lower_order
    ) / F.greatest(total, F.lit(1))


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(28, 12)")).cast("double")


def _count_document_bigrams(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the count `n` of each (`previous`, `symbol`) bigram per `doc_id`. A bigram may span several rows.

    A Bloom filter of the terms, sized by `FILTER_WORDS`, lets tasks assign each word a candidate symbol and
    pre-aggregate bigrams before any shuffle. A join with the terms then corrects the false positives.
    """
    slot = F.expr(f"pmod(shiftright(term, 6), {FILTER_WORDS}) AS slot")
    masks = (
        terms.groupBy(slot)
        .agg(F.expr("bit_or(shiftleft(1L, int(term & 63))) AS mask"))
        .toArrow()
    )
    count_candidates = partial(
        _count_candidate_bigrams,
        slots=masks["slot"].to_numpy(),
        masks=masks["mask"].to_numpy(),
    )
    candidates = materialize(
        docs.mapInArrow(count_candidates, _BIGRAM_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "bigrams",
    )

    forms = candidates.select(
        "symbol", F.posexplode("forms").alias("place", "term")
    ).distinct()
    flagged_forms = forms.join(terms.withColumn("known", F.lit(True)), "term", "left")
    resolved = flagged_forms.groupBy("symbol").agg(
        F.expr(f"nvl(min_by(term, place) FILTER (WHERE known), {_OTHER}) AS meant")
    )
    corrections = materialize(resolved.filter("meant != symbol"), "wrong-guesses")
    bigrams = candidates.drop("forms")
    for name in ("previous", "symbol"):
        bigrams = HotKeys.sampled(candidates, [name]).join(
            bigrams, corrections.toDF(name, "meant"), "row", "left"
        )
        bigrams = bigrams.withColumn(name, F.coalesce("meant", name)).drop("meant")
    return bigrams.drop("row")


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near duplicates within each class and return the remaining `doc_id` and `label` pairs.

    An example is kept if it has the lowest `doc_id` in its class for at least a third of its sketch hashes.
    """
    sketches = sample.mapInArrow(_compute_sketches, _SKETCH_SCHEMA)
    doc_info = F.struct("doc_id", F.size("sketch").alias("size"))
    shingles = sketches.select(
        "label", doc_info.alias("holder"), F.explode("sketch").alias("shingle")
    )
    first_docs = shingles.groupBy("label", "shingle").agg(
        F.min("holder").alias("holder")
    )
    return (
        first_docs.groupBy("holder", "label")
        .count()
        .filter("3 * count >= holder.size")
        .select("holder.doc_id", "label")
    )


def _select_discriminative_terms(examples: DataFrame) -> DataFrame:
    """Return the `term` hash of every word and stem whose frequency differs significantly between classes.

    A term's log-likelihood gain must exceed `SELECTIVITY` times the logarithm of the number of terms.
    Very few terms pass this threshold by chance.
    """
    partial_counts = examples.mapInArrow(
        _count_terms, "term bigint, ordinary bigint, toxic bigint"
    )
    class_sums = [F.sum(name).alias(name) for name in ("ordinary", "toxic")]
    counts = materialize(partial_counts.groupBy("term").agg(*class_sums), "term-counts")
    ordinary_total, toxic_total, n_terms = counts.agg(*class_sums, F.count("*")).first()
    if not ordinary_total or not toxic_total:
        return counts.select("term").filter(F.lit(False))

    def class_gain(name: str, total: int) -> Column:
        expected = (F.col("ordinary") + F.col("toxic")) * (
            total / (ordinary_total + toxic_total)
        )
        return F.zeroifnull(F.col(name) * F.log(F.col(name) / expected))

    gains = counts.select(
        "term",
        (
            class_gain("ordinary", ordinary_total) + class_gain("toxic", toxic_total)
        ).alias("gain"),
    )
    return materialize(
        gains.filter(F.col("gain") > SELECTIVITY * float(np.log(n_terms))).select(
            "term"
        ),
        "telling-terms",
    )


def _extract_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hashes of the distinct words, each word's index into them, and each text's bounds.

    The hash matrix has one row for whole words and one per stem length, longest first. Case and
    punctuation are ignored.
    """
    texts = to_text_buffer(pc.utf8_lower(column))
    data = texts.data
    starts, ends, bounds = find_word_spans(
        texts, (data >= 128) | (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
    )
    words = pc.dictionary_encode(pa.array(hash_spans(data, starts, ends)))
    word_ids = words.indices.to_numpy()
    occurrence_idx = np.zeros(len(words.dictionary), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    starts, ends = starts[occurrence_idx], ends[occurrence_idx]
    stems = [
        ~hash_spans(data, starts, np.minimum(ends, starts + length))
        for length in STEM_BYTES
    ]
    return (
        np.stack([words.dictionary.to_numpy(), *stems]).view(np.int64),
        word_ids,
        bounds,
    )


def _extract_bigrams(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the previous and current symbol for each word, and each text's bounds."""
    forms, word_ids, bounds = _extract_terms(texts)
    term_ids = pc.coalesce(*(pc.index_in(hashes, pa.array(terms)) for hashes in forms))
    symbols = pc.add(term_ids, _SPECIAL_SYMBOLS).fill_null(_OTHER).to_numpy()[word_ids]
    previous = np.append(_START, symbols)
    previous[bounds] = _START
    return previous[:-1], symbols, bounds


def _count_candidate_bigrams(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray, masks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count bigrams per text, using each word's first term that passes the Bloom filter as its symbol.

    In each slice, one row per symbol lists all passing terms in `forms`. A text with no words yields a
    placeholder bigram with a count of 0.
    """
    bloom_filter = np.zeros(FILTER_WORDS, np.int64)
    bloom_filter[slots] = masks
    for batch in slice_batches(batches):
        forms, word_ids, bounds = _extract_terms(batch["text"])
        in_filter = (bloom_filter[(forms >> 6) % FILTER_WORDS] >> (forms & 63)) & 1 == 1
        candidates = np.select(list(in_filter), list(forms), _OTHER)
        symbols, codes = np.unique(np.append(candidates, _START), return_inverse=True)
        current = codes[word_ids]
        row_idx = bounds_to_segment_ids(bounds)
        previous = np.append(codes[-1], current)
        previous[bounds] = codes[-1]
        encoded_bigrams = pc.dictionary_encode(
            pa.array(previous[:-1] * len(symbols) + current)
        )
        keys = (
            row_idx * len(encoded_bigrams.dictionary)
            + encoded_bigrams.indices.to_numpy()
        )
        _, key_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        first_idx = np.sort(np.unique(current[key_idx], return_index=True)[1])
        first_word_ids = word_ids[key_idx[first_idx]]
        lengths = np.zeros(len(key_idx), np.int64)
        lengths[first_idx] = in_filter[:, first_word_ids].sum(axis=0)
        form_lists = to_list_array(
            forms.T[first_word_ids][in_filter.T[first_word_ids]],
            counts_to_bounds(lengths),
        )
        columns = [
            batch["doc_id"].take(row_idx[key_idx]),
            symbols[previous[key_idx]],
            symbols[current[key_idx]],
            counts,
            form_lists,
        ]
        yield (
            bigrams := pa.record_batch(
                columns, ["doc_id", "previous", "symbol", "n", "forms"]
            )
        )
        if empty_doc_ids := batch["doc_id"].filter(np.diff(bounds) == 0).to_pylist():
            placeholders = [
                {"doc_id": doc_id, "previous": _START, "symbol": _OTHER, "n": 0}
                for doc_id in empty_doc_ids
            ]
            yield pa.RecordBatch.from_pylist(placeholders, bigrams.schema)


def _compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a bottom-k sketch of each text's shingle hashes. Near duplicates share most of their sketch."""
    for batch in slice_batches(batches):
        sketches = pc.list_slice(
            to_list_array(*shingle_sets(batch["text"], width=5)), 0, SKETCH_SIZE
        )
        yield batch.select(["doc_id", "label"]).append_column("sketch", sketches)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term by class. A word repeated within a text counts once."""
    for batch in slice_batches(batches, 8 * SLICE_BYTES):
        forms, word_ids, bounds = _extract_terms(batch["text"])
        terms, codes = np.unique(forms, return_inverse=True)
        # The longer stems of a short word are all the same term, so count it only once.
        is_distinct = np.diff(codes, axis=0, prepend=-1) != 0
        words, row_idx = np.divmod(
            pc.unique(
                word_ids * np.int64(len(batch)) + bounds_to_segment_ids(bounds)
            ).to_numpy(),
            len(batch),
        )
        keys, word_counts = np.unique(
            (codes[:, words] * len(batch) + row_idx)[is_distinct[:, words]],
            return_counts=True,
        )
        term_ids, row_idx = np.divmod(keys, len(batch))
        cells = (
            batch["label"].to_numpy(zero_copy_only=False)[row_idx] * len(terms)
            + term_ids
        )
        counts = np.bincount(
            cells, np.minimum(word_counts, VOTES_PER_EXAMPLE), minlength=2 * len(terms)
        )
        ordinary, toxic = counts.astype(np.int64).reshape(2, len(terms))
        yield pa.record_batch({"term": terms, "ordinary": ordinary, "toxic": toxic})


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_symbols = len(terms) + _SPECIAL_SYMBOLS
    for batch in slice_batches(batches, 2 * SLICE_BYTES):
        previous, symbols, bounds = _extract_bigrams(batch["text"], terms)
        labels = batch["label"].to_numpy(zero_copy_only=False)[
            bounds_to_segment_ids(bounds)
        ]
        cells, counts = np.unique(
            (labels * n_symbols + previous) * n_symbols + symbols, return_counts=True
        )
        yield pa.record_batch({"cell": cells, "n": counts})
