"""Corpus sampling to target token proportions, using iterative proportional fitting.

Documents are grouped into *cells* by source, language and topic. Raking (Deming and Stephan, 1940)
rescales the cells' token counts one dimension at a time until all three match their target
proportions. A cell's sampling probability is its raked token count divided by its actual token count.
"""

import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import (
    fold_case,
    bounds_to_segment_ids,
    slice_batches,
    hash_spans,
    to_text_buffer,
    find_word_spans,
)
from hooplake.llm.corpus import deduplicate_by_id, materialize, hash_to_uniform
from hooplake.operators.skew import HotKeys, get_max_group_rows
from hooplake.workspace import IterationState, create_small_df

TOPICS = 8
CONTENT_WORD_BYTES = 7
MAX_SWEEPS = 2000
TOLERANCE = 1e-9


@dataclass(frozen=True)
class TemperedTarget:
    """A target that weights each value by its token count raised to `exponent`.

    An exponent of 1 preserves the corpus distribution, and 0 makes it uniform. Null is treated as a regular value.
    """

    exponent: float


# Either explicit relative weights by value (unlisted values get 0), or weights derived from token counts.
Target = Mapping[str | None, float] | TemperedTarget


def profile_documents(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Return each `doc_id` with its `source`, `lang`, `n_tokens` (whitespace-delimited words) and `topic`.

    Intended for corpora without token counts or topic labels. Long words are hashed into `topics`
    buckets, and a document's topic is its most frequent bucket, with ties going to the lowest. The
    topic is null for texts without long words, including null and empty texts.
    """
    schema = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
    return deduplicate_by_id(docs, "text", "source", "lang").mapInArrow(
        partial(_profile_batches, topics=topics), schema
    )


def mix_to_targets(
    docs: DataFrame, targets: Mapping[str, Target], budget: float, seed: int = 0
) -> DataFrame:
    """Return each `doc_id` with its dimensions, `n_tokens`, calibrated sampling `probability` and `kept` flag.

    `targets` maps each dimension column to its target. In expectation, the sample contains the fraction
    `budget` of all tokens, distributed according to each target. Sampling is without replacement: a value
    with too few tokens is included in full, and the shortfall is redistributed to the others. If the
    targets conflict, a warning reports the deviation. The random draw depends only on `seed` and `doc_id`.

    Null or negative token counts are treated as 0. See the package docstring for how null and duplicate
    ids, extra columns and empty tables are handled. Every value has its own target. Cells are raked in
    memory if they fit in one task, and in Spark otherwise; both produce the same rates.
    """
    if not 0 < budget <= 1:
        raise ValueError("the budget must be above 0 and at most 1")
    for name, target in targets.items():
        if not isinstance(target, TemperedTarget) and (
            min(target.values(), default=0) < 0 or not any(target.values())
        ):
            raise ValueError(f"the weights of {name} must not be negative or all zero")
    tokens = F.greatest(F.col("n_tokens"), F.lit(0)).cast("bigint")
    docs = materialize(
        deduplicate_by_id(docs, *targets, "n_tokens").withColumn("n_tokens", tokens),
        "profiles",
    )
    keyed_docs = docs.withColumn(
        "_cell", F.array(*(F.col(name).cast("string") for name in targets))
    )
    cells = materialize(
        keyed_docs.groupBy("_cell").agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")
        ),
        "cells",
    )
    n_cells, total = cells.selectExpr("count(*)", "zeroifnull(sum(tokens))").first()
    if n_cells <= get_max_group_rows(docs.sparkSession):
        docs_with_rates = keyed_docs.join(
            F.broadcast(_rake_in_memory(cells, list(targets.values()), budget * total)),
            "_cell",
        )
    else:
        rates = _rake_in_spark(cells, list(targets.values()), budget * total)
        docs_with_rates = HotKeys(cells, ["_cell"], "docs").join(
            keyed_docs, rates, "doc_id"
        )
    draw = hash_to_uniform(F.lit("mixing"), F.lit(seed), F.col("doc_id"))
    rate = F.col("_rate")
    return docs_with_rates.select(
        *docs.columns, rate.alias("probability"), (draw < rate).alias("kept")
    )


def rake(
    sizes: np.ndarray,
    levels: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    total: float,
) -> np.ndarray:
    """Compute per-cell sampling rates so that every dimension matches its target proportions of `total`.

    `levels[d]` gives each cell's value in dimension `d`, and `weights[d]` gives each value's relative weight.
    A rate is the product of one factor per dimension, capped at 1.
    """
    dimensions = list(zip(levels, weights, strict=True))
    is_eligible = np.logical_and.reduce(
        [level_weights[level] > 0 for level, level_weights in dimensions]
    )
    sizes = sizes * is_eligible
    total = min(total, sizes.sum())
    target_margins = [
        _water_fill(level_weights, np.bincount(level, sizes, len(level_weights)), total)
        for level, level_weights in dimensions
    ]
    raw_rates = is_eligible * (total / sizes.sum() if total else 1.0)
    for _ in range(MAX_SWEEPS):
        max_error = 0.0
        for level, target_margin in zip(levels, target_margins, strict=True):
            margin = np.bincount(
                level, sizes * np.minimum(raw_rates, 1), len(target_margin)
            )
            max_error = max(
                max_error, np.abs(margin - target_margin).max(initial=0) / max(total, 1)
            )
            factors = np.divide(
                target_margin, margin, out=np.ones(len(target_margin)), where=margin > 0
            )
            raw_rates = np.minimum(raw_rates * factors[level], 1 / TOLERANCE)
        if max_error < TOLERANCE:
            break
    _warn_on_target_conflict(max_error)
    return np.minimum(raw_rates, 1)


def _rake_in_memory(
    cells: DataFrame, targets: Sequence[Target], total: float
) -> DataFrame:
    """Compute the `_rate` of each `_cell` on the driver. `cells` must be small enough to collect."""
    rows = cells.orderBy("_cell").collect()
    sizes = np.array([row.tokens for row in rows], np.float64)
    levels = []
    weights = []
    for dimension, target in enumerate(targets):
        index_by_value: dict[str | None, int] = {}
        levels.append(
            np.array(
                [
                    index_by_value.setdefault(
                        row["_cell"][dimension], len(index_by_value)
                    )
                    for row in rows
                ],
                np.int64,
            )
        )
        if isinstance(target, TemperedTarget):
            weights.append(
                np.maximum(np.bincount(levels[-1], sizes), TOLERANCE) ** target.exponent
            )
        else:
            weight_by_value = _coerce_weights(target)
            weights.append(
                np.array([weight_by_value.get(value, 0.0) for value in index_by_value])
            )
    rates = zip(
        (row["_cell"] for row in rows),
        rake(sizes, levels, weights, total).tolist(),
        strict=True,
    )
    return create_small_df(
        cells.sparkSession, rates, "_cell array<string>, _rate double"
    )


def _rake_in_spark(
    cells: DataFrame, targets: Sequence[Target], total: float
) -> DataFrame:
    """Run a distributed `rake` on a table of any size, with one aggregation and join per dimension per sweep."""
    # Wrap each value in a single-element array to make the join key null-safe.
    join_keys = [
        F.slice("_cell", dimension + 1, 1) for dimension in range(len(targets))
    ]
    weights = [
        _target_weight(target, join_key[0], F.lit(1))
        for target, join_key in zip(targets, join_keys, strict=True)
    ]
    is_eligible = (F.array_min(F.array(*weights)) > 0).cast("double")
    cells = cells.withColumn("size", F.col("tokens") * is_eligible)
    available = cells.agg(F.sum("size")).first()[0]
    total = min(total, available)

    dimensions = []
    for target, join_key in zip(targets, join_keys, strict=True):
        aggregates = (
            F.sum("tokens").alias("tokens"),
            F.sum("size").alias("available"),
            F.count("*").alias("cells"),
        )
        margins = cells.groupBy(join_key.alias("value")).agg(*aggregates)
        margins = materialize(
            margins.withColumn(
                "weight", _target_weight(target, F.col("value")[0], F.col("tokens"))
            ),
            "margins",
        )
        dimensions.append(
            (
                join_key,
                _water_fill_in_spark(margins, total),
                HotKeys(margins, ["value"], "cells"),
            )
        )

    cell_state = IterationState(cells.sparkSession, "raked-cells")
    margin_state = IterationState(cells.sparkSession, "raked-margins")
    raked = cells.select(
        "_cell",
        "size",
        (is_eligible * (total / available if total else 1.0)).alias("product"),
    )
    scaled_rate = F.least(
        F.col("product") * F.col("factor"), F.lit(1 / TOLERANCE)
    ).alias("product")
    for _ in range(MAX_SWEEPS):
        max_error = 0.0
        for join_key, target_margins, hot_keys in dimensions:
            keyed_cells = raked.withColumn("value", join_key)
            current_margins = keyed_cells.groupBy("value").agg(
                F.expr("sum(size * least(product, 1)) AS reached")
            )
            margins = margin_state.advance(
                current_margins.join(target_margins, "value")
            )
            max_error = max(
                max_error,
                margins.selectExpr("max(abs(reached - goal))").first()[0]
                / max(total, 1),
            )
            factors = margins.selectExpr(
                "value", "IF(reached > 0, goal / reached, 1) AS factor"
            )
            raked = cell_state.advance(
                hot_keys.join(keyed_cells, factors, "_cell").select(
                    "_cell", "size", scaled_rate
                )
            )
        if max_error < TOLERANCE:
            break
    _warn_on_target_conflict(max_error)
    return raked.selectExpr("_cell", "least(product, 1) AS _rate")


def _warn_on_target_conflict(max_error: float) -> None:
    if max_error > 1e-3:
        warnings.warn(
            f"the targets conflict: a share is off by {max_error:.1%} of the sample",
            stacklevel=3,
        )


def _water_fill(weights: np.ndarray, available: np.ndarray, total: float) -> np.ndarray:
    """Allocate `total` in proportion to `weights`, capping each value at its `available` amount."""
    is_saturated = available <= 0
    while True:
        unsaturated_weight = weights[~is_saturated].sum()
        allocations = np.where(
            is_saturated,
            available,
            weights
            * (total - available[is_saturated].sum())
            / (unsaturated_weight or 1),
        )
        if not (allocations > available).any():
            return allocations
        is_saturated |= allocations > available


def _water_fill_in_spark(margins: DataFrame, total: float) -> DataFrame:
    """Return each `value` with its `_water_fill` allocation as `goal`, based on its `weight` and `available` amount."""
    weight = F.col("weight")
    available = F.col("available")
    water_level = 0.0
    while True:
        is_saturated = available <= weight * water_level
        allocated, unsaturated_weight = margins.agg(
            F.sum(F.when(is_saturated, available)), F.sum(F.when(~is_saturated, weight))
        ).first()
        next_level = (
            (total - (allocated or 0)) / unsaturated_weight
            if unsaturated_weight
            else 0.0
        )
        if next_level <= water_level:
            return margins.select(
                "value", F.least(available, weight * water_level).alias("goal")
            )
        water_level = next_level


def _target_weight(target: Target, value: Column, tokens: Column) -> Column:
    """Return the relative weight of `value`, given its token count."""
    if isinstance(target, TemperedTarget):
        return F.greatest(tokens, F.lit(TOLERANCE)) ** target.exponent
    weight_by_value = _coerce_weights(target)
    return F.get(
        F.lit([0.0, *weight_by_value.values()]),
        _level_index(value, list(weight_by_value)),
    )


def _coerce_weights(weights: Mapping[str | None, float]) -> dict[str | None, float]:
    return {
        None if value is None else str(value): float(weight)
        for value, weight in weights.items()
    }


def _level_index(value: Column, values: list[str | None]) -> Column:
    """Return the 1-based position of `value` in `values`, or 0 if it is absent."""
    position = F.array_position(
        F.lit(values).cast("array<string>"), value.cast("string")
    ).cast("int")
    return F.coalesce(position, F.lit(values.index(None) + 1 if None in values else 0))


def _profile_batches(
    batches: Iterator[pa.RecordBatch], topics: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = fold_case(to_text_buffer(batch["text"]))
        starts, ends, bounds = find_word_spans(texts)
        is_content_word = ends - starts >= CONTENT_WORD_BYTES
        word_topics = (
            hash_spans(texts.data, starts[is_content_word], ends[is_content_word])
            % np.uint64(topics)
        ).view(np.int64)
        topic_counts = np.bincount(
            bounds_to_segment_ids(bounds)[is_content_word] * topics + word_topics,
            minlength=len(batch) * topics,
        )
        topic_counts = topic_counts.reshape(len(batch), topics)
        topic = pa.array(
            topic_counts.argmax(axis=1).astype(np.int32), mask=~topic_counts.any(axis=1)
        )
        passthrough = {name: batch[name] for name in ("doc_id", "source", "lang")}
        yield pa.record_batch(
            {**passthrough, "topic": topic, "n_tokens": np.diff(bounds)}
        )
