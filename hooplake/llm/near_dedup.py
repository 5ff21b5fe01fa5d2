"""Near-duplicate document clustering using an LSH forest over MinHash signatures."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.llm import lsh_forest
from hooplake.llm.corpus import deduplicate_by_id, join_documents, materialize
from hooplake.llm.crowds import hidden_links
from hooplake.llm.shingles import meets_jaccard_threshold, with_shingles
from hooplake.operators.components import connected_components
from hooplake.operators.skew import HotKeys


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, miss_rate: float = 1e-6
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (the smallest id in its connected component) and `kept`.

    Two documents share an edge if their sets of `width`-word shingles have a Jaccard similarity
    greater than or equal to `threshold`. Every edge is verified against the full sets. An edge is
    missed only if its documents share no region of the forest. That happens with probability
    `miss_rate` at the threshold, and far less often above it.

    Identical shingle sets are indexed only once, so duplicates are never paired with each other. Texts
    without words, including null and empty texts, match nothing. See the package docstring for how
    null and duplicate ids, extra columns and empty tables are handled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    docs = deduplicate_by_id(docs, "text")
    sketches = materialize(
        lsh_forest.sketches(
            docs, width, lsh_forest.required_tree_count(threshold, miss_rate)
        ),
        "sketches",
    )
    nonempty_sketches = sketches.filter("n_shingles > 0")
    sketch_cols = (
        F.first(name).alias(name) for name in ("n_shingles", "regions", "tails")
    )
    distinct_sketches = nonempty_sketches.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *sketch_cols
    )
    distinct_sketches = materialize(distinct_sketches, "distinct-sets")

    placements = lsh_forest.places(distinct_sketches)
    candidate_docs = join_documents(docs, placements.select("doc_id"), "left_semi")
    shingle_sets = materialize(with_shingles(candidate_docs, width), "shingle-sets")
    edges = materialize(
        _verify_candidate_pairs(
            *lsh_forest.generate_candidate_pairs(placements),
            shingle_sets,
            exact_threshold,
        ),
        "links",
    )
    components = connected_components(edges, "doc_id", "other")
    if (
        missed_edges := hidden_links(
            placements, shingle_sets, components, exact_threshold
        )
    ) is not None:
        components = connected_components(
            missed_edges.union(components.select("node", "root")), "doc_id", "other"
        )

    roots = distinct_sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    set_components = materialize(
        roots.selectExpr("set_key", "coalesce(root, doc_id) AS component_id"), "classes"
    )
    empty_docs = sketches.filter("n_shingles = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id"
    )
    clustered_docs = (
        HotKeys(distinct_sketches, ["set_key"], "copies")
        .join(nonempty_sketches, set_components, "doc_id")
        .select(*empty_docs.columns)
    )
    return clustered_docs.union(empty_docs).withColumn(
        "kept", F.expr("doc_id = component_id")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, hot_keys: HotKeys, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold.

    Hubs (the hot keys of `other`) are joined last, when Spark can see the actual size of their rows.
    """
    other_sets = shingle_sets.selectExpr(
        "doc_id AS other", "shingles AS other_shingles"
    )
    overlap, size, other_size = (
        F.size(column).cast("bigint")
        for column in (
            F.array_intersect("shingles", "other_shingles"),
            "shingles",
            "other_shingles",
        )
    )
    pairs_with_shingles = hot_keys.join(
        pairs.join(shingle_sets, "doc_id"), other_sets, "doc_id"
    )
    return pairs_with_shingles.filter(
        meets_jaccard_threshold(overlap, size, other_size, threshold)
    ).select("doc_id", "other")
