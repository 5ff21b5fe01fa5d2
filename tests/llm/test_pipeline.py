from fractions import Fraction

import pytest

import corpus_pipeline
from hooplake.llm.corpus import DOCUMENT_COLUMNS, read_documents, materialize
from tests.llm import plain
from tests.llm.corpora import read_column_by_id, make_edge_case_texts


def collect_stage_outputs(spark, docs, data_dir):
    """Return a doc_id-to-text mapping for each of the first four stages, followed by the packed rows."""
    results = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(
                spark,
                docs.selectExpr("*", "0 AS n_dropped", "0 AS component_id"),
                data_dir,
            ),
            name,
        )
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        results.append({row.doc_id: row.text for row in docs.collect()})
    return *results, corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()


@pytest.mark.filterwarnings("ignore:the targets conflict")
@pytest.mark.parametrize("kind", ["given", "odd"])
def test_each_stage_consumes_previous_stage_output(
    spark, kind, medium_dir, odd_corpus_dir, odd_docs, tokenizer
):
    data_dir, docs = (
        (medium_dir, read_documents(spark, medium_dir))
        if kind == "given"
        else (odd_corpus_dir, odd_docs)
    )
    texts = read_column_by_id(data_dir) if kind == "given" else make_edge_case_texts()
    non_toxic, stripped, deduplicated, mixed, packed = collect_stage_outputs(
        spark, docs, data_dir
    )

    assert non_toxic.items() <= texts.items()
    lines = plain.without_frequent_lines(non_toxic)
    assert stripped == {
        doc_id: text
        for doc_id, (_, dropped, text) in lines.items()
        if plain.words(text) or not dropped
    }
    groups = plain.near_duplicates(stripped, Fraction(4, 5))
    assert deduplicated == {
        doc_id: stripped[doc_id] for doc_id, (*_, kept) in groups.items() if kept
    }
    assert mixed and mixed.items() <= deduplicated.items()
    pieces = plain.pieces(mixed, tokenizer)
    assert {(row.doc_id, row.piece): row.length for row in packed} == {
        key: len(ids) for key, ids in pieces.items()
    }
    if kind == "given":
        labels = read_column_by_id(data_dir, "labels", "toxic")
        assert sum(
            (doc_id in non_toxic) == (toxic == 0) for doc_id, toxic in labels.items()
        ) > 0.96 * len(labels)
        assert 0.5 < len(mixed) / len(deduplicated) < 0.7


def test_empty_corpus_yields_no_sequences_and_preserves_session_state(
    spark, empty_corpus_dir
):
    original_conf = spark.conf.getAll
    result = corpus_pipeline.run(spark, empty_corpus_dir)
    assert result.isEmpty() and {"doc_id", "sequence_id", "offset"} <= set(
        result.columns
    )
    assert spark.conf.getAll == original_conf
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    ), "nothing may live on executors alone"
