import pytest

from hooplake.llm.line_dedup import (
    LineIndex,
    drop_frequent_lines,
    hash_lines,
    drop_lines_by_hash,
)
from hooplake.llm.queries import frequent_line_removal
from hooplake.sources.storage import Storage
from tests.llm import plain
from tests.llm.corpora import collect_by_id, make_corpus


def test_frequent_line_removal_matches_reference(spark, any_corpus):
    data_dir, texts = any_corpus
    assert collect_by_id(
        frequent_line_removal(spark, data_dir), "n_lines", "n_dropped", "kept_sha256"
    ) == {
        doc_id: (n_lines, n_dropped, plain.sha256(text))
        for doc_id, (n_lines, n_dropped, text) in plain.without_frequent_lines(
            texts
        ).items()
    }


def test_counts_documents_not_occurrences_across_uncompacted_runs(spark):
    texts = [
        "Menu\ntwice\n\nÉ\nok",
        " menu\r\ntwice\ntwice\n\né\nok",
        "own\nMENU\n\né\nok\nmenu",
        "menu",
    ]
    deduped_df = drop_frequent_lines(
        make_corpus(spark, texts), min_docs=3, min_chars=3, batches=3
    )
    assert collect_by_id(deduped_df, "n_dropped", "text") == {
        0: (1, "twice\n\nÉ\nok"),
        1: (1, "twice\ntwice\n\né\nok"),
        2: (2, "own\n\né\nok"),
        3: (1, ""),
    }


def test_index_compacts_by_level_and_tolerates_replays_and_interruptions(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise InterruptedError

    def open_index():
        return LineIndex(
            spark, str(tmp_path / "line index"), min_docs=2, buckets=2, fanout=2
        )

    texts = {
        doc_id: f"always\npair {doc_id // 2}\nonly {doc_id}" for doc_id in range(5)
    }
    lines_df = hash_lines(make_corpus(spark, texts))
    assert open_index().frequent().isEmpty()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "move", raise_interrupt)
        open_index().add(lines_df.filter("doc_id = 0"), 0)
    for batch_id in (0, 1, 1, 2, 3, 4, 2):
        open_index().add(lines_df.filter(f"doc_id = {batch_id}"), batch_id)
    with pytest.raises(ValueError, match="batch 5"):
        open_index().add(lines_df, 6)

    runs = open_index().runs()
    assert [(run.first, run.end) for run in runs] == [(0, 4), (4, 5)]
    # The line shared by all documents was already frequent, so the last batch did not index it.
    assert spark.read.parquet(runs[-1].path).count() == 2
    deduped_df = drop_lines_by_hash(
        make_corpus(spark, texts), lines_df, open_index().frequent()
    )
    assert collect_by_id(
        deduped_df, "n_lines", "n_dropped", "text"
    ) == plain.without_frequent_lines(texts, min_docs=2)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_processes_document_with_many_lines_in_linear_time(spark):
    long_text = "\n".join(f"line {n}" for n in range(200_000))
    deduped_df = drop_frequent_lines(
        make_corpus(spark, [f"top\n{long_text}", "top"]), min_docs=2, batches=1
    )
    assert collect_by_id(deduped_df.select("doc_id", "text"), "text") == {
        0: (long_text,),
        1: ("",),
    }
