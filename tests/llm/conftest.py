import os

import pytest
from tokenizers import Tokenizer

from hooplake.llm.corpus import DOCUMENT_SCHEMA, LABEL_SCHEMA
from hooplake.llm.queries import TOKENIZER_FILE
from hooplake.workspace import create_small_df
from tests.llm.corpora import (
    read_column_by_id,
    make_edge_case_documents,
    make_edge_case_texts,
)


def _write(folder, docs_df, labels_df) -> str:
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    labels = [
        (doc_id, [0, 1, None][doc_id % 3], [None, 0, 1, 0][doc_id % 4])
        for doc_id in [*make_edge_case_texts(), 5, 999]
    ]
    labels = create_small_df(spark, [*labels, (None, 1, 1)], LABEL_SCHEMA)
    return _write(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents(spark), labels
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    tables = (
        create_small_df(spark, [], schema) for schema in (DOCUMENT_SCHEMA, LABEL_SCHEMA)
    )
    return _write(tmp_path_factory.mktemp("empty-corpus"), *tables)


@pytest.fixture
def odd_docs(spark, odd_corpus_dir):
    """Read the edge-case documents, including the columns with conflicting names."""
    return spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")


@pytest.fixture(params=["given", "odd", "empty"])
def any_corpus(request, monkeypatch):
    """Return a data directory and its texts by id, patching queries to read every column of the table."""

    def read_all_columns(spark, data_dir):
        return spark.read.parquet(f"{data_dir}/documents.parquet")

    monkeypatch.setattr("hooplake.llm.queries.read_documents", read_all_columns)
    if request.param == "given":
        data_dir = request.getfixturevalue("medium_dir")
        return data_dir, read_column_by_id(data_dir)
    return request.getfixturevalue(f"{request.param}_corpus_dir"), (
        make_edge_case_texts() if request.param == "odd" else {}
    )


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)
