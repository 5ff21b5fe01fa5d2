"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from hooplake.workspace import create_small_df

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "size",
    "start",
    "end",
    "count",
    "n",
    "label",
    "shard",
    "slot",
    "piece",
    "offset",
    "line",
    "region",
    "owner",
    "spans",
    "dropped",
    "keep_id",
    "fingerprint",
    "topic",
    "n_tokens",
    "n_words",
    "row",
    "rate",
)


def prose(seed, n_words: int) -> str:
    """Generate a text of `n_words` random words, almost all distinct."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def edited(text: str, *positions: int, tag: str = "x") -> str:
    """Return `text` with the words at `positions` replaced."""
    return " ".join(
        f"{tag}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_corpus(spark, texts):
    """Create a documents DataFrame from an id-to-text dict or a list of texts."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_small_df(spark, rows, "doc_id bigint, text string")


def make_doc_attribute_df(spark, column: str, values_by_id: dict):
    return create_small_df(spark, values_by_id.items(), f"doc_id bigint, {column} int")


def collect_by_id(df, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by `doc_id`, which must be unique."""
    rows = df.collect()
    result = {row.doc_id: tuple(row[name] for name in columns) for row in rows}
    assert len(result) == len(rows)
    return result


def read_column_by_id(
    data_dir: str, table: str = "documents", column: str = "text"
) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(
            arrow_table["doc_id"].to_pylist(),
            arrow_table[column].to_pylist(),
            strict=True,
        )
    )


def make_edge_case_texts() -> dict:
    """Build null, empty, blank, tiny, repetitive, non-Latin and very long texts, with duplicates and extreme ids."""
    long_text = "\n".join(prose(seed, 100) for seed in range(1200))
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n\n",
        "a",
        "A",
        "a b c d",
        "A  b\nc d",
        "a b c d e",
        "\0 \0",
        "É é İ ſ K     \x1c \x85",
        "日本語のテキスト " * 40,
        "😀" * 300,
        "x" * 20_000,
        "ab " * 3000,
        "<|endoftext|> it's CC\nBY é all rights, RESERVED. General Public License cc by",
        prose("copy", 200),
        prose("copy", 200),
        prose("copy", 200).upper(),
        edited(prose("copy", 200), 50),
        long_text,
        long_text,
        long_text[:-7] + "\nan ending of its own",
        *(
            f" Shared Footer\t\n{prose(n, 30)}\nshared footer\r\n"
            for n in range(-10, 0)
        ),
    ]
    return {**dict(enumerate(texts)), -(2**63): prose("copy", 200), 2**63 - 1: ""}


def make_edge_case_documents(spark):
    """Build documents from `make_edge_case_texts`, adding nulls, conflicting columns, a null id and duplicate ids."""
    rows = [
        (
            doc_id,
            text,
            ["en", None, "de"][doc_id % 3],
            [None, "web"][doc_id % 2],
            text and len(text) or None,
        )
        for doc_id, text in make_edge_case_texts().items()
    ]
    rows += [
        (None, prose("no id", 50), "en", "web", 1),
        rows[17],
        (9, None, None, None, None),
    ]
    docs_df = create_small_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return docs_df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
