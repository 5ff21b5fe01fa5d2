"""Tests for table storage, merges and recovery from interrupted writes."""

from types import SimpleNamespace

import pytest

from hooplake.operators.merge import merge_insert_only, merge_upsert
from hooplake.operators.quality import DuplicateKeyError
from hooplake.sources.storage import Storage
from hooplake.sources.table import Table
from hooplake.workspace import IterationState, get_shared_folder, create_small_df
from tests.compare import list_data_files, rows

TABLE_SCHEMA = "season int, key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    sample_table = Table(spark, str(tmp_path / "table"), TABLE_SCHEMA, ["season"])
    sample_table.create(
        create_small_df(
            spark, [(1, "a", 1), (1, "b", 1), (2, "c", 1), (None, "d", 1)], TABLE_SCHEMA
        )
    )
    return sample_table


def upsert(table, *source_rows):
    return merge_upsert(
        table, create_small_df(table.spark, source_rows, TABLE_SCHEMA), ["key"]
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, str(tmp_path / "none"), TABLE_SCHEMA, ["season"]).read()
    assert df.columns == ["season", "key", "value"]
    assert df.isEmpty()


def test_read_preserves_column_order_and_filters_partitions(table):
    assert rows(table.read([(2,), (None,), (9,)])) == [(2, "c", 1), (None, "d", 1)]


def test_partition_filter_supports_thousands_of_partitions(table):
    assert rows(
        table.within(table.read(), [(season,) for season in range(2, 2000)])
    ) == [(2, "c", 1)]


def test_insert_only_merge_skips_existing_keys_and_is_idempotent(table):
    source_df = create_small_df(table.spark, [(1, "a", 9), (3, "e", 9)], TABLE_SCHEMA)
    for _ in range(2):
        merge_insert_only(table, source_df, ["key"])
        assert rows(table.read(), "key", "value") == [
            ("a", 1),
            ("b", 1),
            ("c", 1),
            ("d", 1),
            ("e", 9),
        ]


def test_upsert_merges_rows_and_rewrites_only_changed_partitions(table):
    unchanged_files = list_data_files(f"{table.path}/season=2")
    source_rows = [(1, "b", 2), (1, "e", 2), (2, "c", 1)]
    assert upsert(table, *source_rows) == [(1,)]
    assert rows(table.read(), "key", "value") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
        ("d", 1),
        ("e", 2),
    ]
    assert list_data_files(f"{table.path}/season=2") == unchanged_files

    files_after_upsert = list_data_files(table.path)
    assert upsert(table, *source_rows) == []
    assert list_data_files(table.path) == files_after_upsert


def test_upsert_rejects_duplicate_keys_before_writing(table):
    files_before = list_data_files(table.path)
    with pytest.raises(DuplicateKeyError):
        upsert(table, (1, "b", 2), (1, "b", 3))
    assert list_data_files(table.path) == files_before


def test_upsert_moves_row_between_partitions_even_if_old_partition_becomes_empty(table):
    upsert(table, (2, "d", 5))
    assert rows(table.read()) == [(1, "a", 1), (1, "b", 1), (2, "c", 1), (2, "d", 5)]


def test_upsert_reads_only_key_columns_from_unaffected_partitions(spark, table):
    # Write strings where the schema declares integers, so any read of the value column fails.
    create_small_df(
        spark, [("z", "unreadable")], "key string, value string"
    ).write.parquet(f"{table.path}/season=9")
    assert upsert(table, (1, "b", 2)) == [(1,)]


def test_interrupted_partition_swap_recovers_staged_files_without_data_loss(
    table, monkeypatch
):
    original_move = Storage.move

    def fail_after_moving_old_partition(self, source, target):
        original_move(self, source, target)
        if "_replaced" in target:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "move", fail_after_moving_old_partition)
        upsert(table, (1, "b", 2))
    staged_files = {file.name for file in list_data_files(f"{table.path}/_journal")}
    table.recover()
    assert {
        file.name for file in list_data_files(f"{table.path}/season=1")
    } == staged_files

    upsert(table, (1, "b", 3))
    upsert(table, (2, "c", 4))
    assert rows(table.read(), "key", "value") == [
        ("a", 1),
        ("b", 3),
        ("c", 4),
        ("d", 1),
    ]


def test_iteration_state_retains_only_latest_checkpoint(spark, setting, tmp_path):
    with (
        setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False),
        setting("spark.checkpoint.dir", str(tmp_path)),
    ):
        state, df = IterationState(spark, "count"), spark.range(1)
    for _ in range(3):
        df = state.advance(df.selectExpr("id + 1 AS id"))
    assert rows(df) == [(3,)]
    assert len(list(tmp_path.glob("count-*/*"))) == 1


def test_discard_only_deletes_working_directories(spark, table):
    with pytest.raises(KeyError):
        Storage(spark).discard(table.path)
    assert table.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
