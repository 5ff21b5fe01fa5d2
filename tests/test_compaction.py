"""Tests for history table compaction."""

import pyarrow.parquet as pq
import pytest

from hooplake.operators.compaction import compact
from hooplake.plans.silver.history import get_history_table, import_versions
from hooplake.plans.silver.queries import history_compaction
from hooplake.sources.inputs import read_history
from hooplake.sources.replay import repartition_by_load
from hooplake.sources.storage import Storage
from hooplake.sources.table import Table
from hooplake.statements import build_statement
from tests.compare import assert_same_rows, list_data_files, connect_duckdb, rows
from tests.samples import make_input_df, line


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with 40 files of about 16 kB for season 1, 8 tiny files for season 2 and one for the null season."""
    partitioned_table = Table(
        spark, str(tmp_path / "table"), "value bigint, season int", ["season"]
    )
    for season, n_rows, n_files in (("1", 80_000, 40), ("2", 8, 8), ("NULL", 5, 1)):
        partitioned_table.append(
            spark.range(0, n_rows, 1, n_files).selectExpr(
                "xxhash64(id) AS value", f"int({season}) AS season"
            )
        )
    return partitioned_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_compaction_preserves_all_versions_in_one_file_per_season(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = history_compaction(spark, data_dir).collect()
    select_list = (
        "game_season, count(*), count(DISTINCT ingestion_date), count(DISTINCT hashed)"
    )
    expected = (
        connect_duckdb(data_dir)
        .execute(
            f"SELECT {select_list} FROM ({build_statement('hashed_history')}) GROUP BY 1"
        )
        .fetchall()
    )
    assert_same_rows([row[:4] for row in result], expected)
    assert all(
        row.files_before >= row.n_loads and row.files_after == 1 and row.bytes_after > 0
        for row in result
    )


def test_replay_writes_one_load_per_file(spark, odd_dir, setting, tmp_path):
    history = get_history_table(spark, str(tmp_path / "history"))
    with setting("spark.hooplake.maxGroupRows", 100):
        import_versions(history, repartition_by_load(read_history(spark, odd_dir)))
    assert {
        len(pq.ParquetFile(file).read()["ingestion_date"].unique())
        for file in list_data_files(history.path)
    } == {1}


def test_replayed_load_keeps_each_game_in_one_compressed_file(spark, setting, tmp_path):
    history = get_history_table(spark, str(tmp_path / "history"))
    versions = make_input_df(
        spark,
        "stat_history",
        [line(player, game) for game in range(20) for player in range(10)],
    )
    with setting("spark.hooplake.maxGroupRows", 50):
        import_versions(history, repartition_by_load(versions))
    files = [pq.ParquetFile(file) for file in list_data_files(history.path)]
    assert (
        len(files) > 1
        and sum(len(file.read()["game_id"].unique()) for file in files) == 20
    )
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }


def test_compaction_respects_target_file_size_and_skips_compacted_partitions(table):
    rows_before = rows(table.read())
    null_partition_files = list_data_files(
        f"{table.path}/season=__HIVE_DEFAULT_PARTITION__"
    )
    assert compact(table, 100_000) == {(1,), (2,)}
    assert {season: usage.files for season, usage in table.usage().items()} == {
        (1,): 7,
        (2,): 1,
        (None,): 1,
    }
    assert rows(table.read()) == rows_before
    files_after = list_data_files(table.path)
    assert null_partition_files < files_after
    assert compact(table, 100_000) == set()
    assert list_data_files(table.path) == files_after


@pytest.mark.parametrize("moves", range(6))
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    table, monkeypatch, moves
):
    original_move = Storage.move
    remaining_moves = iter(range(moves))

    def move_or_interrupt(*args):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "move", move_or_interrupt)
        compact(table)
    compact(table)
    assert rows(table.read().groupBy("season").count()) == [
        (1, 80_000),
        (2, 8),
        (None, 5),
    ]
    assert {usage.files for usage in table.usage().values()} == {1}
