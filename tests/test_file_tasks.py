"""Tests for the memory usage of file-writing tasks."""

import tracemalloc

import pyarrow as pa

from hooplake.sources import file_tasks


def test_task_converts_one_file_at_a_time_to_python_string(tmp_path):
    batch = pa.record_batch(
        {"file_path": [f"{i}.json" for i in range(50)], "content": ["x" * 200_000] * 50}
    )
    tracemalloc.start()
    try:
        list(file_tasks._run_task(tmp_path.as_uri(), file_tasks._write, iter([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2_000_000
    assert [file.stat().st_size for file in tmp_path.iterdir()] == [200_000] * 50


def test_write_files_limits_batch_size_in_bytes(spark, tmp_path, monkeypatch):
    def capture_batch_sizes(_uri, _action, batches):
        (tmp_path / "sizes").write_text(
            " ".join(str(batch.num_rows) for batch in batches)
        )
        yield from ()

    monkeypatch.setattr(file_tasks, "_run_task", capture_batch_sizes)
    files_df = spark.range(0, 100, 1, 1).selectExpr(
        "string(id) AS file_path", "rpad(string(id), 200000) AS content"
    )
    file_tasks.write_files(files_df, str(tmp_path))
    batch_sizes = [int(size) for size in (tmp_path / "sizes").read_text().split()]
    assert sum(batch_sizes) == 100 and max(batch_sizes) < 20
