"""Test staged row selection and the Spark settings applied during writes."""

import pytest

from hooplake.operators.staging import ROW, StagedRows
from hooplake.workspace import default_settings
from tests.compare import rows
from tests.plans import get_exchange_columns, get_plan_text


@pytest.mark.parametrize("broadcast_bits", [1000, 0])
def test_pick_and_flag_match_exactly_the_selected_row_ids(
    spark, monkeypatch, broadcast_bits
):
    monkeypatch.setattr("hooplake.operators.staging.MAX_BROADCAST_BITS", broadcast_bits)
    staged = StagedRows(spark.range(0, 1000, 1, 3).selectExpr("id", "-id AS _row"))
    selected_ids = staged.rows.filter("id % 3 = 0").select(ROW)
    assert not any(
        "_row" in columns
        for columns in get_exchange_columns(get_plan_text(staged.pick(selected_ids)))
    )
    assert sorted(rows(staged.pick(selected_ids.union(selected_ids)))) == [
        (n, -n) for n in range(0, 1000, 3)
    ]
    staged.flag("third", selected_ids)
    assert sorted(rows(staged.rows, "id", "third")) == [
        (n, n % 3 == 0) for n in range(1000)
    ]


def test_default_settings_apply_until_last_context_exits_and_respect_session_config(
    spark, setting
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_conf = spark.conf.getAll
    first = default_settings(spark, {conf_key: "5"})
    second = default_settings(spark, {conf_key: "5"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "5"
    assert spark.conf.getAll == original_conf
    with setting(conf_key, 2), default_settings(spark, {conf_key: "5"}):
        assert spark.conf.get(conf_key) == "2"
