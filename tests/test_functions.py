import hashlib
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from hooplake.functions.casts import lenient_cast
from hooplake.functions.clock import ingestion_timestamp, parse_date_prefix
from hooplake.functions.documents import (
    is_object_array,
    parse_object_array,
    parse_page_envelope,
)
from hooplake.functions.keys import hash_row
from hooplake.workspace import create_small_df
from tests.odd_league import MALFORMED_ARRAYS, MALFORMED_PAGES, NON_OBJECT_ARRAYS


def evaluate(spark, column, data_type, values):
    df = create_small_df(
        spark, [(value, 200) for value in values], f"x {data_type}, status int"
    )
    return [row[0] for row in df.select(column).collect()]


def test_lenient_cast_to_int_accepts_only_plain_numeric_strings(spark):
    cases = {"07": 7, " 7 ": 7, "12.7": 12, "-0.9": 0, "+4": 4, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(["34:12", "", "DNP", ".5", "1e1", "7\n", "2147483648", None])
    assert evaluate(spark, lenient_cast("x", "string", "int"), "string", cases) == list(
        cases.values()
    )


def test_lenient_cast_to_decimal_rounds_half_up_from_shortest_repr(spark):
    cases = {
        0.285: Decimal("0.29"),
        -0.285: Decimal("-0.29"),
        999.994: Decimal("999.99"),
    }
    cases |= dict.fromkeys([999.995, float("inf"), float("nan")])
    assert evaluate(
        spark, lenient_cast("x", "double", "decimal(5,2)"), "double", cases
    ) == list(cases.values())


def test_only_null_safe_hash_distinguishes_null_positions(spark):
    df = create_small_df(spark, [(1, None, 2), (1, 2, None)], "a int, b int, c int")
    default_hashes, null_safe_hashes = zip(
        *df.select(hash_row("abc"), hash_row("abc", null_safe=True)).collect()
    )
    assert set(default_hashes) == {hashlib.sha256(b"1|2").hexdigest()}
    assert len(set(null_safe_hashes)) == 2


def test_dst_end_moves_local_timestamps_backwards_but_not_utc(spark):
    earlier = datetime(2023, 11, 5, 7, 45)
    later = datetime(2023, 11, 5, 10, 15, tzinfo=timezone(timedelta(hours=2)))
    columns = [
        ingestion_timestamp(instant, zone)
        for zone in ("UTC", "America/Edmonton")
        for instant in (earlier, later)
    ]
    formatted_times = [
        f"{timestamp:%H:%M}" for timestamp in spark.range(1).select(*columns).first()
    ]
    assert formatted_times == ["07:45", "08:15", "01:45", "01:15"]


def test_default_ingestion_timestamp_is_stable_across_actions(spark):
    df = spark.range(1).select(ingestion_timestamp())
    assert df.first() == df.first()


def test_parse_date_prefix_requires_valid_leading_iso_date(spark):
    inputs = [
        "2023-11-15T00:00:00.000Z",
        "2023-11-15",
        "2023-02-30",
        "2023-1-5",
        " 2023-11-15",
        None,
    ]
    assert (
        evaluate(spark, parse_date_prefix("x").cast("string"), "string", inputs)
        == ["2023-11-15"] * 2 + [None] * 4
    )


def test_is_object_array_accepts_only_single_well_formed_array_of_objects(spark):
    assert all(
        evaluate(
            spark,
            is_object_array("x"),
            "string",
            ["[]", "[{}]", ' [\n{"id": [1]}\n]\n'],
        )
    )
    assert not any(
        evaluate(
            spark,
            is_object_array("x"),
            "string",
            [*MALFORMED_ARRAYS, *NON_OBJECT_ARRAYS, None],
        )
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    payload = (
        '[{"id": "x", "min": 34, "game": 5}, {"game": {"id": 2}, "other": {}, "id": 1}]'
    )
    records = parse_object_array(
        "x", "struct<id: bigint, min: string, game: struct<id: bigint>>"
    )
    assert evaluate(spark, records, "string", [payload]) == [
        [(None, "34", None), (1, None, (2,))]
    ]


def test_page_envelope_requires_well_formed_body_with_data_array(spark):
    n_records = F.array_size(parse_page_envelope("status", "x")["data"])
    assert evaluate(
        spark, n_records, "string", ['{"data": []}', '{"meta": 3, "data": [{}, null]}']
    ) == [0, 2]
    assert set(evaluate(spark, n_records, "string", MALFORMED_PAGES)) == {None}


def test_is_object_array_rejects_json_injection(spark):
    # Synthetic payloads that try to exploit the parser's JSON wrapper to be read as a single array.
    payloads = [
        '[{"id":9}]],"closed":true} junk',
        '[{"id":9}],[{}]],"x":[[]',
        '[]],"items":[[{"id":9}]',
        "[],[]",
    ]
    assert not any(evaluate(spark, is_object_array("x"), "string", payloads))


def test_number_in_string_field_preserves_original_formatting(spark):
    payload = '[{"min": 12.50, "pct": 0.50}, {"min" : 12345678.5 }, {"min": "\\"min\\": 1.0,"}, {"id": "x", "min": 1e3}]'
    (records,) = evaluate(
        spark,
        parse_object_array("x", "struct<id: bigint, min: string, pct: double>"),
        "string",
        [payload],
    )
    assert [record.min for record in records] == [
        "12.50",
        "12345678.5",
        '"min": 1.0,',
        "1e3",
    ]
    assert records[0].pct == 0.5
