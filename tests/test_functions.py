"""Unit tests for column expressions. Malformed inputs are synthetic."""

import json
import math
import random

from pyspark.sql.functions import col, lit, timestamp_seconds

from rackpulse.functions import clock, names, payloads, readings


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    ).coalesce(1)
    assert (
        dict(
            zip(cases, (row[0] for row in df.select(column_fn(col("value"))).collect()))
        )
        == cases
    )


def test_clock_seconds_parses_without_range_check(spark):
    valid = {
        "01:02:03": 3723,
        "1:2:3": 3723,
        " 00:00:17 ": 17,
        "23:59:60": 86400,
        "99:99:99": clock.MAX_CLOCK_SECONDS,
    }
    invalid = [
        "",
        "1:2",
        "1:2:3:4",
        "001:00:00",
        "-1:00:00",
        "01:00:00\n",
        "\t01:00:00",
        "٠١:00:00",
        None,
    ]
    assert_maps(spark, clock.clock_seconds, valid | dict.fromkeys(invalid))


def test_wall_clock_seconds_rejects_out_of_range_times(spark):
    cases = {"23:59:59": 86399, "24:00:00": None, "00:60:00": None, "00:00:60": None}
    assert_maps(spark, clock.wall_clock_seconds, cases)


def test_only_wall_clock_text_wraps_at_midnight(spark):
    assert_maps(
        spark,
        clock.clock_text,
        {0: "00:00:00", 86410: "24:00:10", 360000: "100:00:00"},
        "long",
    )
    assert_maps(
        spark, clock.wall_clock_text, {86410: "00:00:10", -10: "23:59:50"}, "long"
    )


def test_floor_to_multiple_rounds_negative_seconds_down(spark):
    assert_maps(
        spark,
        lambda second: clock.floor_to_multiple(second, 10),
        {19: 10, 0: 0, -1: -10, -10: -10},
        "long",
    )


def test_arrival_delay_handles_midnight_rollover(spark):
    logged_at = timestamp_seconds(lit(3 * clock.DAY + 2))
    cases = {86399: 3_000_000, 2: 0, 5: -3_000_000}
    assert_maps(
        spark,
        lambda second: clock.arrival_delay_micros(logged_at, second),
        cases,
        "long",
    )


def test_reading_parses_only_finite_decimal_numbers(spark):
    valid = {"21.": 21, "-.5": -0.5, " 4.2e1 ": 42, "+7": 7}
    invalid = ["nan", "inf", "1e999", "1d", "0x10", "\t5", "57,3", "57%", ".", "", None]
    assert_maps(spark, readings.reading, valid | dict.fromkeys(invalid))


def test_finite_nulls_only_nan_and_infinity(spark):
    cases = {
        1.7e308: 1.7e308,
        -5e-324: -5e-324,
        math.inf: None,
        -math.inf: None,
        math.nan: None,
    }
    assert_maps(spark, readings.finite, cases, "double")


def test_clean_name_removes_ascii_whitespace_and_lowercases(spark):
    cases = {
        "web-1": "web-1",
        " Web\t1\r\n": "web1",
        "ZÜRNÉ": "zürné",
        "a\xa0b": "a\xa0b",
        " ": "",
        None: None,
    }
    assert_maps(spark, names.clean_name, cases)


def test_payload_must_be_single_json_object(spark):
    valid = {
        '{"ts": "a"}': "a",
        ' {"v": NaN, "\\u0074s": "a"}\n': "a",
        '{"ts": "a", "ts": "b"}': "b",
    }
    invalid = [
        '{"ts": "a"',
        '{"ts": "a"} x',
        '{"ts": "a"},{"ts": "a"}',
        '[{"ts": "a"}]',
        "{'ts': 'a'}",
        "",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_maps(
        spark,
        lambda payload: payloads.parse_object(payload, "struct<ts: string>")["ts"],
        cases,
    )


def test_has_keys_treats_null_value_as_present(spark):
    cases = {'{"ts": null}': True, '{"TS": 1}': False, '{"inner": {"ts": 1}}': False}
    assert_maps(spark, lambda payload: payloads.has_keys(payload, ["ts"]), cases)


def test_fuzzed_payload_validation_matches_python_json_parser(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_json = (
        '{"ts": "INF", "n": {"x": [1, null], "x": 2}, "v": -1.5e3, "w": Infinity}'
    )
    rng = random.Random(3)
    insertions = [
        *"{}[],:\"'\\ \n0+.",
        ",{}]",
        ",null] junk",
        ',{"ts":"1"}]',
        "NaN",
        "/*c*/",
        "",
    ]
    fuzzed = [valid_json + suffix for suffix in insertions] + [
        '{"v": INF}',
        '{"v": -INF}',
        '{"v": +Infinity}',
    ]
    for pos in rng.choices(range(len(valid_json)), k=1500):
        fuzzed.append(
            valid_json[:pos]
            + rng.choice(insertions)
            + valid_json[pos + rng.choice([0, 1, 3]) :]
        )
    cases = {text: is_json_object(text) for text in fuzzed}
    for schema in ("struct<ts: string>", "map<string, string>"):
        assert_maps(
            spark,
            lambda payload, schema=schema: payloads.parse_object(
                payload, schema
            ).isNotNull(),
            cases,
        )
