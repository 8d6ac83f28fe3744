"""Tests for the timestamp, money, distance and deterministic random number functions."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, struct

from tests.comparison import collect_records
from tillwatch.functions import clock, geo, money
from tillwatch.functions.basic import deterministic_uniforms
from tillwatch.functions.money import ExactAmount
from tillwatch.sources.inputs import create_literal_df


def make_single_column_df(spark, values, data_type):
    return create_literal_df(spark, [(value,) for value in values], {"x": data_type})


def evaluate_expression(spark, expression, values, data_type):
    result_df = make_single_column_df(spark, values, data_type).select(
        expression.alias("result")
    )
    return [row["result"] for row in collect_records(result_df)]


def test_parse_instant_accepts_all_supported_formats(spark):
    expected = {
        "2024-03-05": datetime(2024, 3, 5),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-05T01:02:03Z": datetime(2024, 3, 5, 1, 2, 3),
        "2024-03-05 01:02:03.25": datetime(2024, 3, 5, 1, 2, 3, 250_000),
        "2024-03-05 01:02:03.123456789": datetime(2024, 3, 5, 1, 2, 3, 123_456),
        "2024-03-05T01:00:00+05:30": datetime(2024, 3, 4, 19, 30),
        "2024-03-05 23:00:00.5-02:00": datetime(2024, 3, 6, 1, 0, 0, 500_000),
    }
    assert evaluate_expression(spark, clock.parse_instant("x"), expected, "string") == [
        *expected.values()
    ]


def test_invalid_timestamps_parse_to_null_without_raising(spark):
    out_of_range = [
        "2023-02-29",
        "2024-13-01",
        "2024-03-05 24:00:00",
        "2024-03-05 10:00:60",
    ]
    malformed = [
        "2024",
        "2024-3-5",
        "2024-03-05 10:00",
        " 2024-03-05",
        "2024-03-05\n",
        "2024-03-05Z",
    ]
    unsupported = [
        "2024-03-05 10:00:00 CET",
        "2024-03-05 10:00:00+25:00",
        "1709596800",
        "now",
        "",
        None,
    ]
    for parse in (clock.parse_instant, clock.parse_utc):
        assert set(
            evaluate_expression(
                spark, parse("x"), out_of_range + malformed + unsupported, "string"
            )
        ) == {None}


def test_calendar_fields_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(2024, 3, 3, 23, 59, 59, 999_999),
        datetime(1969, 12, 31, 5, 6, 7, 500_000),
    ]
    fields = struct(
        clock.format_utc("x"),
        clock.utc_hour("x"),
        clock.weekday_from_sunday("x"),
        clock.weekday_from_monday("x"),
        clock.week_start("x"),
    )
    assert [
        tuple(row.values())
        for row in evaluate_expression(spark, fields, timestamps, "timestamp")
    ] == [
        ("2024-03-03 23:59:59", 23, 1, 6, date(2024, 2, 26)),
        ("1969-12-31 05:06:07", 5, 4, 2, date(1969, 12, 29)),
    ]


@pytest.mark.parametrize("decimals", [2, 3, 10])
def test_exact_total_is_nearest_double_to_decimal_sum(spark, decimals):
    rng = random.Random(decimals)
    amounts = [round(rng.uniform(-100, 900), decimals) for _ in range(500)]
    df = make_single_column_df(spark, [*amounts, None], "double")
    expected = float(sum(Decimal(str(amount)) for amount in amounts))
    exact_total, approx_total = df.agg(
        ExactAmount.of("x").total().as_double(), money.total("x")
    ).first()
    assert exact_total == expected
    assert approx_total == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize(
    ("amounts", "limit", "exceeds"),
    [
        ([0.1] * 30, 3, False),
        ([0.1] * 30 + [0.0000000001], 3, True),
        ([0.123456789, 499.876543211], 500, False),
        ([12345678.123, -12345178.123], 500, False),
        ([500.0, 1e-30], 500, True),
        ([1e300], 2**31 - 1, True),
    ],
)
def test_limit_comparison_uses_decimal_arithmetic(spark, amounts, limit, exceeds):
    is_over_limit = ExactAmount.of("x").total().exceeds(lit(limit))
    assert (
        make_single_column_df(spark, amounts, "double").agg(is_over_limit).first()[0]
        is exceeds
    )


def test_sort_keys_order_by_exact_total(spark):
    def get_sort_keys(amounts):
        return tuple(
            make_single_column_df(spark, amounts, "double")
            .agg(*total.sort_keys())
            .first()
        )

    total = ExactAmount.of("x").total()
    assert (
        get_sort_keys([0.1, 0.2])
        == get_sort_keys([0.3])
        == get_sort_keys([0.145, 0.155])
        < get_sort_keys([0.149, 0.152])
    )
    assert (
        get_sort_keys([796.008124141312, 203.991875858688])
        == get_sort_keys([1000.0])
        < get_sort_keys([1000.0, 1e-40])
    )
    assert (
        get_sort_keys([1000.0, 1e-40])
        < get_sort_keys([1e21])
        < get_sort_keys([1e21, 0.001])
        < get_sort_keys([1e30])
    )


def test_total_does_not_overflow_near_max_double(spark):
    assert (
        make_single_column_df(spark, [1.7e308, 1.0], "double")
        .agg(money.total("x"))
        .first()[0]
        == 1.7e308
    )


def test_distance_is_great_circle_and_null_for_invalid_coordinates(spark):
    km_per_degree = geo.EARTH_RADIUS_KM * math.pi / 180
    expected = {
        (0.0, 179.5, 0.0, -179.5): pytest.approx(km_per_degree),
        (90.0, 0.0, -90.0, 0.0): pytest.approx(180 * km_per_degree),
        (10.0, 20.0, 10.0, 20.0): 0.0,
        (0.0, 0.0, 10.0, 20.0): None,
        (10.0, 20.0, 91.0, 20.0): None,
        (10.0, None, 10.0, 20.0): None,
    }
    start, end = (
        geo.CoordinateColumns(col("x")[offset], col("x")[offset + 1])
        for offset in (0, 2)
    )
    actual = evaluate_expression(
        spark, geo.distance_km(start, end), expected, "array<double>"
    )
    assert actual == [*expected.values()]


def test_deterministic_uniforms_are_uniform_uncorrelated_and_seeded(spark):
    def generate_samples(seed):
        keys = map(str, range(4000))
        return np.array(
            evaluate_expression(
                spark, array(*deterministic_uniforms("x", seed)), keys, "string"
            )
        )

    samples = generate_samples(1)
    assert 0 <= samples.min() and samples.max() < 1
    assert samples.mean(axis=0) == pytest.approx(0.5, abs=0.02)
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(4), abs=0.06)
    assert (samples == generate_samples(1)).all() and (
        samples != generate_samples(2)
    ).all()
