"""Test column expressions for timestamps, rounding, text, distances and linear regression."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions import geo, rounding, statistics, text, times
from tests.comparison import collect_by_key
from tests.tables import make_df

# Synthetic timestamp strings, most of them deliberately malformed.
TIMESTAMP_CASES = {
    "2018-03-05 14:07:09": datetime(2018, 3, 5, 14, 7, 9),
    "2018-03-05": datetime(2018, 3, 5),
    "  2018-03-05T14:07:09Z ": datetime(2018, 3, 5, 14, 7, 9),
    "2018-03-05T22:07:09-03:00 ": datetime(2018, 3, 6, 1, 7, 9),
    "2018-03-05 00:00:00-00:30": datetime(2018, 3, 5, 0, 30),
    "2018-03-05 14:07:09.5+05:30": datetime(2018, 3, 5, 8, 37, 9, 500_000),
    "2016-02-29 23:59:59.999999": datetime(2016, 2, 29, 23, 59, 59, 999_999),
    # This time falls in a DST gap in the session time zone.
    "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    **dict.fromkeys(
        [None, "", "now", "2018", "2018-3-5", "05/03/2018", "0000-00-00 00:00:00"]
    ),
    **dict.fromkeys(
        ["2018-02-30", "2018-03-05 24:00:00", "2018-03-05 14:07", "2018-03-05Z"]
    ),
    **dict.fromkeys(
        ["2018-03-05 14:07:09.1234567", "2018-03-05 14:07:09 UTC", "2018-03-05\n"]
    ),
    **dict.fromkeys(
        ["2018-03-05 14:07:09+0300", "2018-03-05 14:07:09+03:99", "٢٠١٨-03-05"]
    ),
}


def evaluate_expression(spark, texts, expression: Column) -> dict:
    df = make_df(spark, "text string", [(value,) for value in texts])
    return collect_by_key(df.withColumn("result", expression), "text", "result")


def test_parse_utc_accepts_only_supported_formats(spark):
    assert (
        evaluate_expression(spark, TIMESTAMP_CASES, times.parse_utc("text"))
        == TIMESTAMP_CASES
    )


def test_whole_days_are_24_hour_periods_truncated_toward_zero(spark):
    start = datetime(2017, 10, 14, 23)
    expected = {2: 0, 23: 0, 24: 1, 47: 1, -23: 0, -24: -1, -47: -1, 24 * 400: 400}
    rows = [(hours, start + timedelta(hours=hours)) for hours in expected]
    df = make_df(spark, "hours int, end timestamp_ntz", rows)
    result_df = df.withColumn(
        "days", times.whole_days_between(times.utc_literal(start), F.col("end"))
    )
    assert collect_by_key(result_df, "hours", "days") == expected


def test_ratios_use_exact_half_up_rounding(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-45, 46)
        for denominator in (-8, 1, 3, 8, 40, 200, 2000)
    ]
    pairs.append((5 * 10**12 - 1, 10**15))
    numerator = F.col("top")
    denominator = F.col("bottom")
    ratios_df = make_df(spark, "top bigint, bottom bigint", pairs).select(
        "*",
        rounding.ratio(numerator, denominator, 2).alias("ratio"),
        rounding.percent(numerator, denominator).alias("percent"),
        rounding.money_ratio(numerator.cast(rounding.MONEY_TYPE), denominator).alias(
            "money"
        ),
    )
    for row in ratios_df.collect():
        exact = Decimal(row.top) / row.bottom
        assert row.money == exact.quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert row.ratio == float(row.money)
        assert row.percent == float(
            (exact * 100).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    df = make_df(spark, "bottom bigint", [(0,), (None,)])
    ratios_df = df.withColumn("ratio", rounding.ratio(F.lit(1), F.col("bottom"), 1))
    assert collect_by_key(ratios_df, "bottom", "ratio") == {0: None, None: None}


def test_parse_integer_accepts_only_signed_ascii_digits(spark):
    valid_cases = {"12": 12, " +7 ": 7, "-0": 0, str(2**63 - 1): 2**63 - 1}
    expected = valid_cases | dict.fromkeys(
        [str(2**63), "", "n/a", "3.0", "1e3", "\t4", "٣", None]
    )
    assert evaluate_expression(spark, expected, text.parse_integer("text")) == expected


def test_title_case_capitalizes_after_any_non_letter(spark):
    expected = {
        "SÃO JOÃO d'oeste": "São João D'Oeste",
        " embu-guaçu  2a ": " Embu-Guaçu  2A ",
        "água👍boa": "Água👍Boa",
        "": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, expected, text.title_case(F.col("text"))) == expected
    )


def test_surrogate_keys_are_unique_for_distinct_inputs(spark):
    values = [None, "", "|", "1:", "a", "a|1:b", "b", "null"]
    df = make_df(
        spark, "left string, right string", [(a, b) for a in values for b in values] * 2
    )
    keys = {key for (key,) in df.select(text.surrogate_key("left", "right")).collect()}
    assert None not in keys
    assert len(keys) == len(values) ** 2


def test_great_circle_distances(spark):
    locations = [("same", 0.0, 0.0), ("pole", 90.0, 7.0), ("opposite", 0.0, 180.0)]
    locations += [
        ("off the globe", 91.0, 0.0),
        ("not a number", math.nan, 0.0),
        ("half", 1.0, None),
    ]
    df = make_df(spark, "name string, latitude double, longitude double", locations)
    distance_km = geo.great_circle_km(geo.geo_point("zero", "zero"), geo.geo_point())
    distances = collect_by_key(
        df.withColumn("zero", F.lit(0.0)).withColumn("km", distance_km), "name", "km"
    )
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    expected = {
        "same": 0,
        "pole": half_circumference / 2,
        "opposite": half_circumference,
    }
    assert distances == pytest.approx(
        {name: expected.get(name) for name, _, _ in locations}
    )


def test_regression_aggregates_are_null_for_constant_input(spark):
    df = spark.range(1000, numPartitions=7)
    x = F.col("id")
    y = F.col("id") * 2 + 3
    constant = F.lit(0.1)
    agg_funcs = [statistics.slope, statistics.intercept, statistics.correlation]
    assert df.agg(*[agg_func(y, x) for agg_func in agg_funcs]).first() == pytest.approx(
        (2, 3, 1)
    )
    assert df.agg(*[agg_func(y, constant) for agg_func in agg_funcs]).first() == (
        None,
        None,
        None,
    )
