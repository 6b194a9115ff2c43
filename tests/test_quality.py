"""Tests for data quality rule evaluation and for anomaly counts and severity."""

from datetime import timedelta

import pytest

from marketlens.plans import queries as layers
from marketlens.quality import queries, rules, suites
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.tables import make_df

SECOND = timedelta(seconds=1)


def evaluate_rules_on_values(spark, values: list, *checks: rules.Rule) -> list[tuple]:
    """Evaluate each rule on a single column of ``values`` and return its ``(observed, success)`` pair."""
    values_df = make_df(spark, "value bigint", [(value,) for value in values])
    table_names = [f"table {i}" for i in range(len(checks))]
    tables = dict.fromkeys(table_names, values_df) | {
        "parents": spark.range(3).toDF("parent")
    }
    suites_by_table = {
        name: [check] for name, check in zip(table_names, checks, strict=True)
    }
    results = collect_by_key(
        rules.evaluate_suites(tables, suites_by_table),
        "table_name",
        "observed",
        "success",
    )
    return [results[name] for name in table_names]


def test_each_rule_type_passes_valid_data_and_fails_invalid_data(spark):
    checks = [
        rules.RowCount(2, 2),
        rules.NotNull("value"),
        rules.InSet("value", [1, 2]),
        rules.Between("value", 1, 2),
        rules.MeanBetween("value", 1.5, 1.5),
        rules.Unique("value"),
        rules.UniqueCombination(["value"]),
        rules.Relationship("value", "parents", "parent"),
    ]
    valid_results = evaluate_rules_on_values(spark, [1, 2], *checks)
    assert valid_results == [
        (observed, True) for observed in (2, 0, 0, 0, 1.5, 0, 0, 0)
    ]
    invalid_results = evaluate_rules_on_values(spark, [1, 7, 7, 7, None, None], *checks)
    assert invalid_results == [
        (observed, False) for observed in (6, 2, 3, 3, 5.5, 3, 5, 3)
    ]


def test_mostly_threshold_is_an_exact_fraction_of_non_null_values(spark):
    checks = [
        rules.Between("value", 0, 1, mostly=threshold) for threshold in (0.99, 0.991)
    ]
    assert evaluate_rules_on_values(spark, [*[1] * 99, 2, *[None] * 5], *checks) == [
        (1, True),
        (1, False),
    ]


def test_suite_supports_more_rules_than_outcomes_per_entry(spark):
    lower_bounds = range(2 * rules.OUTCOMES_PER_ENTRY + 1)
    suite = [
        rules.Unique("id"),
        *[rules.Between("id", lowest=bound) for bound in lower_bounds],
    ]
    results_df = rules.evaluate_suites(
        {"numbers": spark.range(100)}, {"numbers": suite}
    )
    assert [row.unexpected for row in results_df.collect()] == [0, *lower_bounds]


def test_each_layer_has_expected_rule_count():
    layer_suites = (
        suites.build_raw_suites(),
        suites.STAGING_SUITES,
        suites.STAR_SUITES,
        suites.MART_SUITES,
    )
    assert [sum(map(len, layer.values())) for layer in layer_suites] == [44, 52, 56, 47]


def test_rejects_row_count_bounds_for_table_without_suite():
    with pytest.raises(ValueError, match="raw_order"):
        suites.build_raw_suites({"raw_order": (1, 2)})


def test_empty_tables_fail_row_count_and_mean_rules(spark, empty_dir, tmp_path):
    assert queries.raw_quality_gate(spark, empty_dir, str(tmp_path)).count() == 44
    summary_df = spark.read.parquet(f"{tmp_path}/quality/raw_quality_summary/1.parquet")
    failed_rules = collect_by_key(summary_df, "table_name", "failed_rules")
    assert failed_rules.pop("raw_order_reviews") == [
        "mean_between review_score",
        "row_count *",
    ]
    assert list(failed_rules.values()) == [["row_count *"]] * 6


@pytest.mark.parametrize(
    ("build", "count"),
    [
        (layers.build_staging_layer, 52),
        (layers.build_star_schema, 56),
        (layers.build_analytical_marts, 47),
    ],
)
def test_all_rules_pass_on_empty_models(spark, empty_dir, build, count):
    assert (
        collect_sorted_rows(build(spark, empty_dir), "unexpected", "success")
        == [(0, True)] * count
    )
