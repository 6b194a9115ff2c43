"""Tests for physical plan properties whose effects only show at scale."""

import re
from collections import Counter

import pytest
from marketlens.session import RUNTIME_DEFAULTS, apply_defaults

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def count_table_scans(plan: str) -> Counter:
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan))


def test_apply_defaults_preserves_user_overrides(spark, configure):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(key) == RUNTIME_DEFAULTS[key]
    configure({key: "false"})
    assert apply_defaults(spark).conf.get(key) == "false"
