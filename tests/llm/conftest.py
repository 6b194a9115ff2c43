"""Shared fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from marketlens.llm.tokenization import Encoder


@pytest.fixture(scope="session")
def encoder(spark: SparkSession) -> Encoder:
    return Encoder(spark)
