"""Registry of built-in queries. Each takes a SparkSession and a directory of raw tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from marketlens.exports import queries as exports
from marketlens.learning import queries as learning
from marketlens.marts import queries as marts
from marketlens.plans import queries as plans
from marketlens.quality import queries as quality
from marketlens.reports import queries as reports
from marketlens.sources import queries as sources
from marketlens.staging import queries as staging
from marketlens.star import queries as star

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    sources, staging, star, marts, quality, reports, exports, learning, plans
)
