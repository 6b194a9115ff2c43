"""Configuration options for the models and the daily job."""

from dataclasses import dataclass
from datetime import datetime

from marketlens.marts.sellers import DEFAULT_POLICY, HealthPolicy
from marketlens.quality.suites import RowBounds


@dataclass(frozen=True)
class ModelOptions:
    """Options for computing the marts and reports.

    ``as_of`` overrides the analysis date derived from the data. Later orders are still included
    unless ``cutoff`` is set, which keeps only items purchased before that date. ``excluded_orders``
    are filtered out of the sales reports, but not out of the marts.

    By default the dashboard counts an item once per review of its order, and lists a customer once
    per order. ``once_per_item`` and ``once_per_person`` remove those duplicates.
    """

    as_of: datetime | None = None
    cutoff: bool = False
    excluded_orders: tuple[str, ...] = ()
    once_per_item: bool = False
    once_per_person: bool = False
    health_policy: HealthPolicy = DEFAULT_POLICY

    def __post_init__(self) -> None:
        if self.cutoff and self.as_of is None:
            raise ValueError("A cutoff needs an analysis date.")


@dataclass(frozen=True)
class RefreshOptions:
    """Options for a refresh run.

    ``extracted_at`` (default: now) is the load timestamp and the effective date of seller address
    changes. With ``replay``, used to reprocess old tables, those changes are instead dated one day
    after the previous run, so that results are reproducible.

    With ``enforce_checks``, any failed rule stops all downstream stages. With ``enforce_raw_gate``,
    only a failed rule on the raw tables does. Otherwise failures are only recorded. ``row_bounds``
    sets the accepted row count ranges for the raw tables. With ``quarantine``, rows that fail a
    rule are quarantined at load time.
    """

    models: ModelOptions = ModelOptions()
    extracted_at: datetime | None = None
    replay: bool = False
    enforce_checks: bool = False
    enforce_raw_gate: bool = False
    row_bounds: RowBounds | None = None
    quarantine: bool = False
