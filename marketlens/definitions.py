"""Reference SQL definitions of the models and reports, in DuckDB's dialect.

Each package keeps them in its ``sql`` directory, one file per result. They favor clarity over
scalability, and the tests compare the Spark jobs' output against them. A file declares its
dependencies in lines that start with ``-- uses:``.
"""

from collections.abc import Iterable
from pathlib import Path

USES_DIRECTIVE = "-- uses:"
SQL_LIBRARY_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}

# Definitions are named after their result. Map queries named after a job to that result name.
RESULT_NAME_BY_JOB = {
    "build_staging_layer": "staging_assertions",
    "build_star_schema": "star_assertions",
    "build_analytical_marts": "mart_assertions",
    "daily_refresh": "refreshed_table_profile",
    "daily_refresh_gated": "gated_stage_results",
    "daily_refresh_restart": "refreshed_table_profile",
    "quarantine_raw_rows": "broken_rule_counts",
    "load_raw_overwrite": "newest_seller_extract",
    "dashboard_document": "dashboard_figures",
    "export_customers_json": "winback_list",
    "export_customers_csv": "customer_downloads",
    "export_sellers_csv": "seller_downloads",
}


def build_definition_sql(name: str, extra_files: Iterable[Path] = ()) -> str:
    """Build a single SQL statement that computes ``name`` from views of the raw tables.

    ``extra_files`` add definitions or override those with the same name.
    """
    files = SQL_LIBRARY_FILES | {path.stem: path for path in extra_files}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(USES_DIRECTIVE):
                for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
