"""Column expressions for cleaning, formatting and hashing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_LENGTH = 5
MISSING_PLACEHOLDER = "—"


def zip_code(prefix_col: str) -> Column:
    """Zero-pad or truncate a numeric zip prefix to five characters."""
    return F.lpad(F.col(prefix_col).cast("string"), ZIP_LENGTH, "0")


def parse_integer(column: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint, else null."""
    text = F.col(column).cast("string")
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def title_case(text: Column) -> Column:
    """Capitalize each word. Unlike ``initcap``, this also applies after a hyphen or apostrophe."""

    def capitalize(token: Column) -> Column:
        first = F.substring(token, 1, 1)
        rest = F.substr(token, F.lit(2))
        capitalized = F.concat(F.upper(first), F.lower(rest))
        return F.when(first.rlike(r"\p{L}"), capitalized).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def fill_missing_text(text: Column) -> Column:
    """Replace null or empty strings with a dash."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(MISSING_PLACEHOLDER))


def surrogate_key(*columns: Column | str) -> Column:
    """Hash the columns into a deterministic, non-null key that matches on null-safe equality.

    Values are length-prefixed before hashing, so none can be mistaken for a separator or a null.
    """
    values = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in columns
    ]
    parts = [F.concat_ws(":", F.octet_length(value), value) for value in values]
    return F.md5(F.concat_ws("|", *parts))
