"""Binary encoding that halves the size of hex IDs for joins and aggregations.

IDs make up most of the shuffled data, and Spark's shuffle compression cannot shrink hex digits.
Packing is lossless for any string and preserves equality, sort order and nulls.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_SUFFIXES = ("_id", "_sk")

DIGITS, BYTES = 32, 16
HEX_ID_PATTERN = rf"\A[0-9a-f]{{{DIGITS}}}\z"
HEX_PREFIX_PATTERN = r"\A[0-9a-f]*"

# A hex prefix shorter than a full ID, followed by the end of the string or a character below "0".
SORTS_BELOW_HEX_PATTERN = rf"\A[0-9a-f]{{0,{DIGITS - 1}}}([\x00-/]|\z)"
BETWEEN_9_AND_A_PATTERN = r"(?s)[:-`].*"

BEFORE, AT, AFTER = b"<", b"=", b">"


def pack_id(text: Column) -> Column:
    """Pack an ID of 32 lowercase hex digits into binary.

    Any other string is stored verbatim, prefixed with the bytes of the adjacent hex ID in sort
    order and a marker for whether it sorts before or after that ID. Only hex IDs that end in 0 can
    have such strings before them, so only those need a marker of their own.
    """

    def pack_non_hex(
        prefix_source: Column, pad_char: str, order_marker: bytes
    ) -> Column:
        adjacent_id = F.rpad(
            F.regexp_extract(prefix_source, HEX_PREFIX_PATTERN, 0), DIGITS, pad_char
        )
        return F.concat(F.unhex(adjacent_id), F.lit(order_marker), text.cast("binary"))

    marker = F.when(text.endswith("0"), F.lit(AT)).otherwise(F.lit(b""))
    return (
        F.when(text.rlike(HEX_ID_PATTERN), F.concat(F.unhex(text), marker))
        .when(text.rlike(SORTS_BELOW_HEX_PATTERN), pack_non_hex(text, "0", BEFORE))
        .otherwise(
            pack_non_hex(
                F.regexp_replace(text, BETWEEN_9_AND_A_PATTERN, "9"), "f", AFTER
            )
        )
    )


def unpack_id(packed: Column) -> Column:
    """Decode a ``pack_id`` value back to the original string."""
    is_verbatim = F.substring(packed, BYTES + 1, 1).isin(F.lit(BEFORE), F.lit(AFTER))
    hex_id = F.lower(F.hex(F.substring(packed, 1, BYTES)))
    return F.when(
        is_verbatim, F.substr(packed, F.lit(BYTES + 2)).cast("string")
    ).otherwise(hex_id)


def pack_ids(rows: DataFrame) -> DataFrame:
    """Pack all string ID columns into binary."""
    return _convert_id_columns(rows, "string", pack_id)


def unpack_ids(rows: DataFrame) -> DataFrame:
    """Unpack all binary ID columns into strings."""
    return _convert_id_columns(rows, "binary", unpack_id)


def id_as_string(rows: DataFrame, name: str) -> Column:
    """Return an ID column as a string, unpacking it if necessary."""
    return unpack_id(F.col(name)) if (name, "binary") in rows.dtypes else F.col(name)


def _convert_id_columns(
    rows: DataFrame, source_type: str, convert: Callable[[Column], Column]
) -> DataFrame:
    id_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == source_type and name.endswith(ID_SUFFIXES)
    ]
    return (
        rows.withColumns({name: convert(F.col(name)) for name in id_cols})
        if id_cols
        else rows
    )
