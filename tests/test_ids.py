"""Tests that packed IDs are smaller and preserve the value and sort order of the original strings."""

from hashlib import md5

from pyspark.sql import functions as F

from marketlens.functions.ids import pack_ids, unpack_ids
from tests.comparison import collect_sorted_rows
from tests.tables import make_df

HEX_IDS = [md5(bytes([number])).hexdigest() for number in range(40)] + [
    "0" * 32,
    "f" * 32,
]


def test_packing_round_trips_any_string_and_preserves_sort_order(spark):
    # Synthetic malformed IDs: truncated, too long, or containing a non-hex character.
    suffixes = [
        "",
        "\0",
        "\n",
        " ",
        "/",
        "0",
        "9",
        ":",
        "<",
        "A",
        "`",
        "a",
        "f",
        "g",
        "é",
        "😀",
        "_0",
    ]
    valid_ids = [*HEX_IDS, "9" + "f" * 31, "a" + "0" * 31]
    lengths = (0, 1, 2, 30, 31, 32)
    ids = [
        None,
        *sorted(
            {
                hex_id[:length] + suffix
                for hex_id in valid_ids
                for length in lengths
                for suffix in suffixes
            }
        ),
    ]
    packed_df = pack_ids(
        make_df(spark, "order_id string", [(order_id,) for order_id in reversed(ids)])
    )
    assert packed_df.distinct().count() == len(ids)
    assert [
        order_id for (order_id,) in unpack_ids(packed_df.orderBy("order_id")).collect()
    ] == ids


def test_packing_halves_hex_id_size_and_preserves_other_columns(spark):
    df = make_df(
        spark,
        "order_id string, note string, item_id int",
        [(hex_id, hex_id, 1) for hex_id in HEX_IDS],
    )
    packed_df = pack_ids(pack_ids(df))
    assert collect_sorted_rows(
        packed_df.select(F.octet_length("order_id")).distinct()
    ) == [(16,), (17,)]
    assert packed_df.dtypes[1:] == df.dtypes[1:]
    assert collect_sorted_rows(unpack_ids(packed_df)) == collect_sorted_rows(df)
