"""Synthetic text, document DataFrame builders and reference implementations of text metrics."""

import math
import random
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "re", "so", "pi"],
    "bb": ["sch", "ung", "ver", "ei", "ach", "ü", "tz", "keit"],
    "cc": ["да", "ко", "ми", "ну", "ст", "ра", "же", "ль"],
}

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row score rejected gain label digest load pivot class_id tile seed id word size rank name "
    "weight copies target shard slot position out_of _range _serial _digest part file a.b"
).split()


def prose(seed: int, words: int, lang: str = "aa") -> str:
    """Generate deterministic synthetic text with the given number of words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Replace the words at the given positions with words that ``prose`` never generates."""
    return " ".join(
        f"x{tag}x{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the columns that still hold the value set by ``with_conflicting_columns``."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    return {
        name for name in CONFLICTING_COLUMNS if all(row[name] == "mine" for row in rows)
    }


def split_words(text: str | None) -> list[str]:
    return [
        word.casefold() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")
    ]


def shingle_weights(text: str | None) -> dict[tuple, float]:
    words = (text or "").casefold().split()
    starts = range(max(len(words) - 4, 1) if words else 0)
    counts = Counter(tuple(words[start : start + 5]) for start in starts)
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict[tuple, float], y: dict[tuple, float]) -> float:
    """Compute probability Jaccard similarity from its definition, grouping shingles by weight pair."""
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(p / a, q / b) for (p, q), n in weight_pair_counts.items())
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def run_sql_file(path: Path, **tables: DataFrame) -> list[tuple]:
    """Run a SQL file in DuckDB against the named tables and return the result rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(path.read_text(encoding="utf-8")).fetchall()
