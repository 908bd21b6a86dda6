"""Text and DataFrame builders for the corpus tests. All data, including the toxic text, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyline.session import create_summary_df

# Intermediate and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "size row key identity fingerprint block bucket copy draw shard slot tokens at seed score toxic label "
    "weight target taken range origin host rule matches length language a.b"
).split()


def generate_words(
    rng: random.Random, count: int, letters: str = "aeglnop"
) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental passage overlap between texts."""
    return ["".join(rng.choices(letters, k=rng.randrange(3, 7))) for _ in range(count)]


def generate_text(rng: random.Random, count: int, letters: str = "aeglnop") -> str:
    """Return the output of ``generate_words`` as a space-separated string."""
    return " ".join(generate_words(rng, count, letters))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to two partitions."""
    return create_summary_df(spark, list(rows), schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column to ``df`` for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def append_conflicting_values(rows: Iterable[Sequence]) -> list[tuple]:
    """Extend each row with the values that ``with_conflicting_columns`` adds."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]
