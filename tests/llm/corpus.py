"""Helpers for building small synthetic text corpora."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cargomix.small_tables import create_small_df

# Names that collide with the operators' temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "digest",
    "key",
    "place",
    "size",
    "weight",
    "node",
    "offset",
    "lane",
    "spans",
    "_salt",
    "a.b",
)


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghaeiou", k=rng.randint(2, 6)))
        for _ in range(num_words)
    ]


def replace_random_words(words: list[str], count: int, seed: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), count),
            generate_words(seed, count),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def shingles(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def create_documents_df(spark, rows) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that expose name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string").coalesce(2)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from strings or word lists, with IDs starting at 0."""
    return create_documents_df(
        spark,
        enumerate(" ".join(text) if isinstance(text, list) else text for text in texts),
    )


def assert_columns_preserved(df: DataFrame) -> None:
    assert df.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert df.first()[2 : 2 + len(CONFLICTING_COLUMNS)] == CONFLICTING_COLUMNS
