"""Synthetic documents for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.frames import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "result block shard spans matches score scored counted rejected place buckets key ids decoded word count "
    "n_words n_shingles component_id fingerprint stays rows side part fork chosen dimensions query_id rank"
).split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ke ki ko ta te ti to na ni ma mi ra ri sa".split(),
    "bb": "sch ung ein ver lich keit ber ge zu ö ü st pf".split(),
    "cc": "при вет мир сло во да нет ка ни ть ом".split(),
}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )


def generate_words(
    rng: random.Random, num_words: int, language: str = "aa"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(generate_words(rng, num_words, language))


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
