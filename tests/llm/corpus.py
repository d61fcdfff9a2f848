"""Helpers for building test documents. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "root tile kept rows doc cuts removed row key number rank length score a.b".split()
)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random three-syllable words."""
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeioé"]
    return ["".join(rng.choices(syllables, k=3)) for _ in range(count)]


def random_text(rng: random.Random, num_sentences: int, length: int = 9) -> str:
    """Generate random sentences of ``length`` words each."""
    return " ".join(
        " ".join(random_words(rng, length)).capitalize() + "."
        for _ in range(num_sentences)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        [words[index]] = random_words(rng, 1)
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that conflict with internal names."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame with two partitions."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
