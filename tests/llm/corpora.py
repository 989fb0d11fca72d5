"""Small synthetic corpora and pure-Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tends \n",
    "Ünï çödé 😀 no break",
    "a\x00b c",
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ta", "ri", "mo", "nel", "sua", "ke", "dor", "pi"),
) -> str:
    """Generate synthetic sentences with exactly ``num_words`` words in total."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        words.append(word.capitalize() if i % 9 == 0 else word + "." * (i % 9 == 8))
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus a few names prone to collisions or quoting errors."""
    return df.withColumns({name: lit("clash") for name in (*names, "_0", "row", "a.b")})


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing only ASCII letters."""
    return split_words((text or "").encode().lower().decode())


def reference_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum node ID in each node's connected component, with nodes numbered from 0."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
