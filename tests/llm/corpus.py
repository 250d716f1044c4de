"""Helpers for building small test corpora. All words and texts in these tests are synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.session import create_small_dataframe

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = (
    "row",
    "rest",
    "block",
    "bucket",
    "digest",
    "version",
    "key",
    "kind",
    "size",
    "count",
    "rank",
    "draw",
    "shard",
    "score",
    "secrets",
    "candidates",
    "class_id",
    "findings",
    "target",
    "copies",
    "name",
    "label",
    "bits",
    "sketch",
)


def words(
    num_words: int, seed: object, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Return a seeded random sample, with replacement, from a fixed 3,000-word vocabulary."""
    vocab_rng = random.Random(alphabet)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 9)))
        for _ in range(3000)
    ]
    return random.Random(str(seed)).choices(vocabulary, k=num_words)


def generate_text(
    num_words: int, seed: object, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(words(num_words, seed, alphabet))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at ``positions`` with placeholder tokens."""
    tokens = text.split()
    for pos in positions:
        tokens[pos] = f"edit{tag}x{pos}"
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and very long texts, duplicate rows and ids, extreme ids and non-BMP characters."""
    duplicate_row = (905, generate_text(120, "twice"))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "word"),
        (904, generate_text(60_000, "long")),
        duplicate_row,
        duplicate_row,
        (906, generate_text(90, "one id")),
        (906, generate_text(90, "two texts")),
        (None, generate_text(90, "no id")),
        (-(2**63), "Ünï 😀 çödé\u00a0\u2003 " * 3),
        (2**63 - 1, "12 34 !!"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that operators must not confuse with internal ones."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
