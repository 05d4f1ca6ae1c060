"""Small test corpora. All text is synthetic, and the junk samples are deliberately corrupted."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "an ble de er ing la mo ou re sh th tion ü é".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Äpfel äpfel no break here 語 😀 \x00 \x01 \x1f",
    "a b\r\na b\na b\n\n \n \na b",
    "x" * 5_000,
    "x" * 4_999 + "y",
    "it's <|endoftext|>. J̌, 3.14... e.g., what?!",
    "tick tock " * 40,
]

# Names that collide with output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "size score kept copies carried receiver origin n_words slot file a.b c`d".split()
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A to Z."""
    return (text or "").encode().lower().decode()


def prose(seed: int, length: int) -> str:
    """Generate `length` random words, arranged into sentences and lines."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near duplicate of `text`, with some words replaced or removed."""
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "other", f"new{seed}"])
    return " ".join(words)


def junk(seed: int, length: int) -> str:
    """Generate low-quality text with excess symbols, all caps or repeated words."""
    words = split_words(prose(seed, length))
    repeated_words = " ".join(f"{word} {word}" for word in words)
    variants = ["### ".join(words), "!! ".join(words).upper(), repeated_words]
    return variants[seed % len(variants)]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with `doc_id` and `text` columns."""
    return make_df(spark, "doc_id long, text string", list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and edge-case types."""
    timestamp = F.lit(datetime(2025, 3, 9, 7, 30, tzinfo=UTC))
    extra_columns = {
        "moment": timestamp,
        "tags": F.create_map(F.lit("k"), F.array(F.struct(F.lit(1)))),
    }
    return df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS} | extra_columns
    )
