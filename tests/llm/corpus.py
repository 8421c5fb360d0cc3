"""Small synthetic corpora and reference text helpers for testing the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starlot.llm.common.words import WHITESPACE_TOKEN_PATTERN
from starlot.sources.scratch import stage

# Synthetic edge cases: texts with no words, unusual whitespace, NUL bytes and non-ASCII letters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Word",
    "no\u00a0break\u2003here\x1cor\x85here",
    "nul\x00inside nul nul\x00",
    "ÉCOLE école İstanbul ΟΔΟΣ 😀😀 e\u0301 \u0301x",
    "x" * 5000,
    "a b " * 700,
]

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key size label row copies weight number count word group start doc origin checksum digest"
    " block place found _salt _block _place a.b"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "etaoinshrd"))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def tokenize_words(
    text: str | None, pattern: str = WHITESPACE_TOKEN_PATTERN
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return table(spark, padded_rows, "doc_id long, text string, source string")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return stage(spark.createDataFrame(list(rows), schema).coalesce(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return {row[name] for row in df.collect() for name in CONFLICTING_COLUMN_NAMES} == {
        "mine"
    }


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
