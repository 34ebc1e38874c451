"""Small synthetic corpora and the reference tokenizers used to verify the operators."""

import random
import re
from itertools import accumulate, product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

VOCABULARY = [
    "".join(syllables)
    for n in (1, 2, 3)
    for syllables in product("ka lo mi ne su ta ré vo pu di".split(), repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é x",
    "\U0001f600 \x00 z",
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row document key id spans leaks firsts lines kept others score n_tokens rank payload".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words))


def apply_word_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(tokens)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def letter_runs(text: str | None) -> list[str]:
    return words(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def alphanumeric_runs(text: str | None) -> list[str]:
    return words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )
