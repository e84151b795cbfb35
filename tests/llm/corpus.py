"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.runtime import create_small_dataframe

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "id",
        "key",
        "node",
        "digest",
        "serial",
        "slice",
        "salt",
        "size",
        "position",
    ),
    *(
        "content",
        "kept",
        "SCORE",
        "shard",
        "group",
        "label",
        "host",
        "n_tokens",
        "with.dot",
    ),
)


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate words from random syllables."""
    syllables = [
        "an",
        "ble",
        "er",
        "ho",
        "ing",
        "lu",
        "mä",
        "on",
        "sté",
        "th",
        "tion",
        "ve",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = " ".join(random_words(random.Random(0), 120_000))

# Null and duplicate ids, duplicate rows, null, blank and very long texts, and special characters.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "One", "b"),
    (4, "One", "b"),
    (4, "same id, other text", "b"),
    (5, "one", "É"),
    (None, "one", "b"),
    (None, "no id at all", None),
    (6, "a\x00b\u00a0c \U0001f600 İß\u2028end\x1c", "a"),
    (7, LONG_TEXT, "a"),
    (8, LONG_TEXT + " and a different end", "b"),
    (9, "x" * 300_000, "b"),
    (-(2**63), "the smallest id there is", "a"),
    (2**63 - 1, "the smallest id there is", "a"),
]


def make_documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``source``; ``source`` defaults to "a"."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    df = create_small_dataframe(
        spark, padded_rows, "doc_id long, text string, source string"
    )
    return df.repartition(n_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named in ``CLASHING_NAMES`` and a map column, which Spark cannot hash or sort."""
    extra_columns = {
        name: F.lit("mine") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))})
