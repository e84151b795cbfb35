"""Build a tokenised training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the standard tables directory, and
processes the full output of the previous stage. Each result is written to Parquet and read back,
so losing an executor never requires recomputing more than one stage.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import bpe, exact_dedup, minhash, mixing, quality, queries
from flowsieve.llm.frames import text_bytes
from flowsieve.runtime import store
from flowsieve.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    return quality.drop_low_quality(
        docs, queries.fit_standard_quality_model(spark, sf_dir)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group. Blank documents are kept."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate and drop documents to meet each source's target size.

    Blank documents are dropped, and repeated documents share their original id. ``n_chars`` is
    recomputed from the resulting text.
    """
    passages = mixing.plan_mix(docs, queries.TRAINING_MIX).passages()
    return passages.withColumn("n_chars", F.length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip check ``decodes_back``.

    Null text is treated as empty. Existing columns with these names are overwritten.
    """
    vocabulary = queries.load_standard_vocabulary()
    checks = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decodes_back": bpe.decode_ids("token_ids", vocabulary) == text_bytes("text"),
    }
    return bpe.encode_texts(docs, vocabulary).withColumns(checks).drop("text")


# Every stage passes other columns through unchanged and returns empty output for empty input.
STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenised mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
