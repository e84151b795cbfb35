"""Queries that run each corpus operator with production settings on the standard tables.

The input directory contains ``documents``, quality ``labels``, web ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import bpe, mixing, quality
from flowsieve.llm.exact_dedup import mark_exact_duplicates
from flowsieve.llm.frames import text_bytes
from flowsieve.llm.lengths import length_histogram
from flowsieve.llm.minhash import mark_near_duplicates
from flowsieve.llm.personal_data import SEED_KINDS, detect_pii
from flowsieve.llm.range_join import mark_near_duplicate_vectors
from flowsieve.llm.reputation import UrlRule, classify_urls, contains_spam_words
from flowsieve.llm.sharding import assign_shards
from flowsieve.runtime import store

N_SHARDS = 16
MIN_COSINE = 0.93
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TRAINING_MIX = mixing.MixConfig(
    mixing.round_robin_weights(3, 1, 2), total=1.5, max_epochs=2
)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one of the standard Parquet tables from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def load_standard_vocabulary(directory: str | None = None) -> bpe.Vocabulary:
    """Load the 50,256-token vocabulary from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_standard_quality_model(
    spark: SparkSession, sf_dir: str
) -> quality.QualityModel:
    """Fit the quality model on text and ``n_chars``, holding out a quarter of the ids."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"), labels, ["n_chars"]
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.score_quality(
        docs, fit_standard_quality_model(spark, sf_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of document token counts and the tokens retained per context limit."""
    return length_histogram(
        read_table(spark, sf_dir, "documents"), load_standard_vocabulary()
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, co-locating duplicates that fit.

    ``law`` is the balancing criterion. ``grown_shard`` is null because, with bounded loads, the
    assignment after adding a shard cannot be derived from the id alone.
    """
    content = text_bytes("text")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    )
    # Materialize first so that sampling for range partitioning does not rescan the text.
    return assign_shards(store(docs), N_SHARDS, group="text_hash").select(
        *("doc_id", "size", "text_crc32"),
        F.lit("rows").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    digest = F.sha2(text_bytes("text"), 256).alias("text_sha256")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", digest)
    marked = mark_exact_duplicates(docs, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's spam reputation."""
    classified = classify_urls(
        read_table(spark, sf_dir, "pages"), contains_spam_words("html"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor"
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = load_standard_vocabulary()
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode_texts(read_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII. Per-kind counts and the digest cover seed spans; ``spans`` adds learned ones."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = F.concat(*(filter_by_kind(spans, kind) for kind in SEED_KINDS))
        formatted = F.transform(
            by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    seed_spans = F.filter("spans", lambda span: ~span["learned"])
    return detect_pii(read_table(spark, sf_dir, "documents")).spans.select(
        "doc_id",
        *(
            F.size(filter_by_kind(seed_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(seed_spans)).cast("long").alias("n_learned"),
    )


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings with cosine similarity >= 0.93."""
    return mark_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), MIN_COSINE, ["label"]
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mixing.plan_mix(read_table(spark, sf_dir, "documents"), TRAINING_MIX).usage()


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with 5-word shingle Jaccard similarity >= 0.75."""
    return mark_near_duplicates(read_table(spark, sf_dir, "documents"))
