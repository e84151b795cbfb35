"""Exact token totals, quantiles and truncation losses from a histogram of document lengths.

The corpus is encoded once and each task emits one count per length. Since ``k`` distinct lengths
require about ``k * k / 2`` tokens, the histogram is tiny compared with the corpus, and all further
statistics come from its suffix sums without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.bpe import Vocabulary, count_tokens
from flowsieve.llm.frames import array_literal
from flowsieve.operators.ordered import running_totals
from flowsieve.runtime import materialize


def length_histogram(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens``, with these columns:

    ``n_docs``                              number of documents of that length
    ``docs_at_least``, ``tokens_at_least``  documents of that length or more, and their tokens
    ``total_docs``, ``total_tokens``        corpus totals
    ``quantile``                            fraction of documents of that length or less
    ``truncated_tokens``                    tokens left after truncating documents to that length
    ``first_limit``                         from this limit to ``n_tokens``, each extra token of
                                            context retains ``docs_at_least`` more tokens

    Texts are counted in full, regardless of length. Null and empty texts have length 0, duplicate
    rows are counted separately and other columns are ignored. Empty input returns no rows.
    """
    lengths = count_tokens(docs.select(text), vocabulary, text)
    counts = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    totals = counts.withColumn("tokens", length * n_docs)
    suffix_sums = running_totals(
        totals, [], "n_tokens", ["n_docs", "tokens"], descending=True
    )
    next_shorter = F.expr("tokens_next div n_docs_next")
    histogram = suffix_sums.select(
        length,
        n_docs,
        F.col("n_docs_so_far").alias("docs_at_least"),
        F.col("tokens_so_far").alias("tokens_at_least"),
        F.col("n_docs_total").alias("total_docs"),
        F.col("tokens_total").alias("total_tokens"),
        F.coalesce(next_shorter + 1, F.lit(0)).alias("first_limit"),
    )
    cumulative_docs = F.col("total_docs") - F.col("docs_at_least") + n_docs
    return histogram.withColumns(
        {
            "quantile": cumulative_docs / F.col("total_docs"),
            "truncated_tokens": F.col("total_tokens") - _tokens_over_limit(length),
        }
    )


def _tokens_over_limit(limit: Column) -> Column:
    return F.col("tokens_at_least") - limit * F.col("docs_at_least")


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``docs_cut``, ``tokens_cut`` and ``tokens_kept`` for each ``context_limit``."""
    limit = F.col("context_limit")

    def max_above_limit(suffix_sum: Column) -> Column:
        return F.max(F.when(F.col("n_tokens") > limit, suffix_sum).otherwise(0))

    tokens_cut = max_above_limit(_tokens_over_limit(limit))
    exploded = histogram.withColumn(
        "context_limit", F.explode(array_literal(limits, "long"))
    )
    return exploded.groupBy(limit).agg(
        max_above_limit(F.col("docs_at_least")).alias("docs_cut"),
        tokens_cut.alias("tokens_cut"),
        (F.max("total_tokens") - tokens_cut).alias("tokens_kept"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(array_literal(probabilities, "double"))
    )
    candidates = exploded.filter(F.col("quantile") >= F.col("share"))
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
