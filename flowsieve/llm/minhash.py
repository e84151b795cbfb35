"""Detect near-duplicate texts with an inverted-index join on MinHash signatures.

1. Exact duplicates are grouped, and each distinct text is indexed under every (coordinate, value)
   pair of its signature. Such a pair is called a token here.
2. Two texts are a candidate pair if they collide in ``min_matches`` posting lists. With tokens
   sorted rarest first, their prefixes must then overlap (prefix filtering). The longest lists,
   which come from boilerplate, are therefore never merged, only probed for pairs found elsewhere
   (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches",
   2008).
3. Each text is first compared with only one or two hubs from its posting lists. This resolves a
   near-duplicate cluster of any size in linear time.
4. The prefix posting lists are then merged in full, skipping pairs that are already connected or
   that collide on a rarer token. Long lists are split into tiles and never truncated.

Every candidate pair is verified against the full shingle sets before it becomes an edge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from flowsieve.llm.components import connected_components, assign_component_ids
from flowsieve.llm.frames import text_bytes, unpack_row, pack_row
from flowsieve.llm.skew import Tile, into_tiles, lookup_join, salted_join
from flowsieve.llm.texts import (
    RaggedArray,
    hash_words,
    concat_ranges,
    splitmix64,
    shingle_sets,
    slice_batch,
    make_text_udf,
)
from flowsieve.runtime import materialize, store

# A token stores its coordinate in its lowest byte.
_MAX_COORDINATES = 256
# Longer posting lists get a second hub, which is cheaper than risking an outlier as the only hub.
_SHORT_LIST = 50


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and sizing parameters for near-duplicate detection.

    ``shingle_words``  words per shingle
    ``min_percent``    minimum Jaccard similarity of two shingle sets, in percent
    ``n_coordinates``  signature length
    ``miss_chance``    maximum false-negative probability for a pair exactly at the threshold
    ``block_shingles`` roughly half the number of shingles that one task compares at a time
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_coordinates: int = 96
    miss_chance: float = 1e-5
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.n_coordinates <= _MAX_COORDINATES:
            raise ValueError(f"a signature has 1 to {_MAX_COORDINATES} coordinates")
        if not self.min_matches:
            raise ValueError("this similarity and miss chance need more coordinates")

    @property
    def min_matches(self) -> int:
        """The highest match threshold whose binomial miss probability is within ``miss_chance``."""
        n, p = self.n_coordinates, self.min_percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the shingle set of each text."""
        return shingle_sets(hash_words(RaggedArray.of_bytes(texts)), self.shingle_words)


def _compute_signatures(settings: MinHashConfig, texts: pa.Array) -> pa.Array:
    """Return each text's shingle count and signature tokens. An empty set has no tokens."""
    sets = settings.sets(texts)
    coordinates = np.arange(settings.n_coordinates, dtype=np.uint64)
    starts = sets.offsets[:-1][sets.sizes > 0]
    # Multiplying by an odd number permutes the 64-bit hashes.
    minima = [
        np.minimum.reduceat(sets.values * odd, starts)
        for odd in splitmix64(coordinates) | 1
    ]
    tokens = (
        splitmix64(np.column_stack(minima)) * _MAX_COORDINATES + coordinates
    ).view(np.int64)
    signatures = RaggedArray.of_sizes(
        tokens.ravel(), (sets.sizes > 0) * len(coordinates)
    )
    return pa.StructArray.from_arrays(
        [sets.sizes, signatures.to_arrow()], ["n_shingles", "tokens"]
    )


def _count_collisions(settings: MinHashConfig, rows: pa.Table) -> pa.Table:
    """Return the rows of a posting-list tile that are in a candidate pair, with ``partners``."""
    tile = Tile.of(rows)
    min_matches = settings.min_matches
    tokens = RaggedArray.of_lists(tile.rows["tokens"].combine_chunks())
    size = tile["n_shingles"]
    component = tile["component"]
    n_rarer = tile["n_rarer"]
    # Coordinates with no shared token keep the row index as a sentinel that matches no other row.
    signatures = np.repeat(
        np.arange(len(rows))[:, None], settings.n_coordinates, axis=1
    )
    signatures[tokens.owners, tokens.values % _MAX_COORDINATES] = tokens.values

    partners = [np.empty(0, np.int64)] * len(rows)
    for row, row_tokens in zip(range(tile.n_probes), tokens):
        others = np.arange(max(row + 1, tile.first_target), len(rows))
        min_size = np.minimum(size[others], size[row])
        max_size = np.maximum(size[others], size[row])
        is_unconnected = component[others] != component[row]
        others = others[
            is_unconnected & (100 * min_size >= settings.min_percent * max_size)
        ]
        collisions = signatures[others] == signatures[row]
        has_rarer_match = collisions[
            :, row_tokens[: n_rarer[row]] % _MAX_COORDINATES
        ].any(axis=1)
        partners[row] = others[
            ~has_rarer_match & (collisions.sum(axis=1) >= min_matches)
        ]

    partner_indices = np.concatenate(partners)
    counts = np.array(list(map(len, partners)))
    is_candidate = (counts > 0) | np.isin(np.arange(len(rows)), partner_indices)
    partner_lists = RaggedArray.of_sizes(
        tile["node"][partner_indices], counts
    ).to_arrow()
    members = tile.rows.select(["tile", "node", "component"])
    return members.append_column("partners", partner_lists).filter(is_candidate)


def _verify_candidates(settings: MinHashConfig, rows: pa.Table) -> pa.Table:
    """Check a tile's candidates by exact Jaccard similarity and return edges between components."""
    rows = rows.sort_by("node")
    texts = rows["text"].combine_chunks()
    nodes = rows["node"].to_numpy()
    chunks = [settings.sets(texts[batch_slice]) for batch_slice in slice_batch(texts)]
    sizes = np.concatenate([chunk.sizes for chunk in chunks])
    _, shingles = np.unique(
        np.concatenate([chunk.values for chunk in chunks]), return_inverse=True
    )
    sets = RaggedArray.of_sizes(shingles, sizes)
    last_seen_row = np.full(shingles.max() + 1, -1)

    old_labels = rows["component"].to_numpy()
    labels = old_labels.copy()
    partners = RaggedArray.of_lists(rows["partners"].combine_chunks())
    for row, (row_set, candidates) in enumerate(zip(sets, partners)):
        others = np.searchsorted(nodes, candidates)
        others = others[labels[others] != labels[row]]
        if not len(others):
            continue
        last_seen_row[row_set], other_sizes = row, sizes[others]
        is_shared = (
            last_seen_row[shingles[concat_ranges(sets.offsets[others], other_sizes)]]
            == row
        )
        overlap = np.add.reduceat(
            is_shared, np.cumsum(other_sizes) - other_sizes, dtype=np.int64
        )
        similar = others[
            100 * overlap
            >= settings.min_percent * (len(row_set) + other_sizes - overlap)
        ]
        labels[np.isin(labels, labels[similar])] = labels[row]
    return pa.table({"left": old_labels, "right": labels}).filter(old_labels != labels)


def _find_verified_edges(
    members: DataFrame, candidates: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return verified edges between components in each group, skipping pairs of ``guest`` rows."""
    # Set a minimum weight, since short texts still need memory for their signatures and partners.
    weight = F.greatest("n_shingles", F.lit(4 * settings.n_coordinates))
    tiles = into_tiles(materialize(members), weight, settings.block_shingles)
    base_schema = tiles.select("tile", "node", "component").schema
    candidate_schema = StructType(
        [*base_schema, StructField("partners", ArrayType(LongType()))]
    )
    return (
        tiles.join(candidates.select("node", "tokens"), "node")
        .groupBy("tile")
        .applyInArrow(lambda rows: _count_collisions(settings, rows), candidate_schema)
        .join(texts, "node")
        .groupBy("tile")
        .applyInArrow(
            lambda rows: _verify_candidates(settings, rows), "left long, right long"
        )
    )


def _prefix_tokens(by_rarity: Column, settings: MinHashConfig) -> Column:
    return F.slice(by_rarity, 1, F.size(by_rarity) - settings.min_matches + 1)


def _find_candidates(distinct_texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return the distinct texts that have enough shared tokens to be in a candidate pair.

    ``tokens`` holds the shared tokens, rarest first. ``pull`` sums the lengths of the prefix
    posting lists, so it peaks for a cluster's most representative text and ignores boilerplate.
    """
    postings = distinct_texts.select("node", F.explode("tokens").alias("token"))
    token_counts = postings.groupBy("token").agg(F.count("*").alias("n_rows"))
    shared_tokens = store(token_counts.filter(F.col("n_rows") > 1))
    lengths = _prefix_tokens(F.col("by_rarity.n_rows"), settings)
    hub_score = F.aggregate(
        lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return store(
        salted_join(postings, shared_tokens, "token", "node", shared_tokens)
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_rows", "token"))).alias("by_rarity")
        )
        .filter(F.size("by_rarity") >= settings.min_matches)
        .select(
            "node", F.col("by_rarity.token").alias("tokens"), hub_score.alias("pull")
        )
        .join(distinct_texts.select("node", "n_shingles", "digest", "first_id"), "node")
    )


def _prefix_postings(candidates: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Explode each prefix into one row per token (``group``), with the number of rarer tokens."""
    prefix = _prefix_tokens(F.col("tokens"), settings)
    return candidates.select("*", F.posexplode(prefix).alias("n_rarer", "group"))


def _build_star_groups(candidates: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Group texts around hubs, flagging every non-hub member as ``guest``.

    Each text gets up to two hubs: the member of its prefix posting lists with the highest
    ``pull``, and the member of its long lists with the highest hash.
    """

    def top_node_by(rank: Column) -> Column:
        return F.max(F.struct(rank.alias("rank"), "node", "n_shingles"))

    postings = _prefix_postings(candidates, settings)
    hubs = materialize(
        postings.groupBy("group").agg(
            top_node_by(F.col("pull")).alias("typical"),
            F.when(F.count("*") > _SHORT_LIST, top_node_by(F.xxhash64("digest"))).alias(
                "drawn"
            ),
            F.count("*").alias("n_rows"),
        )
    )
    hub_edges = (
        salted_join(postings, hubs, "group", "node", hubs)
        .groupBy("node", "n_shingles")
        .agg(F.explode(F.array(F.max("typical"), F.max("drawn"))).alias("hub"))
        .filter(F.col("node") != F.col("hub.node"))
    )
    endpoints = F.array(
        F.struct("node", "n_shingles"), F.struct("hub.node", "hub.n_shingles")
    )
    members = hub_edges.select(
        F.col("hub.node").alias("group"), F.inline(endpoints)
    ).distinct()
    return members.withColumns(
        {
            "guest": F.col("node") != F.col("group"),
            "component": F.col("node"),
            "n_rarer": F.lit(0),
        }
    )


def _unresolved_posting_lists(
    candidates: DataFrame, components: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the members of prefix posting lists that still span multiple components.

    Texts in a list's largest component are flagged as ``guest``. Lists with identical members are
    deduplicated to the rarest one, since it covers all of their pairs.
    """
    labelled = candidates.join(components, "node", "left")
    postings = _prefix_postings(labelled, settings).select(
        "group",
        "node",
        "n_shingles",
        "n_rarer",
        F.coalesce("component", "node").alias("component"),
    )
    member_hashes = {
        f"members_{seed}": F.xxhash64(F.lit(seed), "node") for seed in (1, 2)
    }
    aggs = [F.sum(name).alias(name) for name in ("n_rows", "n_rarer")]
    aggs += [F.bit_xor(name).alias(name) for name in member_hashes]
    is_unresolved = F.count("*") > 1
    posting_lists = materialize(
        postings.withColumns({**member_hashes, "n_rows": F.lit(1)})
        .groupBy("group", "component")
        .agg(*aggs)
        .groupBy("group")
        .agg(
            *aggs,
            F.max_by("component", "n_rows").alias("largest"),
            is_unresolved.alias("is_open"),
        )
        .filter("is_open")
        .groupBy(*member_hashes, "n_rows")
        .agg(*(F.min_by(name, "n_rarer").alias(name) for name in ("group", "largest")))
    )
    in_largest_component = F.col("component") == F.col("largest")
    members = salted_join(postings, posting_lists, "group", "node", posting_lists)
    return members.select(*postings.columns, in_largest_component.alias("guest"))


def _cluster_distinct_texts(rows: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return one row per distinct text, with ``n_rows``, ``n_shingles`` and its component."""
    return_type = "n_shingles long, tokens array<long>"
    signature_udf = make_text_udf(
        rows.sparkSession, partial(_compute_signatures, settings), return_type
    )
    distinct_texts = store(
        rows.select("id", "digest", signature_udf("text").alias("sketch"))
        .groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.first("sketch").alias("sketch"),
        )
        .select("digest", "first_id", "n_rows", "sketch.*")
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = _find_candidates(distinct_texts, settings)

    candidate_keys = candidates.select("digest", "first_id", "node")
    candidate_rows = lookup_join(
        rows, candidate_keys, "digest", "id", sizes=distinct_texts
    ).filter("id <=> first_id")
    texts = store(candidate_rows.select("node", "text").dropDuplicates(["node"]))

    hub_components = connected_components(
        _find_verified_edges(
            _build_star_groups(candidates, settings), candidates, texts, settings
        )
    )
    remaining_edges = _find_verified_edges(
        _unresolved_posting_lists(candidates, hub_components, settings),
        candidates,
        texts,
        settings,
    )
    edges = hub_components.toDF("left", "right").union(remaining_edges.distinct())
    return materialize(assign_component_ids(distinct_texts.drop("tokens"), edges))


def _with_text_digest(docs: DataFrame, key: str, text: str) -> DataFrame:
    rows = docs.select(
        pack_row(), F.col(key).alias("id"), text_bytes(text).alias("text")
    )
    return rows.withColumn("digest", F.unhex(F.sha2("text", 256)))


def mark_near_duplicates(
    docs: DataFrame,
    settings: MinHashConfig = MinHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag of every row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Null texts and texts without words match nothing. Duplicate rows get
    identical results, and ``component_id`` is null only if the component has no non-null id.
    Other columns are ignored, and empty input gives empty output.
    """
    rows = _with_text_digest(docs, key, text)
    distinct_texts = _cluster_distinct_texts(rows, settings)
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("id")
    )
    return salted_join(rows, distinct_texts, "digest", "id", distinct_texts).select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashConfig = MinHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per component of :func:`mark_near_duplicates`, with its columns unchanged.

    Exactly one row with the smallest id is kept, even if ids tie or rows are duplicated. Rows
    without words are singleton components, so all of them are kept.
    """
    rows = _with_text_digest(docs, key, text)
    distinct_texts = _cluster_distinct_texts(rows, settings)
    duplicate_texts = distinct_texts.filter(
        "n_shingles > 0 AND (n_rows > 1 OR NOT leads)"
    )
    duplicate_keys = duplicate_texts.select("digest", "first_id", "leads")
    flagged = lookup_join(
        rows, duplicate_keys, "digest", "id", "left", sizes=distinct_texts
    )
    deduplicated = flagged.filter("leads IS NULL")
    # Skip the second pass over the texts if no representative has exact duplicates, as is the
    # case after exact deduplication.
    if not duplicate_keys.filter("leads").isEmpty():
        representatives = flagged.filter("leads AND id <=> first_id").dropDuplicates(
            ["digest"]
        )
        deduplicated = deduplicated.unionByName(representatives)
    return unpack_row(deduplicated)
