"""Mix sources to target weights in blocks of fixed length, with built-in expressions only.

1. Each source's documents are laid end to end in pseudorandom order and cut into blocks.
2. Every output shard draws how many of its slots each source fills. The counts are multinomial,
   conditioned on adding up to the sources' quotas, so shards vary but the whole mix does not.
3. A source's slots, shard after shard, pass through a keyed permutation of its block indices,
   a new one for each epoch. So no block comes twice before all have come once.
4. The blocks are joined to the slots by index.

Tokens are words, the runs between ASCII white space. The plan moves only counts and ids; texts
are shuffled only when the mixed blocks or passages are asked for. No task holds a whole source,
and the only table that passes through one task has one row per source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from flowsieve.llm.frames import (
    bucket_index,
    sample_range_bounds,
    unpack_row,
    pack_row,
    with_sum_before,
)
from flowsieve.llm.skew import lookup_join, salted_join
from flowsieve.runtime import materialize, get_shuffle_partitions, store

# Gives the weight for the name of a source, in a table of one row per source.
WeightFunction = Callable[[Column], Column]

_WORD = r"[^\x20\x09-\x0D]+"
_SHUFFLE_ROUNDS = 40
# Rows of one identity are interchangeable, so their serial numbers only break the tie.
_PACKING_ORDER = ("turn", "identity", "serial")


def weights_by_source(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> WeightFunction:
    """Weigh the named sources as given, and all others ``otherwise``."""

    def weigh(source: Column) -> Column:
        named = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*named, F.lit(otherwise))

    return weigh


def round_robin_weights(*weights: float) -> WeightFunction:
    """Give the sources these weights again and again, in order of code point and null last."""

    def weigh(source: Column) -> Column:
        turn = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[turn % len(weights)]

    return weigh


@dataclass(frozen=True)
class MixConfig:
    """What a mix holds and how it is laid out.

    The sources share ``total`` times the corpus's words by weight. None gets more than
    ``max_epochs`` times its own words; the excess is shared among the others by weight again.
    A weight that is null or not positive leaves its source out.
    """

    weights: WeightFunction
    total: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 42


def permute(index: Column, size: Column, key: Column) -> Column:
    """Where a keyed pseudorandom permutation of 0 to ``size - 1`` sends ``index``.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no table and
    takes any size: each round pairs up all indices and flips a coin for each pair.
    """

    def swap_or_not(current: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - current, size)
        heads = F.xxhash64(key, turn, F.greatest(current, partner)) < 0
        return F.when(heads, partner).otherwise(current)

    turns = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(turns, index.cast("long"), swap_or_not)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _explode_range(count: Column) -> Column:
    """A row for each number from 0 up to ``count``, which is left out."""
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def _compute_source_targets(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per source with its ``target`` in words, and the draws of blocks that fill it."""
    size = F.col("source_size")
    weight = F.col("weight")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive = F.greatest(recipe.weights(F.col("source.name")), F.lit(0.0))
    ceiling = F.when(weight > 0, size * recipe.max_epochs).otherwise(0)

    # If sources fill up in this order, each place to stop gives a lower bound on the words per
    # unit of weight, and the right place gives the highest.
    filling = Window.orderBy(F.try_divide(ceiling, weight), "source")
    everything = Window.partitionBy()
    filled = F.sum(ceiling).over(filling) - ceiling
    words_left = recipe.total * F.sum(size).over(everything) - filled
    emptying = Window.orderBy(F.try_divide(ceiling, weight).desc(), F.desc("source"))
    level = F.try_divide(words_left, F.sum(weight).over(emptying))
    target = F.least(ceiling.cast("double"), weight * F.max("level").over(everything))
    targets = sources.withColumn("weight", positive).withColumn("level", level)
    targets = targets.select("source", size, target.alias("target"))

    def blocks(words: Column) -> Column:
        return _div(words + recipe.block_words - 1, recipe.block_words)

    quota = F.rint("target").cast("long")
    epoch = F.greatest(size, F.lit(1))
    n_draws = _div(quota, epoch) * blocks(size) + blocks(quota % epoch)
    drawing = targets.withColumns(
        {"quota": quota, "n_blocks": blocks(size), "n_draws": n_draws}
    )
    first_ticket = F.sum("n_draws").over(Window.orderBy("source")) - F.col("n_draws")
    return materialize(drawing.withColumn("first_ticket", first_ticket))


def _pack_blocks(
    sized: DataFrame, splitters: list[Row], recipe: MixConfig
) -> DataFrame:
    """A row for each document and ``block`` that it reaches; ``start`` is relative to the block."""
    bounds = [splitter.asDict() for splitter in splitters]
    place = F.struct(*_PACKING_ORDER)
    band = bucket_index(
        bounds, place, sized.select(*_PACKING_ORDER).schema.simpleString()
    )
    laid = with_sum_before(
        sized.filter("size > 0"), "start", "size", "source", _PACKING_ORDER, band
    )

    start, length = F.col("start"), recipe.block_words
    reached = F.sequence(_div(start, length), _div(start + F.col("size") - 1, length))
    pieces = laid.select(
        "source", "serial", "size", start, F.explode(reached).alias("block")
    )
    return pieces.withColumn("start", start - F.col("block") * length)


def _shard_counts(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """``n_slots`` for each ``shard`` and source: one ticket per draw, shuffled and dealt out."""
    n_tickets = sources.agg(F.sum("n_draws")).first()[0] or 1
    per_shard = recipe.shard_blocks
    n_draws = F.col("n_draws")
    first = F.col("bundle") * per_shard
    # Tickets are made in bundles, so that a large source's are spread over all tasks.
    tickets = (
        sources.withColumn("bundle", _explode_range(F.ceil(n_draws / per_shard)))
        .repartition(get_shuffle_partitions(sources.sparkSession), "source", "bundle")
        .withColumn(
            "number", _explode_range(F.least(n_draws - first, F.lit(per_shard)))
        )
    )
    ticket = F.col("first_ticket") + first + F.col("number")
    shard = _div(permute(ticket, F.lit(n_tickets), F.lit(recipe.seed)), per_shard)
    dealt = tickets.select("source", shard.alias("shard"))
    return materialize(
        dealt.groupBy("source", "shard").agg(F.count("*").alias("n_slots"))
    )


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    """For each ``shard`` and ``slot``: the source's ``block``, and how many words are ``used``."""
    band = _div(F.col("shard"), 256)
    numbered = with_sum_before(
        counts, "first_draw", "n_slots", "source", ["shard"], band
    )
    slots = (
        lookup_join(numbered, sources, "source", "shard")
        .withColumn("number", _explode_range(F.col("n_slots")))
        .withColumn("draw", F.col("first_draw") + F.col("number"))
    )
    size = F.col("source_size")
    length = recipe.block_words
    seed = F.lit(recipe.seed)
    epoch = _div(F.col("draw"), F.col("n_blocks"))
    index = F.col("draw") % F.col("n_blocks")
    # A source's short last block ends each epoch, and its last draw stops at the quota.
    n_full = _div(size, length)
    block = F.when(
        index < n_full, permute(index, n_full, F.xxhash64("source", epoch, seed))
    )
    interleaved = Window.partitionBy("shard").orderBy(
        F.xxhash64("source", "draw", seed), "source"
    )
    return slots.select(
        "shard",
        (F.row_number().over(interleaved) - 1).alias("slot"),
        "source",
        epoch.alias("epoch"),
        block.otherwise(index).alias("block"),
        F.least(F.lit(length), F.col("quota") - epoch * size - index * length).alias(
            "used"
        ),
    )


def _explode_segments(words: Column) -> Column:
    """A row for each of a document's ``cuts``, with its ``part`` of the document's words."""

    def parts_of(all_words: Column) -> Column:
        def with_part(cut: Column) -> Column:
            return cut.withField(
                "part", F.slice(all_words, cut["first_word"] + 1, cut["n_words"])
            )

        return F.transform("cuts", with_part)

    # Passed through a list of one, the text is split once and not again for every cut.
    return F.inline_outer(F.transform(F.array(words), parts_of)[0])


@dataclass(frozen=True)
class MixPlan:
    """A planned mix; see :func:`plan_mix`.

    ``segments`` says for each ``shard`` and ``slot`` which words of which row lie at which
    ``offset`` of the block, and ``shard_counts`` how many slots of a shard each source fills.
    ``is_flooded`` says whether the repeats of some row overfill a task.
    """

    rows: DataFrame
    sized: DataFrame
    sources: DataFrame
    shard_counts: DataFrame
    segments: DataFrame
    is_flooded: bool
    key: str
    text: str

    def usage(self) -> DataFrame:
        """For every row: its id, ``size``, ``source_size``, ``target`` and the words ``taken``."""
        taken = self.segments.groupBy("serial").agg(F.sum("n_words").alias("taken"))
        rows = lookup_join(self.sized, self.sources, "source", "serial").join(
            taken, "serial", "left"
        )
        return rows.select(
            F.col("id").alias(self.key),
            *("size", "source_size", "target"),
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.col("source.name").alias("source"),
        )

    def _with_rows(self, cuts: DataFrame) -> DataFrame:
        """Each row that is used, once, with the list of its ``cuts``."""
        cut = F.struct(*cuts.drop("serial").columns)
        listed = cuts.groupBy("serial").agg(F.collect_list(cut).alias("cuts"))
        wanted = listed.join(self.sized.select("serial", "identity"), "serial")
        distinct = self.rows.select("identity", "row").dropDuplicates(["identity"])
        # Salting shuffles the texts a second time, which only a flood is worth.
        if not self.is_flooded:
            return distinct.join(wanted, "identity")
        repeats = store(
            self.sized.groupBy("identity").agg(F.count("*").alias("n_rows"))
        )
        return salted_join(wanted, distinct, "identity", "serial", repeats)

    def blocks(self) -> DataFrame:
        """The mix as it is trained on: ``shard``, ``slot``, ``source`` and ``words``."""
        words = F.regexp_extract_all(F.col("row")[self.text], F.lit(_WORD), 0)
        in_order = F.sort_array(F.collect_list(F.struct("offset", "part")))
        return (
            self._with_rows(self.segments)
            .select(_explode_segments(words))
            .groupBy("shard", "slot", F.col("source.name").alias("source"))
            .agg(F.flatten(in_order["part"]).alias("words"))
        )

    def passages(self) -> DataFrame:
        """The mix as documents: a row for each epoch and unbroken stretch of words taken.

        A document taken whole keeps its text. Of one cut by a block that was not drawn, the words
        taken remain, with the white space between them. All other columns are unchanged.
        """
        in_text = Window.partitionBy("serial", "epoch").orderBy("first_word")
        left_out = (
            F.col("first_word") + F.col("n_words") - F.sum("n_words").over(in_text)
        )
        n_words = F.sum("n_words").cast("int")
        stretches = (
            self.segments.withColumn("left_out", left_out)
            .groupBy("serial", "epoch", "left_out", "size")
            .agg(F.min("first_word").alias("first_word"), n_words.alias("n_words"))
        )
        text = F.col("row")[self.text]
        spaced = F.regexp_extract_all(text, F.lit(rf"{_WORD}[\x20\x09-\x0D]*"), 0)
        is_cut = F.exists("cuts", lambda cut: cut["n_words"] < cut["size"])
        parts = self._with_rows(stretches).select(
            "row", _explode_segments(F.when(is_cut, spaced))
        )
        passage = F.when(
            F.col("n_words") < F.col("size"), F.array_join("part", "")
        ).otherwise(text)
        return unpack_row(
            parts.select(F.col("row").withField(self.text, passage).alias("row"))
        )


def plan_mix(
    docs: DataFrame,
    recipe: MixConfig,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Plan a mix in which each source gives its target, rounded to a whole word.

    No word comes more than ``max_epochs`` times, and the plan does not depend on partitioning.
    Null is a source and an id like any other. Null and blank texts have size 0 and are not taken;
    a long text spans as many blocks as it needs. Repeated rows count each time, and rows that
    agree in id, source and text stand in for each other. No rows give an empty mix.
    """
    content = F.coalesce(text, F.lit(""))
    identity = F.concat_ws(
        ":", F.col(key).cast("string"), F.hex(F.xxhash64(source, content))
    )
    rows = docs.select(
        pack_row(),
        F.col(key).alias("id"),
        identity.alias("identity"),
        F.xxhash64(identity, F.lit(recipe.seed)).alias("turn"),
        # In a struct, a null name joins like any other.
        F.struct(F.col(source).alias("name")).alias("source"),
        F.regexp_count(content, F.lit(_WORD)).cast("long").alias("size"),
    )
    sized = store(
        rows.drop("row").withColumn("serial", F.monotonically_increasing_id())
    )
    sources = _compute_source_targets(sized, recipe)
    counts = _shard_counts(sources, recipe)
    splitters = sample_range_bounds(sized.filter("size > 0"), F.struct(*_PACKING_ORDER))
    is_flooded = len({splitter.identity for splitter in splitters}) < len(splitters)

    start = F.col("start")
    offset = F.greatest("start", F.lit(0))
    slots = _assign_blocks_to_slots(counts, sources, recipe)
    pieces = _pack_blocks(sized, splitters, recipe)
    segments = slots.join(pieces, ["source", "block"]).select(
        *("shard", "slot", "source", "epoch", "block", "serial", "size"),
        offset.alias("offset"),
        (offset - start).cast("int").alias("first_word"),
        (F.least(start + F.col("size"), "used") - offset).cast("int").alias("n_words"),
    )
    return MixPlan(
        rows,
        sized,
        sources,
        counts,
        segments.filter("n_words > 0"),
        is_flooded,
        key,
        text,
    )
