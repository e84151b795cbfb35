"""Select, assemble, scale and unpivot feature columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import (
    StandardScaler,
    StandardScalerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.rows import (
    feature_array,
    name_at_index,
    oversized_bigint_or_null,
    quote,
)
from flowsieve.runtime import create_small_dataframe
from flowsieve.schema import feature_columns


def select_features(flows: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Select only the feature columns, in slot order."""
    return flows.selectExpr(*map(quote, feature_columns(flows, exclude)))


def assemble_features(
    flows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace the feature columns with a ``features`` vector. A null or NaN fails the job.

    The vector's metadata records each slot's source column; see :func:`get_feature_names`.
    """
    columns = list(columns or feature_columns(flows))
    passthrough_cols = [quote(name) for name in flows.columns if name not in columns]
    assembled = VectorAssembler(inputCols=columns, outputCol="features").transform(
        flows
    )
    return assembled.select(*passthrough_cols, "features")


def get_feature_names(examples: DataFrame) -> list[str]:
    """Return the feature names from the ``features`` vector's metadata, in slot order."""
    attr_groups = examples.schema["features"].metadata["ml_attr"]["attrs"].values()
    names_by_slot = {
        attr["idx"]: attr["name"] for group in attr_groups for attr in group
    }
    return [names_by_slot[slot] for slot in sorted(names_by_slot)]


def slice_features(examples: DataFrame, names: Sequence[str]) -> DataFrame:
    """Slice the ``features`` vector to the named features, in the order given."""
    slicer = VectorSlicer(
        inputCol="all_features", outputCol="features", names=list(names)
    )
    renamed = examples.withColumnRenamed("features", "all_features")
    return slicer.transform(renamed).drop("all_features")


def make_placeholder_examples(template: DataFrame, n_classes: int) -> DataFrame:
    """Create one all-zero example per class, with the feature metadata of ``template``.

    These rows carry no signal. They substitute for empty input, which Spark ML estimators reject.
    """
    zeros = array_to_vector(
        F.array_repeat(F.lit(0.0), len(get_feature_names(template)))
    )
    return template.sparkSession.range(0, n_classes, numPartitions=1).select(
        zeros.alias("features", metadata=template.schema["features"].metadata),
        F.col("id").alias("label"),
    )


def fit_scaler(examples: DataFrame) -> StandardScalerModel:
    """Fit a scaler to each feature's sample standard deviation (0 with fewer than two rows)."""
    scaler = StandardScaler(
        inputCol="features", outputCol="scaled_features", withMean=False
    )
    return scaler.fit(
        make_placeholder_examples(examples, 1) if examples.isEmpty() else examples
    )


def scale_features(examples: DataFrame, scaler: StandardScalerModel) -> DataFrame:
    """Divide ``features`` by the fitted standard deviations, without centring.

    Constant features become 0.
    """
    metadata = examples.schema["features"].metadata
    scaled = scaler.transform(examples).drop("features")
    return scaled.withColumnRenamed("scaled_features", "features").withMetadata(
        "features", metadata
    )


def scaler_table(examples: DataFrame, scaler: StandardScalerModel) -> DataFrame:
    """Return a fitted scaler's statistics as ``(slot, feature, mean, std)`` rows."""
    names = get_feature_names(examples)
    rows = zip(range(len(names)), names, scaler.mean.toArray(), scaler.std.toArray())
    ddl = "slot int, feature string, mean double, std double"
    return create_small_dataframe(examples.sparkSession, rows, ddl)


def unpivot_features(
    flows: DataFrame,
    features: Sequence[str],
    keep: Sequence[Column | str] = (),
    pad: bool = False,
) -> DataFrame:
    """Unpivot to one row per flow and feature: ``(*keep, slot, value)``.

    Statistics then need only a few aggregates grouped by slot, which compile to a tight loop and
    are partially aggregated before the shuffle. Hundreds of per-column aggregates run several
    times slower. ``pad`` adds an all-null flow, so every feature appears even for empty input.
    """
    # Packing into an array first keeps rows narrow enough to fuse the explode with the aggregate.
    packed = flows.select(*keep, feature_array(features).alias("values"))
    if pad:
        nulls = F.array_repeat(F.lit(None).cast("double"), len(features)).alias(
            "values"
        )
        padding = flows.sparkSession.range(0, 1, numPartitions=1).select(nulls)
        packed = packed.unionByName(padding, allowMissingColumns=True)
    # With a non-outer explode, Catalyst would build every array twice to check that it is not empty.
    return packed.select("*", F.posexplode_outer("values").alias("slot", "value")).drop(
        "values"
    )


def unpivot_features_exact(
    flows: DataFrame,
    features: Sequence[str],
    keep: Sequence[Column | str] = (),
    pad: bool = False,
) -> DataFrame:
    """Apply :func:`unpivot_features`, adding ``tie_break`` to order bigints equal as doubles.

    ``tie_break`` is the original bigint if casting to double may lose precision, and 0 otherwise.
    """
    dtypes = dict(flows.dtypes)
    bigint_cols = {
        slot: name for slot, name in enumerate(features) if dtypes[name] == "bigint"
    }
    unpivoted = unpivot_features(
        flows, features, [*keep, *map(quote, bigint_cols.values())], pad
    )
    exact_values = (
        F.when(F.col("slot") == slot, oversized_bigint_or_null(name))
        for slot, name in bigint_cols.items()
    )
    tie_break = F.coalesce(*exact_values, F.lit(0).cast("bigint"))
    return unpivoted.withColumn("tie_break", tie_break).drop(*bigint_cols.values())


def feature_name(features: Sequence[str]) -> Column:
    """Return a ``feature`` column that maps each row's ``slot`` to its feature name."""
    return name_at_index(features, F.col("slot")).alias("feature")
