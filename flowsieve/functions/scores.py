"""Convert class probabilities between vectors, arrays and the CSV export format."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_array(df: DataFrame, name: str) -> Column:
    """Return the column as an array, converting it from an ML vector if needed."""
    if isinstance(df.schema[name].dataType, VectorUDT):
        return F.when(F.col(name).isNotNull(), vector_to_array(F.col(name)))
    return F.col(name)


def attack_score(probability: Column) -> Column:
    """Return the attack probability (index 1), or null if the array is null or too short."""
    return F.get(probability, 1)


def vector_to_text(values: Column) -> Column:
    """Format an array as ``[0.25,0.75]``, with enough precision to round-trip doubles."""
    joined = F.array_join(values.cast("array<string>"), ",", null_replacement="null")
    return F.concat(F.lit("["), joined, F.lit("]"))


def text_to_vector(text: Column) -> Column:
    """Parse the output of :func:`vector_to_text` into an array of doubles."""
    tokens = F.array_remove(F.split(F.btrim(text, F.lit("[]")), ","), "")
    return F.transform(tokens, lambda token: token.try_cast("double"))
