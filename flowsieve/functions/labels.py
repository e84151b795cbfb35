"""Map raw, analyst-entered labels to families and binary classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL_FAMILY = "benign"


def normalize_label(raw_label: Column | str) -> Column:
    """Lowercase a raw label and trim spaces to get its family. Other whitespace is preserved."""
    return F.lower(F.trim(raw_label))


def to_binary_label(
    raw_label: Column | str, normal_family: str = NORMAL_FAMILY
) -> Column:
    """Return 0 for the normal family and 1 for any other, so unknown labels count as attacks."""
    return (normalize_label(raw_label) != normal_family).cast("int")


def class_name(label: Column) -> Column:
    """Return the display name of a binary label."""
    return F.when(label == 0, "Normal").when(label == 1, "Attack")


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions counting ``attacks`` and ``normals`` from ``label``."""
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("attacks"),
        F.count_if(label == 0).alias("normals"),
    ]
