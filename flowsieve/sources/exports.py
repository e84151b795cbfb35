"""Predictions as CSV, in lines like ``1,1.0,"[8.0E-4,0.9992]"``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.scores import (
    as_array,
    attack_score,
    text_to_vector,
    vector_to_text,
)
from flowsieve.sources.reports import create_overwrite_writer

EXPORT_HEADER = "label,prediction,probability_str"
LINE_STATUSES = ("valid", "header", "blank", "malformed")

_EXPORT_DDL = "label int, prediction double, probability_str string"
_NUMBER = r"[0-9]+\.[0-9]+(?:E-?[0-9]+)?"
_WELL_FORMED_LINE = rf'\A[01],[01]\.0,"\[{_NUMBER},{_NUMBER}\]"\z'


def write_predictions(
    predictions: DataFrame, path: str, folder_per: str | None = None
) -> None:
    """Write predictions as CSV with a header in each file, overwriting the export at ``path``.

    ``folder_per`` is a string column to partition the output by. Each task writes its own files,
    so a skewed partition value does not bottleneck on a single writer.
    """
    partition_columns = [folder_per] if folder_per else []
    probability_str = vector_to_text(as_array(predictions, "probability"))
    export_df = predictions.select(
        *partition_columns,
        "label",
        "prediction",
        probability_str.alias("probability_str"),
    )
    create_overwrite_writer(export_df, path).partitionBy(*partition_columns).csv(
        path, header=True
    )


def read_predictions(
    spark: SparkSession, path: str, folder_per: str | None = None
) -> DataFrame:
    """Read a well-formed export, adding ``probability``, ``p_normal`` and ``p_attack``.

    A malformed line fails the read. Use :func:`parse_export_lines` for exports that may be corrupt.
    """
    ddl = f"{_EXPORT_DDL}, {folder_per} string" if folder_per else _EXPORT_DDL
    df = spark.read.csv(path, schema=ddl, header=True, mode="FAILFAST")
    if folder_per:
        # Spark writes empty strings to the default partition, which reads back as null.
        df = df.fillna({folder_per: ""})
    probability = F.col("probability")
    return df.withColumn(
        "probability", text_to_vector(F.col("probability_str"))
    ).withColumns(
        {"p_normal": F.get(probability, 0), "p_attack": attack_score(probability)}
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines under ``path`` recursively, using each file's folder as ``export_id``."""
    lines_df = spark.read.text(
        path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    return lines_df.select(folder.alias("export_id"), F.col("value").alias("line_text"))


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line_text`` into a ``status`` and four values, which are null unless valid.

    A valid line exactly matches the :func:`write_predictions` format for a binary prediction with
    two probabilities, ignoring one trailing carriage return. Malformed lines never raise an error.
    """
    line, fields = F.col("line"), F.col("fields")
    text = F.coalesce("line_text", F.lit(""))
    trimmed = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    split_df = lines_df.withColumn("line", trimmed).withColumn(
        "fields", F.when(line.rlike(_WELL_FORMED_LINE), F.split(line, r'[,"\[\]]+'))
    )
    field_types = {
        "label": "int",
        "prediction": "double",
        "p_normal": "double",
        "p_attack": "double",
    }
    parsed_df = split_df.withColumns(
        {
            name: fields[position].try_cast(field_types[name])
            for position, name in enumerate(field_types)
        }
    )
    is_valid = (F.col("p_normal") <= 1) & (F.col("p_attack") <= 1)
    status = (
        F.when(is_valid, "valid")
        .when(line == EXPORT_HEADER, "header")
        .when(line == "", "blank")
        .otherwise("malformed")
    )
    value_columns = (F.when(is_valid, F.col(name)).alias(name) for name in field_types)
    return parsed_df.select(*lines_df.columns, status.alias("status"), *value_columns)
