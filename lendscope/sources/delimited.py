"""Delimited-text side inputs (id lists, splits, description sheets) read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumn(ValueError):
    pass


def read_delimited(spark: SparkSession, path: str, schema: str, required: list[str] | None = None,
                   encoding: str = "UTF-8", sep: str = ",") -> DataFrame:
    """Read delimited text with a header into the declared schema.

    Columns are matched by header name, not position; a required column missing
    from the header fails the read. ``encoding`` names the text encoding (for
    example ISO-8859-1 for Latin-1 sheets).
    """
    declared = T._parse_datatype_string(schema)
    text = spark.read.option("header", True).option("inferSchema", False).option("encoding", encoding) \
        .option("sep", sep).csv(path)
    header = set(text.columns)
    missing = [c for c in (required or [f.name for f in declared.fields]) if c not in header]
    if missing:
        raise MissingColumn(f"{path}: missing column(s) {', '.join(missing)}")
    return text.select(*[
        (F.col(f.name) if f.name in header else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared.fields
    ])
