"""Small DataFrames of literal rows, built in the JVM.

``createDataFrame`` on a Python list ships pickled rows to Python workers when
the frame is computed; a frame of literals needs no Python worker at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal(value, data_type: T.DataType):
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    return F.lit(value).cast(data_type)


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` with ``schema``; an empty list gives an empty frame."""
    if not rows:
        return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name)
                                      for f in schema.fields])
    structs = [F.struct(*[_literal(v, f.dataType).alias(f.name)
                          for v, f in zip(row, schema.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
