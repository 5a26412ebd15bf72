"""Warehouse type names and their Spark equivalents.

Columns carry a warehouse type name (``STRING``, ``FLOAT64``, ``INT64``,
``BOOL`` or ``TIMESTAMP``) and a mode (``NULLABLE`` or ``REPEATED``).  A
repeated column is stored as a Spark array of the element type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Warehouse type name -> Spark SQL type name.
SPARK_TYPE_NAMES = {
    "STRING": "string",
    "FLOAT64": "double",
    "INT64": "bigint",
    "BOOL": "boolean",
    "TIMESTAMP": "timestamp",
}

SPARK_TYPES = {
    "STRING": T.StringType(),
    "FLOAT64": T.DoubleType(),
    "INT64": T.LongType(),
    "BOOL": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
}

NULLABLE = "NULLABLE"
REPEATED = "REPEATED"


def spark_type(type_name: str, mode: str) -> T.DataType:
    """The Spark type that stores a column of this warehouse type and mode."""
    base = SPARK_TYPES[type_name]
    return T.ArrayType(base, True) if mode == REPEATED else base


def spark_type_name(type_name: str, mode: str) -> str:
    base = SPARK_TYPE_NAMES[type_name]
    return f"array<{base}>" if mode == REPEATED else base
