"""Checks for names that reach table DDL and storage paths."""

from __future__ import annotations

# Table and column names must match this pattern to be usable as identifiers and paths.
NAME_PATTERN = "^[A-Za-z_][A-Za-z0-9_]{0,127}$"

# Column reserved for the batch partition of every stored table.
BATCH_COLUMN = "ingest_batch_id"

# The envelope key that names the destination; it is also injected as a column.
TABLE_KEY = "table_name"
