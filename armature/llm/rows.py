"""Carrying whole rows through operators, and joins that leave texts where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_ROWS = 1_000_000


def other_columns(documents: DataFrame) -> Column:
    """All columns but the text as one struct named ``document``."""
    return F.struct(*[documents[c] for c in documents.columns if c != "text"]).alias("document")


def with_document(columns: str, rows: DataFrame) -> T.StructType:
    """A schema of the given columns and the struct ``document`` of ``rows``."""
    return T.StructType([*T.StructType.fromDDL(columns).fields, rows.schema["document"]])


def broadcast_if_few(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """The rows of ids, to be broadcast if they are at most ``limit``."""
    return F.broadcast(rows) if rows.count() <= limit else rows
