"""Helpers for normalizing corpus input columns and naming temporary columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), null_to_empty("text").alias("text")
    )


def spare_name(stem: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{stem}_{uuid.uuid4().hex[:12]}"
