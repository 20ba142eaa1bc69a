"""Column expressions for extracting path components and currency pairs from file paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    split,
    substring_index,
    try_element_at,
    when,
)


def file_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name up to its first dot."""
    return substring_index(file_name(path), ".", 1)


def file_extension(path: Column | str) -> Column:
    """Return the suffix after the file name's last dot, or the whole name if it has no dot."""
    return substring_index(file_name(path), ".", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the parent directory name, or null for a bare file name."""
    return try_element_at(split(path, "/"), lit(-2))


def currency_pair_from_path(path: Column | str, pairs: Sequence[str]) -> Column:
    """Return the first of ``pairs`` found in the file name, ignoring case, or null if none match."""
    name = lower(file_name(path))
    matches = [when(name.contains(pair.lower()), pair) for pair in pairs]
    return coalesce(*matches, lit(None).cast("string"))
