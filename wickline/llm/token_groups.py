"""Executor-side helpers that store groups of shingle sets as token unions and link similar sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MEMBERS_TYPE = pa.struct(
    [
        ("fingerprints", pa.list_(pa.binary())),
        ("copies", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("union", pa.binary()),
        ("cells", pa.binary()),
    ]
)
SETS_SCHEMA = pa.schema(
    [("fingerprint", pa.binary()), ("copies", pa.int64()), ("tokens", pa.binary())]
)
GROUPS_SCHEMA = pa.schema(
    [("family", pa.int64()), ("part", pa.int64()), ("members", MEMBERS_TYPE)]
)
LINKS_SCHEMA = pa.schema(
    [("fingerprint", pa.binary()), ("root", pa.binary()), ("links", pa.int64())]
)

_COLUMNS_PER_MATMUL = 4096


@dataclass(frozen=True)
class TokenGroup:
    """Dictionary-encoded sets: a sorted token ``union`` and their concatenated indices into it."""

    fingerprints: list[bytes]
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, sets: list[dict]) -> TokenGroup:
        """Build a group from rows of ``fingerprint``, ``copies`` and packed ``tokens``."""
        token_sets = [np.frombuffer(row["tokens"], np.int64) for row in sets]
        union, indices = np.unique(np.concatenate(token_sets), return_inverse=True)
        return cls(
            [row["fingerprint"] for row in sets],
            np.array([row["copies"] for row in sets]),
            np.array([len(tokens) for tokens in token_sets]),
            union,
            indices.astype(np.int32),
        )

    @classmethod
    def from_row(cls, row: dict) -> TokenGroup:
        """Deserialize a row produced by :meth:`to_row`."""
        return cls(
            row["fingerprints"],
            np.array(row["copies"]),
            np.array(row["sizes"]),
            np.frombuffer(row["union"], np.int64),
            np.frombuffer(row["cells"], np.int32),
        )

    def to_row(self) -> dict:
        """Serialize the group to a dict matching :data:`MEMBERS_TYPE`."""
        return {
            **vars(self),
            "union": self.union.tobytes(),
            "cells": self.cells.tobytes(),
        }

    def sets(self) -> Iterator[dict]:
        """Yield one row per set; the inverse of :meth:`of`."""
        token_sets = np.split(self.union[self.cells], np.cumsum(self.sizes)[:-1])
        for fingerprint, copies, tokens in zip(
            self.fingerprints, self.copies.tolist(), token_sets
        ):
            yield {
                "fingerprint": fingerprint,
                "copies": copies,
                "tokens": tokens.tobytes(),
            }

    def qualifying(self, other: TokenGroup, percent: int) -> np.ndarray:
        """Return indices of members that overlap ``other.union`` enough to be match candidates."""
        in_other = np.isin(self.union, other.union, assume_unique=True)[self.cells]
        max_overlap = np.add.reduceat(
            in_other, np.cumsum(self.sizes) - self.sizes, dtype=np.int64
        )
        return np.flatnonzero(100 * max_overlap >= percent * self.sizes)

    def incidence(self, members: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Build the member-by-token incidence matrix. All ``tokens`` must be in the union."""
        column = np.full(len(self.union), len(tokens))
        column[np.searchsorted(self.union, tokens)] = np.arange(len(tokens))
        matrix = np.zeros((len(self.sizes), len(tokens) + 1), np.float32)
        matrix[
            np.repeat(np.arange(len(self.sizes)), self.sizes), column[self.cells]
        ] = 1
        return matrix[members, :-1]


def build_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert rows of ``family``, ``part`` and a list of ``sets`` to :data:`GROUPS_SCHEMA` rows."""
    for rows in _iter_row_chunks(batches):
        groups = [
            {**row, "members": TokenGroup.of(row["sets"]).to_row()} for row in rows
        ]
        yield pa.RecordBatch.from_pylist(groups, GROUPS_SCHEMA)


def open_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each group's ``members`` back into :data:`SETS_SCHEMA` rows."""
    for rows in _iter_row_chunks(batches):
        sets = [
            member
            for row in rows
            for member in TokenGroup.from_row(row["members"]).sets()
        ]
        yield pa.RecordBatch.from_pylist(sets, SETS_SCHEMA)


def link_groups(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's ``left`` and ``right`` groups and emit :data:`LINKS_SCHEMA` rows."""
    for rows in _iter_row_chunks(batches):
        pairs = (map(TokenGroup.from_row, (row["left"], row["right"])) for row in rows)
        links = [
            link for left, right in pairs for link in _find_links(left, right, percent)
        ]
        yield pa.RecordBatch.from_pylist(links, LINKS_SCHEMA)


def _iter_row_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 8
) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size).to_pylist()


def _find_links(left: TokenGroup, right: TokenGroup, percent: int) -> Iterator[dict]:
    """Yield each linked set's local component root (min fingerprint) and linked document count."""
    rows = left.qualifying(right, percent)
    columns = right.qualifying(left, percent) if len(rows) else rows
    if not len(columns):
        return
    shared_tokens = np.intersect1d(left.union, right.union, assume_unique=True)
    overlap = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, len(shared_tokens), _COLUMNS_PER_MATMUL):
        tokens = shared_tokens[start : start + _COLUMNS_PER_MATMUL]
        overlap += (
            left.incidence(rows, tokens) @ right.incidence(columns, tokens).T
        ).astype(int)
    adjacency = 100 * overlap >= percent * (
        left.sizes[rows, None] + right.sizes[columns] - overlap
    )

    fingerprints = [left.fingerprints[i] for i in rows] + [
        right.fingerprints[i] for i in columns
    ]
    roots = _min_reachable_names(adjacency, fingerprints)
    link_counts = adjacency @ right.copies[columns]
    if left.fingerprints == right.fingerprints:
        link_counts -= left.copies[rows]
    else:
        link_counts = np.append(link_counts, left.copies[rows] @ adjacency)
    for fingerprint, root, count in zip(fingerprints, roots, link_counts.tolist()):
        if count:
            yield {"fingerprint": fingerprint, "root": root, "links": count}


def _min_reachable_names(adjacency: np.ndarray, names: list[bytes]) -> list[bytes]:
    """Return the smallest name in each node's connected component, for rows and then columns."""
    sorted_names = sorted(set(names))
    rank = {name: i for i, name in enumerate(sorted_names)}
    labels = np.array([rank[name] for name in names])
    row_labels = labels[: len(adjacency)]
    col_labels = labels[len(adjacency) :]
    while True:
        previous_labels = labels.copy()
        np.minimum(
            row_labels,
            np.where(adjacency, col_labels, len(rank)).min(axis=1),
            out=row_labels,
        )
        np.minimum(
            col_labels,
            np.where(adjacency.T, row_labels, len(rank)).min(axis=1),
            out=col_labels,
        )
        if np.array_equal(labels, previous_labels):
            return [sorted_names[label] for label in labels]
