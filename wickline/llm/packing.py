"""Pack document pieces into training sequences with minimal padding."""

from __future__ import annotations

from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wickline.cluster import repartition_by_keys, materialize
from wickline.llm.bin_completion import complete_bins
from wickline.llm.columns import spare_name

_SEQUENCES_PER_SHARD = 1 << 32
_MIN_SEARCH_STEPS = 10_000


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_size: int = 20_000, steps_per_piece: int = 3
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Pieces are hashed into shards of about ``shard_size`` rows, so each shard follows the corpus's
    length distribution regardless of sources or duplicates. Each shard is packed by bin completion
    with a search budget of ``steps_per_piece`` steps per piece. The budget only limits the search
    for a tighter packing: every piece is always placed, without gaps, in a sequence of at most
    ``capacity`` tokens.

    Pieces of equal length are interchangeable, and duplicate rows are placed separately. A length
    that is null or outside 1 to ``capacity`` raises an error. Existing ``sequence_id`` and
    ``offset`` columns are overwritten; other columns are preserved. Empty input gives empty output.
    """
    id_col = spare_name("row")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        id_col, monotonically_increasing_id()
    )
    indexed = materialize(indexed)
    num_shards = max(-(-indexed.count() // shard_size), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), (id_col, "ascending")])
        lengths = shard["length"].to_pylist()
        if shard["length"].null_count or lengths[0] < 1 or lengths[-1] > capacity:
            raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
        bins = complete_bins(
            lengths, capacity, _MIN_SEARCH_STEPS + steps_per_piece * len(lengths)
        )
        by_length = np.argsort(list(chain.from_iterable(bins)), kind="stable")
        base_id = shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
        sequence_ids = base_id + np.repeat(np.arange(len(bins)), list(map(len, bins)))
        offsets = np.array(
            [pos for sizes in bins for pos in accumulate(sizes[:-1], initial=0)]
        )
        return pa.table(
            {
                id_col: shard[id_col],
                "sequence_id": sequence_ids[by_length],
                "offset": offsets[by_length],
            }
        )

    sharded = indexed.select(
        id_col, "length", pmod(xxhash64(id_col), lit(num_shards)).alias("shard")
    )
    schema = f"{id_col} long, sequence_id long, offset long"
    assignments = (
        repartition_by_keys(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return indexed.join(assignments, id_col).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces with ``ids`` into one row per sequence, ready for a training loader.

    Returns ``sequence_id``, the concatenated ``ids``, and the pieces' ``doc_ids`` and ``offsets``,
    which can be used to build attention masks.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
