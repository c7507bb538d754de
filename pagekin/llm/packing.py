"""Pack document pieces into as few training sequences as possible.

The whole corpus is solved as one bin-packing problem. Spark counts the pieces by length, the
histogram is packed into bin patterns, and each piece is assigned a slot by its rank among the
pieces of the same length.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.llm.bin_patterns import BinPattern, pack_histogram
from pagekin.llm.lottery import SeededShuffle
from pagekin.llm.tokenizing import tokenize_into_pieces
from pagekin.scratch import stage

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "end_rank",
        "each",
        "first_sequence",
        "first_offset",
    )
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and then ``pack_pieces``, keeping each piece's token ids."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, and is evaluated once. Other columns are
    preserved, but an existing ``sequence_id`` or ``offset`` is overwritten. Duplicate rows each get
    a slot, and pieces of equal length are ordered by a seeded hash of the row. Empty input returns
    an empty result. A length that is null or outside 1 to ``capacity`` raises ``ValueError``;
    ``tokenize_into_pieces`` never produces one.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    rows = pieces.select(F.struct("*").alias("row"), "length")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    hash_cols = [
        F.col("row")[name] for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    shuffle = SeededShuffle(rows, valid_length, hash_cols, seed)
    # Safe to collect and broadcast: at most one row per length, and a few patterns per length.
    counts = dict(shuffle.class_sizes().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    slots = pa.Table.from_pylist(
        list(_iter_slots(pack_histogram(counts, capacity))), _SLOT_SCHEMA
    )
    return (
        shuffle.draw()
        .join(F.broadcast(pieces.sparkSession.createDataFrame(slots)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Group ``pack_documents`` output by sequence into token ``ids`` and piece ids and offsets."""
    order_clause = "WITHIN GROUP (ORDER BY offset)"
    return packed_pieces.groupBy("sequence_id").agg(
        F.expr(f"listagg(ids) {order_clause} AS ids"),
        F.expr("array_sort(collect_list(struct(offset, doc_id, piece))) AS pieces"),
    )


def _iter_slots(patterns: list[BinPattern]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each length in each pattern."""
    next_rank, sequence_id = {}, 0
    for items, n_bins in patterns:
        offset = 0
        for length, n_per_bin in items:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + n_per_bin * n_bins
            values = (
                length,
                first_rank,
                next_rank[length],
                n_per_bin,
                sequence_id,
                offset,
            )
            yield dict(zip(_SLOT_SCHEMA.names, values, strict=True))
            offset += n_per_bin * length
        sequence_id += n_bins
