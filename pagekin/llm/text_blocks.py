"""Corpus-wide lookups for every word position, without shuffling one row per position.

Texts are shuffled once into blocks of a few megabytes. Each block deduplicates its hashes and sends
one message (a parcel) per hash range to the task that owns the range. That task sees a given hash
from all blocks and returns one value per hash, in request order. A hash is therefore shuffled as
four or eight bytes with no ID or position, and only once per block regardless of its frequency.
The number of blocks and ranges scales with the corpus; their size does not.

No task sends more than ``fan_out`` messages. With more ranges than that, a block sends one message
per group of ranges to a relay. The relay forwards its blocks' requests as if it were a block itself
and scatters the responses back to them. This keeps the shuffled row count linear in corpus size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagekin.kernels.arrays import Columns, column, take, to_list_array
from pagekin.operators.arrow import map_groups
from pagekin.operators.skew import task_count
from pagekin.scratch import stage

BLOCK_BYTES = 6 << 20
# At this fan-out, each of a block's messages still holds about a hundred hashes.
FAN_OUT = 8_192
# Per-row overhead added to the text size, so that blocks of empty texts are bounded too.
_ROW_BYTES = 32


class LookupRequest(NamedTuple):
    """A block's request. ``routes`` are ascending 64-bit hashes that select each key's range."""

    routes: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    memo: bytes | None = None


class LookupResponse(NamedTuple):
    """One value per requested key, plus the ``memo`` passed through from the request."""

    values: np.ndarray
    memo: bytes | None


class TextBlocks:
    """Documents (``doc_id``, ``text``) partitioned into blocks that kernels receive sorted by ID.

    All passes within a single Spark action reuse the same shuffle of the texts.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT
    ):
        if fan_out < 2:
            raise ValueError("A block's questions are cut into at least two parts")
        self._fan_out = fan_out
        rows = docs.selectExpr(
            "bigint(doc_id) doc_id", "text", "xxhash64(doc_id, text) AS block"
        )
        size = f"nvl(octet_length(text), 0) + {_ROW_BYTES}"
        counts = rows.groupBy("block").agg(
            F.expr(f"max({size}) AS size"), F.expr("count(*) AS n")
        )
        total_bytes, max_duplicate_bytes = counts.selectExpr(
            "sum(size * n)", "max(size * (n - 1))"
        ).first()
        if (max_duplicate_bytes or 0) > block_bytes:
            # Only a row ID can spread identical rows; materialize it so it is stable across retries.
            rows = stage(
                rows.withColumn("block", F.xxhash64(F.monotonically_increasing_id()))
            )
        self.count = max(task_count(docs), math.ceil((total_bytes or 0) / block_bytes))
        self._rows = rows.withColumn("block", F.pmod("block", F.lit(self.count)))

    def map(
        self,
        kernel: Callable[..., Columns],
        schema: str,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to each block, plus its ``LookupResponse`` if given ``ask``'s result."""

        def apply_kernel(block: pa.Table, *parcels: pa.Table) -> Columns:
            sorted_block = block.sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            )
            return kernel(sorted_block, *map(_unpack_response, parcels))

        return _by_asker(self._rows, "block", apply_kernel, schema, replies)

    def ask(
        self,
        request_fn: Callable[..., LookupRequest],
        response_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        key_type: str,
        value_type: str,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Run a distributed lookup, computing responses from the combined requests of all blocks.

        Args:
            request_fn: builds a block's ``LookupRequest``; it is called like a ``map`` kernel.
            response_fn: maps all keys and values in a hash range to one response value each.
            key_type: the SQL type of the keys.
            value_type: the SQL type of the request and response values.
            replies: the result of a previous call, passed on to ``request_fn``.
        """
        n_ranges, n_levels = self.count, 1
        while self._fan_out**n_levels < n_ranges:
            n_levels += 1
        factor = math.ceil(n_ranges ** (1 / n_levels))
        response_schema = (
            f"hash_range bigint, block bigint, memo binary, values array<{value_type}>"
        )
        request_schema = f"{response_schema}, keys array<{key_type}>, owners array<int>"

        def send_requests(block: pa.Table, *previous: LookupResponse) -> Columns:
            routes, keys, values, memo = request_fn(block, *previous)
            owners = ((routes >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)
            width = factor ** (n_levels - 1)
            return _parcels(
                block["block"][0], width, owners.astype(np.int32), keys, values, memo
            )

        def handle_requests(parcels: pa.Table) -> Iterator[Columns]:
            yield _scatter_responses(
                parcels,
                response_fn(
                    _flatten_column(parcels, "keys"), _flatten_column(parcels, "values")
                ),
            )

        def route_requests(parcels: DataFrame, width: int) -> DataFrame:
            if width == 1:
                return map_groups(
                    parcels, ["hash_range"], handle_requests, response_schema
                )
            relayed = parcels.selectExpr(
                "*", f"hash_range * {width} + block % {width} AS relay"
            )
            forwarded = _by_asker(
                relayed,
                "relay",
                partial(_forward_requests, width // factor),
                request_schema,
            )
            responses = route_requests(forwarded, width // factor)
            return _by_asker(
                relayed, "relay", _forward_responses, response_schema, responses
            )

        return route_requests(
            self.map(send_requests, request_schema, replies), factor ** (n_levels - 1)
        )


def _by_asker(
    rows: DataFrame,
    asker: str,
    kernel: Callable[..., Columns],
    schema: str,
    replies: DataFrame | None = None,
) -> DataFrame:
    """Apply ``kernel`` to the rows of each block or relay, cogrouped with its replies if given."""
    spark_schema = StructType.fromDDL(schema)
    to_table = partial(pa.table, schema=to_arrow_schema(spark_schema))
    if replies is None:
        return rows.groupBy(asker).applyInArrow(
            lambda group: to_table(kernel(group)), spark_schema
        )
    cogrouped = rows.groupBy(asker).cogroup(replies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda group, parcels: to_table(kernel(group, parcels)), spark_schema
    )


def _parcels(
    asker: pa.Scalar,
    width: int,
    owners: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    memo: bytes | None = None,
) -> Columns:
    """Build one message per group of ``width`` ranges. Keys must be sorted by their hash range."""
    ranges, lengths = np.unique(owners // width, return_counts=True)
    return {
        "hash_range": ranges,
        "block": pa.repeat(asker, len(ranges)),
        "keys": to_list_array(keys, lengths),
        "values": to_list_array(values, lengths),
        "owners": to_list_array(owners, lengths) if width > 1 else [None] * len(ranges),
        "memo": [None if index else memo for index in range(len(ranges))],
    }


def _forward_requests(width: int, parcels: pa.Table) -> Columns:
    parcels, order = _sort_relay_messages(parcels)
    request_arrays = (
        _flatten_column(parcels, name)[order] for name in ("owners", "keys", "values")
    )
    return _parcels(parcels["relay"][0], width, *request_arrays)


def _forward_responses(parcels: pa.Table, replies: pa.Table) -> Columns:
    parcels, order = _sort_relay_messages(parcels)
    return _scatter_responses(
        parcels, _unpack_response(replies).values[np.argsort(order)]
    )


def _sort_relay_messages(parcels: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a relay's sorted messages and key forwarding order, independent of arrival order."""
    parcels = parcels.sort_by("block")
    return parcels, np.argsort(_flatten_column(parcels, "owners"), kind="stable")


def _scatter_responses(parcels: pa.Table, responses: np.ndarray) -> Columns:
    value_lists = to_list_array(
        responses, column(parcels, "keys").value_lengths().to_numpy()
    )
    return {**take(parcels, ["hash_range", "block", "memo"]), "values": value_lists}


def _flatten_column(parcels: pa.Table, name: str) -> np.ndarray:
    return column(parcels, name).flatten().to_numpy()


def _unpack_response(parcels: pa.Table) -> LookupResponse:
    if parcels.num_rows == 0:
        return LookupResponse(np.empty(0, np.int64), None)
    parcels = parcels.sort_by("hash_range")
    return LookupResponse(
        pc.list_flatten(parcels["values"]).to_numpy(), parcels["memo"][0].as_py()
    )
