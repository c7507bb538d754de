"""Broadcast a model's most common words instead of joining them to each part of a corpus.

Almost every part uses the same common words, so a join would shuffle their vectors once per part.
A bounded number of them are broadcast instead, and only the long tail is joined.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekin.kernels.arrays import column
from pagekin.limits import Limit
from pagekin.scratch import create_scoped_broadcast

# A word used by fewer parts than this is as cheap to shuffle as to broadcast.
_MIN_PARTS = 3

# Takes a part's joined words and the part itself, and appends the common words of its model.
CommonWordMerger = Callable[[pa.Table, pa.Table], pa.Table]


def common_word_condition(
    words: DataFrame, parts_column: str, vector_bytes: int
) -> Column:
    """Build a predicate selecting the words used by the most parts, up to the broadcast limit."""
    n_parts = F.size(parts_column)
    total_bytes = F.expr(f"sum(octet_length(word) + {vector_bytes})")
    bytes_by_part_count = (
        words.filter(n_parts >= _MIN_PARTS).groupBy(n_parts).agg(total_bytes).collect()
    )
    remaining_bytes = Limit.COMMON_WORD_BYTES.of(words)
    condition = F.lit(False)
    for part_count, required_bytes in sorted(bytes_by_part_count, reverse=True):
        if required_bytes > remaining_bytes:
            is_sampled = (
                F.pmod(F.xxhash64("word"), F.lit(required_bytes)) < remaining_bytes
            )
            return condition | ((n_parts == part_count) & is_sampled)
        remaining_bytes = remaining_bytes - required_bytes
        condition = n_parts >= part_count
    return condition


def broadcast_words(words: DataFrame, by: Sequence[str]) -> CommonWordMerger:
    """Broadcast ``words`` and return a function that appends them to a part's joined words.

    If ``by`` is non-empty, each of its values identifies a separate model.
    """
    broadcast = create_scoped_broadcast(words.sparkSession, words.toArrow())

    def append_common_words(joined: pa.Table, part: pa.Table) -> pa.Table:
        common = broadcast.value
        for name in by:
            common = common.filter(
                pc.is_in(common[name], value_set=column(part[:1], name))
            )
        common = common.drop_columns(list(by))
        joined = joined.select(common.column_names)
        return pa.concat_tables([joined, common.cast(joined.schema)]).combine_chunks()

    return append_common_words
