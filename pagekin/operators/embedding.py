"""Compute text embeddings from word vectors."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.functions.text import tokens
from pagekin.functions.vectors import LENGTH_MISMATCH_MESSAGE, VECTOR_FIELD_DDL
from pagekin.kernels.arrays import Columns, column, take, to_matrix, to_vector_array
from pagekin.kernels.lexicon import Lexicon, Terms, split_words
from pagekin.limits import Limit
from pagekin.operators.arrow import (
    map_partitions,
    map_parts,
    columns_except,
    build_schema,
    small_arrow_batches,
)
from pagekin.operators.common_words import (
    CommonWordMerger,
    broadcast_words,
    common_word_condition,
)
from pagekin.operators.skew import (
    LargeGroups,
    broadcast_if_small,
    core_count,
    lookup,
    disable_broadcast,
)
from pagekin.scratch import materialize, eager_shuffle_cleanup

DEFAULT_WIDTH = 100

# Maps documents to materialized document vectors, using the word vectors it is bound to.
Embedder = Callable[[DataFrame], DataFrame]
TextKernel = Callable[[pa.Table, Lexicon], Columns]
# Takes texts, a kernel, its output schema and the vector width; each task loads its own model.
PerGroupModelMapper = Callable[[DataFrame, TextKernel, str, int], DataFrame]


class WordModel:
    """A table of ``word`` and ``vector``, validated once and reusable for any number of texts.

    A model within ``Limit.MODEL_BROADCAST_BYTES`` is broadcast, so texts are not shuffled. A larger
    model stays distributed: texts are partitioned into blocks, and each block is joined to the
    vectors of only the words it contains, except for the most common words, which are broadcast.
    Neither strategy shuffles a vector once per token.

    With ``by``, the table holds one model per group, and each text uses its own group's model. Such
    a table grows with the texts and is never broadcast in full. If every model is within the
    limit, each block receives its group's full model.
    """

    def __init__(
        self,
        vectors: DataFrame,
        by: Sequence[str] = (),
        group_mapper: PerGroupModelMapper | None = None,
    ):
        """If given, ``group_mapper`` applies models within the limit without shuffling them."""
        self._whole = group_mapper
        self.vectors = vectors.select(*by, "word", "vector")
        self._by = list(by)
        element_bytes = 4 if dict(vectors.dtypes)["vector"] == "array<float>" else 8
        model_stats = self.vectors.groupBy(*by).agg(
            F.expr("min(size(vector)) AS least"),
            F.expr("max(size(vector)) AS most"),
            F.expr(f"sum(octet_length(word) + {element_bytes} * size(vector)) AS size"),
        )
        overall_stats = model_stats.selectExpr(
            "min(least)", "max(most)", "nvl(max(size), 0)"
        )
        min_width, max_width, max_model_bytes = overall_stats.first()
        if min_width != max_width:
            raise ValueError(
                f"{LENGTH_MISMATCH_MESSAGE}: the model has {min_width} to {max_width} elements"
            )
        self.width = max_width or DEFAULT_WIDTH
        self._vector_bytes = element_bytes * self.width
        self._is_small = max_model_bytes <= Limit.MODEL_BROADCAST_BYTES.of(vectors)
        self._broadcast = None

    def embed(self, texts: DataFrame, count_known: bool = False) -> DataFrame:
        """Replace the cleaned ``text`` column with ``vector``, the sum of its token vectors.

        Out-of-vocabulary words are ignored, so a null text or one with no known words gets a zero
        vector. ``count_known`` adds ``n_known``, the number of in-vocabulary tokens.
        """
        passthrough_cols = columns_except(texts, "text")

        def embed_batch(batch: pa.Table, lexicon: Lexicon) -> Columns:
            sums, n_known = lexicon.embed(column(batch, "text"))
            columns = {**take(batch, passthrough_cols), "vector": to_vector_array(sums)}
            if count_known:
                columns["n_known"] = n_known
            return columns

        new_fields = (
            [VECTOR_FIELD_DDL, "n_known bigint"] if count_known else [VECTOR_FIELD_DDL]
        )
        return self.apply(
            texts, embed_batch, build_schema(texts, passthrough_cols, *new_fields)
        )

    def embed_weighted(self, texts: DataFrame) -> DataFrame:
        """Like ``embed``, but scale each token vector by its entry in the ``weights`` array."""
        passthrough_cols = columns_except(texts, "text", "weights")

        def embed_batch(batch: pa.Table, lexicon: Lexicon) -> Columns:
            row_indices, words = split_words(column(batch, "text"))
            terms = Terms(
                row_indices,
                lexicon.find(words),
                column(batch, "weights").flatten().to_numpy(),
            )
            sums = lexicon.sums(terms.select(terms.word >= 0), batch.num_rows)
            return {**take(batch, passthrough_cols), "vector": to_vector_array(sums)}

        return self.apply(
            texts, embed_batch, build_schema(texts, passthrough_cols, VECTOR_FIELD_DDL)
        )

    def apply(self, texts: DataFrame, kernel: TextKernel, schema: str) -> DataFrame:
        """Call ``kernel`` on batches of rows, with a lexicon that covers their cleaned ``text``."""
        if self._whole and self._is_small:
            return self._whole(texts, kernel, schema, self.width)
        if self._whole:
            max_bytes = Limit.MODEL_BROADCAST_BYTES.of(texts)
            row_bytes_expr = f"octet_length(word) + {8 * self.width}"
            large_groups = LargeGroups.of(
                self.vectors, self._by, max_bytes, row_bytes_expr
            )
            large_model = WordModel(large_groups.inside(self.vectors), self._by)
            small_results = self._whole(
                large_groups.outside(texts), kernel, schema, self.width
            )
            return small_results.union(
                large_model.apply(large_groups.inside(texts), kernel, schema)
            )
        if self._by or not self._is_small:
            return self._apply_by_join(texts, kernel, schema)
        if self._broadcast is None:
            lexicon = _to_lexicon(self.vectors.toArrow(), self.width)
            self._broadcast = texts.sparkSession.sparkContext.broadcast(tuple(lexicon))
        broadcast = self._broadcast

        def apply_broadcast_model(batches: Iterator[pa.Table]) -> Iterator[Columns]:
            lexicon = Lexicon(*broadcast.value)
            return (kernel(batch, lexicon) for batch in batches)

        return map_partitions(texts, apply_broadcast_model, schema)

    def embed_once(self, texts: DataFrame, count_known: bool = False) -> DataFrame:
        """Embed and materialize the texts, then release the shuffle files and the broadcast.

        Intended for the last use of the model.
        """
        with eager_shuffle_cleanup(texts.sparkSession), small_arrow_batches(
            texts.sparkSession
        ):
            vectors = materialize(self.embed(texts, count_known))
        if self._broadcast is not None:
            self._broadcast.destroy()
            self._broadcast = None
        return vectors

    def _apply_by_join(
        self, texts: DataFrame, kernel: TextKernel, schema: str
    ) -> DataFrame:
        width, by, merge_common_words = self.width, self._by, None
        # The checkpoint keeps row ids stable, and hashing them spreads duplicate texts over blocks.
        with_row_ids = materialize(
            texts.withColumn("block", F.monotonically_increasing_id())
        )
        total_bytes_expr = (
            f"coalesce(sum(coalesce(octet_length(text), 0) + {8 * width}), 0)"
        )
        n_blocks_expr = (
            f"ceil({total_bytes_expr} / {Limit.TEXT_BLOCK_BYTES.of(texts)}) AS n_blocks"
        )
        block_counts = with_row_ids.groupBy(*by).agg(F.expr(n_blocks_expr))
        if by:
            block_counts = broadcast_if_small(block_counts)
            with_block_counts = lookup(with_row_ids, block_counts, by)
        else:
            n_blocks = max(block_counts.first()[0], core_count(texts))
            with_block_counts = with_row_ids.withColumn("n_blocks", F.lit(n_blocks))
        blocks = with_block_counts.withColumn(
            "block", F.expr("pmod(xxhash64(block), n_blocks)")
        )
        if self._is_small:
            explode_blocks_expr = "explode(sequence(0, n_blocks - 1)) AS block"
            model_slices = lookup(self.vectors, block_counts, by).selectExpr(
                "*", explode_blocks_expr
            )
        else:
            merge_common_words, model_slices = self._words_of(blocks)

        def apply_model_slice(block: pa.Table, model_slice: pa.Table) -> Columns:
            word_vectors = (
                merge_common_words(model_slice, block)
                if merge_common_words
                else model_slice
            )
            return kernel(block, _to_lexicon(word_vectors, width))

        return map_parts(blocks, model_slices, by, "block", apply_model_slice, schema)

    def _words_of(self, blocks: DataFrame) -> tuple[CommonWordMerger, DataFrame]:
        """Return a merger for the broadcast common words, and the other vectors per ``block``."""
        join_keys = [*self._by, "word"]
        words = blocks.select(
            *self._by, "block", F.explode(tokens("text")).alias("word")
        )
        word_blocks = (
            words.distinct()
            .groupBy(*join_keys)
            .agg(F.expr("collect_list(block) AS blocks"))
        )
        word_blocks = materialize(word_blocks)
        is_common = common_word_condition(word_blocks, "blocks", self._vector_bytes)
        common_words = broadcast_if_small(
            word_blocks.filter(is_common).select(*join_keys)
        )
        common_vectors = lookup(self.vectors, common_words, join_keys, "left_semi")
        rare_words = word_blocks.filter(~is_common).selectExpr(
            *join_keys, "explode(blocks) AS block"
        )
        return broadcast_words(common_vectors, self._by), lookup(
            rare_words, disable_broadcast(self.vectors), join_keys
        )


def _to_lexicon(model: pa.Table, width: int) -> Lexicon:
    return Lexicon.of(column(model, "word"), to_matrix(model).reshape(-1, width))
