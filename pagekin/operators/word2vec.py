"""Distributed Word2Vec training with the model stored as a table.

MLlib's Word2Vec collects the whole vocabulary on the driver and broadcasts all weights, which caps
the vocabulary size and allows one model per run. Here, sentences are hash-partitioned into shards
of bounded size. Each shard is joined with the vectors of its own words only, trains them and emits
weight deltas. A large corpus is trained in sequential rounds called waves. Each wave processes a
subset of the shards, starting from the previous wave's model. Every token is trained on once.

The full model is never rewritten or joined. The shards that need each word are known from the
corpus, so a wave writes only the words it updated, partitioned by the next wave that needs them or
marked as finished. Each wave reads only its own partition, and its shuffle files are deleted when
it ends. Words needed by most of its shards are broadcast, up to a limit, instead of being
replicated per shard.

A word's deltas are merged to approximate training on all of its tokens in a single shard. Early
tokens contribute about equally to the update, and later ones have diminishing effect. As a result,
deltas are summed for rare words and averaged for words that are frequent in every shard.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagekin.functions.vectors import VECTOR_FIELD_DDL, has_direction, norm
from pagekin.kernels import skip_gram
from pagekin.kernels.arrays import (
    Columns,
    column,
    from_bytes,
    repeat_group_key,
    factorize_keys,
    lookup_indices,
    find_run_starts,
    sum_runs,
    take,
    to_bytes,
    to_matrix,
    to_vector_array,
    align_batches_by_key,
)
from pagekin.kernels.lexicon import Lexicon, split_words, iter_text_row_slices
from pagekin.operators.arrow import (
    map_batches,
    map_groups,
    map_partitions,
    map_parts,
    columns_except,
    build_schema,
    small_arrow_batches,
)
from pagekin.operators.common_words import broadcast_words, common_word_condition
from pagekin.operators.corpus import split_sentences
from pagekin.operators.embedding import DEFAULT_WIDTH, Embedder, WordModel
from pagekin.operators.handover import Handover
from pagekin.operators.skew import LargeGroups, broadcast_if_small, lookup, task_count
from pagekin.operators.vector_algebra import cast_vectors_to_double
from pagekin.scratch import materialize, scratch_scope, eager_shuffle_cleanup, stage

# Shards emit their deltas as float16. Summing these in float64 is exact, so the result does not
# depend on the row order after a shuffle.
_REPORTED = np.float16
# A word's update is about half saturated when its pair count times the learning rate reaches this.
_HALF_WAY = 15.0
# Beyond this many shards, a single wave learns less than unsharded training would.
_MOST_SHARDS_IN_ONLY_WAVE = 3
# With fewer shards, finding the common words costs more than shuffling them.
_FEWEST_SHARDS_TO_BROADCAST = 6
# Sentinel wave number for words that no later wave needs.
_FINISHED = -1
# Number of words per chunk when a shard deserializes weights and computes deltas.
_WORDS_AT_ONCE = 4_096
# Text bytes per task when training small models, sized so the task can sort its vectors in memory.
_SMALL_MODELS_TEXT_BYTES = 4 << 20
# Per-word training state: token count so far, word and context vectors packed as float32 bytes,
# and the shards that need the word next. Null weights mark a word that is too rare to train.
_WORD_STATE = ("n bigint", "weights binary", "shards array<bigint>")
_NO_WORDS = pa.schema({"word": pa.string(), "weights": pa.binary()}).empty_table()
_TRAINED = ("word string", "n_tokens bigint", "vector array<float>")


@dataclass(frozen=True)
class SkipGramConfig:
    """Skip-gram training settings. Training is deterministic for the same settings and texts.

    Attributes:
        width: the dimensionality of the word vectors.
        window: the number of context tokens on each side of a token.
        min_count: words with fewer occurrences get no vector and are skipped in the texts.
        rate: the initial learning rate, which decays linearly to zero.
        sentence_length: texts are split into sentences of this many tokens.
        min_shard_bytes, max_shard_bytes: bounds on the text size of a shard, which scales with the
            square root of the corpus size to balance parallelism against how much each shard learns.
        shards_per_wave: the number of waves is ``sqrt(n_shards / shards_per_wave)``, rounded up.
            More than three shards always use at least two waves.
    """

    width: int = DEFAULT_WIDTH
    window: int = 5
    min_count: int = 0
    rate: float = 0.025
    seed: int = 42
    sentence_length: int = 1000
    min_shard_bytes: int = 1 << 20
    max_shard_bytes: int = 16 << 20
    shards_per_wave: int = 16

    def __post_init__(self):
        size_fields = (
            "width",
            "window",
            "sentence_length",
            "min_shard_bytes",
            "shards_per_wave",
        )
        for name in ("rate", *size_fields):
            if getattr(self, name) <= 0:
                raise ValueError(
                    f"The {name} must be positive, not {getattr(self, name)}"
                )

    @property
    def one_shard_bytes(self) -> int:
        """The maximum text size, in bytes, that is trained as a single shard."""
        return min(self.min_shard_bytes, self.max_shard_bytes)

    def progress(self, n_tokens: np.ndarray) -> np.ndarray:
        """Estimate the fraction of its full update that a word receives from ``n_tokens`` tokens."""
        cumulative_rate = n_tokens * (self.window + 1) * self.rate
        return cumulative_rate / (cumulative_rate + _HALF_WAY)


def trained_embedder(settings: SkipGramConfig, by: Sequence[str] = ()) -> Embedder:
    """Return an embedder that trains word vectors on its input, with one model per ``by`` group.

    A single-shard model is trained and applied within one task, so it is never shuffled or stored.
    """

    def embed(documents: DataFrame) -> DataFrame:
        documents = materialize(documents)
        # Add a fixed per-row overhead so that the size of a task's output vectors is bounded too.
        large_groups = LargeGroups.of(
            documents, by, settings.one_shard_bytes, "octet_length(text) + 16"
        )
        if large_groups is None:
            return materialize(_embed_single_shard_models(documents, settings, by))
        large_group_docs = large_groups.inside(documents)
        vectors = WordModel(
            train_word_vectors(large_group_docs, settings, by), by
        ).embed_once(large_group_docs)
        if not by:
            return vectors
        small_group_vectors = _embed_single_shard_models(
            large_groups.outside(documents), settings, by
        )
        return vectors.unionByName(materialize(small_group_vectors))

    return embed


def untrained_embedder(settings: SkipGramConfig) -> Embedder:
    """Return an embedder that uses the randomly initialized word vectors, without training.

    A word's initial vector depends only on the word and the seed, so each task generates the
    vectors it needs and no global vocabulary is built.
    """

    def embed(documents: DataFrame) -> DataFrame:
        passthrough_cols = columns_except(documents, "text")

        def embed_batch(batch: pa.Table) -> Columns:
            texts = column(batch, "text")
            sums = np.vstack(
                [
                    _sum_initial_vectors(texts[chunk], settings)
                    for chunk in iter_text_row_slices(texts)
                ]
            )
            return {**take(batch, passthrough_cols), "vector": to_vector_array(sums)}

        return materialize(
            map_batches(
                documents,
                embed_batch,
                build_schema(documents, passthrough_cols, VECTOR_FIELD_DDL),
            )
        )

    return embed


def train_word_vectors(
    documents: DataFrame,
    settings: SkipGramConfig = SkipGramConfig(),
    by: Sequence[str] = (),
    start: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame | None] | None = None,
) -> DataFrame | None:
    """Train skip-gram word vectors for one epoch over the documents.

    Args:
        documents: cleaned ``text`` and its identifying columns. It is scanned more than once.
        by: train an independent model for each value of these columns.
        start: warm-start vectors, with the ``by`` columns, ``word`` and ``vector``.
        store: callback that writes the vectors as they are trained, avoiding a scratch copy. Its
            return value is returned instead of the vectors.

    Returns:
        A materialized DataFrame with the ``by`` columns, ``word``, ``n_tokens`` and a float32
        ``vector`` for the words in the documents. Nothing is trained if the input is empty. With
        ``by``, the rows are clustered by model.
    """
    spark = documents.sparkSession
    with scratch_scope() as persist_result, eager_shuffle_cleanup(
        spark
    ), small_arrow_batches(spark):
        store = store or persist_result
        if not by:
            return store(_train_in_waves(documents, settings, by, start))
        models, sharded_docs = [], documents
        if start is None and settings.min_count <= 1:
            # Train small models separately so one large model does not force them through its waves.
            large_groups = LargeGroups.of(
                documents, by, settings.one_shard_bytes, "octet_length(text)"
            )
            small_group_docs = (
                large_groups.outside(documents) if large_groups else documents
            )
            models.append(_train_single_shard_models(small_group_docs, settings, by))
            sharded_docs = large_groups and large_groups.inside(documents)
        if sharded_docs is not None:
            models.append(
                _train_in_waves(sharded_docs, settings, by, start).hint(
                    "rebalance", *by
                )
            )
        return store(reduce(DataFrame.union, models))


def update_word_vectors(
    model: DataFrame, documents: DataFrame, settings: SkipGramConfig, max_drift: float
) -> DataFrame:
    """Fine-tune a model on additional documents and return ``word, n_tokens, origin, vector``.

    ``origin`` is ``kept`` for words absent from the documents, which are left unchanged, ``new``
    for words absent from the model, and ``tuned`` otherwise. To keep tuned words comparable with
    kept ones, each update is clipped to ``max_drift`` times the norm of the old vector. Words whose
    old vector is zero or contains NaN are trained from scratch.
    """
    start = model.filter(has_direction("vector"))
    trained = cast_vectors_to_double(
        train_word_vectors(documents, settings, start=start)
    )
    joined = trained.join(model.withColumnRenamed("vector", "old"), "word", "full")

    clip_factor = F.least(
        F.lit(1.0), F.try_divide(max_drift * norm("old"), norm("step"))
    )
    clipped_step = F.zip_with(
        "step", F.array_repeat(clip_factor, settings.width), lambda x, y: x * y
    )
    is_warm_started = F.isnotnull("step") & has_direction("old")
    vector = F.when(
        is_warm_started, F.zip_with("old", clipped_step, lambda x, y: x + y)
    )
    return joined.withColumn(
        "step", F.zip_with("vector", "old", lambda x, y: x - y)
    ).select(
        "word",
        F.expr("nvl(n_tokens, 0) AS n_tokens"),
        F.expr("if(vector IS NULL, 'kept', if(old IS NULL, 'new', 'tuned')) AS origin"),
        F.coalesce(vector, "vector", "old").alias("vector"),
    )


def _sum_initial_vectors(texts: pa.Array, settings: SkipGramConfig) -> np.ndarray:
    rows, tokens = split_words(texts)
    words = tokens.unique()
    initial_vectors, _ = skip_gram.starting_weights(
        words, settings.width, settings.seed
    )
    lexicon = Lexicon.of(words, initial_vectors)
    return lexicon.sums(lexicon.tally(rows, lexicon.find(tokens)), len(texts))


def _train_in_waves(
    documents: DataFrame,
    settings: SkipGramConfig,
    by: Sequence[str],
    start: DataFrame | None,
) -> DataFrame:
    """Train models of any size. Read the resulting vectors once, within the same scratch scope."""
    key = [*by, "word"]
    sentences, n_shards, n_waves = _shard_sentences(documents, settings, by)
    sentences = stage(sentences, "wave") if n_waves > 1 else sentences
    schema = build_schema(sentences, by, "word string", *_WORD_STATE)
    model = Handover(documents.sparkSession, schema, "wave")
    schedule = _plan_word_schedule(sentences, n_waves, settings, by, start, model)

    def train(wave: int, next_schedule: DataFrame | None) -> DataFrame:
        wave_sentences = sentences.filter(f"wave = {wave}")
        return _train_wave(
            wave_sentences, model.get(wave), next_schedule, settings, by, n_shards
        )

    # Drop the context vector of finished words, since it is only needed for training.
    word_vector = F.substring("weights", 1, 4 * settings.width)
    retained_weights = F.when(F.col("wave") == _FINISHED, word_vector).otherwise(
        F.col("weights")
    )
    for wave in range(last_wave := max(n_waves - 1, 0)):
        updated_state = train(
            wave, schedule.filter(f"previous_wave = {wave}").drop("previous_wave")
        )
        model.put(updated_state.withColumn("weights", retained_weights))
        model.release(wave)
    final_states = [train(last_wave, None), model.get(_FINISHED)]
    words = DataFrame.union(*(df.select(*key, "n", "weights") for df in final_states))
    to_vectors = partial(_to_vector_columns, key=key, width=settings.width)
    return map_batches(words, to_vectors, build_schema(words, by, *_TRAINED))


def _train_single_shard_models(
    documents: DataFrame, settings: SkipGramConfig, by: Sequence[str]
) -> DataFrame:
    """Train word vectors for models that each fit in one shard. Only the texts are shuffled."""
    by = list(by)

    def train(shard: pa.Table) -> Iterator[Columns]:
        words = pa.table(_train_only_shard(shard, _NO_WORDS, settings, by))
        yield _to_vector_columns(words, [*by, "word"], settings.width)

    # The vectors are many times larger than the texts, so partitions must not be coalesced by size.
    text_bytes = documents.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    n_tasks = max(task_count(documents), text_bytes // _SMALL_MODELS_TEXT_BYTES)
    sentences = _assign_shards(
        documents.selectExpr("*", "1 AS n_shards", "1 AS n_waves"), settings, by
    )
    schema = build_schema(documents, by, *_TRAINED)
    return map_groups(sentences.repartition(n_tasks, *by), by, train, schema)


def _to_vector_columns(words: pa.Table, key: list[str], width: int) -> Columns:
    vectors = from_bytes(column(words, "weights"), np.float32)[:, :width]
    return {
        **take(words, key),
        "n_tokens": column(words, "n"),
        "vector": to_vector_array(vectors),
    }


def _shard_sentences(
    documents: DataFrame, settings: SkipGramConfig, by: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Return sentences with ``shard``, ``wave`` and ``n_waves``, plus the max shards and waves per model."""
    min_bytes = settings.min_shard_bytes
    max_bytes = settings.max_shard_bytes
    shard_bytes = (
        f"least(greatest(sqrt(size / 8 * {min_bytes}), {min_bytes}), {max_bytes})"
    )
    min_waves = f"if(n_shards > {_MOST_SHARDS_IN_ONLY_WAVE}, 2, 0)"
    plan = documents.groupBy(*by).agg(F.expr("nvl(sum(octet_length(text)), 0) AS size"))
    plan = plan.selectExpr(
        *by,
        f"ceil(size / {shard_bytes}) AS n_shards",
        f"greatest(ceil(sqrt(n_shards / {settings.shards_per_wave})), {min_waves}) AS n_waves",
    )
    n_shards, n_waves = plan.selectExpr(
        "nvl(max(n_shards), 0)", "nvl(max(n_waves), 0)"
    ).first()
    if by:
        docs_with_plan = lookup(documents, broadcast_if_small(plan), by)
    else:
        docs_with_plan = documents.selectExpr(
            "*", f"{n_shards} AS n_shards", f"{n_waves} AS n_waves"
        )
    return _assign_shards(docs_with_plan, settings, by), n_shards, n_waves


def _assign_shards(
    docs_with_plan: DataFrame, settings: SkipGramConfig, by: Sequence[str]
) -> DataFrame:
    """Split documents into sentences and hash-partition them by their model's ``n_shards`` and ``n_waves``."""
    id_cols = columns_except(docs_with_plan, "text", "n_tokens", "n_shards", "n_waves")
    return split_sentences(
        docs_with_plan.drop("n_tokens"), settings.sentence_length
    ).selectExpr(
        *by,
        "sentence",
        "n_waves",
        f"xxhash64({', '.join(id_cols)}, sentence_no) AS draw",
        "pmod(draw, n_shards) DIV n_waves AS shard",
        "pmod(draw, n_shards) % n_waves AS wave",
    )


def _embed_single_shard_models(
    documents: DataFrame, settings: SkipGramConfig, by: Sequence[str]
) -> DataFrame:
    """Train models that each fit in one shard and return the vectors of their documents."""
    passthrough_cols, by = columns_except(documents, "text"), list(by)

    def train_and_embed(shard: pa.Table, group_docs: pa.Table) -> Columns:
        model = (
            _train_only_shard(shard, _NO_WORDS, settings, by)
            if shard.num_rows
            else _NO_WORDS
        )
        words, weights = (
            pa.array(model[field.name], field.type) for field in _NO_WORDS.schema
        )
        lexicon = Lexicon.of(
            words, from_bytes(weights, np.float32).reshape(-1, settings.width)
        )
        sums, _ = lexicon.embed(column(group_docs, "text"))
        return {**take(group_docs, passthrough_cols), "vector": to_vector_array(sums)}

    sentences = _assign_shards(
        documents.selectExpr("*", "1 AS n_shards", "1 AS n_waves"), settings, by
    )
    docs_with_shard = documents.selectExpr("*", "0L AS shard")
    schema = build_schema(documents, passthrough_cols, VECTOR_FIELD_DDL)
    return map_parts(sentences, docs_with_shard, by, "shard", train_and_embed, schema)


def _plan_word_schedule(
    sentences: DataFrame,
    n_waves: int,
    settings: SkipGramConfig,
    by: Sequence[str],
    start: DataFrame | None,
    model: Handover,
) -> DataFrame:
    """Compute each word's training schedule, and write rare words and warm-start vectors to ``model``.

    Returns one row per word and upcoming ``wave``, with the ``shards`` that need the word and the
    ``previous_wave`` that supplies its state. Words without stored state are randomly initialized.
    """
    key = [*by, "word"]
    has_initial_state = start is not None or settings.min_count > 1
    # The first wave's vocabulary is only needed up front if there is initial state to write for it.
    first_wave = 0 if has_initial_state else 1
    words = sentences.filter(f"wave >= {first_wave}").selectExpr(
        *by, "wave", "shard", "explode(split(sentence, ' ')) AS word"
    )
    shard_counts = words.groupBy(*key, "wave", "shard").count().repartition(*key)
    wave_window = Window.partitionBy(*key).orderBy("wave")
    n_tokens = F.sum(F.sum("count")).over(Window.partitionBy(*key))
    schedule = shard_counts.groupBy(*key, "wave").agg(
        F.expr("collect_list(shard) AS shards"),
        F.lag("wave", 1, first_wave - 1).over(wave_window).alias("previous_wave"),
        (n_tokens < settings.min_count).alias("is_rare"),
    )
    if has_initial_state or n_waves > 2:
        schedule = stage(schedule, "previous_wave")
    trainable = schedule.filter("NOT is_rare").drop("is_rare")
    state_cols = [*key, "wave", "shards", "0L n"]

    def to_weights(batch: pa.Table) -> Columns:
        # Published models have no context vectors, so use the word vector as the best approximation.
        weights = np.tile(to_matrix(batch), 2).astype(np.float32)
        return {**take(batch, batch.column_names[:-1]), "weights": to_bytes(weights)}

    if settings.min_count > 1:
        model.put(schedule.filter("is_rare").selectExpr(*state_cols))
    if start is not None:
        pretrained = (
            trainable.filter("previous_wave < 0")
            .join(start, key)
            .selectExpr(*state_cols, "vector")
        )
        schema = build_schema(
            pretrained, columns_except(pretrained, "vector"), "weights binary"
        )
        model.put(map_batches(pretrained, to_weights, schema))
    return trainable


def _train_wave(
    sentences: DataFrame,
    word_state: DataFrame,
    next_schedule: DataFrame | None,
    settings: SkipGramConfig,
    by: Sequence[str],
    n_shards: int,
) -> DataFrame:
    """Return each trained word's new state and next ``wave``. ``next_schedule`` is None for the last wave."""
    key = [*by, "word"]
    schema = build_schema(word_state, word_state.columns, "wave bigint")
    shuffled_state, add_common_words = word_state, None
    if n_shards >= _FEWEST_SHARDS_TO_BROADCAST and not word_state.isEmpty():
        is_common = common_word_condition(word_state, "shards", 8 * settings.width)
        add_common_words = broadcast_words(
            word_state.filter(is_common).select(*key, "weights"), by
        )
        shuffled_state = word_state.filter(~is_common)
    shard_weights = shuffled_state.selectExpr(
        *key, "weights", "explode(shards) AS shard"
    )
    if n_shards <= 1:
        train_single_shard = partial(_train_only_shard, settings=settings, by=list(by))
        return map_parts(
            sentences, shard_weights, by, "shard", train_single_shard, schema
        )
    is_last = next_schedule is None

    def train(shard: pa.Table, model: pa.Table) -> Columns:
        model = add_common_words(model, shard) if add_common_words else model
        return _train_shard(shard, model, settings, list(by), is_last)

    apply_updates = partial(_apply_shard_updates, settings=settings, key=key)
    report_schema = build_schema(word_state, [*key, "n"], "report binary")
    rows = map_parts(sentences, shard_weights, by, "shard", train, report_schema)
    for df in filter(None, [word_state.drop("shards"), next_schedule]):
        rows = rows.unionByName(df, allowMissingColumns=True)
    sorted_rows = rows.repartition(*key).sortWithinPartitions(*key)
    return map_partitions(
        sorted_rows,
        lambda batches: map(apply_updates, align_batches_by_key(batches, key)),
        schema,
    )


def _train_only_shard(
    shard: pa.Table, model: pa.Table, settings: SkipGramConfig, by: list[str]
) -> Columns:
    """Train a single-shard model and return the final state of its words."""
    rows = [pa.table(_train_shard(shard, model, settings, by, is_last=True)), model]
    return _apply_shard_updates(
        pa.concat_tables(rows, promote_options="default"), settings, [*by, "word"]
    )


def _apply_shard_updates(
    rows: pa.Table, settings: SkipGramConfig, key: list[str]
) -> Columns:
    """Merge the per-shard deltas and return the new state of each word that has a ``report`` row.

    A word may also have one row with its previous ``weights`` and one with its next ``wave``.
    """
    word_ids = factorize_keys(rows, key)
    report_rows = np.flatnonzero(pc.is_valid(rows["report"]))
    if len(report_rows) == 0:
        return dict.fromkeys([*key, "n", "weights", "shards", "wave"], [])
    order = np.argsort(word_ids[report_rows], kind="stable")
    group_starts = find_run_starts(word_ids[report_rows[order]])
    first_rows = report_rows[order[group_starts]]

    def find_non_null_rows(col_name: str) -> np.ma.MaskedArray:
        row_by_word = np.full(len(word_ids), -1)
        non_null_rows = np.flatnonzero(pc.is_valid(rows[col_name]))
        row_by_word[word_ids[non_null_rows]] = non_null_rows
        return np.ma.masked_less(row_by_word[word_ids[first_rows]], 0)

    reports = from_bytes(column(rows, "report").take(report_rows), _REPORTED).astype(
        np.float64
    )
    deltas, progress = np.hsplit(sum_runs(reports, order, group_starts), [-1])
    n_tokens = np.add.reduceat(
        rows["n"].take(report_rows[order]).to_numpy(), group_starts
    )
    progress = np.maximum(progress, np.finfo(_REPORTED).smallest_subnormal)
    weights = (deltas * (settings.progress(n_tokens)[:, None] / progress)).astype(
        np.float32
    )

    prev_state = rows.select(["n", "weights"]).take(find_non_null_rows("weights"))
    is_new = pc.is_null(prev_state["weights"]).to_numpy()
    width = weights.shape[1]
    new_words = column(rows, "word").take(first_rows[is_new])
    initial_weights = skip_gram.starting_weights(
        new_words, settings.width, settings.seed
    )
    weights[is_new] += np.hstack(initial_weights[: width // settings.width])
    if not is_new.all():
        prev_weights = from_bytes(column(prev_state, "weights").drop_null(), np.float32)
        weights[~is_new] += prev_weights[:, :width]

    state = {
        "n": n_tokens + prev_state["n"].fill_null(0).to_numpy(),
        "weights": to_bytes(weights),
    }
    if "wave" in rows.column_names:
        schedule = take(rows, ["shards", "wave"], find_non_null_rows("wave"))
    else:
        schedule = {
            "shards": [None] * len(first_rows),
            "wave": pa.nulls(len(first_rows), pa.int64()),
        }
    return (
        take(rows, key, first_rows)
        | state
        | schedule
        | {"wave": schedule["wave"].fill_null(_FINISHED)}
    )


def _train_shard(
    shard: pa.Table,
    model: pa.Table,
    settings: SkipGramConfig,
    by: list[str],
    is_last: bool,
) -> Columns:
    """Train on one shard. Each word's ``report`` packs its weight delta followed by its progress."""
    rare_words = column(model, "word").filter(pc.is_null(column(model, "weights")))
    words, tokens, sentences = _encode_tokens(shard, rare_words)

    vectors, contexts = skip_gram.starting_weights(words, settings.width, settings.seed)
    model_indices = lookup_indices(words, column(model, "word"))
    chunks = [
        slice(start, start + _WORDS_AT_ONCE)
        for start in range(0, len(words), _WORDS_AT_ONCE)
    ]

    def load_weights(
        chunk: slice, word_vectors: np.ndarray, context_vectors: np.ndarray
    ) -> None:
        if (in_model := model_indices[chunk] >= 0).any():
            weights = column(model, "weights").take(model_indices[chunk][in_model])
            word_vectors[in_model], context_vectors[in_model] = np.hsplit(
                from_bytes(weights, np.float32), 2
            )

    for chunk in chunks:
        load_weights(chunk, vectors[chunk], contexts[chunk])

    if len(tokens):
        shard_id, wave, n_waves = (
            shard[name][0].as_py() for name in ("shard", "wave", "n_waves")
        )
        rates = settings.rate * (1 - wave / n_waves), settings.rate * (
            1 - (wave + 1) / n_waves
        )
        rng = np.random.default_rng([settings.seed, wave, shard_id])
        skip_gram.train(
            vectors, contexts, tokens, sentences, settings.window, rates, rng
        )

    counts = np.bincount(tokens, minlength=len(words))
    trained_weights = [vectors] if is_last else [vectors, contexts]
    reports = np.empty(
        (len(words), len(trained_weights) * settings.width + 1), _REPORTED
    )
    reports[:, -1] = settings.progress(counts)
    for chunk in chunks:
        # Recompute the initial weights to avoid holding a second copy of all weights in memory.
        initial_weights = skip_gram.starting_weights(
            words[chunk], settings.width, settings.seed
        )
        load_weights(chunk, *initial_weights)
        deltas = [
            new[chunk] - old
            for new, old in zip(trained_weights, initial_weights, strict=False)
        ]
        reports[chunk, :-1] = np.hstack(deltas)
    packed = to_bytes(reports)
    return {
        **repeat_group_key(shard, by, len(words)),
        "word": words,
        "n": counts,
        "report": packed,
    }


def _encode_tokens(
    shard: pa.Table, rare_words: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary without rare words, and each token's word and sentence index in training order."""
    texts = column(
        shard.sort_by([("draw", "ascending"), ("sentence", "ascending")]), "sentence"
    )
    encoded, sentences = [], []
    for chunk in iter_text_row_slices(texts):
        rows, tokens = split_words(texts[chunk])
        is_trainable = lookup_indices(tokens, rare_words) < 0
        encoded.append(tokens.filter(is_trainable).dictionary_encode())
        sentences.append((rows[is_trainable] + chunk.start).astype(np.int32))
    combined = pa.chunked_array(encoded).unify_dictionaries().combine_chunks()
    return combined.dictionary, combined.indices.to_numpy(), np.concatenate(sentences)
