"""Tests that peak memory during embedding stays roughly constant as batch size grows."""

import numpy as np
import pyarrow as pa

from pagekin.kernels.lexicon import Lexicon
from pagekin.operators import word2vec
from tests.support import measure_peak_bytes

WORDS = [f"w{i}" for i in range(5_000)]


def make_texts(n_texts: int) -> pa.Array:
    return pa.array(
        [None, "", *(" ".join(WORDS[n : n + 2_000]) for n in range(n_texts))]
    )


def test_lexicon_embed_memory_does_not_scale_with_batch_size():
    lexicon = Lexicon.of(
        pa.array(WORDS), np.random.default_rng(0).normal(size=(len(WORDS), 4))
    )
    small_batch = make_texts(200)
    large_batch = make_texts(1_200)
    assert measure_peak_bytes(
        lambda: lexicon.embed(large_batch)
    ) < 1.5 * measure_peak_bytes(lambda: lexicon.embed(small_batch))

    sums, n_known = lexicon.embed(large_batch)
    assert (sums == lexicon.sums(lexicon.terms(large_batch), len(large_batch))).all()
    assert n_known.tolist() == [0, 0, *[2_000] * 1_200]


def test_untrained_embedder_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    kernels = []

    def capture_kernel(df, kernel, schema):
        kernels.append(kernel)
        return df

    monkeypatch.setattr(word2vec, "map_batches", capture_kernel)
    word2vec.untrained_embedder(word2vec.SkipGramConfig(width=4))(
        spark.sql("SELECT 'a' AS text")
    )
    (embed_batch,) = kernels
    small_batch, large_batch = (
        pa.table({"text": make_texts(n_texts)}) for n_texts in (200, 1_200)
    )
    assert measure_peak_bytes(
        lambda: embed_batch(large_batch)
    ) < 1.5 * measure_peak_bytes(lambda: embed_batch(small_batch))
    assert embed_batch(large_batch)["vector"][-3:].equals(
        embed_batch(large_batch[-3:])["vector"]
    )
