"""Text quality, judged by a small convolutional network over bytes.

Learned filters slide over the whole text. Their strongest responses are taken for overlapping
chunks; what is missing in a chunk tells as much as what is there, since repeated or broken text
has few different patterns. The chunk that speaks most for or against the text decides. Trained in
numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.learning import Steps, labelled_sample, sigmoid
from tessera.sources.tables import read_table

#: A score from which a document counts as good.
THRESHOLD = 0.7

_BLOCK = 256  # a chunk is two neighbouring blocks, so every block lies in two chunks
_WIDTH, _VALUES, _FILTERS, _UNITS = 6, 4, 16, 8
_FILLER = 256
#: Texts are scored together up to so many blocks.
_BLOCKS_AT_ONCE = 1024


class ByteFilters:
    """The network: byte embeddings, filters, chunk maxima, a layer of units, one probability."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.bytes = normal(0.5, 257, _VALUES)
        self.bytes[_FILLER] = 0
        self.filters = normal(0.4, _WIDTH * _VALUES, _FILTERS)
        self.units = normal(0.3, _FILTERS + 1, _UNITS)  # the last input is the filled share of the chunk
        self.unit_bias = np.full(_UNITS, 0.1, np.float32)
        self.weights = normal(0.5, _UNITS)
        self.offset = np.zeros(1, np.float32)

    @staticmethod
    def blocks(text: str) -> np.ndarray:
        """The bytes of a text in blocks, one at least, filled up at the end. Each block is followed by
        the bytes that its last windows reach into, so its responses depend on no other row."""
        data, after = np.frombuffer(text.encode(), np.uint8), _WIDTH - 1
        found = np.full(max(1, -(-len(data) // _BLOCK)) * _BLOCK + after, _FILLER, np.int16)
        found[: len(data)] = data
        return np.lib.stride_tricks.sliding_window_view(found, _BLOCK + after)[::_BLOCK]

    def _windows(self, blocks: np.ndarray) -> np.ndarray:
        """For every byte of each block, the embeddings of it and the bytes after it."""
        values = self.bytes[blocks].reshape(len(blocks), -1)
        return np.lib.stride_tricks.sliding_window_view(values, _WIDTH * _VALUES, axis=1)[:, ::_VALUES]

    def _strongest(self, blocks: np.ndarray) -> np.ndarray:
        """The highest response of each filter in each block."""
        parts = [np.ascontiguousarray(self._windows(blocks[i: i + 64])) for i in range(0, len(blocks), 64)]
        return np.concatenate([(p.reshape(-1, _WIDTH * _VALUES) @ self.filters).reshape(len(p), _BLOCK, _FILTERS).max(1) for p in parts])

    def _chunks(self, blocks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per chunk the filter maxima with the filled share, the unit values, and the second block."""
        strongest, filled = self._strongest(blocks), (blocks[:, :_BLOCK] != _FILLER).mean(1)
        second = np.arange(1, len(blocks) + 1)
        second[np.append(starts[1:], len(blocks)) - 1] -= 1  # the last chunk of a text ends with it
        share = (filled + np.where(second > np.arange(len(blocks)), filled[second], 0)) / 2
        inputs = np.column_stack([np.maximum(strongest, strongest[second]), share]).astype(np.float32)
        return inputs, np.maximum(inputs @ self.units + self.unit_bias, 0), second

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """A probability for each whole text; an empty one is a single chunk of nothing."""
        found: list[np.ndarray] = []
        waiting: list[np.ndarray] = []

        def score_waiting() -> None:
            starts = np.cumsum([0, *map(len, waiting[:-1])])
            values = self._chunks(np.concatenate(waiting), starts)[1]
            found.append(sigmoid(np.maximum.reduceat(values, starts) @ self.weights + self.offset))
            waiting.clear()

        blocks = 0
        for text in texts:
            waiting.append(self.blocks(text))
            blocks += len(waiting[-1])
            if blocks > _BLOCKS_AT_ONCE:
                score_waiting()
                blocks = 0
        if waiting:
            score_waiting()
        return np.concatenate(found).astype(float) if found else np.zeros(0)

    def fit(self, texts: list[str], good: np.ndarray, passes: int = 8, batch: int = 16, seed: int = 2) -> ByteFilters:
        rng, steps, blocks = np.random.default_rng(seed), Steps(0.03), [self.blocks(t) for t in texts]
        for _ in range(passes):
            order = rng.permutation(len(blocks))
            for at in range(0, len(order), batch):
                chosen = order[at: at + batch]
                self._learn([blocks[i] for i in chosen], good[chosen], steps)
        return self

    def _learn(self, texts: list[np.ndarray], good: np.ndarray, steps: Steps) -> None:
        blocks = np.concatenate(texts)
        starts = np.cumsum([0, *map(len, texts)])
        inputs, values, second = self._chunks(blocks, starts[:-1])
        deciding = np.stack([values[a:b].argmax(0) + a for a, b in zip(starts, starts[1:], strict=False)])
        top = np.take_along_axis(values, deciding, 0)
        error = (sigmoid(top @ self.weights + self.offset) - good).astype(np.float32) / len(texts)

        down = error[:, None] * self.weights * (top > 0)  # texts x units
        chunk, unit = deciding.reshape(-1), np.tile(np.arange(_UNITS), len(texts))
        change = down.reshape(-1, 1) * self.units[:-1, unit].T  # for each deciding chunk, its filter maxima
        units_change = np.zeros_like(self.units)
        np.add.at(units_change.T, unit, down.reshape(-1, 1) * inputs[chunk])

        # of the two blocks of a chunk, the one with the higher response learns, at its strongest byte
        used, where = np.unique(np.concatenate([chunk, second[chunk]]), return_inverse=True)
        windows = self._windows(blocks[used])
        responses = windows @ self.filters
        at, highest = responses.argmax(1), responses.max(1)
        first, other = where[: len(chunk)], where[len(chunk):]
        block = np.where(highest[first] >= highest[other], first[:, None], other[:, None])
        filters = np.broadcast_to(np.arange(_FILTERS), block.shape)
        place = at[block, filters]
        seen = windows[block, place]  # chunks x filters x window
        filters_change = np.einsum("cfw,cf->wf", seen, change)
        codes = blocks[used][block[..., None], place[..., None] + np.arange(_WIDTH)]
        bytes_change = np.zeros_like(self.bytes)
        np.add.at(bytes_change, codes.reshape(-1), (change[..., None] * self.filters.T).reshape(-1, _VALUES))
        bytes_change[_FILLER] = 0

        steps.take("weights", self.weights, top.T @ error)
        steps.take("offset", self.offset, error.sum(keepdims=True))
        steps.take("units", self.units, units_change)
        steps.take("unit_bias", self.unit_bias, down.sum(0))
        steps.take("filters", self.filters, filters_change)
        steps.take("bytes", self.bytes, bytes_change)


def trained_quality(sample: pd.DataFrame) -> ByteFilters:
    """A network that has learned from ``sample`` (text, label). Without labels of both classes it
    has learned nothing, and every text gets the score 0.5."""
    network = ByteFilters()
    if sample["label"].nunique() < 2:
        network.weights[:] = 0
        return network
    return network.fit(sample["text"].tolist(), sample["label"].to_numpy())


def with_quality(docs: DataFrame, network: ByteFilters, text_col: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with the probability that each whole text is good; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(texts))

    return docs.withColumn(name, score(F.coalesce(F.col(text_col), F.lit(""))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones.

    The rest is held out to measure the scores on documents the network has not seen.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", ~held_out, per_class=1500)
    return with_quality(docs.select("doc_id", "text"), trained_quality(sample), name="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
