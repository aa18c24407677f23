"""Toxic documents, found by a small convolutional network over words.

Words are hashed into embeddings, filters look at one, two or three words in a row, and the
strongest response of each filter anywhere in the text decides, so a single insult in a long text
counts. The network is trained in numpy on four fifths of a bounded sample of labelled documents.
The last fifth calibrates it: scores are shifted so that the classes part at ``THRESHOLD``, and each
language gets the threshold that parts its own documents best.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.learning import Steps, labelled_sample, sigmoid
from tessera.llm.words import byte_values, word_hashes
from tessera.sources.tables import read_table

#: A score from which a document counts as toxic where its language has no threshold of its own.
THRESHOLD = 0.7
#: A language needs so many labelled documents of either class for its own threshold.
LEAST_LABELLED = 20

_LETTERS = byte_values(bytes(b for b in range(128) if not chr(b).isalpha()))
_WIDTHS = (1, 2, 3)
_FILTERS = 8
_SLOTS = 1 << 19
_VALUES = 6
_GAP = max(_WIDTHS) - 1
_LEAST_TEXTS = 3  # a word that fewer texts have is unknown
_DOUBT = 5  # texts of each class that every word is taken to have had besides
#: Texts are scored together up to so many words.
_WORDS_AT_ONCE = 100_000


def _second_hash(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.uint16) | np.uint16(1)


class WordFilters:
    """The network: hashed word embeddings, filters of several widths, maxima, one probability.

    A slot belongs to the word that most training texts had there. Other words that hash to it are
    told apart by a second hash and say nothing, as words do that hardly occurred.
    """

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.embedding = normal(_SLOTS + 1, _VALUES) / 3
        self.owner = np.zeros(_SLOTS, np.uint16)
        self.filters = [normal(width, _VALUES, _FILTERS) for width in _WIDTHS]
        self.bias = np.zeros(len(_WIDTHS) * _FILTERS, np.float32)
        self.weights = np.abs(normal(len(self.bias)))
        self.offset = np.full(1, -1, np.float32)

    def slots(self, text: str) -> np.ndarray:
        """The slot of each word, then a gap; the last slot stands for gaps and unknown words."""
        h = word_hashes(text.lower(), _LETTERS)
        found = np.full(len(h) + _GAP, _SLOTS, np.int32)
        slot = (h % np.uint64(_SLOTS)).astype(np.int32)
        found[: len(h)] = np.where(self.owner[slot] == _second_hash(h), slot, _SLOTS)
        return found

    def _responses(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = self.embedding[slots]
        padded = np.concatenate([words, np.zeros((_GAP, _VALUES), np.float32)])
        return padded, np.concatenate(
            [sum(padded[j: j + len(words)] @ f[j] for j in range(len(f))) for f in self.filters], axis=1)

    def _probability(self, strongest: np.ndarray) -> np.ndarray:
        return sigmoid(np.maximum(strongest + self.bias, 0) @ self.weights + self.offset)

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """A probability for each whole text; an empty one has that of no response at all."""
        found: list[np.ndarray] = []
        waiting: list[np.ndarray] = []
        words = 0

        def score_waiting() -> None:
            starts = np.cumsum([0, *map(len, waiting[:-1])])
            found.append(self._probability(np.maximum.reduceat(self._responses(np.concatenate(waiting))[1], starts)))
            waiting.clear()

        for text in texts:
            waiting.append(self.slots(text))
            words += len(waiting[-1])
            if words > _WORDS_AT_ONCE:
                score_waiting()
                words = 0
        if waiting:
            score_waiting()
        return np.concatenate(found).astype(float) if found else np.zeros(0)

    def fit(self, texts: list[str], toxic: np.ndarray, passes: int = 12, batch: int = 32, seed: int = 2) -> WordFilters:
        rng, steps = np.random.default_rng(seed), Steps(0.05)
        self._start_from_frequencies(texts, toxic)
        slots = [self.slots(t) for t in texts]
        for _ in range(passes):
            order = rng.permutation(len(slots))
            for at in range(0, len(order), batch):
                chosen = order[at: at + batch]
                self._learn([slots[i] for i in chosen], toxic[chosen], steps)
        return self

    def _start_from_frequencies(self, texts: list[str], toxic: np.ndarray) -> None:
        """Slots go to the words that most texts have. The first value of a word starts as the log
        odds of the classes it occurs in, drawn to 0 where it occurs little."""
        texts_words = [np.unique(word_hashes(t.lower(), _LETTERS)) for t in texts]
        label = np.repeat(toxic, [len(w) for w in texts_words])
        words, where = np.unique(np.concatenate(texts_words), return_inverse=True)
        seen = np.stack([np.bincount(where[label == n], minlength=len(words)) for n in (0, 1)])
        share = (seen + _DOUBT) / (np.bincount(toxic, minlength=2)[:, None] + 2 * _DOUBT)
        known = np.flatnonzero(seen.sum(0) >= _LEAST_TEXTS)
        known = known[np.argsort(seen.sum(0)[known], kind="stable")]  # the most frequent is written last
        slot = (words[known] % np.uint64(_SLOTS)).astype(int)
        self.owner[slot] = _second_hash(words[known])
        self.embedding[slot, 0] = np.log(share[1] / share[0])[known]
        unused = np.ones(len(self.embedding), bool)
        unused[slot] = False
        self.embedding[unused] = 0

    def _learn(self, slots: list[np.ndarray], toxic: np.ndarray, steps: Steps) -> None:
        flat = np.concatenate(slots)
        starts = np.cumsum([0, *map(len, slots)])
        words, responses = self._responses(flat)
        at = np.stack([responses[a:b].argmax(0) + a for a, b in zip(starts, starts[1:], strict=False)])
        strongest = np.take_along_axis(responses, at, 0)
        active = np.maximum(strongest + self.bias, 0)
        error = (sigmoid(active @ self.weights + self.offset) - toxic).astype(np.float32) / len(slots)
        down = error[:, None] * self.weights * (active > 0)

        changes: dict[str, np.ndarray] = {}
        rows, values = [], []
        for n, f in enumerate(self.filters):
            own = slice(n * _FILTERS, (n + 1) * _FILTERS)
            places, d = at[:, own], down[:, own]
            change = np.zeros_like(f)
            for j in range(len(f)):
                change[j] = np.einsum("bfe,bf->ef", words[places + j], d)
                inside = places + j < len(flat)
                rows.append(np.where(inside, flat[np.minimum(places + j, len(flat) - 1)], _SLOTS).reshape(-1))
                values.append((d[..., None] * f[j].T).reshape(-1, _VALUES))
            changes[f"filter{n}"] = change
        for n, f in enumerate(self.filters):
            steps.take(f"filter{n}", f, changes[f"filter{n}"])
        steps.take("bias", self.bias, down.sum(0))
        steps.take("weights", self.weights, active.T @ error)
        steps.take("offset", self.offset, error.sum(keepdims=True))
        touched, where = np.unique(np.concatenate(rows), return_inverse=True)
        summed = np.zeros((len(touched), _VALUES), np.float32)
        np.add.at(summed, where, np.concatenate(values))
        keep = touched < _SLOTS
        steps.take("embedding", self.embedding, summed[keep], touched[keep])


class ToxicityModel:
    """A trained network with a threshold for each language."""

    def __init__(self, sample: pd.DataFrame):
        """``sample`` has text, lang and label. Without labels of both classes nothing is learned:
        every text then gets the same low score."""
        self.network = WordFilters()
        self.thresholds: dict[str, float] = {}
        last = np.arange(len(sample)) % 5 == 4
        learn, calibrate = sample[~last], sample[last]
        if learn["label"].nunique() < 2:
            self.network.weights[:] = 0
            return
        self.network.fit(learn["text"].tolist(), learn["label"].to_numpy())
        scores = self.network.scores(calibrate["text"])
        toxic = calibrate["label"].to_numpy()
        if np.bincount(toxic, minlength=2).min() >= LEAST_LABELLED:
            logit = lambda p: np.log(p / (1 - p))
            self.network.offset += logit(THRESHOLD) - logit(best_threshold(scores, toxic))
            scores = self.network.scores(calibrate["text"])
        for lang in calibrate["lang"].dropna().unique():
            own = (calibrate["lang"] == lang).to_numpy()
            if np.bincount(toxic[own], minlength=2).min() >= LEAST_LABELLED:
                self.thresholds[lang] = best_threshold(scores[own], toxic[own], THRESHOLD)

    def with_scores(self, docs: DataFrame, text_col: str = "text", name: str = "toxicity") -> DataFrame:
        """``docs`` with the probability that each whole text is toxic; null counts as empty."""
        network = self.network

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(network.scores(texts))

        return docs.withColumn(name, score(F.coalesce(F.col(text_col), F.lit(""))))

    def rejected(self, score: str, lang: str) -> Column:
        """Whether a score reaches the threshold of its row's language."""
        own = F.lit(THRESHOLD)
        for value, threshold in sorted(self.thresholds.items()):
            own = F.when(F.col(lang) == value, F.lit(threshold)).otherwise(own)
        return F.col(score) >= own


def best_threshold(scores: np.ndarray, toxic: np.ndarray, usual: float | None = None) -> float:
    """The threshold with the fewest errors: ``usual`` if none has fewer, else the middle of the
    widest gap between scores."""
    cuts = np.unique(np.concatenate([[0.0], scores, [1.0]]))
    middles, gaps = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    above = lambda label: np.searchsorted(np.sort(-scores[toxic == label]), -middles)
    errors = above(0) + (toxic == 1).sum() - above(1)
    if usual is not None and ((scores >= usual) != toxic).sum() <= errors.min():
        return usual
    best = errors == errors.min()
    return float(middles[best][gaps[best].argmax()])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones.

    The rest is held out to measure the scores on documents the network has not seen.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", ~held_out)
    return (
        ToxicityModel(sample).with_scores(docs.select("doc_id", "text"), name="score")
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
    )
