"""What the text classifiers share: a bounded sample to learn from, and gradient steps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column | None = None,
                    per_class: int = 3000) -> pd.DataFrame:
    """At most ``per_class`` documents of each class with their whole texts, on the driver.

    The rows with the lowest hashes of ``doc_id`` are taken, so reruns learn from the same ones.
    ``usable`` restricts the labels; null labels are left out. Columns: text, lang, label.
    """
    known = labels.where(usable) if usable is not None else labels
    chosen = [known.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              .select("doc_id", F.lit(value).alias("label")) for value in (0, 1)]
    # the sample is bounded, so it can be sent to all tasks and no text is shuffled
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toPandas()
    return rows.sort_values(["doc_id", "text"]).drop(columns="doc_id").reset_index(drop=True)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Steps:
    """Gradient steps whose length adapts to each parameter (Adagrad)."""

    def __init__(self, rate: float):
        self.rate, self.seen = rate, {}

    def take(self, name: str, values: np.ndarray, gradient: np.ndarray, rows: np.ndarray | None = None) -> None:
        """Change ``values`` in place; with ``rows``, only these, each given once."""
        seen = self.seen.setdefault(name, np.full_like(values, 1e-6))
        at = slice(None) if rows is None else rows
        seen[at] += gradient * gradient
        values[at] -= self.rate * gradient / np.sqrt(seen[at])
