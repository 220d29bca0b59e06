"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is put into a bin, and a table holds what every bin adds
to the score; further tables hold what pairs of bins add. The tables are learned
by cyclic boosting: the features take turns, and each turn fits a tree with few
leaves to what is still unexplained and adds a small part of it to the feature's
table. The result can be read as tables, and scoring is a few lookups and sums.

Features come from one pass over the whole texts. Only a bounded sample of the
labelled rows goes to the driver to be learned from; scoring runs on all rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.session import stored

FEATURES = [
    "log of words", "bytes per word", "distinct words", "words repeated at once", "most frequent word",
    "repeated lines", "log of words per line", "capitals", "digits", "exclamation and question marks",
    "other marks", "non-ASCII bytes",
]
#: Labelled rows used at most for learning.
TRAINING_ROWS = 50_000


def text_features(text: str | None) -> list[float]:
    """The values of FEATURES, mostly as shares of the text; an empty text has zeros."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    counts = Counter(words)
    lines = [line for line in data.split(b"\n") if line]
    capitals, digits = bytes_[0x41:0x5B].sum(), bytes_[0x30:0x3A].sum()
    letters, shouts, high = bytes_[0x61:0x7B].sum(), bytes_[0x21] + bytes_[0x3F], bytes_[0x80:].sum()
    visible = bytes_[0x21:].sum()
    marks = visible - capitals - digits - letters - shouts - high
    return [
        np.log1p(len(words)),
        visible / len(words),
        len(counts) / len(words) ** 0.8,
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        counts.most_common(1)[0][1] / len(words),
        1 - len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
        *(x / visible for x in (capitals, digits, shouts, marks, high)),
    ]


@dataclass
class AdditiveModel:
    """Bin edges and added log-odds per feature, and per pair of features on coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], features[:, j], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], features[:, i], side="right"), np.searchsorted(self.coarse[j], features[:, j], side="right")]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(features), -30, 30)))


def _gain(wrong: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return wrong**2 / (weight + 1)


def _best_cut(wrong: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of a row of bins in two, and the bin after it."""
    left_wrong, left_weight = np.cumsum(wrong)[:-1], np.cumsum(weight)[:-1]
    if not len(left_wrong):
        return 0.0, 0
    gains = _gain(left_wrong, left_weight) + _gain(wrong.sum() - left_wrong, weight.sum() - left_weight)
    best = int(gains.argmax())
    return float(gains[best] - _gain(wrong.sum(), weight.sum())), best + 1


def _shallow_tree(wrong: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """What each bin gets from a tree that cuts the bins into at most ``leaves`` ranges."""
    ranges = [(0, len(wrong))]
    while len(ranges) < leaves:
        cuts = [(*_best_cut(wrong[a:b], weight[a:b]), k) for k, (a, b) in enumerate(ranges)]
        gain, cut, k = max(cuts)
        if gain <= 0:
            break
        a, b = ranges[k]
        ranges[k : k + 1] = [(a, a + cut), (a + cut, b)]
    steps = np.zeros(len(wrong))
    for a, b in ranges:
        steps[a:b] = wrong[a:b].sum() / (weight[a:b].sum() + 1)
    return steps


def _cross(wrong: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over two features that cuts each once: its gain, and what each pair of bins gets."""
    best, steps = 0.0, np.zeros_like(wrong)
    sums = [x.cumsum(0).cumsum(1) for x in (wrong, weight)]
    for i in range(1, wrong.shape[0]):
        for j in range(1, wrong.shape[1]):
            quarters = [[s[i - 1, j - 1], s[i - 1, -1] - s[i - 1, j - 1], s[-1, j - 1] - s[i - 1, j - 1], s[-1, -1] - s[i - 1, -1] - s[-1, j - 1] + s[i - 1, j - 1]] for s in sums]
            gain = _gain(*map(np.array, quarters)).sum() - _gain(sums[0][-1, -1], sums[1][-1, -1])
            if gain > best:
                best = gain
                value = np.array(quarters[0]) / (np.array(quarters[1]) + 1)
                steps = np.zeros_like(wrong)
                steps[:i, :j], steps[:i, j:], steps[i:, :j], steps[i:, j:] = value
    return best, steps


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 48, n_pairs: int = 5) -> AdditiveModel:
    """Learn tables from rows of features and their labels, 0 or 1.

    Without rows every score is one half; with labels of one kind all scores
    are near it.
    """
    labels = np.asarray(labels, float)
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    width = features.shape[1]

    def edges(n: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(features[:, j], np.linspace(0, 1, n + 1)[1:-1])) if len(features) else np.zeros(0) for j in range(width)]

    fine, coarse = edges(bins), edges(8)
    model = AdditiveModel(base, fine, [np.zeros(len(e) + 1) for e in fine], coarse, {})
    if not len(features):
        return model
    bin_of = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(fine)]
    odds = np.full(len(labels), base)
    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            chance = 1 / (1 + np.exp(-odds))
            wrong = np.bincount(bin_of[j], labels - chance, len(table))
            step = rate * _shallow_tree(wrong, np.bincount(bin_of[j], chance * (1 - chance), len(table)))
            table += step
            odds += step[bin_of[j]]
    few = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(coarse)]

    def tree(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        both, chance = few[i] * shape[1] + few[j], 1 / (1 + np.exp(-odds))
        return _cross(*(np.bincount(both, x, shape[0] * shape[1]).reshape(shape) for x in (labels - chance, chance * (1 - chance))))

    chosen = sorted(combinations(range(width), 2), key=lambda p: -tree(*p)[0])[:n_pairs]
    model.pairs = {(i, j): np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in chosen}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * tree(i, j)[1]
            table += step
            odds += step[few[i], few[j]]
    return model


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """(id, score) of every row, the score being the chance that its label is 1.

    ``labels`` has the columns id and label (0 or 1; others and null are left
    out). At most ``training_rows`` of them, chosen by a hash of the id, are
    learned from. Only the text is looked at: a null or empty one gets a score
    too. Repeated rows are scored as often as they occur.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "features": [text_features(t) for t in batch["text"]]})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    measured = stored(texts.mapInPandas(measure, f"id {kind}, features array<double>"), "text-features")
    sample = (
        measured.join(labels.select("id", "label").where("label IN (0, 1)"), "id")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(training_rows)
        .select("features", "label")
        .toPandas()
    )
    features = np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES))
    model = fit(features, sample["label"].to_numpy())

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(column.tolist(), float).reshape(-1, len(FEATURES))))

    return measured.select("id", score("features").alias("score"))
