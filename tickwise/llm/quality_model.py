"""Quality classifier: an additive model with pairwise interactions.

Each feature is cut into quantile bins. Training goes round the features in
turn and fits a shallow tree to the remaining error of one feature at a time;
the trees of a feature add up to one lookup table. Pairs of features whose
joint bins explain most of what is left get two-way tables in the same way. A
score is the sum of the looked-up values, so scoring is a few array lookups
per text and each table can be read as the effect of its feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.measures import rows_where, text_measures
from tickwise.llm.storage import stored

# Each of these is a count over the sum of others, or over 1 where that is 0.
SHARES = {
    "word_length": ("word_chars", ["n_words"]),
    "symbols": ("n_symbols", ["n_words"]),
    "capitals": ("n_upper", ["n_upper", "n_lower"]),
    "digits": ("n_digits", ["word_chars"]),
    "marks": ("n_marks", ["n_words"]),
    "stops": ("n_stops", ["n_words"]),
    "repeated_lines": ("n_dup_lines", ["n_lines"]),
    "repeated_runs": ("n_repeat_words", ["n_words"]),
    "distinct": ("n_distinct_words", ["n_words"]),
    "short_words": ("n_short_words", ["n_words"]),
    "long_words": ("n_long_words", ["n_words"]),
}
FEATURES = ("words", *SHARES)


def feature_values(counts: dict[str, np.ndarray]) -> np.ndarray:
    """``FEATURES`` of measured texts, one row per text."""
    shares = [counts[part] / np.maximum(sum(counts[name] for name in whole), 1) for part, whole in SHARES.values()]
    return np.column_stack([np.log(1 + counts["n_words"]), *shares])


@dataclass(frozen=True)
class FitSettings:
    max_rows: int = 20_000  # labelled rows used, those with the smallest hash of doc_id
    bins: int = 32
    pair_bins: int = 8
    pairs: int = 4
    rounds: int = 120
    leaves: int = 3
    rate: float = 0.15
    smoothing: float = 2.0


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per chosen pair of features."""

    cuts: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)
    n_rows: int = 0  # labelled rows behind the fit

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[j], x[:, j], side="right")]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[
                np.searchsorted(self.pair_cuts[a], x[:, a], side="right"),
                np.searchsorted(self.pair_cuts[b], x[:, b], side="right"),
            ]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, settings: FitSettings) -> np.ndarray:
    """Per bin, the value of a tree of a few leaves fitted to the binned error."""
    edges = [0, len(gradient)]
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    fit = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + settings.smoothing)
    for _ in range(settings.leaves - 1):
        best = (1e-9, 0)
        for a, b in zip(edges, edges[1:], strict=False):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = fit(a, at) + fit(at, b) - fit(a, b)
                k = int(np.argmax(gain))
                best = max(best, (float(gain[k]), int(at[k])))
        if not best[1]:
            break
        edges = sorted([*edges, best[1]])
    value = np.zeros(len(gradient))
    for a, b in zip(edges, edges[1:], strict=False):
        value[a:b] = (g[b] - g[a]) / (w[b] - w[a] + settings.smoothing)
    return value


def _cuts(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]


def fit_additive_model(x: np.ndarray, y: np.ndarray, settings: FitSettings = FitSettings()) -> AdditiveModel:
    """Fit to the rows of ``x`` with 0/1 labels ``y``; without rows every score is 0.5."""
    if not len(x):
        nothing = [np.zeros(0)] * len(FEATURES)
        return AdditiveModel(nothing, nothing, 0.0, [np.zeros(1)] * len(FEATURES))
    rate = (y.sum() + 1) / (len(y) + 2)
    cuts, pair_cuts = _cuts(x, settings.bins), _cuts(x, settings.pair_bins)
    model = AdditiveModel(cuts, pair_cuts, float(np.log(rate / (1 - rate))), [np.zeros(len(c) + 1) for c in cuts], n_rows=len(y))
    binned = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(cuts)]
    margin = np.full(len(y), model.base)

    def error() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return y - p, p * (1 - p)

    for _ in range(settings.rounds):
        for j, bins in enumerate(binned):
            gradient, weight = (np.bincount(bins, v, len(model.tables[j])) for v in error())
            step = settings.rate * _shallow_tree(gradient, weight, settings)
            model.tables[j] += step
            margin += step[bins]

    coarse = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(pair_cuts)]
    shape = lambda a, b: (len(pair_cuts[a]) + 1, len(pair_cuts[b]) + 1)
    cell = lambda a, b: coarse[a] * shape(a, b)[1] + coarse[b]
    gradient, weight = error()
    gains = []
    for a, b in combinations(range(x.shape[1]), 2):
        size = int(np.prod(shape(a, b)))
        g, w = np.bincount(cell(a, b), gradient, size), np.bincount(cell(a, b), weight, size)
        gains.append((float((g**2 / (w + settings.smoothing)).sum()), a, b))
    for _, a, b in sorted(gains, reverse=True)[: settings.pairs]:
        model.pairs.append((a, b))
        model.pair_tables.append(np.zeros(shape(a, b)))
    for _ in range(settings.rounds // 4):
        for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
            g, w = (np.bincount(cell(a, b), v, table.size) for v in error())
            step = settings.rate * g / (w + settings.smoothing)
            table += step.reshape(table.shape)
            margin += step[cell(a, b)]
    return model


def quality_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``FEATURES`` of every whole text; null texts count as empty."""
    shares = [
        (F.col(part) / F.greatest(sum((F.col(name) for name in whole[1:]), F.col(whole[0])), F.lit(1))).alias(feature)
        for feature, (part, whole) in SHARES.items()
    ]
    return text_measures(docs).select("doc_id", F.log(1 + F.col("n_words")).alias("words"), *shares)


def fit_quality_model(features: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()) -> AdditiveModel:
    """Fit on rows of ``features`` with a label in ``labels`` (doc_id, quality).

    At most ``settings.max_rows`` rows reach the fit, those with the smallest
    hash of doc_id. Labels other than 0 and 1 are ignored.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    known = features.join(marked, "doc_id")
    # Thinned by hash first, the rows that reach the driver stay as few on any number of tasks.
    share = min(1.0, 1.5 * settings.max_rows / max(1, known.count()))
    rows = (
        known.where(place < int(share * (1 << 32)))
        .orderBy(place, "doc_id", "quality")
        .limit(settings.max_rows)
        .select("quality", *FEATURES)
        .toPandas()
    )
    return fit_additive_model(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float), settings)


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score``: the probability, 0 to 1, that a text is good."""

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(frame[list(FEATURES)].to_numpy(float))})

    return features.select("doc_id", *FEATURES).mapInPandas(scored, "doc_id long, score double")


def keep_likely_good(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that a model fitted to ``labels`` scores at ``least`` or more.

    The texts are measured once for the fit and once more to filter them where
    they lie. Where no row of ``docs`` has a label, nothing is known of quality
    and all rows are kept.
    """
    features = stored(quality_features(docs), "quality-features")
    model = fit_quality_model(features, labels)
    if not model.n_rows:
        return docs
    return rows_where(docs, lambda counts: model.score(feature_values(counts)) >= least)
