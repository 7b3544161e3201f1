"""Quality classifier: a factorisation machine over hashed words and text statistics.

Every pair of features interacts through the inner product of two short vectors. The sum over all
pairs equals half of (the square of the summed vectors minus the sum of the squared vectors), so a
text is scored in time linear in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from solvent.llm import text_arrays as ta
from solvent.llm.sampling import balanced_texts
from solvent.llm.text_signals import structure

WORD_BUCKETS = 1 << 15
BINS = 12
RANK = 8

# Statistics as (part, whole): their share falls into one of BINS bins, on a log scale.
SHARES = [
    ("n_symbols", "n_words"), ("n_shouts", "n_words"), ("n_upper", "n_letters"), ("n_digits", "word_chars"), ("n_stops", "n_words"),
    ("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines"), ("n_new_words", "n_words"), ("n_lines", "n_words"), ("n_letters", "word_chars"),
]
N_FEATURES = WORD_BUCKETS + (len(SHARES) + 2) * BINS


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indexes and values of each row's features, row after row, and where each row starts.

    A row has one feature for each bin of its statistics (value 1) and one for each distinct hashed word,
    whose values have a sum of squares of 1, so that long texts weigh no more than short ones.
    """
    signals = structure(data, offsets)
    n = len(offsets) - 1
    bins = []
    for part, whole in SHARES:
        share = signals[part] / np.maximum(signals[whole], 1)
        bins.append(np.where(share > 0, np.clip(BINS - 1 + np.ceil(np.log2(np.maximum(share, 1e-9))), 1, BINS - 1), 0))
    length = signals["word_chars"] / np.maximum(signals["n_words"], 1)
    bins += [np.clip(np.log2(signals["n_words"] + 1), 0, BINS - 1), np.clip(length, 0, BINS - 1)]
    stats = np.stack(bins, 1).astype(np.int64) + WORD_BUCKETS + BINS * np.arange(len(bins))

    hashes, counts = ta.words(data, offsets, fold_case=True)
    words = np.unique(np.repeat(np.arange(n), counts) * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
    rows = np.concatenate([words // WORD_BUCKETS, np.repeat(np.arange(n), len(bins))])
    index = np.concatenate([words % WORD_BUCKETS, stats.ravel()])
    distinct = np.bincount(words // WORD_BUCKETS, minlength=n)
    value = np.concatenate([1 / np.sqrt(distinct[words // WORD_BUCKETS]), np.ones(stats.size)]).astype(np.float32)
    order = np.argsort(rows, kind="stable")
    return index[order], value[order], np.searchsorted(rows[order], np.arange(n))


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> np.ndarray:
        each = self.factors[index] * value[:, None]
        total = np.add.reduceat(each, starts)
        pairs = 0.5 * (total**2 - np.add.reduceat(each**2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.linear[index] * value, starts) + pairs

    def scores(self, texts: pa.Array) -> np.ndarray:
        parts = [self.margins(*_features(data, offsets)) for _, _, data, offsets in ta.chunks(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts or [np.zeros(0)]).astype(float), -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, epochs: int = 12, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by AdaGrad on the weighted logistic loss, in a fixed order."""
    draw = np.random.default_rng(1)
    model = FactorisationMachine(0.0, np.zeros(N_FEATURES, np.float32), draw.normal(0, 0.02, (N_FEATURES, RANK)).astype(np.float32))
    seen_linear, seen_factors, seen_bias = np.full(N_FEATURES, 1e-3, np.float32), np.full((N_FEATURES, RANK), 1e-3, np.float32), 1e-3
    batches = []
    for first, end, data, offsets in ta.chunks(texts, 1 << 18):
        batches.append((*_features(data, offsets), labels[first:end], weights[first:end]))
    if not batches:
        model.factors[:] = 0
    for _ in range(epochs):
        for b in draw.permutation(len(batches)):
            index, value, starts, label, weight = batches[b]
            margin = model.margins(index, value, starts)
            error = (weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) / len(label)).astype(np.float32)
            count = np.diff(np.append(starts, len(index)))
            total = np.repeat(np.add.reduceat(model.factors[index] * value[:, None], starts), count, 0)
            each = np.repeat(error, count) * value
            used, where = np.unique(index, return_inverse=True)
            linear = np.bincount(where, each, len(used)) + decay * model.linear[used]
            factors = np.zeros((len(used), RANK), np.float32)
            np.add.at(factors, where, each[:, None] * (total - model.factors[index] * value[:, None]))
            factors += decay * model.factors[used]
            seen_linear[used] += linear**2
            seen_factors[used] += factors**2
            seen_bias += float(error.sum()) ** 2
            model.linear[used] -= rate * linear / np.sqrt(seen_linear[used])
            model.factors[used] -= rate * factors / np.sqrt(seen_factors[used])
            model.bias -= rate * float(error.sum()) / seen_bias**0.5
    return model


def quality_scorer(docs: DataFrame, labelled: DataFrame, per_class: int = 2000, key: str = "doc_id", text: str = "text") -> Column:
    """Learn from labelled documents; returns the score of `text` as a column for any table with that column.

    `labelled` has the columns `key` and label (1 good, 0 bad). About `per_class` documents of each label
    are used, weighted back to the labels' true shares. Scores are probabilities of label 1.

    Nulls and edge cases: a null text is scored as an empty one; without any labelled row all texts score
    0.5; with one label only, all scores lean to it.
    """
    sample, counts = balanced_texts(docs, labelled, per_class, key, text)
    labels = sample["label"].to_numpy().astype(float)
    share = {label: n / max(1, (labels == label).sum()) for label, n in counts.items()}
    weights = np.array([share[x] for x in labels])
    model = fit(sample["text"].combine_chunks(), labels, weights / max(weights.mean() if len(weights) else 1, 1e-9))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(F.col(text).cast("string"))
