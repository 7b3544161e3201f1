"""Language identification by error-correcting output codes.

Every language has a codeword. One binary classifier per bit looks at letter trigrams and predicts that
bit; the language whose codeword has the least total loss over all bits wins. A wrong bit or two leave
the nearest codeword unchanged, and a small lead over the second nearest marks an ambiguous text.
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

BUCKETS = 1 << 12
UNDETERMINED = "und"

_FOLD = np.full(256, 0x20, np.uint32)  # all but letters count as white space
_FOLD[ord("a") : ord("z") + 1] = _FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def codewords(classes: int) -> np.ndarray:
    """A +1/-1 matrix of (classes, bits) with codewords far apart.

    Up to seven classes get every way to split them in two; more get random splits, the best of 50 draws.
    """
    if classes <= 7:
        splits = np.arange(2 ** max(classes - 1, 1) - 1)
        bits = (splits[None] >> np.arange(classes - 1)[:, None]) & 1
        return np.vstack([np.ones(len(splits), int), 2 * bits - 1])[:classes] if classes > 1 else np.ones((1, 1), int)
    draw, best, far = np.random.default_rng(5), None, -1
    for _ in range(50):
        code = draw.choice([-1, 1], (classes, int(np.ceil(10 * np.log2(classes)))))
        apart = (code.shape[1] - code @ code.T) // 2 + np.eye(classes, dtype=int) * code.shape[1]
        if apart.min() > far:
            best, far = code, apart.min()
    return best


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that starts at each byte; BUCKETS for white space or past the end of a row."""
    c = np.concatenate((_FOLD[data], [0x20, 0x20])).astype(np.uint32)
    h = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)
    bucket = ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)).astype(np.int32)
    bucket[(c[:-2] == 0x20) & (c[1:-1] == 0x20)] = BUCKETS
    for back in (1, 2):
        last = offsets[1:] - back
        bucket[last[last >= offsets[:-1]]] = BUCKETS
    return bucket


@dataclass
class LanguageCodes:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # (BUCKETS + 1, bits); the last row is zero
    bias: np.ndarray
    trust: np.ndarray  # of each bit

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        bucket = _trigrams(data, offsets)
        filled = np.flatnonzero(np.diff(offsets))
        out = np.zeros((len(offsets) - 1, len(self.bias)))
        if len(filled):
            total = np.add.reduceat(self.weights[bucket], offsets[filled], dtype=np.float64)
            out[filled] = total / np.maximum(np.add.reduceat((bucket < BUCKETS).astype(float), offsets[filled]), 1)[:, None]
        return out + self.bias

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest codeword by weighted logistic loss, its share of likelihood, and its lead over the next."""
        loss = (np.logaddexp(0, -margins[:, None] * self.code[None]) * self.trust).sum(2)
        best = loss.argmin(1)
        chance = np.exp(loss.min(1)[:, None] - loss)
        order = np.sort(loss, 1)
        lead = order[:, 1] - order[:, 0] if loss.shape[1] > 1 else np.full(len(loss), np.inf)
        return best, 1 / chance.sum(1), lead


def fit(texts: pa.Array, labels: list[str], steps: int = 300, rate: float = 0.5) -> LanguageCodes:
    """One logistic classifier per bit, all fitted together by Adam on trigram shares."""
    languages = sorted(set(labels))
    code = codewords(len(languages))
    x = np.zeros((len(labels), BUCKETS), np.float32)
    for first, _, data, offsets in ta.chunks(texts):
        bucket = _trigrams(data, offsets)
        for i in range(len(offsets) - 1):
            own = np.bincount(bucket[offsets[i] : offsets[i + 1]], minlength=BUCKETS + 1)[:BUCKETS]
            x[first + i] = own / max(own.sum(), 1)
    where = np.array([languages.index(x) for x in labels])
    y = code[where].astype(np.float32)
    weights, bias = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    first_moment, second_moment = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        error = -y / (1 + np.exp(np.clip(y * (x @ weights + bias), -30, 30))) / len(y)
        slope = x.T @ error + 1e-7 * weights
        first_moment += 0.1 * (slope - first_moment)
        second_moment += 0.01 * (slope**2 - second_moment)
        weights -= rate * (first_moment / (1 - 0.9**t)) / (np.sqrt(second_moment / (1 - 0.99**t)) + 1e-8)
        bias -= rate * error.sum(0)
    wrong = ((x @ weights + bias) * y <= 0).mean(0)
    trust = np.log((1 - wrong + 0.01) / (wrong + 0.01)).clip(0.1)
    return LanguageCodes(languages, code, np.vstack([weights, np.zeros(len(bias), np.float32)]), bias, trust / trust.mean())


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)


def language_detector(
    docs: DataFrame, labelled: DataFrame, per_class: int = 800, key: str = "doc_id", text: str = "text", clear: float = 1.0
) -> Column:
    """Learn languages from labelled documents; returns a struct column for any table with the column `text`.

    `labelled` has the columns `key` and label (a language; nulls are skipped). About `per_class` documents
    of each language are used. Fields: language, score (0 to 1), ambiguous (the nearest codeword leads the
    second by a loss of less than `clear`).

    Nulls and edge cases: a null text, or one without any letter, is `und` with score 0 and not ambiguous, and
    so is every text when no row is labelled; a single learned language wins always.
    """
    sample, _ = balanced_texts(docs, labelled, per_class, key, text)
    model = fit(sample["text"].combine_chunks(), sample["label"].to_pylist()) if sample.num_rows else None

    @arrow_udf("struct<language: string, score: double, ambiguous: boolean>")
    def detect(texts: pa.Array) -> pa.Array:
        known = _has_letter(texts) if model else np.zeros(len(texts), bool)
        if not known.any():
            columns = [[UNDETERMINED] * len(texts), [0.0] * len(texts), [False] * len(texts)]
        else:
            best, score, lead = model.decode(np.concatenate([model.margins(data, offsets) for _, _, data, offsets in ta.chunks(texts)]))
            columns = [np.where(known, np.array(model.languages, object)[best], UNDETERMINED), np.where(known, score, 0.0), known & (lead < clear)]
        kinds = [pa.string(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["language", "score", "ambiguous"])

    return detect(F.col(text).cast("string"))
