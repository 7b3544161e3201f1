"""Toxicity scores from a small bidirectional gated recurrent network with attention pooling.

A text is read as runs of letters. Each word enters as a learned vector of its own plus the mean of the vectors of its
character trigrams, so a misspelt or unseen word resembles those it looks like. The network scores overlapping windows of words, so
the cost is linear in the length of a text, and the windows' scores together give the text's. Everything is trained in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from solvent.llm import text_arrays as ta
from solvent.llm.near_duplicates import _ragged
from solvent.llm.sampling import balanced_texts

WORDS, GRAMS = 1 << 16, 1 << 14  # numbers that words and trigrams are hashed to
SEEN = 3  # texts in which a word or trigram must occur to have a vector
HIDE = 0.5  # share of words whose own vector is hidden while learning, so that their trigrams must do
LEAST_STEPS = 250  # small samples are gone through more often
WIDTH, HIDDEN = 8, 8
WINDOW, STRIDE = 64, 48

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


@dataclass
class Words:
    """Different words: the hashed word and its hashed trigrams, one word after another."""

    features: np.ndarray
    starts: np.ndarray

    def part(self, chosen: np.ndarray) -> Words:
        size = np.diff(np.append(self.starts, len(self.features)))[chosen]
        return Words(self.features[_ragged(self.starts[chosen], size)], np.cumsum(size) - size)

    def shares(self) -> np.ndarray:
        """What each feature's vector counts: the word 1, its trigrams 1 together."""
        size = np.diff(np.append(self.starts, len(self.features)))
        out = np.repeat(1 / np.maximum(size - 1, 1), size).astype(np.float32)
        out[self.starts] = 1
        return out


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The different words of a chunk, which of them stands at each place, and the number of words of each text."""
    starts, ends, counts = ta.spans(_IS_LETTER[data], offsets)
    hashes, first, which = np.unique(ta.hash_spans(data, starts, ends, True), return_index=True, return_inverse=True)
    raw = data.tobytes()
    every = " ".join(["", *(raw[a:b].decode().lower() for a, b in zip(starts[first].tolist(), ends[first].tolist())), ""])
    c = np.frombuffer(every.encode("utf-32-le"), np.uint32)
    gram = (c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)) if len(c) > 2 else c[:0]
    gram = WORDS + ((gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18)).astype(np.int64)
    inside = c[1:-1] != 0x20  # a trigram for each letter; the first and last have a space beside them
    own = np.cumsum(~inside)[inside] if len(gram) else np.zeros(0, np.int64)
    size = np.bincount(own, minlength=len(hashes))
    begin = np.cumsum(size) - size
    return Words(np.insert(gram[inside], begin, (hashes % np.uint64(WORDS)).astype(np.int64)), begin + np.arange(len(hashes))), which, counts


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of every text: the text, its first word, and its number of words."""
    per_text = np.where(counts > 0, 1 + np.ceil(np.maximum(counts - WINDOW, 0) / STRIDE), 0).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), per_text)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return owner, (np.cumsum(counts) - counts)[owner] + place * STRIDE, np.minimum(counts[owner] - place * STRIDE, WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Parameters: input table (row 0 for the unknown), per direction gates (input, state, bias), attention and output."""

    p: dict[str, np.ndarray]

    @staticmethod
    def new(rows: int, seed: int = 3) -> Network:
        draw = np.random.default_rng(seed)
        p = {"table": draw.normal(0, 0.1, (rows, WIDTH)), "attend": np.zeros(2 * HIDDEN), "out": draw.normal(0, 0.3, 2 * HIDDEN), "base": np.zeros(1)}
        for way in ("f", "b"):
            p |= {f"in_{way}": draw.normal(0, 0.3, (WIDTH, 3 * HIDDEN)), f"state_{way}": draw.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)), f"bias_{way}": np.zeros(3 * HIDDEN)}
        return Network({k: v.astype(np.float32) for k, v in p.items()})

    def vectors(self, words: Words) -> np.ndarray:
        """The input vector of each word; row 0 of the table is the vector of all that is unknown, and zero."""
        if not len(words.starts):
            return np.zeros((1, WIDTH), np.float32)
        return np.add.reduceat(self.p["table"][words.features] * words.shares()[:, None], words.starts)

    def run(self, x: np.ndarray, lengths: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Margin of each window; x: input vectors (WINDOW, windows, WIDTH). keep: also what training needs."""
        p, steps, n = self.p, x.shape[0], x.shape[1]
        real = (np.arange(steps)[:, None] < lengths)[..., None]
        states, notes = np.empty((steps, n, 2 * HIDDEN), x.dtype), {"x": x, "real": real}
        for way, order, part in (("f", range(steps), slice(0, HIDDEN)), ("b", range(steps - 1, -1, -1), slice(HIDDEN, None))):
            gates = (x.reshape(-1, WIDTH) @ p[f"in_{way}"] + p[f"bias_{way}"]).reshape(steps, n, -1)
            h, kept = np.zeros((n, HIDDEN), x.dtype), []
            for t in order:
                u = h @ p[f"state_{way}"]
                both = 0.5 * np.tanh(0.5 * (gates[t, :, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])) + 0.5
                z, r = both[:, :HIDDEN], both[:, HIDDEN:]
                c = np.tanh(gates[t, :, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
                if keep:
                    kept.append((t, h, z, r, c, u[:, 2 * HIDDEN :]))
                h = np.where(real[t], c + z * (h - c), h)
                states[t, :, part] = h
            notes[way] = kept
        focus = np.where(real[..., 0], states @ p["attend"], -1e9)
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        return pooled @ p["out"] + p["base"], notes | {"states": states, "focus": focus, "pooled": pooled}

    def margins(self, vectors: np.ndarray, which: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Margins of windows, given by their first word and number of words, a bounded number at once."""
        blocks = [slice(i, i + 1024) for i in range(0, len(first), 1024)]
        return np.concatenate([self.run(vectors[_window_ids(which, first[b], n[b])], n[b])[0] for b in blocks] or [np.zeros(0)])

    def slopes(self, words: Words, ids: np.ndarray, notes: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the loss for every parameter, from the error of each window's margin; ids: the word at each place."""
        p, states, focus = self.p, notes["states"], notes["focus"]
        g = {"base": error.sum(keepdims=True), "out": error @ notes["pooled"]}
        pooled = error[:, None] * p["out"]
        share = np.einsum("tnh,nh->tn", states, pooled)
        share = focus * (share - (focus * share).sum(0))
        g["attend"] = np.einsum("tn,tnh->h", share, states)
        back = focus[..., None] * pooled + share[..., None] * p["attend"]
        x = np.zeros_like(notes["x"])
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            state, after = p[f"state_{way}"], np.zeros_like(states[0, :, :HIDDEN])
            gates = np.zeros((*ids.shape, 3 * HIDDEN), states.dtype)
            g[f"state_{way}"] = np.zeros_like(state)
            for t, h, z, r, c, u in reversed(notes[way]):
                total = back[t, :, part] + after
                live = total * notes["real"][t]
                dc = live * (1 - z) * (1 - c**2)
                gates[t] = np.concatenate((live * (h - c) * z * (1 - z), dc * u * r * (1 - r), dc), 1)
                through = np.concatenate((gates[t, :, : 2 * HIDDEN], dc * r), 1)
                g[f"state_{way}"] += h.T @ through
                after = total * ~notes["real"][t] + live * z + through @ state.T
            flat = gates.reshape(-1, 3 * HIDDEN)
            g[f"bias_{way}"] = flat.sum(0)
            g[f"in_{way}"] = notes["x"].reshape(-1, WIDTH).T @ flat
            x += (flat @ p[f"in_{way}"].T).reshape(x.shape)
        x *= notes["real"]
        share, owner = words.shares(), np.repeat(np.arange(len(words.starts)), np.diff(np.append(words.starts, len(words.features))))
        table = np.zeros_like(p["table"])
        for k in range(WIDTH):
            by_word = np.bincount(ids.ravel(), x[..., k].ravel(), len(words.starts))
            table[:, k] = np.bincount(words.features, by_word[owner] * share, len(table))
        table[0] = 0
        g["table"] = table
        return g


def _window_ids(which: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The word at each place of some windows; places behind a window's end repeat its last word."""
    return which[first + np.minimum(np.arange(int(n.max(initial=1)))[:, None], n - 1)]


@dataclass
class ToxicityModel:
    rows: np.ndarray  # of the input table, for each hashed word or trigram
    network: Network
    weights: np.ndarray  # of the highest margin, the mean score of the windows, and 1

    def summaries(self, texts: pa.Array) -> np.ndarray:
        """Per text: its highest window margin and the mean window score; a text without words has (-10, 0)."""
        out = []
        for _, _, data, offsets in ta.chunks(texts, 1 << 19):
            words, which, counts = read_words(data, offsets)
            vectors = self.network.vectors(Words(self.rows[words.features], words.starts))
            owner, first, n = _windows(counts)
            margin = self.network.margins(vectors, which, first, n)
            own = np.tile([-10.0, 0.0], (len(counts), 1))
            some = np.flatnonzero(counts)
            if len(some):
                starts = np.searchsorted(owner, some)
                own[some, 0] = np.clip(np.maximum.reduceat(margin, starts), -10, 10)
                own[some, 1] = np.add.reduceat(_sigmoid(margin), starts) / np.diff(np.append(starts, len(owner)))
            out.append(own)
        return np.concatenate(out or [np.zeros((0, 2))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.summaries(texts) @ self.weights[:2] + self.weights[2])


def fit(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, epochs: int = 4, rate: float = 0.01, decay: float = 1e-4, batch: int = 256) -> ToxicityModel:
    """Train the network on windows that carry their text's label, then weigh the windows' scores per text."""
    draw = np.random.default_rng(4)
    parts = [read_words(data, offsets) for _, _, data, offsets in ta.chunks(texts)] or [(Words(np.zeros(0, np.int64), np.zeros(0, np.int64)), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    counts = np.concatenate([c for _, _, c in parts])
    before = np.cumsum([0, *(len(w.starts) for w, _, _ in parts)])
    which = np.concatenate([w + n for (_, w, _), n in zip(parts, before)])
    sizes = np.cumsum([0, *(len(w.features) for w, _, _ in parts)])
    words = Words(np.concatenate([w.features for w, _, _ in parts]), np.concatenate([w.starts + n for (w, _, _), n in zip(parts, sizes)]))
    # In how many texts each feature occurs, from the different words of each text.
    pairs = np.unique(np.repeat(np.arange(len(counts)), counts) * len(words.starts) + which)
    own = words.part(pairs % max(len(words.starts), 1))
    text = np.repeat(pairs // max(len(words.starts), 1), np.diff(np.append(own.starts, len(own.features))))
    seen = np.bincount(np.unique(text * (WORDS + GRAMS) + own.features) % (WORDS + GRAMS), minlength=WORDS + GRAMS) >= SEEN
    rows = np.where(seen, np.cumsum(seen), 0)
    model = ToxicityModel(rows, Network.new(int(rows.max()) + 1), np.array([1.0, 0.0, 0.0]))
    model.network.p["table"][0] = 0
    words = Words(rows[words.features], words.starts)
    owner, first, n = _windows(counts)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.network.p.items()}
    epochs = max(epochs, LEAST_STEPS // (len(owner) // batch + 1))
    step, total = 0, epochs * (len(owner) // batch + 1)
    apart = np.arange(len(labels)) % 4 == 3  # these texts only weigh the windows' scores
    learn = np.flatnonzero(~apart[owner])
    toxic = learn[labels[owner[learn]] == 1]
    for epoch in range(epochs):
        if epoch and len(toxic):  # most windows of a toxic text are harmless: from now on only its worst one counts
            margin = model.network.margins(model.network.vectors(words), which, first[toxic], n[toxic])
            worst = np.lexsort((-margin, owner[toxic]))
            worst = toxic[worst[np.unique(owner[toxic][worst], return_index=True)[1]]]
            learn = np.concatenate([np.flatnonzero(~apart[owner] & (labels[owner] != 1)), worst])
        order = draw.permutation(learn)
        for i in range(0, len(order), batch):
            chosen = order[i : i + batch]
            used, ids = np.unique(_window_ids(which, first[chosen], n[chosen]), return_inverse=True)
            some = words.part(used)
            some.features[some.starts[draw.random(len(used)) < HIDE]] = 0
            margin, notes = model.network.run(model.network.vectors(some)[ids], n[chosen], keep=True)
            error = ((_sigmoid(margin) - labels[owner[chosen]]) / len(chosen)).astype(np.float32)
            step += 1
            for k, slope in model.network.slopes(some, ids, notes, error).items():
                slope = slope + decay * model.network.p[k]
                one, two = moments[k]
                one += 0.1 * (slope - one)
                two += 0.01 * (slope**2 - two)
                model.network.p[k] -= rate * (1 - step / (total + 1)) * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-7)
    x = np.column_stack([model.summaries(texts), np.ones(len(labels))])[apart]
    labels, weights = labels[apart], weights[apart]
    w = np.zeros(3)
    for _ in range(30):  # Newton's method with a small ridge
        p = _sigmoid(x @ w)
        slope = x.T @ (weights * (p - labels)) + 0.1 * w
        w -= np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    model.weights = w
    return model


def toxicity_scorer(docs: DataFrame, labelled: DataFrame, per_class: int = 1500, key: str = "doc_id", text: str = "text") -> Column:
    """Learn from labelled documents; returns the toxicity score of `text` as a column for any table with it.

    `labelled` has the columns `key` and label (1 toxic, 0 not). About `per_class` documents of each label
    are used, weighted back to the labels' true shares. Scores are probabilities of label 1.

    Nulls and edge cases: a null text is scored as an empty one, as are texts without letters: the lowest
    score there is. Without labelled rows every text scores 0.5.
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
