"""Quality rules that vote, weighed by how often they are right.

Each rule looks at one statistic of a text and votes for good, for bad, or abstains. No labels are
used: expectation-maximisation over the counts of all vote patterns estimates how each rule votes on
good texts and on bad ones, and the posterior probability of a good text replaces "all rules must pass".
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from solvent.llm import text_arrays as ta
from solvent.llm.text_signals import structure

GOOD, BAD, ABSTAIN = 0, 1, 2

# (statistic, what it is divided by, good up to, bad from); between the two a rule abstains.
RULES = [
    ("n_symbols", "n_words", 0.02, 0.2),
    ("n_shouts", "n_words", 0.02, 0.3),
    ("n_upper", "n_letters", 0.1, 0.4),
    ("n_others", "word_chars", 0.08, 0.15),
    ("n_repeat_words", "n_words", 0.1, 0.45),
    ("n_digits", "word_chars", 0.05, 0.25),
    ("word_chars", "n_words", 9.0, 14.0),
]

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_ANSWER = StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("votes", IntegerType())])


def votes(signals: dict[str, np.ndarray]) -> np.ndarray:
    """One number per text that holds all votes as digits to base 3; texts without words abstain throughout."""
    pattern = np.zeros(len(signals["n_words"]), np.int64)
    for part, whole, good, bad in RULES:
        share = signals[part] / np.maximum(signals[whole], 1)
        vote = np.where(share <= good, GOOD, np.where(share >= bad, BAD, ABSTAIN))
        pattern = pattern * 3 + np.where(signals["n_words"] > 0, vote, ABSTAIN)
    return pattern


@arrow_udf(_ANSWER)
def _signals(texts: pa.Array) -> pa.Array:
    parts = [(s, votes(s)) for s in (structure(data, offsets) for _, _, data, offsets in ta.chunks(texts))]
    columns = [pa.array(np.concatenate([s[c] for s, _ in parts] or [[]]), pa.int64()) for c in COUNTS]
    columns.append(pa.array(np.concatenate([v for _, v in parts] or [[]]), pa.int32()))
    return pa.StructArray.from_arrays(columns, [*COUNTS, "votes"])


def _vote_chances(patterns: np.ndarray, weight: np.ndarray, good: np.ndarray, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of good and bad texts, and how often each rule that votes on them votes which way.

    `usual` counts as one more text of each. To abstain says nothing, so its chance is 1.
    """
    held = np.stack([good, 1 - good]) * weight
    votes = np.array([[np.bincount(patterns[:, r], h, 3)[:ABSTAIN] for r in range(patterns.shape[1])] for h in held]) + usual
    chance = votes / votes.sum(2, keepdims=True)
    return (held.sum(1) + 1) / (weight.sum() + 2), np.concatenate([chance, np.ones_like(chance[..., :1])], 2)


def _likelihood(patterns: np.ndarray, share: np.ndarray, chance: np.ndarray) -> np.ndarray:
    return share[:, None] * np.prod([chance[:, r, patterns[:, r]] for r in range(patterns.shape[1])], 0)


def estimate(patterns: np.ndarray, weight: np.ndarray, good: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray, np.ndarray]:
    """Expectation-maximisation from a first guess of each pattern's probability of good.

    Returns the log-likelihood of the votes, the shares of good and bad texts, and the chance of each rule's votes on both.
    """
    usual = np.array([np.bincount(p, weight, 3)[:ABSTAIN] for p in patterns.T]) + [0.8, 0.2]
    usual /= usual.sum(1, keepdims=True)
    for _ in range(rounds):
        share, chance = _vote_chances(patterns, weight, good, usual)
        both = _likelihood(patterns, share, chance)
        good = both[0] / both.sum(0)
    return float(weight @ np.log(both.sum(0))), share, chance


def posteriors(counts: dict[int, int]) -> dict[int, float]:
    """Probability of a good text for every possible vote pattern, from the counts of those seen.

    Rules err independently, on good texts and on bad ones, at rates that are estimated. Expectation-maximisation finds
    a nearby optimum only, so it starts once from each belief about which rules can be trusted: texts that only
    distrusted rules accuse first count as good. The votes decide between these starts; where they fit several equally
    well, as when rules never agree on a text, the one that distrusts the fewest rules holds.
    """
    every = np.array(list(product(range(3), repeat=len(RULES))))
    number = every @ 3 ** np.arange(len(RULES))[::-1]
    weight = np.array([counts.get(int(n), 0) for n in number], float)
    seen = weight > 0 if weight.any() else every.max(1) < ABSTAIN
    patterns, weight = every[seen], weight[seen]
    voting = [r for r in range(len(RULES)) if (patterns[:, r] == BAD).any()]
    best = None
    for trusted in sorted(product((1, 0), repeat=len(voting)), key=lambda t: -sum(t)):
        accused = (patterns[:, [r for r, t in zip(voting, trusted) if t]] == BAD).any(1)
        fit, share, chance = estimate(patterns, weight, np.where(accused, 0.01, 0.99))
        if best is None or fit > best[0] + 2 * np.log(weight.sum() + 2):
            best = fit, share, chance
    both = _likelihood(every, *best[1:])
    return dict(zip(number.tolist(), (both[0] / both.sum(0)).tolist()))


def judge_quality(docs: DataFrame, text: str = "text", least: float = 0.5, into: str = "quality") -> DataFrame:
    """Add a struct, named by `into`, to every row: counts of the text, votes and verdict.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, votes, good (the posterior
    probability), base_failed (fewer than 50 words, or over half of them in repeated runs of three) and
    kept (not base_failed, and good is at least `least`). Rules are weighed by the texts that pass the base check.
    A column of that name is replaced.

    Nulls and edge cases: a null text counts as empty; texts without words fail the base check; repeated
    rows are judged alike; an empty table stays empty.
    """
    q = F.col(into)
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    docs = docs.withColumn(into, _signals(F.col(text).cast("string")))
    seen = docs.where(~failed).groupBy(q["votes"].alias("votes")).count().collect()  # at most 3 ** len(RULES) rows
    good = posteriors({r["votes"]: r["count"] for r in seen})
    table = F.array(*(F.lit(good[n]) for n in range(3 ** len(RULES))))
    chance = F.element_at(table, q["votes"] + 1)
    return docs.withColumn(into, q.withField("good", chance).withField("base_failed", failed).withField("kept", ~failed & (chance >= least)))
