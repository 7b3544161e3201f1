"""Rules count as by hand, and classifiers find what sets the made-up classes apart."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from solvent.llm import quality_classifier, toxicity
from solvent.llm import text_arrays as ta
from solvent.llm.language_id import LanguageCodes, codewords, language_detector
from solvent.llm.quality_classifier import quality_scorer
from solvent.llm.quality_rules import estimate, judge_quality, posteriors
from solvent.llm.toxicity import toxicity_scorer
from tests.llm.rows import WORD, document_rows, some_texts


def test_quality_counts_as_by_hand(spark):
    texts = [*some_texts(), "a b\na b\n\n\n a b\na b", "x # y $$ z"]
    found = {r.doc_id: r.quality for r in judge_quality(document_rows(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, text = WORD.findall(text or ""), text or ""
        runs = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        times, inside = Counter(runs), set()
        for j, run in enumerate(runs):
            if times[run] > 1:
                inside |= {j, j + 1, j + 2}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)
        q = found[i]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == expected
        assert q.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
        assert not (q.kept and q.base_failed)


def test_accused_texts_of_every_kind_are_told_apart():
    one, other, both = 3**6, 3**2, 3**6 + 3**2  # votes for bad by one rule, by another, and by both
    good = posteriors({0: 880, one: 50, other: 50, both: 20})
    assert good[0] > 0.8 and good[one] < 0.5 and good[other] < 0.5 and good[both] < min(good[one], good[other])


def test_verdicts_do_not_depend_on_the_share_of_bad_texts():
    for bad in (100, 500, 1500):  # of 10,000
        for accused in (3**6, 3**5 + 3**4):  # by one rule, by two
            good = posteriors({0: 10_000 - bad, accused: bad})
            assert good[0] > 0.9 and good[accused] < 0.5


def test_rules_outvote_one_that_errs():
    errs, others = 3**6, 3**2 + 3 + 1
    good = posteriors({0: 3500, errs: 5500, others: 500, errs + others: 500})
    assert good[0] > 0.5 and good[errs] > 0.5 and good[others] < 0.5 and good[errs + others] < 0.5
    good = posteriors({0: 800, 3**6: 100, 3**6 + 3**5 + 3**4: 100})
    assert good[0] > 0.9 and good[3**6 + 3**5 + 3**4] < 0.5


def test_a_rule_that_errs_on_few_texts_rejects_none_alone():
    errs, junk = 3**6, 3**5 + 3**4 + 3**3
    good = posteriors({0: 9000, errs: 300, junk: 700})
    assert good[0] > 0.9 and good[errs] > 0.9 and good[junk] < 0.1


def test_estimation_as_in_plain_python():
    patterns, weight = [(0, 0, 0), (1, 0, 2), (1, 1, 0), (0, 1, 1), (2, 2, 2)], [80, 9, 5, 7, 3]
    good = first = [0.9, 0.2, 0.1, 0.1, 0.7]
    usual = [[0.8 + sum(w for p, w in zip(patterns, weight) if p[r] == 0), 0.2 + sum(w for p, w in zip(patterns, weight) if p[r] == 1)] for r in range(3)]
    for _ in range(20):
        each = []
        for belongs in (good, [1 - g for g in good]):
            own = [w * b for w, b in zip(weight, belongs)]
            table = []
            for r in range(3):
                votes = [sum(o for o, p in zip(own, patterns) if p[r] == v) + usual[r][v] / sum(usual[r]) for v in (0, 1)]
                table.append([v / sum(votes) for v in votes] + [1])
            each.append([(sum(own) + 1) / (sum(weight) + 2) * table[0][p[0]] * table[1][p[1]] * table[2][p[2]] for p in patterns])
        good = [g / (g + b) for g, b in zip(*each)]
    _, share, chance = estimate(np.array(patterns), np.array(weight, float), np.array(first), rounds=20)
    found = [share[0] * chance[0][0][p[0]] * chance[0][1][p[1]] * chance[0][2][p[2]] for p in patterns]
    other = [share[1] * chance[1][0][p[0]] * chance[1][1][p[1]] * chance[1][2][p[2]] for p in patterns]
    np.testing.assert_allclose([f / (f + o) for f, o in zip(found, other)], good)


def test_classifiers_on_made_up_classes(spark):
    # Invented texts: every third is "rude" by a made-up word, or shouted and full of symbols.
    prose = [t for t in some_texts(5) if t and len(t.split()) > 60][:30] * 4
    rude = [re.sub(r" ", " blargh ", t, count=len(t) // 60 + 3) for t in prose]
    noisy = [" ".join(w.upper() + "###" for w in t.split()) for t in prose]
    docs = document_rows(spark, prose + rude + noisy + [None, ""])
    n = len(prose)
    label = lambda first: docs.where(F.col("doc_id") < 3 * n).select("doc_id", F.floor(F.col("doc_id") / n).isin(first).cast("int").alias("label"))
    scores = docs.select("doc_id", quality_scorer(docs, label([0, 1])).alias("good"), toxicity_scorer(docs, label([1])).alias("toxic")).collect()
    assert all(0 <= r.good <= 1 and 0 <= r.toxic <= 1 for r in scores)
    right = sum((r.good >= 0.5) == (r.doc_id < 2 * n) for r in scores if r.doc_id < 3 * n)
    assert right >= 0.95 * 3 * n
    right = sum((r.toxic >= 0.5) == (n <= r.doc_id < 2 * n) for r in scores if r.doc_id < 3 * n)
    assert right >= 0.9 * 3 * n


def test_languages_of_made_up_letters(spark):
    texts = ["aba bab abba " * 9, "cdc ddc cdd " * 9, "éfé ffé éff " * 9] * 30 + [None, "123 !", "bab aba ab", "文"]
    docs = document_rows(spark, texts)
    labels = docs.where("doc_id < 90").select("doc_id", F.element_at(F.array(F.lit("x"), F.lit("y"), F.lit("z")), (F.col("doc_id") % 3 + 1).cast("int")).alias("label"))
    found = [r.found.language for r in docs.select(language_detector(docs, labels).alias("found")).collect()]
    assert found[:90] == ["x", "y", "z"] * 30
    assert found[90:93] == ["und", "und", "x"]
    assert found[93] in {"x", "y", "z"}


def test_codewords_are_far_apart():
    for classes in (2, 4, 7, 20):
        code = codewords(classes)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= max(1, code.shape[1] // 4)


def test_without_labels(spark):
    docs = document_rows(spark, ["some text", None])
    none = docs.where("false").select("doc_id", F.lit(1).alias("label"))
    assert [r[0] for r in docs.select(quality_scorer(docs, none)).collect()] == [0.5, 0.5]
    assert [r[0] for r in docs.select(toxicity_scorer(docs, none)).collect()] == [0.5, 0.5]
    assert {r[0].language for r in docs.select(language_detector(docs, none.withColumn("label", F.lit("x")))).collect()} == {"und"}
    assert judge_quality(docs.where("false")).count() == 0


def _made_up_words():
    texts = ["one two one three", "", "four", "two four one five six six"]
    parts = [toxicity.read_words(data, offsets) for _, _, data, offsets in ta.chunks(pa.array(texts))]
    return parts[0]


def test_words_have_their_trigrams():
    words, which, counts = _made_up_words()
    assert counts.tolist() == [4, 0, 1, 6] and len(words.starts) == 6
    sizes = np.diff(np.append(words.starts, len(words.features)))
    assert sorted(sizes.tolist()) == [4, 4, 4, 5, 5, 6]  # the word itself and a trigram for each letter
    assert (words.features[words.starts] < toxicity.WORDS).all() and which[0] == which[2] != which[1]


def test_slopes_equal_numerical_ones():
    words, which, _ = _made_up_words()
    numbers = np.unique(words.features, return_inverse=True)[1] + 1
    words = toxicity.Words(numbers, words.starts)
    network = toxicity.Network.new(int(numbers.max()) + 1)
    draw = np.random.default_rng(1)
    network.p = {k: v.astype(float) + draw.normal(0, 0.2, v.shape) for k, v in network.p.items()}
    network.p["table"][0] = 0
    lengths, labels = np.array([4, 6, 2]), np.array([1.0, 0.0, 1.0])
    ids = toxicity._window_ids(which, np.array([0, 5, 3]), lengths)

    def loss():
        margin = network.run(network.vectors(words)[ids], lengths)[0]
        return float((np.logaddexp(0, margin) - labels * margin).sum())

    margin, notes = network.run(network.vectors(words)[ids], lengths, keep=True)
    slopes = network.slopes(words, ids, notes, 1 / (1 + np.exp(-margin)) - labels)
    for name, values in network.p.items():
        for _ in range(12):
            at = tuple(draw.integers(1 if name == "table" else 0, n) if n > 1 else 0 for n in values.shape)
            old = values[at]
            values[at] = old + 1e-5
            above = loss()
            values[at] = old - 1e-5
            below, values[at] = loss(), old
            np.testing.assert_allclose(slopes[name][at], (above - below) / 2e-5, atol=1e-6, err_msg=name)


def test_misspelt_insults_are_found(spark):
    # "blarghon" is a made-up insult.
    prose = [" ".join(t.split()[:200]) for t in some_texts(5) if t and len(t.split()) > 60][:30] * 8
    rude = [re.sub(r" ", " blarghon ", t, count=4) for t in prose]
    misspelt = [re.sub(r" ", " blargghon ", t, count=4) for t in prose[:30]]
    docs, n = document_rows(spark, prose + rude + misspelt), len(prose)
    labels = docs.where(F.col("doc_id") < 2 * n).select("doc_id", (F.col("doc_id") >= n).cast("int").alias("label"))
    score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_scorer(docs, labels).alias("s")).collect()}
    assert sum(score[2 * n + i] >= 0.3 for i in range(30)) >= 25, [round(score[2 * n + i], 2) for i in range(30)]
    assert sum(score[i] < 0.3 for i in range(30)) >= 28


def test_pairs_of_features_as_by_hand():
    data, offsets = next((d, o) for _, _, d, o in ta.chunks(pa.array(["some words AND words!", "", "x # 12"])))
    index, value, starts = quality_classifier._features(data, offsets)
    draw = np.random.default_rng(3)
    model = quality_classifier.FactorisationMachine(0.3, draw.normal(size=quality_classifier.N_FEATURES), draw.normal(size=(quality_classifier.N_FEATURES, 4)))
    for row, margin in enumerate(model.margins(index, value, starts)):
        own = range(starts[row], [*starts, len(index)][row + 1])
        pairs = sum(model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j] for i in own for j in own if i < j)
        assert np.isclose(margin, 0.3 + sum(model.linear[index[i]] * value[i] for i in own) + pairs)


def test_nearest_codeword_as_by_hand():
    code, draw = codewords(5), np.random.default_rng(2)
    trust, margins = draw.uniform(0.5, 2, code.shape[1]), draw.normal(0, 2, (40, code.shape[1]))
    model = LanguageCodes(list("abcde"), code, np.zeros((1, 1)), np.zeros(1), trust)
    for margin, best, lead in zip(margins, *(model.decode(margins)[i] for i in (0, 2))):
        loss = [sum(t * np.log1p(np.exp(-m * c)) for t, m, c in zip(trust, margin, word)) for word in code]
        assert best == int(np.argmin(loss)) and np.isclose(lead, sorted(loss)[1] - min(loss))


def test_a_column_named_label_does_not_clash(spark):
    docs = document_rows(spark, [t for t in some_texts(4) if t][:20]).withColumn("label", F.lit("own"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    assert docs.select(quality_scorer(docs, labels)).count() == 20
