"""Word counts, base scores and the recurrent network; all texts are made up."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm.language_scoring import score_documents
from marketlake.llm.recurrent_model import Network, Shape, lanes

SMALL = Shape(classes=4, members=4, kinds=3, width=5)


def words(text):
    return (text or "").encode().lower().split()


def texts():
    """Sentences in which every word but the first follows from the one before it."""
    rng = random.Random(4)
    chain = [f"w{i}" for i in range(12)]
    found = [None, "", "  ", "Word İ " * 3, "rare-" + "x" * 100]
    for i in range(400):
        at = rng.randrange(12)
        found.append(" ".join(chain[(at + j) % 12].upper() for j in range(rng.randint(1, 40))) + f"\tonly{i} é{i % 50}")
    return found


def test_base_scores_equal_plain_counts(spark, with_odd_columns):
    rows = list(enumerate(texts()))
    docs = with_odd_columns(spark.createDataFrame([*rows, (None, "w1"), (7, "w2 w3"), (7, "w2 w3")], "doc_id long, text string").repartition(3))
    found = score_documents(docs, F.col("doc_id") % 10 == 0, shape=SMALL, rounds=2, shared_words=30)
    counts = Counter(t for i, text in [*rows, (1, "w1"), (7, "w2 w3"), (7, "w2 w3")] if i % 10 for t in [*words(text), b" "])
    total, log = counts.total(), lambda c: math.log10((c + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
    result = [r for r in found.collect() if r.doc_id != 7]
    assert len(result) == len(rows) and {r.train_tokens for r in result} == {total}
    for r in result:
        tokens = [*words(dict(rows).get(r.doc_id, "w1")), b" "]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert math.isclose(r.base_score, sum(log(counts[t]) for t in tokens), rel_tol=1e-9)
        assert r.score < 0


def test_the_network_learns_what_follows(spark):
    docs = spark.createDataFrame(list(enumerate(texts() * 20)), "doc_id long, text string")
    found = score_documents(docs, F.col("doc_id") % 10 == 0, shape=Shape(4, 4, 3, 16), rounds=4)
    own, base = found.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert own > 0.7 * base


def test_corpora_without_texts_or_without_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert score_documents(docs.where("false"), F.lit(True), shape=SMALL).count() == 0
    untaught = {r.doc_id: r for r in score_documents(docs, F.lit(True), shape=SMALL).collect()}
    assert (untaught[1].n_tokens, untaught[1].n_known, untaught[1].train_tokens, untaught[1].base_score) == (3, 0, 0, 0.0)


def test_probabilities_sum_to_one_and_lanes_do_not_matter():
    network = Network(SMALL, np.random.default_rng(1).normal(size=SMALL.size).astype(np.float32))
    every = np.arange(SMALL.words + SMALL.kinds)
    pairs = np.stack([np.full(len(every), 5), every], axis=1)
    after = [network.score(np.array([0, 3, *p]), np.array([4]))[-1] for p in pairs]
    assert math.isclose(np.exp(after).sum(), 1, rel_tol=1e-5)
    rng = np.random.default_rng(2)
    stories = [np.append(rng.integers(1, 19, n), 0) for n in (3, 200, 1, 50, 7)]
    alone = [network.score(s, np.array([len(s)])).sum() for s in stories]
    dealt = lanes(np.array(list(map(len, stories))), 3)
    order = [i for lane in dealt for i in lane]
    together = network.score(np.concatenate([stories[i] for i in order]), np.array([sum(len(stories[i]) for i in d) for d in dealt]), steps=9)
    cuts = np.cumsum([len(stories[i]) for i in order])[:-1]
    assert np.allclose([s.sum() for s in np.split(together, cuts)], [alone[i] for i in order], rtol=1e-4)


def test_gradients_point_the_way_the_likelihood_changes():
    rng = np.random.default_rng(3)
    flat = rng.normal(0, 0.5, SMALL.size).astype(np.float32)
    story = np.append(rng.integers(1, 19, 11), 0)
    grads = []
    optimiser = type("Kept", (), {"move": lambda self, flat, found: grads.append(found.copy())})()
    Network(SMALL, flat).train(story, np.array([len(story)]), optimiser, steps=len(story))
    direction = rng.normal(size=SMALL.size).astype(np.float32)
    at = lambda step: -Network(SMALL, flat + np.float32(step) * direction).score(story, np.array([len(story)])).astype(float).mean()
    assert math.isclose((at(1e-2) - at(-1e-2)) / 2e-2, grads[0] @ direction, rel_tol=0.02)
