"""Near-duplicate texts and embeddings, and benchmark leaks, against brute force."""

import random

import numpy as np
import xxhash

from marketlake.llm.decontamination import find_contaminated
from marketlake.llm.embedding_dedup import near_vectors
from marketlake.llm.simhash import simhash_groups


def groups(count, linked):
    root = list(range(count))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(count):
        for j in range(i):
            if linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


def test_simhash_groups_equal_a_full_comparison(spark, with_odd_columns):
    rng = random.Random(3)
    base = [" ".join(rng.choices("alpha beta gamma delta Epsilon zeta eta".split(), k=rng.randint(1, 300))) for _ in range(60)]
    texts = [None, "", " \n", *base, *(t + " end" for t in base), *base[:10]]

    def fingerprint(text):
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    docs = with_odd_columns(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = sorted(simhash_groups(docs).collect())
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in found] == groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert simhash_groups(docs.where("false")).count() == 0


def test_near_vectors_equal_a_full_comparison(spark, with_odd_columns):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = [*(c + rng.normal(size=16) * s for c in centres for s in (0.0, 0.0, 0.05, 0.2))]
    rows = [(i, v.tolist(), int(i % 7 == 0)) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, rows[0][1], None), (1004, [None, *rows[0][1][1:]], 0)]
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = lambda i, j: i != j and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93
    table = with_odd_columns(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    found = sorted(near_vectors(table).collect())
    smallest = groups(len(rows), linked)
    assert [tuple(r) for r in found] == [
        (i, sum(linked(i, j) for j in range(len(rows))), smallest[i], smallest[i] == i) for i in range(len(rows))
    ] + [(i, 0, i, True) for i, _, _ in odd]
    assert near_vectors(table.where("false")).count() == 0


def test_near_vectors_with_a_common_direction_are_found(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    common = unit(rng.normal(size=64))
    own = unit(rng.normal(size=(1000, 64)))
    # Unrelated vectors have a cosine of about 0.8; each has a partner at about 0.935.
    partner = unit(0.675 * own + np.sqrt(1 - 0.675 ** 2) * unit(rng.normal(size=own.shape)))
    vectors = unit(2 * common + np.concatenate([own, partner]))
    cosines = vectors @ vectors.T
    expected = int((cosines >= 0.93).sum()) - len(vectors)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = sum(r.n_links for r in near_vectors(table, tile_rows=300).collect())
    assert expected > 500 and 0.9 * expected <= found <= expected, (found, expected)


def test_benchmark_passages_are_found_with_changed_words(spark, with_odd_columns):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    items = [rng.choices(words, k=30) for _ in range(5)] + [rng.choices(words, k=9)]
    changed = list(items[0])
    changed[7], changed[20] = "other", "another"
    noise = lambda k: rng.choices(words, k=k)
    texts = [noise(50) + items[1] + noise(50), noise(5) + changed, items[2][:20] + noise(40), noise(200), items[5], items[3][:6] + noise(30), None, ""]
    docs = with_odd_columns(spark.createDataFrame([(i, t and " ".join(t).upper()) for i, t in enumerate(texts)], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (None, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contaminated(docs, benchmark).collect()}
    assert found == {(0, 1), (1, 0), (2, 2), (4, 5)}
    assert find_contaminated(docs, benchmark.where("false")).count() == 0
