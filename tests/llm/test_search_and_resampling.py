"""Ranked search and importance resampling against plain Python; all texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from marketlake.llm import lexical_search
from marketlake.llm.importance_sampling import resample

WORDS = [f"{a}{b}" for a in ("stone", "river", "wind", "İs", "été", "漢字") for b in ("", "s", "ing", "7", "x", "ß")]


def corpus(seed, count=300):
    rng = random.Random(seed)
    text = lambda: rng.choice([" ", ", ", "\x00", "_"]).join(rng.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=rng.randint(1, 60)))
    texts = [rng.choice([str.upper, str])(text()) for _ in range(count)]
    return [None, "", " .,\n", *texts, *texts[:40], *[texts[5]] * 70, "river " * 5000]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_ranks(texts, queries, k):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    docs = [Counter(find(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, docs)), sum(sum(d.values()) for d in docs)
    holding = Counter(t for d in docs for t in d)
    rows = []
    for item, query in queries:
        scores = []
        for i, d in enumerate(docs):
            size = 50 + 50 * sum(d.values()) * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * d[t] // (1000 * d[t] + 20 * size)) for t in set(find(query)) if d[t]), i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(rows)


def test_search_equals_scoring_every_document(spark, with_odd_columns):
    texts = corpus(1)
    queries = [(1, "Stone river"), (2, None), (3, "absent"), (4, " ".join(WORDS)), (5, texts[9]), (6, "windx windx, ÉTÉ7 漢字ing"), (7, "river")]
    docs = with_odd_columns(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    asked = with_odd_columns(spark.createDataFrame(queries, "item_id int, text string"))
    for k, block_bytes in (10, 1 << 20), (50, 60):
        found = lexical_search.search_documents(docs, asked, k=k, block_bytes=block_bytes)
        assert sorted(map(tuple, found.collect())) == expected_ranks(texts, queries, k)
    assert lexical_search.search_documents(docs.where("false"), asked).count() == 0
    assert lexical_search.search_documents(docs, asked.where("false")).count() == 0


def test_lists_are_left_unread_below_the_last_of_the_best():
    rng = np.random.default_rng(2)
    n = 100_000
    impacts = np.concatenate([rng.pareto(1, n) * 100, rng.pareto(1, n) * 100]).astype(np.int64)
    lists = lexical_search.ImpactLists(np.repeat([0, 1], n), np.tile(np.arange(n), 2), impacts, 2, n)
    reads = []
    lists.falling_docs = type("Counted", (np.ndarray,), {"__getitem__": lambda self, s: (reads.append(s.stop - s.start), np.ndarray.__getitem__(self, s))[1]})(
        n * 2, lists.falling_docs.dtype, lists.falling_docs)
    scores, docs = lists.best([0, 1], 10)
    total = impacts[:n] + impacts[n:]
    assert sorted(scores)[-10:] == sorted(total)[-10:] and (total[docs] == scores).all()
    assert sum(reads) < n / 50


def expected_draw(texts, target, percent, longest, min_words):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    docs = [features(t) for t in texts]
    corpus_counts, target_counts = Counter(b for _, f in docs for b in f), Counter(b for t in target for b in features(t)[1])
    all_corpus, all_target = corpus_counts.total() + 10_000, target_counts.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((target_counts[b] + 1) * all_corpus / ((corpus_counts[b] + 1) * all_target)))
    rows, fit = [], []
    for i, (n_words, buckets) in enumerate(docs):
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(buckets), weight, score))
        fit += [(-score, i)] * (n_words >= min_words)
    ranks = {i: rank for rank, (_, i) in enumerate(sorted(fit)[:percent * len(fit) // 100], 1)}
    return [(*row, ranks.get(row[0])) for row in rows]


def test_resampling_equals_plain_python(spark, with_odd_columns):
    texts, target = corpus(3), [None, *corpus(4, 20)[3:9]]
    docs = with_odd_columns(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    like = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in 1, 3:
        found = sorted(map(tuple, resample(docs, like, longest=longest).collect()))
        assert found == expected_draw(texts, target, 10, longest, 20)
    assert resample(docs.where("false"), like).count() == 0
    assert resample(docs, like.where("false"), percent=100, min_words=0).where("rank is null").count() == 0


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(("law", "court", "judge") if i % 10 == 0 else ("sea", "ship", "law"), k=30))) for i in range(2000)]
    found = resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("court judge law",)] * 50, "text string"))
    drawn = [r.doc_id for r in found.where("rank is not null").collect()]
    assert len(drawn) == 200 and sum(i % 10 == 0 for i in drawn) > 100
