import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.llm import attention
from churnkit.llm.attention import (
    CLASSES, CONTEXT, WIDTH, WINDOW, attend, class_scores, log_probabilities, numbered, score_texts, slopes, training_windows, untrained,
)


def some_model(rng):
    p = untrained(np.full(CLASSES, 1 / CLASSES))
    return {name: rng.normal(0, 0.5, w.shape) for name, w in p.items()}


def test_slopes_equal_differences():
    rng = np.random.default_rng(1)
    p = some_model(rng)
    windows = rng.integers(1, CLASSES, (3, WINDOW + 1))
    windows[1, 7:] = 0  # a text that ends in its window

    def loss():
        hidden = attend(p, windows[:, :-1])[0]
        used = np.ones((3, WINDOW), bool)
        used[1, 7:] = False
        return -log_probabilities(p, hidden[used], windows[:, 1:][used]).mean()

    for name, slope in slopes(p, windows).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        p[name][at] += 1e-5
        high = loss()
        p[name][at] -= 2e-5
        assert abs((high - loss()) / 2e-5 - slope[at]) < 1e-4 * abs(slope[at]) + 1e-7
        p[name][at] += 1e-5


def test_probabilities_of_all_classes_add_up():
    rng = np.random.default_rng(4)
    hidden = np.repeat(rng.normal(0, 1, (1, WIDTH)), CLASSES, axis=0)
    assert np.isclose(np.exp(log_probabilities(some_model(rng), hidden, np.arange(CLASSES))).sum(), 1)
    shares = rng.random(CLASSES)
    shares /= shares.sum()
    assert np.allclose(np.exp(log_probabilities(untrained(shares), 0 * hidden, np.arange(CLASSES))), shares, rtol=1e-4)


def test_each_subword_is_scored_once_with_context():
    rng = np.random.default_rng(2)
    p = some_model(rng)
    sizes = np.array([1, WINDOW - CONTEXT, WINDOW, WINDOW + 1, 5 * WINDOW])
    classes = rng.integers(1, CLASSES, sizes.sum())
    found = class_scores(p, classes, sizes)
    assert (found < 0).all()
    text = classes[1 : 1 + WINDOW - CONTEXT]
    hidden = attend(p, np.array([[0, *text[:-1]]]))[0][0]
    assert np.allclose(found[1 : 1 + WINDOW - CONTEXT], log_probabilities(p, hidden, text), atol=1e-4)


def test_training_windows_cover_all_texts():
    sizes = np.array([1, WINDOW, 2 * WINDOW + 3])
    classes = np.arange(1, sizes.sum() + 1)
    text, window = numbered(-(-sizes // WINDOW))
    windows = training_windows(classes, sizes, text, window)
    assert text.tolist() == [0, 1, 2, 2, 2]
    assert windows[:, 1:][windows[:, 1:] > 0].tolist() == classes.tolist()
    assert windows[:, 0].tolist() == [0, 0, 0, *classes[[2 * WINDOW, 3 * WINDOW]]]


def test_model_alone_beats_word_counts_where_words_follow_each_other(spark, tokenizer_dir):
    """Made-up texts in which most words follow from the one before."""
    rng = random.Random(6)
    words = "time year people way day man thing woman life child world school state family student group country problem hand part".split()
    texts = []
    for k in range(1500):
        at = [rng.randrange(20)]
        while len(at) < 40:
            at.append((at[-1] * 7 + 3) % 20 if rng.random() < 0.9 else rng.randrange(20))
        texts.append((k, " ".join(words[i] for i in at)))
    found = score_texts(spark.createDataFrame(texts, "doc_id long, text string"), f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    base, score, model = found.where("held_out").agg({"base_score": "sum", "score": "sum", "model_score": "sum"}).select(
        "sum(base_score)", "sum(score)", "sum(model_score)"
    ).first()
    assert model > 0.6 * base
    assert score > 0.6 * base


@pytest.mark.parametrize("frequent", [10, 100_000])
def test_scores(spark, odd_docs, tokenizer_dir, frequent):
    rng = random.Random(3)
    words = ["".join(rng.choice(["ba", "do", "ke", "lu", "ri"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    more = [(k, " ".join(rng.choice(words) for _ in range(rng.randint(5, 80))), "", 0.0, "") for k in range(100, 700)]
    docs = odd_docs.union(spark.createDataFrame(more, odd_docs.schema))
    rows = docs.collect()
    split = lambda text: [w.decode() for w in (text or "").encode().lower().split()] + [None]
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for row in rows if not held_out(row.doc_id) for w in split(row.text))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((
        (row.doc_id is None, row.doc_id or 0, len(t), held_out(row.doc_id), sum(counts[w] > 0 for w in t), n,
         sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
        for row in rows for t in [split(row.text)]
    ))
    found = score_texts(docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken", frequent).collect()
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.held_out, r.n_known, r.train_tokens, r.base_score) for r in found)
    assert [row[:-1] for row in got] == [row[:-1] for row in expected]
    assert np.allclose([row[-1] for row in got], [row[-1] for row in expected])
    assert all(row.score < 0 for row in found)
    if frequent > 10:
        unseen = [row for row in found if row.held_out and (row.doc_id or 0) >= 100]
        assert sum(row.score for row in unseen) > 1.1 * sum(row.base_score for row in unseen)


def test_scores_do_not_depend_on_how_many_words_are_sent(spark, odd_docs, tokenizer_dir):
    scores = [
        sorted((row.doc_id or 0, row.n_tokens, row.score) for row in score_texts(odd_docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken", frequent).collect())
        for frequent in (3, 100_000)
    ]
    assert np.allclose(*scores)


def test_empty_table_and_empty_corpus(spark, tokenizer_dir):
    score = lambda rows: score_texts(spark.createDataFrame(rows, "doc_id long, text string"), f"{tokenizer_dir}/byte_bpe_50k.tiktoken").collect()
    assert score([]) == []
    (row,) = score([(1, "held out")])  # so there is nothing to learn from
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (True, 3, 0, 0, 0.0)
    assert row.score < 0


def test_model_learns_from_every_window(spark, tokenizer_dir, monkeypatch):
    """All texts but those held out or set aside give all their windows."""
    seen = []
    monkeypatch.setattr(attention, "trained", lambda windows, p: seen.append(windows.count()) or p)
    docs = spark.createDataFrame([(k, "one two three") for k in range(400)], "doc_id long, text string")
    score_texts(docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    aside = F.pmod(F.xxhash64("doc_id", "text"), F.lit(attention.ASIDE)) == 0
    assert seen == [docs.where((F.crc32(F.col("doc_id").cast("string")) % 7 != 2) & ~aside).count()]
