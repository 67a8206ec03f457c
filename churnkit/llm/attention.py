"""Scoring texts with a small causal self-attention model over subword ids.

The model predicts the class of the next subword from a window of subwords before it.  A
frequent subword has a class of its own; rare ones share a class, and its probability, by
their counts in the corpus.  The classes are the leaves of a binary tree, and the model
predicts the turns on the way to one.

Windows for training come from all places of all training texts, so there are more of them
in a larger corpus.  Learners each fit a copy of the model to their part of the windows, and
the copies are averaged after every round.  When texts are scored, windows overlap: each
scores only its later subwords, so every one is scored once, with context before it.

A word's probability is the product of its subwords', averaged with the share of the word in
the corpus.  How much that share counts is fitted on training texts set aside for it.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.near_copies import mixed
from churnkit.llm.words import (
    FREQUENT, PRETOKEN, KnownWords, chunks_of, column, frequent_words, gathered, saved, shipped, slices, sums, word_counts,
)
from churnkit.sources.tables import read_table

#: Turns on the way to a class, and classes.
DEPTH = 12
CLASSES = 2**DEPTH
#: Classes that rare subwords share.
SHARED = 64
#: Width of the model, subwords in a window, and those at its start that are only context when texts are scored.
WIDTH, WINDOW, CONTEXT = 16, 20, 4
#: Rounds of training, windows of a learner in each, windows in a step, least steps of a learner, and the learning rate.
ROUNDS, LEARNER_WINDOWS, STEP_WINDOWS, LEAST_STEPS, RATE = 4, 16_384, 64, 100, 0.01
#: One training text in so many is set aside to fit how much the share of a word counts.
ASIDE = 32
#: Weights of that share to choose from.
WEIGHTS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)

Parameters = dict[str, np.ndarray]

_way = np.arange(CLASSES, 2 * CLASSES)[:, None] >> np.arange(DEPTH + 1)
#: The nodes on the way to each class, from the last to the first, and which way it turns there.
NODES, TURNS = _way[:, 1:].copy(), (1 - 2 * (_way[:, :-1] & 1)).astype(np.float32)


def attend(p: Parameters, ids: np.ndarray) -> tuple[np.ndarray, tuple]:
    """What the model knows after each position of each window, and what the slopes need."""
    x = p["embedding"].take(ids, axis=0) + p["position"][: ids.shape[1]]
    q, k, v, own = ((x.reshape(-1, WIDTH) @ p[name]).reshape(x.shape) for name in ("query", "key", "value", "own"))
    score = q @ k.transpose(0, 2, 1)
    score *= np.float32(WIDTH**-0.5)
    score += np.where(np.tri(ids.shape[1], dtype=bool), np.float32(0), np.float32(-1e9))
    score -= score.max(axis=2, keepdims=True)
    weight = np.exp(score, out=score)
    weight /= weight.sum(axis=2, keepdims=True)
    own += weight @ v
    hidden = np.tanh(own, out=own)
    return hidden, (x, q, k, v, weight)


def turns(p: Parameters, hidden: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes on the way to each target class, which way it turns there (1 or -1), and the odds against that turn."""
    nodes, turn = NODES.take(targets, axis=0), TURNS.take(targets, axis=0)
    against = np.einsum("nkd,nd->nk", p["node"].take(nodes, axis=0), hidden) + p["node_bias"].take(nodes)
    against *= -turn
    return nodes, turn, np.exp(np.minimum(against, 50, out=against), out=against)


def log_probabilities(p: Parameters, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Log probability of each target class, given what the model knows before it."""
    odds = turns(p, hidden, targets)[2]
    odds += 1
    return -np.log(odds.prod(axis=1, dtype=np.float64))


def summed(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A table with the sum of the ``values`` (vectors of the model's width) that belong to each of its rows."""
    at = rows.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    return np.bincount(at.ravel(), values.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH).astype(values.dtype)


def slopes(p: Parameters, windows: np.ndarray) -> Parameters:
    """Slopes of the mean negative log probability of all but the first class of each window, up to its text's end."""
    ids, targets = windows[:, :-1], windows[:, 1:]
    hidden, (x, q, k, v, weight) = attend(p, ids)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    ended = np.cumsum(targets == 0, axis=1) - (targets == 0)
    used = np.flatnonzero(ended == 0)
    known, target = flat(hidden)[used], targets.ravel()[used]
    scale = hidden.dtype.type(1 / len(used))

    nodes, turn, odds = turns(p, known, target)
    d_turn = -turn * odds / (1 + odds) * scale
    d_node = summed(nodes, d_turn[:, :, None] * known[:, None, :])
    d_node_bias = np.bincount(nodes.ravel(), d_turn.ravel(), CLASSES).astype(hidden.dtype)
    d_known = np.einsum("nk,nkd->nd", d_turn, p["node"].take(nodes, axis=0))

    d_hidden = np.zeros_like(hidden)
    flat(d_hidden)[used] = d_known * (1 - known**2)
    d_weight = d_hidden @ v.transpose(0, 2, 1)
    d_score = weight * (d_weight - (d_weight * weight).sum(axis=2, keepdims=True)) * np.float32(WIDTH**-0.5)
    d_q, d_k, d_v = d_score @ k, d_score.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ d_hidden
    d_x = d_hidden @ p["own"].T + d_q @ p["query"].T + d_k @ p["key"].T + d_v @ p["value"].T
    return {
        "embedding": summed(ids, d_x), "position": d_x.sum(axis=0), "query": flat(x).T @ flat(d_q), "key": flat(x).T @ flat(d_k),
        "value": flat(x).T @ flat(d_v), "own": flat(x).T @ flat(d_hidden), "node": d_node,
        "node_bias": d_node_bias,
    }


def untrained(shares: np.ndarray, seed: int = 0) -> Parameters:
    """A model that predicts the classes' ``shares`` wherever it knows nothing better."""
    rng = np.random.default_rng(seed)
    shapes = {"embedding": (CLASSES, WIDTH), "position": (WINDOW, WIDTH), "node": (CLASSES, WIDTH)}
    shapes |= dict.fromkeys(("query", "key", "value", "own"), (WIDTH, WIDTH))
    p = {name: rng.normal(0, 0.05 if name == "node" else 0.25, shape).astype(np.float32) for name, shape in shapes.items()}
    below = np.concatenate([np.zeros(CLASSES), shares])
    for depth in reversed(range(DEPTH)):
        below[2**depth : 2 ** (depth + 1)] = below[2 ** (depth + 1) : 2 ** (depth + 2)].reshape(-1, 2).sum(axis=1)
    return p | {"node_bias": np.log(below[::2] / below[1::2], where=np.arange(CLASSES) > 0, out=np.zeros(CLASSES)).astype(np.float32)}


class Learner:
    """Fits a copy of the model by Adam."""

    def __init__(self, p: Parameters, rate: float = RATE) -> None:
        self.p, self.rate, self.steps, self.windows = {name: w.copy() for name, w in p.items()}, rate, 0, 0
        self.first, self.second = ({name: np.zeros_like(w) for name, w in p.items()} for _ in range(2))

    def learn(self, windows: np.ndarray, passes: int = 1) -> None:
        """Go ``passes`` times through windows of ``WINDOW + 1`` classes, each time in another order."""
        self.windows += len(windows)
        for _ in range(passes):
            order = np.random.default_rng(self.steps).permutation(len(windows))
            for start in range(0, len(order), STEP_WINDOWS):
                self.steps += 1
                rate = np.float32(self.rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps))
                for name, slope in slopes(self.p, windows[order[start : start + STEP_WINDOWS]]).items():
                    first, second = self.first[name], self.second[name]
                    first += np.float32(0.1) * (slope - first)
                    second += np.float32(0.01) * (slope * slope - second)
                    self.p[name] -= rate * first / (np.sqrt(second) + np.float32(1e-8))


def packed(p: Parameters) -> np.ndarray:
    return np.concatenate([p[name].ravel() for name in sorted(p)])


def unpacked(values: np.ndarray, like: Parameters) -> Parameters:
    """The opposite of ``packed``, with the shapes of the model ``like``."""
    names = sorted(like)
    parts = np.split(values.astype(np.float32), np.cumsum([like[name].size for name in names])[:-1])
    return {name: part.reshape(like[name].shape) for name, part in zip(names, parts, strict=True)}


def training_windows(classes: np.ndarray, sizes: np.ndarray, text: np.ndarray, window: np.ndarray) -> np.ndarray:
    """``WINDOW + 1`` classes for each given text and number of a window in it, from the last class of the window before.

    Texts end with class 0, which also stands before them and fills up their last window.
    """
    at = (window * WINDOW - 1)[:, None] + np.arange(WINDOW + 1)
    inside = (at >= 0) & (at < sizes[text][:, None])
    at += (np.cumsum(sizes) - sizes)[text][:, None]
    return np.where(inside, classes[np.clip(at, 0, max(0, len(classes) - 1))], 0)


def numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts with so many windows each, the text of every window and its number there."""
    text = np.repeat(np.arange(len(counts)), counts)
    return text, np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)


def trained(windows: DataFrame, p: Parameters) -> Parameters:
    """Fit the model to ``windows`` (``key``, ``classes``), which the key deals out to rounds and learners.

    A corpus with few windows is gone through several times.  The result depends on the
    windows alone, not on how they are stored or which executors are lost.
    """
    spark, n = windows.sparkSession, windows.count()
    if not n:
        return p
    learners = -(-n // (ROUNDS * LEARNER_WINDOWS))
    passes = -(-LEAST_STEPS * STEP_WINDOWS * learners * ROUNDS // n)

    for turn in range(ROUNDS):
        model = shipped(spark, p)
        rate = RATE * (1 - turn / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learner = Learner(model.value, rate)
            for batch in batches:
                if batch.num_rows:
                    flat = np.frombuffer(b"".join(batch["classes"].to_pylist()), np.uint16)
                    learner.learn(flat.reshape(-1, WINDOW + 1).astype(np.int64), passes)
            if learner.windows:
                values = packed(learner.p).astype(np.float64) * learner.windows
                yield pa.record_batch({"n": pa.array([learner.windows]), "sums": pa.array([values.tobytes()])})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total = 0, 0
            for batch in batches:
                n += sum(batch["n"].to_pylist())
                total = sum((np.frombuffer(x.as_buffer(), np.float64) for x in batch["sums"]), total)
            if n:
                yield pa.record_batch({"n": pa.array([n]), "sums": pa.array([total.tobytes()])})

        dealt = windows.where(F.pmod("key", F.lit(ROUNDS)) == turn).repartition(learners, F.shiftright("key", 8))
        copies = dealt.sortWithinPartitions("key", "classes").mapInArrow(learn, "n long, sums binary")
        # Copies are added up in a few tasks, so that the driver gets the same number of them from any corpus.
        found = copies.repartition(8).mapInArrow(add, "n long, sums binary").collect()
        if found:
            p = unpacked(sum(np.frombuffer(row.sums, np.float64) for row in found) / sum(row.n for row in found), p)
    return p


def class_scores(p: Parameters, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log probability of the class of every subword, given those before it in its text; class 0 stands before a text."""
    new = WINDOW - CONTEXT
    text, window = numbered(-(-sizes // new))
    begins = (np.cumsum(sizes) - sizes)[text]
    # Where each window's targets begin in its text; the first window has no context before the start.
    starts = np.where(window == 0, 0, window * new - CONTEXT)
    before = np.concatenate([[0], classes[:-1]])
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    found = np.zeros(len(classes), np.float32)
    for k in range(0, len(text), 512):
        part = slice(k, k + 512)
        at = starts[part, None] + np.arange(WINDOW)
        scored = (at >= (window[part] * new)[:, None]) & (at < np.minimum((window[part] + 1) * new, sizes[text[part]])[:, None])
        at += begins[part, None]
        hidden = attend(p, before[np.minimum(at, len(classes) - 1)])[0]
        at = at[scored]
        found[at] = log_probabilities(p, hidden[scored], classes[at])
    return found


def score_texts(docs: DataFrame, ranks_path: str, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens`` and three scores of every row.

    Tokens are what stands between ASCII white space, A to Z in lower case, and an end.
    Documents whose crc32 of the id leaves 2 when divided by 7 are held out; the others are
    the corpus that counts and model come from.  ``base_score`` is the log10 probability by
    token counts, with one added to each.  ``model_score`` is that of the attention model
    alone, and ``score`` that of the model averaged with the shares of words.

    A null text counts as empty and is an end alone; a null id is not held out.  Repeated rows
    each keep a row.  An empty table gives an empty result.  Columns other than ``doc_id`` and
    ``text`` are not read.
    """
    spark = docs.sparkSession
    lines = (line.split() for line in Path(ranks_path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    end_id, n_ids = len(ranks), len(ranks) + 1
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    corpus = docs.where("not held_out")
    set_aside = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ASIDE)) == 0

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("words", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            ids = [array("i", encoding.encode_ordinary(" " + word)).tobytes() for word in batch["word"].to_pylist()]
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    words = saved(word_counts(corpus, lambda texts: chunks_of(texts, lower=True)).mapInArrow(encode_words, "word string, n long, ids binary"), "words")
    n_docs = corpus.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + n_docs, distinct + (n_docs > 0)

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_ids)
        for batch in batches:
            ids = batch["ids"].to_pylist()
            found += np.bincount(np.frombuffer(b"".join(ids), "<i4"), np.repeat(batch["n"].to_numpy(), [len(x) // 4 for x in ids]), n_ids)
        some = np.flatnonzero(found)
        yield pa.record_batch({"id": pa.array(some), "n": pa.array(found[some].astype(np.int64))})

    counted = words.mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(n_ids)
    counts[counted["id"].to_numpy()] += counted["n"].to_numpy()
    counts[end_id] += n_docs
    # Class 0 is the end.  The most frequent subwords get a class each, the others share the last ones.
    order = np.argsort(-np.where(np.arange(n_ids) == end_id, np.inf, counts), kind="stable")
    own = CLASSES - SHARED
    class_of = np.empty(n_ids, np.int64)
    class_of[order] = np.where(np.arange(n_ids) < own, np.arange(n_ids), own + np.arange(n_ids) % SHARED)
    of_class = np.bincount(class_of, counts, CLASSES) + 1e-9
    within = np.log(counts / of_class[class_of])

    top = frequent_words(words, frequent).toArrow()
    top_ids = column(top, "ids")
    known = shipped(spark, (
        KnownWords(column(top, "word")), column(top, "n").to_numpy(), np.frombuffer(b"".join(top_ids.to_pylist()), np.int32),
        pc.binary_length(top_ids).to_numpy().astype(np.int64) // 4,
    ))

    def subwords_of(texts: pa.Array, encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of each text, their codes, the words, each one's count (-1 if it is not frequent) and subwords, and all subwords.

        The end of a text is a token with the last code.  Only words that are not frequent are encoded here.
        """
        table, n, known_ids, known_lengths = known.value
        sizes, codes, words = chunks_of(texts, lower=True)
        codes = np.insert(codes.astype(np.int64), np.cumsum(sizes), len(words))
        at = table.find(words)
        others = [encoding.encode_ordinary(" " + word) for word in words.filter(pa.array(at < 0)).to_pylist()] + [[end_id]]
        ids = np.concatenate([known_ids, np.fromiter(chain.from_iterable(others), np.int32)])
        all_lengths = np.concatenate([known_lengths, np.fromiter(map(len, others), np.int64, len(others))])
        at = np.append(at, -1)
        count = np.append(n, -1)[at]
        count[-1] = n_docs
        at[at < 0] = len(n) + np.arange(len(others))
        lengths = all_lengths[at]
        begins = (np.cumsum(all_lengths) - all_lengths)[at]
        return sizes + 1, codes, words, count, lengths, gathered(ids, begins[codes], lengths[codes])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("words", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={})
        for batch in slices(batches, 500):
            sizes, codes, _, _, lengths, flat = subwords_of(batch["text"], encoding)
            sizes = sums(lengths[codes], sizes)
            text, window = numbered(-(-sizes // WINDOW))
            # Copies of a text have other ids, so their windows are dealt to different learners.
            doc = mixed(batch["doc_id"].fill_null(0).to_numpy().astype(np.uint64) + sizes.astype(np.uint64))
            key = (mixed(doc[text] + window.astype(np.uint64)) >> np.uint64(8)).astype(np.int64)
            windows = training_windows(class_of[flat], sizes, text, window).astype(np.uint16)
            yield pa.record_batch({"key": pa.array(key), "classes": pa.array([row.tobytes() for row in windows], pa.binary())})

    windows = saved(corpus.where(~set_aside).select("doc_id", "text").mapInArrow(cut, "key long, classes binary"), "training-windows")
    model_fit = shipped(spark, trained(windows, untrained(of_class / of_class.sum())))
    log_share = lambda c: np.log10((c + 1) / (total + distinct + 1))

    def scored(docs: DataFrame, weights: tuple[float, ...], own: int = 0) -> DataFrame:
        """Counts, base score and one score for each weight of the words' shares, without ``own`` occurrences of each word."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoding = tiktoken.Encoding("words", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={})
            for batch in slices(batches, 500):
                sizes, codes, words, count, lengths, flat = subwords_of(batch["text"], encoding)
                model = sums(class_scores(model_fit.value, class_of[flat], sums(lengths[codes], sizes)) + within[flat], lengths[codes])
                rare = (count < 0)[codes]
                count = np.maximum(count, 0)
                ends = np.concatenate([[0], np.cumsum(sums(rare, sizes))])
                parts = [words.take(pa.array(codes[rare])), pa.array(model[rare])]
                scores = []
                for weight in weights:
                    share = np.log(np.maximum((count - own) * weight / max(total - own, 1), 1e-300))[codes]
                    scores.append(sums(np.where(rare, 0, np.logaddexp(model + np.log(1 - weight), share)), sizes) / np.log(10))
                yield pa.record_batch({
                    "row": batch["row"], "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": pa.array(sizes),
                    "n_known": pa.array(sums((count > 0)[codes], sizes)),
                    "base": pa.array(sums(np.where(rare, 0, log_share(count)[codes]), sizes)),
                    **{f"score_{k}": pa.array(score) for k, score in enumerate(scores)},
                    "words": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["word", "model"])),
                })

        names = [f"score_{k}" for k in range(len(weights))]
        fields = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
        fields += "".join(f"{name} double, " for name in names) + "words array<struct<word: string, model: double>>"
        rows = saved(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, fields), "text-scores")
        # Counts and shares of the words that are not frequent.
        c = F.coalesce("n", F.lit(0))

        def averaged(weight: float):
            model, share = F.col("model") + math.log(1 - weight), F.log((c - own) * weight / float(max(total - own, 1)))
            both = F.greatest(model, share) + F.log1p(F.exp(-F.abs(model - share)))
            return F.when((c > own) & F.lit(weight > 0), both).otherwise(model) / math.log(10)

        rare = rows.select("row", F.inline("words")).join(words.select("word", "n"), "word", "left").groupBy("row").agg(
            F.sum((c > 0).cast("long")).alias("known"), F.sum(F.log10((c + 1) / F.lit(float(total + distinct + 1)))).alias("rare"),
            *(F.sum(averaged(weight)).alias(f"rare_{name}") for name, weight in zip(names, weights, strict=True)),
        )
        both = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
        return rows.join(rare, "row", "left").select(
            "doc_id", "held_out", "n_tokens", both("n_known", "known"), both("base", "rare"), *(both(name, f"rare_{name}") for name in names)
        )

    # The words of these texts are among the counts, so one occurrence of each is taken off.
    fits = scored(corpus.where(set_aside), WEIGHTS, own=1).agg(*(F.sum(f"score_{k}") for k in range(len(WEIGHTS)))).first()
    weight = max(zip(fits, WEIGHTS, strict=True))[1] if fits[0] is not None else 0.5
    return scored(docs, (weight, 0.0)).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), F.col("score_0").alias("score"), F.col("score_1").alias("model_score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents`` over the 50k byte-level subwords in ``TOKENIZER_DIR``."""
    return score_texts(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
