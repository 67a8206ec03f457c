"""Quality of documents, from what they look like and from where they come.

A classifier gives the evidence of a document's own text.  The documents of a site say how
good the site is, and those of a section within it how good the section is.  Few documents
say little, so a section's share of good documents is drawn towards its site's share, and a
site's towards the share of all documents.  How strongly follows from how much the shares
really differ (empirical Bayes).  The share then serves as the prior of the documents there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.words import chunks_of, saved, slices, sums
from churnkit.sources.tables import read_table

#: Labelled documents that the text classifier learns from at most.
TRAINING_DOCS = 20_000
#: Least probability of good quality of a document that is kept.
LEAST_QUALITY = 0.5
#: Columns that name a document's site, and its section within the site.
SITE, SECTION = "source", "lang"


def features_of(texts: pa.Array) -> np.ndarray:
    """How each text looks: shares of repeats, capitals, marks and the like, with their roots and squares."""
    sizes, codes, words = chunks_of(texts)
    n = np.maximum(sizes, 1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    count = lambda pattern: pc.count_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    marks = count(r"[^\pL\pN]")
    characters = np.maximum(1, sums(length[codes], sizes))
    again = np.zeros(len(codes), np.int64)
    again[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    distinct = np.bincount(np.unique(text * (len(words) + 1) + codes) // (len(words) + 1), minlength=len(sizes))
    shares = np.column_stack([
        sums(again, sizes) / n,
        distinct / n,
        *(sums(of_word[codes], sizes) / characters for of_word in (count(r"\p{Lu}"), count(r"\pN"), marks)),
        *(sums(of_word[codes], sizes) / n for of_word in ((length == 1) & (marks == 1), marks > 1, length > 20)),
        np.minimum(1, np.log1p(sizes) / 12),
    ])
    return np.hstack([np.ones((len(sizes), 1)), shares, shares**2, np.sqrt(shares)])


def fit(features: np.ndarray, good: np.ndarray, shrink: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression in which good and bad texts count alike, by Newton's method."""
    share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (p - good)) + shrink * weights
        bend = (features * (share * p * (1 - p))[:, None]).T @ features + shrink * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def fit_text_classifier(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> np.ndarray | None:
    """The text classifier's weights, from at most ``training_docs`` labelled documents.

    If more are labelled, those with the smallest hashes of their ids are taken.  Without
    both good and bad ones there is no classifier.
    """
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = saved(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs), "training-labels")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = features_of(batch["text"]).tolist()
            yield pa.record_batch({"quality": batch["quality"], "features": pa.array(rows, pa.list_(pa.float64()))})

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")  # training_docs rows at most
    rows = texts.mapInArrow(measure, "quality int, features array<double>").limit(training_docs).toArrow()
    good = rows["quality"].to_numpy() > 0
    if good.all() or not good.any():
        return None
    return fit(np.array(rows["features"].to_pylist()), good)


def evidence(weights: np.ndarray | None) -> Column:
    """Log odds of good quality by the column ``text`` alone, as if as many texts were good as bad."""
    if weights is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices(iter([pa.record_batch({"text": texts})]))
        return pa.array(np.concatenate([np.zeros(0), *(np.clip(features_of(part["text"]) @ weights, -20, 20) for part in parts)]))

    return score("text")


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def probability(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def shrunk_shares(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``share``: the share of good documents of each group, drawn towards the share ``above`` it.

    ``groups`` has ``n`` documents and ``good``, the sum of their probabilities.  The share
    above counts as much as a number of documents that follows from how far the groups'
    shares lie apart beyond what chance explains.
    """
    apart = F.pow(F.col("good") / F.col("n") - F.col("above"), 2)
    chance = F.col("above") * (1 - F.col("above"))
    found = groups.agg(F.sum(F.col("n") * apart), F.sum(chance), F.sum("n"), F.sum(F.col("n") * chance)).first()
    spread, expected, n, weighted = (float(x or 0) for x in found)
    between = max(spread - expected, 1e-6 * max(n, 1))
    strength = min(1e6, max(1.0, weighted / between))
    share = (F.col("good") + strength * F.col("above")) / (F.col("n") + strength)
    return groups.select(*keys, share.alias("share"))


def section_shares(docs: DataFrame, weights: np.ndarray | None, share: float) -> DataFrame:
    """``_site``, ``_section`` and the posterior ``_share`` of good documents in each section of ``docs``."""
    good = probability(evidence(weights) + float(np.log(share / (1 - share))))
    sections = saved(
        docs.select(F.col(SITE).alias("_site"), F.col(SECTION).alias("_section"), good.alias("good"))
        .groupBy("_site", "_section").agg(F.count("*").alias("n"), F.sum("good").alias("good")),
        "sections",
    )
    sites = sections.groupBy("_site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("above", F.lit(share))
    sites = shrunk_shares(sites, ["_site"]).select(F.col("_site").alias("_of"), F.col("share").alias("above"))
    sections = sections.join(sites, F.col("_site").eqNullSafe(F.col("_of")))
    return saved(shrunk_shares(sections, ["_site", "_section"]).withColumnRenamed("share", "_share"), "section-shares")


def judged(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``docs`` with ``_quality``, the probability that a document is good, and ``_share``, that of its section.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good).  Labels with a null count for
    nothing, and of several for one document the lowest counts.  Without good and bad labels
    the texts give no evidence, and all documents get the labels' share, or 1/2.

    A null text counts as empty.  Null sites and sections are a site and a section like any
    other.  Every row is kept as it is, repeated ones too.
    """
    n, good = labels.where("doc_id is not null").agg(F.count("quality"), F.sum((F.col("quality") > 0).cast("int"))).first()
    share = ((good or 0) + 1) / (n + 2)
    weights = fit_text_classifier(docs, labels, training_docs)
    shares = section_shares(docs, weights, share)
    own = docs.withColumn("_evidence", evidence(weights))
    same = own[SITE].eqNullSafe(shares["_site"]) & own[SECTION].eqNullSafe(shares["_section"])
    joined = own.join(shares, same, "left").withColumn("_quality", probability(F.col("_evidence") + log_odds(F.col("_share"))))
    return joined.select(*(own[c] for c in docs.columns), "_quality", "_share")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = LEAST_QUALITY) -> DataFrame:
    """The rows of ``docs``, all columns included, that are good with a probability of at least ``least``."""
    return judged(docs, labels).where(F.col("_quality") >= least).drop("_quality", "_share")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``quality``, ``section_share`` and ``kept`` for all ``documents``, learnt from ``labels``."""
    documents = judged(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return documents.select(
        "doc_id", F.col("_quality").alias("quality"), F.col("_share").alias("section_share"),
        (F.col("_quality") >= LEAST_QUALITY).alias("kept"),
    )
