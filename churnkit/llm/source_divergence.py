"""How far the sources of each language differ in their words, and by which words.

A source that differs from all others may be spam, machine output or another language under a
wrong label.  Documents become sparse vectors of exact term counts.  Per source, the vectors
are summed, and the documents that hold a term are counted.  Each language has a vocabulary of
its own, of any size: the terms that at least ``MIN_DOCS`` of its documents hold.

Sources are compared by the smoothed shares of all kept terms.  Most sources lack most terms,
so a pair is first valued as if both lacked all of them.  Then it is corrected for the terms
that one source has, by the number of terms with the same count, and last for those that both have.

Everything is exact: counts and shares are integers.  Vocabularies stay in tables, as they grow
with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.words import Coded, chunks_of, gathered, saved, slices, sums
from churnkit.sources.tables import read_table

#: Documents of a language that must hold a term, for it to count.
MIN_DOCS = 10
#: Terms reported per source.
TOP_TERMS = 10
#: What stands between terms: every ASCII character that is no letter.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

PAIR = ["lang", "source", "other"]


def terms_of(texts: pa.Array) -> Coded:
    """Cut texts into terms, A to Z in lower case; null texts have none."""
    sizes, codes, chunks = chunks_of(texts, lower=True)
    parts = pc.split_pattern_regex(chunks, BETWEEN_TERMS)
    terms = parts.flatten().dictionary_encode()
    held = pc.not_equal(terms.dictionary, "").to_numpy(zero_copy_only=False)[terms.indices.to_numpy()]
    counts = sums(held, pc.list_value_length(parts).to_numpy())
    flat = gathered(terms.indices.to_numpy()[held], (np.cumsum(counts) - counts)[codes], counts[codes])
    return sums(counts[codes], sizes), flat, terms.dictionary


def summed_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn documents into sparse vectors of term counts, and sum those of each source."""
    for batch in slices(batches):
        sizes, codes, terms = terms_of(batch["text"])
        langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        width = max(1, len(terms))
        cells, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes) * width + codes, return_counts=True)
        cells, at = np.unique(group[cells // width] * width + cells % width, return_inverse=True)
        lang, source = np.divmod(cells // width, max(1, len(sources.dictionary)))
        yield pa.record_batch({
            "lang": langs.dictionary.take(pa.array(lang)),
            "source": sources.dictionary.take(pa.array(source)),
            "term": terms.take(pa.array(cells % width)),
            "n": pa.array(np.bincount(at, counts, len(cells)).astype(np.int64)),
            "docs": pa.array(np.bincount(at, minlength=len(cells)).astype(np.int64)),
        })


def share(count: Column, total: Column, kinds: Column) -> Column:
    """1 + floor(10^9 (count + 2) / (total + 2 kinds)), by long division in steps that fit 64 bits."""
    rest, of, digits = count + 2, total + 2 * kinds, F.lit(0)
    for _ in range(3):
        step = F.call_function("div", rest * 1000, of)
        digits, rest = digits * 1000 + step, rest * 1000 % of
    return digits + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_sources(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``value`` of each two sources of a language, both ways round.

    ``groups`` has one row per language and source, with the share ``p0`` of terms that the
    source lacks.  ``terms`` has the share ``p`` of each term that it has.
    """
    others = groups.select("lang", F.col("source").alias("other"), F.col("p0").alias("q0"))
    pairs = groups.join(others, "lang").where("source <> other")
    both_lack = distance(F.col("p0"), F.col("q0"))
    alike = terms.groupBy("lang", "source", "p", "p0").agg(F.count("*").alias("same"))
    one_has = (
        alike.join(others, "lang").where("source <> other")
        .groupBy(PAIR).agg(F.sum(F.col("same") * (distance(F.col("p"), F.col("q0")) - both_lack)).alias("one_has"))
    )
    others = terms.select("lang", "term", F.col("source").alias("other"), F.col("p").alias("q"), F.col("p0").alias("q0"))
    shared = terms.join(others, ["lang", "term"]).where("source < other")
    correction = distance(F.col("p"), F.col("q")) - distance(F.col("p"), F.col("q0")) - distance(F.col("p0"), F.col("q")) + both_lack
    both_have = shared.groupBy(PAIR).agg(F.sum(correction).alias("both_have"))
    ways = lambda df: df.union(df.select("lang", "other", "source", df.columns[-1]))
    first = ways(one_has).groupBy(PAIR).agg(F.sum("one_has").alias("one_has"))
    value = F.col("kinds") * both_lack + F.coalesce("one_has", F.lit(0)) + F.coalesce("both_have", F.lit(0))
    return pairs.join(first, PAIR, "left").join(ways(both_have), PAIR, "left").select(
        "lang", "source", F.col("other").alias("item"), F.when(F.col("kinds") > 0, value).otherwise(0).alias("value")
    )


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rows ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every language and source of ``docs``.

    Part ``pair`` gives the distance to each other source of the language.  Part ``term`` gives the
    ``top_terms`` terms by which the source lies farthest above its language.  Ranks start at 1
    with the greatest value; ties go to the item that comes first by its bytes.

    Null texts, languages and sources count as empty ones.  A source without kept terms is
    compared all the same; in a language without kept terms all distances are 0.  A source that is
    alone in its language has no ``pair`` rows.  An empty table gives an empty result.  Columns
    other than ``text``, ``lang`` and ``source`` are not read.
    """
    filled = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("text", "lang", "source")])
    counts = saved(
        filled.mapInArrow(summed_vectors, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "source-counts",
    )
    of_lang = Window.partitionBy("lang", "term")
    kept = saved(
        counts.select("lang", "source", "term", "n", F.sum("n").over(of_lang).alias("in_lang"), F.sum("docs").over(of_lang).alias("docs"))
        .where(F.col("docs") >= min_docs).drop("docs"),
        "source-terms",
    )
    sizes = kept.groupBy("lang").agg(F.countDistinct("term").alias("kinds"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = saved(
        filled.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna(0, ["kinds", "lang_total", "total"])
        .withColumn("p0", F.when(F.col("kinds") > 0, share(zero, F.col("total"), F.col("kinds"))).otherwise(1)),
        "source-totals",
    )
    terms = saved(
        kept.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "p0",
            share(F.col("n"), F.col("total"), F.col("kinds")).alias("p"),
            share(F.col("in_lang"), F.col("lang_total"), F.col("kinds")).alias("of_lang"),
        ),
        "source-shares",
    )
    above = terms.where("p > of_lang").select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("of_lang")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", place]
    pairs = compare_sources(groups, terms).select(columns("pair"))
    return pairs.unionByName(above.select(columns("term")).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all ``documents`` differ from each other and from their language."""
    return audit_sources(read_table(spark, root, "documents"))
