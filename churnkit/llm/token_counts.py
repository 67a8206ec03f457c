"""Token counts of whole documents without building their token ids.

The corpus is cut into pre-tokens.  Each distinct pre-token is encoded once, to learn how
many pieces it has.  A document's token count is then the sum of its pre-token frequencies
times those piece counts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnkit.llm.words import (
    FREQUENT, KnownWords, column, frequent_words, pretokens_of, saved, shipped, slices, sums, word_counts,
)
from churnkit.sources.tables import read_table

#: Tokens that fit the context window that documents are checked against.
CONTEXT_TOKENS = 1024


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS, frequent: int = FREQUENT
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    ``vocabulary`` is the JSON file of a byte-level BPE tokenizer.  Strings of its special
    tokens inside a text count as one token each, as the tokenizers library has it.

    A null text counts as empty: no bytes, no tokens.  Repeated rows and repeated or null
    ``doc_id`` values each keep a row of their own.  An empty table gives an empty result.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    model = Path(vocabulary).read_text(encoding="utf-8")
    split = partial(pretokens_of, specials=tuple(token["content"] for token in json.loads(model)["added_tokens"]))

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread would keep memory
        tokenizer = Tokenizer.from_str(model)
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch["word"].to_pylist(), add_special_tokens=False)
            yield batch.append_column("pieces", pa.array([len(e) for e in encoded], pa.int64()))

    top = frequent_words(saved(word_counts(docs, split), "pretokens"), frequent)
    top = top.mapInArrow(count_pieces, "word string, n long, pieces long").toArrow().combine_chunks()
    known = shipped(docs.sparkSession, (KnownWords(column(top, "word")), column(top, "pieces").to_numpy()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pieces = known.value
        for batch in slices(batches):
            sizes, codes, words = split(batch["text"])
            at = table.find(words)
            tokens = np.where(at < 0, 0, np.append(pieces, 0)[at])
            unknown = (at < 0)[codes]
            rare = pa.DictionaryArray.from_arrays(pa.array(codes[unknown]), words).cast(pa.string())
            ends = np.concatenate([[0], np.cumsum(sums(unknown, sizes))])
            yield pa.record_batch({
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64()),
                "tokens": pa.array(sums(tokens[codes], sizes)),
                "words": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare),
            })

    frequencies = saved(
        docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
        .mapInArrow(measure, "row long, doc_id long, n_bytes long, tokens long, words array<string>"),
        "pretoken-frequencies",
    )
    known.destroy()
    rare = (
        frequencies.select("row", F.explode("words").alias("word"))
        .groupBy("word").agg(F.collect_list("row").alias("rows"))  # fewer than a frequent word has
        .mapInArrow(count_pieces, "word string, rows array<long>, pieces long")
        .select(F.explode("rows").alias("row"), "pieces")
        .groupBy("row").agg(F.sum("pieces").alias("rare_tokens"))
    )
    n_tokens = F.col("tokens") + F.coalesce("rare_tokens", F.lit(0))
    return frequencies.join(rare, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all ``documents`` under the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, root, "documents"), vocabulary)
