"""Byte-level BPE encoding and decoding of whole documents.

Each distinct word of the corpus is encoded once.  The ids of the most frequent words go to
every task.  The other words of a text are exploded with their positions and grouped by
word; their ids then return to the text and fill its gaps.  Decoding looks up the bytes of
each id in the vocabulary's table, which has one row per id.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.words import (
    FREQUENT, PRETOKEN, KnownWords, column, frequent_words, gathered, pretokens_of, saved, shipped, slices, sums, word_counts,
)
from churnkit.sources.tables import read_table


def read_ranks(path: str) -> dict[bytes, int]:
    """The id of each token's bytes, from a file with one base64 token and its rank a line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: dict[bytes, int], frequent: int = FREQUENT) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids as little-endian 4-byte numbers) for every row of ``docs``.

    Every match of the split pattern is encoded on its own and special tokens do not occur,
    as in the tiktoken library's ordinary encoding.

    A null text counts as empty and has no ids.  Repeated rows, and rows that share a
    ``doc_id`` or have none, each keep a row of their own.  An empty table gives an empty
    result.  Columns other than ``doc_id`` and ``text`` are not read.
    """

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("words", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            ids = [array("i", encoding.encode_ordinary(word)).tobytes() for word in batch["word"].to_pylist()]
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    top = frequent_words(saved(word_counts(docs, pretokens_of), "pretokens"), frequent)
    top = top.mapInArrow(encode_words, "word string, n long, ids binary").toArrow().combine_chunks()
    known = shipped(docs.sparkSession, (KnownWords(column(top, "word")), *flat_ids(column(top, "ids"))))

    def find_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, codes, words = pretokens_of(batch["text"])
            unknown = (known.value[0].find(words) < 0)[codes]
            found = pa.array(codes[unknown])
            position = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keys = text_keys(batch["text"]).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)[unknown]))
            yield pa.record_batch({
                "key": keys, "position": pa.array(position[unknown], pa.int32()), "word": words.take(found),
            })

    gaps = saved(
        docs.select("text").mapInArrow(find_rare, "key binary, position int, word string")
        .groupBy("word").agg(F.collect_list(F.struct("key", "position")).alias("places"))  # fewer than a frequent word has
        .mapInArrow(encode_words, "word string, places array<struct<key binary, position int>>, ids binary")
        .select(F.explode("places").alias("place"), "ids")
        .groupBy("place.key")
        # Texts that occur again name the same gaps again.
        .agg(F.array_sort(F.collect_set(F.struct("place.position", "ids"))).alias("gaps"))
        .select("key", F.col("gaps.ids").alias("gaps")),
        "rare-word-ids",
    )

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in slices(batches):
            packed = [compress((text or "").encode()) for text in batch["text"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "key": text_keys(batch["text"]), "packed": pa.array(packed, pa.binary()),
            })

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        table, starts, lengths, flat = known.value
        for batch in slices(batches):
            texts = pa.array([expand(packed) for packed in batch["packed"].to_pylist()], pa.binary()).cast(pa.string())
            sizes, codes, words = pretokens_of(texts)
            at = table.find(words)[codes]
            gap_starts, gap_lengths, gap_ids = flat_ids(batch["gaps"].flatten())
            start, length = np.append(starts, 0)[at], np.append(lengths, 0)[at]
            start[at < 0], length[at < 0] = gap_starts + len(flat), gap_lengths
            ids = gathered(np.concatenate([flat, gap_ids]), start, length)
            ends = 4 * np.concatenate([[0], np.cumsum(sums(length, sizes))])
            encoded = pa.Array.from_buffers(
                pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": encoded.cast(pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(shrink, "doc_id long, key binary, packed binary")
    return texts.join(gaps, "key", "left").select("doc_id", "packed", "gaps").mapInArrow(assemble, "doc_id long, ids binary")


def flat_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the ids of each row start, how many there are, and the ids of all rows."""
    lengths = pc.binary_length(ids).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    return np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(ids.to_pylist()), "<i4")


def text_keys(texts: pa.Array) -> pa.Array:
    """Keys of 16 bytes that only equal texts share."""
    digest = partial(hashlib.blake2b, digest_size=16)
    return pa.array([digest((text or "").encode()).digest() for text in texts.to_pylist()], pa.binary())


def digests(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode the ``ids`` of each row and return ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The first digest is of the decimal ids joined by one space, the second of the decoded bytes.
    """
    size = max(ranks.values(), default=-1) + 1

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = [b""] * size
        for token, rank in ranks.items():
            token_bytes[rank] = token
        numbers = [b"%d" % rank for rank in range(size)]
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in slices(batches, 500):
            ids = [np.frombuffer(x, "<i4").tolist() for x in batch["ids"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_sha256": pa.array(sha(b" ".join(map(numbers.__getitem__, x))) for x in ids),
                "decoded_sha256": pa.array(sha(b"".join(map(token_bytes.__getitem__, x))) for x in ids),
            })

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_document_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all ``documents`` by the 50k byte-level ranks in ``TOKENIZER_DIR``."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return digests(encode(read_table(spark, root, "documents"), ranks), ranks)
