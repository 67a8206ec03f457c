"""Packing documents into training sequences of a fixed length, with little padding.

Documents become token ids and are cut into pieces no longer than a sequence.  How many
pieces there are of each length is a table of at most ``capacity`` rows, however large the
corpus is.  The packing is planned on that histogram alone: the longest lengths are placed
first, each on the sequences that are filled least so far.  Equally filled sequences are
handled together, as a range of sequence numbers.  Every piece then finds its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnkit.llm.words import chunks_of, gathered, saved, shipped, slices, sums
from churnkit.sources.tables import read_table

#: Tokens that a training sequence holds.
SEQUENCE_TOKENS = 4096
#: Chunks that a task remembers the ids of before it starts anew.
REMEMBERED = 500_000
#: Chunks that are encoded at once, as the tokenizer takes some hundred bytes for each.
LEARNT_AT_ONCE = 10_000
#: Id that ends each document.
END_ID = 2

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class ChunkIds(dict):
    """Token ids of texts, with those of each chunk between ASCII white space encoded when first met.

    Only for vocabularies that drop white space, mark the last token of each word by
    ``</w>``, and never let a token span white space, or a letter and a mark after it.
    """

    def __init__(self, model: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread would keep memory
        self._tokenizer = Tokenizer.from_str(model)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids; null texts have none."""
        if len(self) >= REMEMBERED:
            self.clear()
        # Marks behind a word are tokens of their own, but for those behind İ: in lower case it ends with a mark itself.
        marked = pc.replace_substring_regex(texts.fill_null(""), r"([^\PLİ])([.,;:!?]+)(\s|$)", r"\1 \2\3")
        sizes, codes, chunks = chunks_of(marked)
        chunks = chunks.to_pylist()
        new = [chunk for chunk in chunks if chunk not in self]
        for k in range(0, len(new), LEARNT_AT_ONCE):
            self._learn(new[k : k + LEARNT_AT_ONCE])
        known = list(map(self.__getitem__, chunks))
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(lengths) - lengths
        ids = gathered(np.frombuffer(b"".join(known), "<u4"), starts[codes], lengths[codes])
        return sums(lengths[codes], sizes), ids

    def _learn(self, chunks: list[str]) -> None:
        # Chunks of letters are one word each, so that many can be encoded as one text.
        words = [chunk for chunk in chunks if chunk.lower().isalpha()]
        encoded = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(encoded.ids, "<u4")
        ends = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist() if words else []
        data = ids.tobytes()
        self.update(zip(words, (data[start:end] for start, end in zip([0, *ends], ends)), strict=True))
        others = [chunk for chunk in chunks if chunk not in self]
        encoded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.update(zip(others, (array("I", e.ids).tobytes() for e in encoded), strict=True))


@cache
def chunk_ids(model: str) -> ChunkIds:
    """The tokenizer of this Python worker, with the chunks that its task has met."""
    return ChunkIds(model)


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: as many whole sequences as it fills, then the rest.

    ``vocabulary`` is the JSON file of a BPE tokenizer that drops white space.
    """
    model = Path(vocabulary).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = chunk_ids(model)
        for batch in slices(batches, 2_000):
            source, starts, lengths, sums, totals = [], [], [], [], []
            sizes, ids = known.ids(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            first = 0
            for row, total in enumerate((sizes + 1).tolist()):
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    source.append(row)
                    starts.append(start)
                    lengths.append(length)
                    sums.append(zlib.crc32(ids[first + start : first + start + length]))
                    totals.append(total)
                first += total
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(source, pa.int64())),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
                "doc_tokens": pa.array(totals, pa.int64()),
            })
        known.clear()  # the worker may next do other work, which needs the memory

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def plan_places(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length, as (length, first rank, first sequence, offset).

    The piece with rank ``r`` of a length, counted from 0, belongs to the place with the
    greatest first rank not above ``r``, in sequence ``first sequence + r - first rank``.
    """
    places = []
    open_sequences: list[tuple[int, int, int]] = []  # (tokens used, first sequence, end), shortest first
    n_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_sequences and open_sequences[0][0] + length <= capacity:
                used, first, end = heapq.heappop(open_sequences)
                if end - first > left:
                    heapq.heappush(open_sequences, (used, first + left, end))
                    end = first + left
            else:  # as many new sequences as it takes if each is filled with this length
                used, first, end = 0, n_sequences, n_sequences - -left // (capacity // length)
                n_sequences = end
            places.append((length, rank, first, used))
            rank += end - first
            left -= end - first
            if used + length < capacity:
                heapq.heappush(open_sequences, (used + length, first, end))
    return places


def ranked(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add ``rank``, counted from 0, among the pieces of the same length.

    A length with n pieces is dealt over about sqrt(n) groups, so that neither a group nor
    the table of group sizes gathers a common length in one task.
    """
    groups = shipped(pieces.sparkSession, np.array([0, *(int(histogram.get(k, 0) ** 0.5) + 1 for k in range(1, max(histogram, default=0) + 1))]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spread = batch["spread"].to_numpy().view(np.uint64)
            group = spread % groups.value[batch["length"].to_numpy()].astype(np.uint64)
            yield batch.drop_columns(["spread"]).append_column("group", pa.array(group.astype(np.int64)))

    dealt = pieces.withColumn("spread", F.xxhash64("doc_id", "start", "ids_crc32", "doc_tokens", F.monotonically_increasing_id())).mapInArrow(
        deal, f"{PIECES}, group long"
    )
    dealt = saved(dealt, "dealt-pieces")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids_crc32")
    return (
        dealt.withColumn("within", F.row_number().over(within) - 1)
        .join(offsets, ["length", "group"])
        .withColumn("rank", F.col("before") + F.col("within"))
        .drop("group", "before", "within")
    )


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of each document: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.

    A document is its token ids followed by ``end_id``; each id lies in exactly one piece.
    The pieces of a sequence follow one another from offset 0 without gaps, and what they
    leave free of ``capacity`` is padding.

    A null text counts as empty and is its end alone.  Repeated rows, and rows that share a
    ``doc_id`` or have none, are packed one by one.  An empty table gives no pieces.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    pieces = saved(cut_pieces(docs, vocabulary, capacity, end_id), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = np.array(sorted(plan_places(histogram, capacity)), np.int64).reshape(-1, 4)
    plan = shipped(docs.sparkSession, places)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, first_sequence, offset = plan.value.T
        bound = np.searchsorted(length, np.arange(capacity + 2))  # where the places of each length begin
        for batch in batches:
            own, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.empty(len(own), np.int64)
            for value in np.unique(own):
                rows = own == value
                low, high = bound[value], bound[value + 1]
                at[rows] = low + np.searchsorted(first_rank[low:high], rank[rows], side="right") - 1
            yield pa.record_batch({
                **{name: batch[name] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")},
                "sequence_id": pa.array(first_sequence[at] + rank - first_rank[at]),
                "offset": pa.array(offset[at]),
            })

    return ranked(pieces, histogram).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed under the 49k word vocabulary in ``TOKENIZER_DIR``."""
    return pack(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
