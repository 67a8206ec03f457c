"""Splitting texts into words, and telling a corpus's frequent words from its rare ones.

A corpus has far too many distinct words to send to every task, and far too many word
occurrences to shuffle.  The operators that look words up therefore send the most frequent
ones to every task (at most ``FREQUENT`` of them, which cover nearly all occurrences).  Only
the occurrences of the other words are shuffled, grouped by word.  None of these groups is
large, as its word would be a frequent one.

Texts are handled as Arrow arrays: a split gives the number of words in each text, the codes
of all words in order, and the word of each code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.sources.tables import new_output_dir

#: Split pattern of the byte-level vocabularies. White space is spelt out, as libraries differ on what \s holds.
PRETOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Most words that are sent to every task: some 20 to 40 MB in each Python worker.
FREQUENT = 500_000
#: Texts that a task handles at once.
SLICE = 1_000
#: Bytes of text beyond which it takes fewer of them.
SLICE_BYTES = 8_000_000

#: Word counts of texts, the codes of their words in order, and the word of each code.
Coded = tuple[np.ndarray, np.ndarray, pa.Array]

_pretokens = regex.compile(PRETOKEN).findall


def _chunk_pretokens(chunk: str) -> list[str]:
    """The pre-tokens of a chunk with a single space before it."""
    if chunk.isalpha():
        return [" " + chunk]
    word, last = chunk[:-1], chunk[-1:]
    return [" " + word, last] if last in ".,;:!?" and word.isalpha() else _pretokens(" " + chunk)


def pretokens_of(texts: pa.Array, specials: tuple[str, ...] = ()) -> Coded:
    """Cut texts into the pre-tokens of a byte-level vocabulary; null texts have none.

    A pre-token never spans the gap between a word and a single space after it, so texts are
    cut at single spaces and each distinct chunk is matched once.  Texts with other runs of
    white space next to a space are matched as a whole.  ``specials`` are strings that the
    vocabulary treats as one token wherever they occur.
    """
    texts = texts.fill_null("")
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    chunks, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    inner = pc.and_(pc.equal(pc.utf8_trim_whitespace(chunks), chunks), pc.not_equal(chunks, ""))
    edge = ~inner.to_numpy(zero_copy_only=False)
    whole = (sums(edge[codes], sizes) > 0) & (sizes > 1)
    cut = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")").split if specials else lambda text: [text]
    for special in specials:
        whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)

    # Most chunks are plain words, which stay in Arrow; the others are matched here.
    plain = pc.ascii_is_alpha(chunks).to_numpy(zero_copy_only=False)
    others = chunks.filter(pa.array(~plain)).to_pylist()
    parts = [[] if at_edge else _chunk_pretokens(chunk) for chunk, at_edge in zip(others, edge[~plain].tolist(), strict=True)]
    firsts = chunks.take(pa.array(codes[starts])).to_pylist()
    for row, (first, as_one) in enumerate(zip(firsts, whole.tolist(), strict=True)):
        if as_one:
            pieces = enumerate(cut(texts[row].as_py()))
            parts.append([word for k, piece in pieces for word in ([piece] if k % 2 else _pretokens(piece))])
        else:  # there is no space before the first chunk
            parts.append(_pretokens(first))
    codes[starts] = len(chunks) + np.arange(len(texts))
    kept = np.repeat(~whole, sizes)
    kept[starts] = True
    codes, sizes = codes[kept], np.where(whole, 1, sizes)

    spaced = pc.binary_join_element_wise(" ", chunks.filter(pa.array(plain)), "")
    words = pa.concat_arrays([spaced, pa.array(chain.from_iterable(parts), pa.string())]).dictionary_encode()
    order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain), len(chunks) + np.arange(len(texts))])
    counts = np.concatenate([np.ones(len(spaced), np.int64), np.fromiter(map(len, parts), np.int64, len(parts))])
    lengths, begins = np.empty_like(counts), np.empty_like(counts)
    lengths[order], begins[order] = counts, np.cumsum(counts) - counts
    flat = gathered(words.indices.to_numpy(), begins[codes], lengths[codes])
    return sums(lengths[codes], sizes), flat, words.dictionary


def chunks_of(texts: pa.Array, lower: bool = False) -> Coded:
    """Cut texts at ASCII white space; null texts have no chunks.  ``lower`` turns A to Z into lower case first."""
    texts = texts.fill_null("")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    codes, sizes = coded.indices.to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:  # before white space that a text starts with, or behind that it ends with
        sizes = sums(codes != empty, sizes)
        codes = codes[codes != empty]
    return sizes, codes, coded.dictionary


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` with the given sizes, which may be 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)])


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start : start + size]``, one behind the other."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into smaller ones, to hold less at once: ``rows`` rows, or fewer where texts are long."""
    for batch in batches:
        texts = [c for c in batch.columns if pa.types.is_string(c.type) or pa.types.is_binary(c.type)]
        held = sum((pc.binary_length(c).fill_null(0).to_numpy().cumsum(dtype=np.int64) for c in texts), np.zeros(batch.num_rows, np.int64))
        bounds = {*range(0, batch.num_rows, rows), *(np.flatnonzero(np.diff(held // SLICE_BYTES)) + 1).tolist()}
        for start, end in pairwise([*sorted(bounds), batch.num_rows]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared storage folder and read it back: computed once, and safe from lost executors."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``df`` has."""
    while name.lower() in (column.lower() for column in df.columns):
        name += "_"
    return name


def word_counts(texts: DataFrame, split: Callable[[pa.Array], Coded]) -> DataFrame:
    """Occurrences ``n`` of each distinct ``word`` in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, codes, words = split(batch["text"])
            n = np.bincount(codes, minlength=len(words))
            yield pa.record_batch({"word": words, "n": pa.array(n.astype(np.int64))}).filter(pa.array(n > 0))

    counted = texts.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, limit: int = FREQUENT) -> DataFrame:
    """The most frequent rows of a word table with the column ``n``, ``limit`` at most.

    Words count as equally frequent within steps of a twentieth, so the cut needs no sort of all words.
    """
    step = F.floor(F.log("n") / F.log(F.lit(1.05)))
    lowest, held = None, 0
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > limit:
            break
        lowest = row["step"]
    return words.where(step >= lowest if lowest is not None else F.lit(False))


class KnownWords:
    """Finds many words at once in a table of bounded size, which stays compact in memory."""

    def __init__(self, words: pa.Array) -> None:
        hashes = self._hashes(words)
        self.order = np.argsort(hashes)
        self._sorted, self._words = hashes[self.order], words.take(pa.array(self.order))

    @staticmethod
    def _hashes(words: pa.Array) -> np.ndarray:
        return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)

    def find(self, words: pa.Array) -> np.ndarray:
        """The row that each word had in the table, or -1.  Of words with equal hashes only one is found."""
        if not len(self._words) or not len(words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self._sorted, self._hashes(words)), len(self._sorted) - 1)
        equal = pc.equal(self._words.take(pa.array(at)), words).to_numpy(zero_copy_only=False)
        return np.where(equal, self.order[at], -1)


def shipped(spark: SparkSession, value: object):
    """Send a value of bounded size to every executor once."""
    return spark.sparkContext.broadcast(value)


def column(table: pa.Table, name: str) -> pa.Array:
    """A column of a collected table as one array."""
    chunks = table[name].combine_chunks()
    return chunks.combine_chunks() if isinstance(chunks, pa.ChunkedArray) else chunks
