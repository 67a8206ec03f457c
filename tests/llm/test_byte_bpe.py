import hashlib
from collections import Counter

import pytest
import tiktoken

from churnkit.llm.byte_bpe import digests, encode, read_ranks

#: The split pattern that the vocabulary is published with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.mark.parametrize("frequent", [0, 20, 100_000])
def test_round_trip_equals_the_library(spark, odd_docs, tokenizer_dir, frequent):
    ranks = read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for row in odd_docs.collect():
        ids = library.encode_ordinary(row.text or "")
        sums = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), (row.text or "").encode())]
        expected[row.doc_id, len(ids), *sums] += 1
    assert Counter(map(tuple, digests(encode(odd_docs, ranks, frequent), ranks).collect())) == expected


def test_empty_table(odd_docs, tokenizer_dir):
    ranks = read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    assert digests(encode(odd_docs.limit(0), ranks), ranks).count() == 0
