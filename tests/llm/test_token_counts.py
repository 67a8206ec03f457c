from collections import Counter

import pytest
from tokenizers import Tokenizer

from churnkit.llm.token_counts import count_tokens


@pytest.mark.parametrize("frequent", [0, 20, 100_000])
def test_counts_equal_the_library(spark, odd_docs, tokenizer_dir, frequent):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for row in odd_docs.collect():
        text = row.text or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        expected[row.doc_id, len(text.encode()), n, n > 1024] += 1
    assert Counter(map(tuple, count_tokens(odd_docs, path, frequent=frequent).collect())) == expected


def test_empty_table(odd_docs, tokenizer_dir):
    assert count_tokens(odd_docs.limit(0), f"{tokenizer_dir}/byte_bpe_50k.json").count() == 0
