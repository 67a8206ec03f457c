import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnkit.llm.packing import pack, plan_places


def placed(histogram, capacity):
    """(sequence, offset, length) of every piece, by the rule that plan_places documents."""
    places = defaultdict(list)
    for length, rank, sequence, offset in plan_places(histogram, capacity):
        places[length].append((rank, sequence, offset))
    for length, n in histogram.items():
        for r in range(n):
            rank, sequence, offset = max(p for p in places[length] if p[0] <= r)
            yield sequence + r - rank, offset, length


def fill_of(pieces, capacity):
    """Check that sequences have no gaps, overlaps or overflow; return the share of tokens that is not padding."""
    sequences = defaultdict(list)
    for sequence, offset, length in pieces:
        sequences[sequence].append((offset, length))
    total = 0
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
        total += end
    assert sorted(sequences) == list(range(len(sequences)))
    return total / (capacity * max(1, len(sequences)))


@pytest.mark.parametrize("seed", range(8))
def test_places_are_gapless(seed):
    rng = np.random.default_rng(seed)
    lengths = Counter(np.minimum(64, rng.geometric(0.08, 3000)).tolist())
    assert fill_of(placed(lengths, 64), 64) > 0.93  # few lengths, so few ways to fill a gap


def test_few_and_equal_lengths():
    assert plan_places({}, 64) == []
    assert fill_of(placed({16: 10_001}, 64), 64) > 0.99
    assert fill_of(placed({64: 5}, 64), 64) == 1


@pytest.mark.parametrize("capacity", [7, 256])
def test_packs_every_id_once(spark, odd_docs, tokenizer_dir, capacity):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    # Made up for the test: words that end with a mark once they are in lower case.
    turkish = odd_docs.limit(1).selectExpr("explode(array('GELDİ.', 'İ, İ! iİ; x', 'GELDI. geldi̇.', 'İ.x é.')) text", "doc_id")
    odd_docs = odd_docs.unionByName(turkish, allowMissingColumns=True)
    for row in odd_docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            piece = np.array(ids[start : start + capacity], "<u4")
            expected[row.doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    rows = pack(odd_docs, path, capacity).collect()
    assert Counter(tuple(row)[:5] for row in rows) == expected
    fill_of(((row.sequence_id, row.offset, row.length) for row in rows), capacity)


def test_empty_table(odd_docs, tokenizer_dir):
    assert pack(odd_docs.limit(0), f"{tokenizer_dir}/word_bpe_49k.json").count() == 0
