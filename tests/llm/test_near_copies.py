import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from churnkit.llm.components import connected_components
from churnkit.llm.near_copies import by_sizes, cells_of, near_copy_groups, shingles_of, signatures, without_near_copies

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "eo", "i", "ou", "un")]


def text_of(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def changed(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def shingle_counts(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def jaccard(a, b):
    a, b = shingle_counts(a), shingle_counts(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def groups_by_hand(rows):
    """Smallest linked doc_id for each row, by comparing all texts."""
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if (a or "") == (rows[j][1] or "") or jaccard(a, rows[j][1]) >= 0.8:
                parent[root(i)] = root(j)
    groups = defaultdict(list)
    for k, (doc_id, _) in enumerate(rows):
        groups[root(k)].append(doc_id)
    return Counter((doc_id, min(g, key=lambda x: (x is None, x))) for g in groups.values() for doc_id in g)


def test_signatures_estimate_the_weighted_similarity():
    rng = random.Random(3)
    base = text_of(rng, 400) + " tick" * 60
    texts = [base, changed(rng, base, 20), changed(rng, base, 4), base + " tick" * 100, text_of(rng, 300)]
    counts, shingles = shingles_of(pa.array(texts))
    signature = signatures(counts, cells_of(counts, shingles), 4000)
    assert (signature > 0).all()
    for other in range(1, 5):
        assert abs(np.mean(signature[0] == signature[other]) - jaccard(texts[0], texts[other])) < 0.03


def test_groups_equal_comparing_all(spark):
    rng = random.Random(5)
    texts = [text_of(rng, rng.randint(1, 150)) for _ in range(40)]
    for base in texts[:12]:
        texts += [base, base.upper()] + [changed(rng, base, edits) for edits in (1, 1, 2, 5, 30)]
    long = text_of(rng, 400)
    texts += [changed(rng, long, rng.randint(1, 9)) for _ in range(60)]  # one group whose members differ
    chain = [text_of(rng, 300)]
    for _ in range(8):  # only neighbours are similar
        chain.append(changed(rng, chain[-1], 5))
    texts += chain + [None, "", " ", "one", "one", "tick " * 3000, "tick " * 2900]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "no key at all"), (None, texts[7]), (5, "other text of the key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"node": F.lit(1), "a": F.lit("x")})
    found = near_copy_groups(docs).collect()
    expected = groups_by_hand(rows)
    assert Counter((row.doc_id, row.group_id) for row in found) == expected
    n_groups = len({row.group_id for row in found if row.group_id not in (5, None)})
    assert sum(row.kept for row in found) >= n_groups
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(row.doc_id for row in kept.collect()) == Counter(row.doc_id for row in found if row.kept)


def test_texts_around_a_common_passage_do_not_meet(spark):
    """Each text has 15 to 19 cells of its own before 80 that all share, so no two are similar enough."""
    rows = [(str(k), str(k), 7, 95 + k % 5, 80) for k in range(200)]
    a, b = by_sizes(spark.createDataFrame(rows, "key string, component string, cell long, size int, rest int"), 0.8)
    assert a.join(b, ["cell", "step_a", "step_b"]).count() == 0


def test_sizes_meet_wherever_enough_is_left_to_share(spark):
    rng = random.Random(8)
    rows = [(str(k), str(k), 7, size, size - rng.randrange(size // 5 + 1)) for k in range(300) for size in [rng.randrange(1, 400)]]
    a, b = by_sizes(spark.createDataFrame(rows, "key string, component string, cell long, size int, rest int"), 0.8)
    found = {(row.key_a, row.key_b) for row in a.join(b, ["cell", "step_a", "step_b"]).select("key_a", "key_b").collect()}
    similar = {(x[0], y[0]) for x in rows for y in rows if x[3] <= y[3] and 9 * min(x[4], y[4]) >= 4 * (x[3] + y[3])}
    assert similar and similar <= found


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copy_groups(docs).count() == 0
    assert without_near_copies(docs).count() == 0


def test_components(spark):
    rng = random.Random(1)
    edges = [(k, k + 1) for k in range(1, 60)] + [(rng.randint(100, 400), rng.randint(100, 400)) for _ in range(150)]
    edges += [(1000, k) for k in range(1001, 1200)] + [(2000, 2000), (None, 5), (1, 2)]
    smallest = {}
    for a, b in edges * 400:
        if a is not None and a != b:
            smallest[a] = smallest[b] = min(smallest.get(a, a), smallest.get(b, b))
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {row.node: row.component for row in found.collect()} == smallest
