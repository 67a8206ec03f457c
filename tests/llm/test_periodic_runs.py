import hashlib
import random
import re

import pytest

from churnkit.llm.periodic_runs import collapse_runs, summarize_runs

#: Made up for the test: texts with runs inside each other, side by side, cut off, and of odd words.
TEXTS = [
    "x y " * 6, "a " * 9, "a " * 5, "b a a a a a a c", "p q r " * 4, "p q r " * 3 + "p q",
    "a a a a a a b " * 5, "a b a b a b a b a c a c a c a c", "lorem ipsum " * 4 + "dolor " * 8 + "sit amet",
    " \t\n é é  é é é é é \x1c x x ", "the cat sat on the mat and the cat sat on the mat",
    " ".join(str(k) for k in range(300)) + " " + "u v w x y z " * 70,
]


def runs_by_hand(words, least=6, times=4):
    """Every stretch, tried with every period from the smallest up."""
    found = {}
    for q in range(1, len(words) // times + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, times * q):
                found.setdefault((start, end - start), q)
            start = max(start + 1, end - q + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = runs_by_hand(words)
    dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
    return runs, " ".join(word for k, word in enumerate(words) if k not in dropped)


def test_equals_trying_every_period(spark, odd_docs):
    draw = random.Random(7)
    texts = TEXTS + [" ".join(draw.choice("ab") for _ in range(n)) for n in range(5, 60)]
    texts += [" ".join(draw.choices("abc", k=draw.randint(1, 4)) * draw.randint(3, 9) + draw.choices("abc", k=5)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    found = sorted((row.doc_id or 0, [tuple(run) for run in row.runs], row.collapsed) for row in collapse_runs(docs.repartition(3)).collect())
    expected = sorted((row.doc_id or 0, *by_hand(row.text)) for row in docs.collect())
    assert found == expected


def test_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "word " * 200_000)], "doc_id long, text string")
    row = collapse_runs(docs).first()
    assert [tuple(run) for run in row.runs] == [(0, 200_000, 1)] and row.collapsed == "word"


def test_summary(spark):
    docs = spark.createDataFrame([(1, "z " + "a b " * 4 + "c " * 7), (2, None), (3, "c c c c c c d d d d d d")], "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, summarize_runs(collapse_runs(docs)).collect())) == [
        (1, 2, 9, 7, 1, 7000, digest("1,8,2\n9,7,1\n"), digest("z a b c")),
        (2, 0, None, None, None, None, digest(""), digest("")),
        (3, 2, 0, 6, 1, 6000, digest("0,6,1\n6,6,1\n"), digest("c d")),
    ]


def test_empty_table_and_too_few_times(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, runs int")
    assert summarize_runs(collapse_runs(docs)).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, times=2)
