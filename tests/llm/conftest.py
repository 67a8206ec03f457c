import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


#: Texts made up for the tests: odd white space, contractions, repeats, scripts, special strings and junk.
ODD_TEXTS = [
    None, "", " ", "  \n\t ", "a", " a", "a ", "it's  we'll\n\n x 'S 's", "tab\tnew\nline \n both", "x" * 5000,
    "a<|endoftext|>b !!<|endoftext|> <|endoftext|>", "Ünï cödé ΣΑΣ ς ŉ é   nbsp em", "\x1c\x1d a\x1cb \x85 c",
    "漢字 かな 한국어 😀😀 1234567 ½ ²", "..,,!! ''' --- ''s", "word " * 3000, "​ zero​width ﻿", "é́ İI ß",
    "the cat sat on the mat", "the cat sat on the mat",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """One row per odd text, with a repeated row, a null and a repeated doc_id, and clashing extra columns."""
    rows = [(k, text, "x", 1.5, "y") for k, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no key", "x", 1.5, "y"), (3, "second text of the key", "x", 1.5, "y"), rows[8], (2**60 + 1, "big key", "", 0.0, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n double, row string")
