"""From raw documents to packed training sequences.

Documents of poor quality go, one document of each group of near-copies stays, personal data
is replaced by surrogates, and what is left is packed.  Each stage takes
``(spark, docs, root)`` and works on all that the stage before it kept.  ``root`` is the
folder that holds the tables, with the quality labels among them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnkit.llm.near_copies import without_near_copies
from churnkit.llm.packing import pack
from churnkit.llm.quality import good_documents
from churnkit.llm.surrogates import KEY_VARIABLE, replace_private_data
from churnkit.llm.words import saved
from churnkit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return good_documents(docs, read_table(spark, root, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_near_copies(docs)


def replace_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return replace_private_data(docs, os.environ.get(KEY_VARIABLE, ""))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_near_copies),
    ("private_data", replace_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what a stage returns is written before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"pipeline-{name}")
    return docs
