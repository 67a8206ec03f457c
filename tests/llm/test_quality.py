import random

from pyspark.sql import functions as F

from churnkit.llm.quality import good_documents, judged


def made_up_docs(rng, n):
    """Texts made up for the test: prose, and junk that repeats words or is full of marks."""
    for doc_id in range(n):
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 200))]
        good = rng.random() < 0.7
        if not good:
            words = [w for w in words for _ in range(6)] if rng.random() < 0.5 else [w.upper() + "$$!!" for w in words]
        yield doc_id, " ".join(words), "en", f"site{min(9, int(rng.expovariate(0.5)))}", int(good)


def test_held_out_documents(spark):
    rows = list(made_up_docs(random.Random(2), 900))
    rows += [(None, None, None, None, 1), rows[0], (5000, "", "en", "new", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good int").withColumn("share", F.lit(1))
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.col("good").alias("quality"))
    found = judged(docs, labels).collect()
    assert len(found) == len(rows)
    held_out = [row for row in found if row.doc_id is not None and row.doc_id % 2 and row.doc_id < 900]
    assert sum((row._quality >= 0.5) == bool(row.good) for row in held_out) > 0.97 * len(held_out)
    assert good_documents(docs, labels).columns == docs.columns


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert good_documents(docs, labels).count() == 1
    assert good_documents(docs.limit(0), labels).count() == 0
