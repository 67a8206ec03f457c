import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, root, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(row[0], int(row[0] % 2 == 0), 0) for row in rows if row[0] is not None and row[0] < 80]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")


def test_odd_rows_pass_all_stages(spark, tmp_path):
    """Made-up documents: even ones are prose, odd ones repeat a few marks."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(3000)]
    good = lambda: " ".join(draw.choices(words, k=120)) + "."
    rows = [(k, good() if k % 2 == 0 else "$$ !! 9 " * 60, "en", "web", 0) for k in range(100)]
    rows += [(200 + k, rows[0][1], None, None, None) for k in range(5)]  # copies
    rows += [(300, None, "en", "web", 0), (301, "", None, "web", 0), (302, rows[2][1] + " Write to jo.doe@example.com", "en", "web", 0)]
    write_tables(spark, str(tmp_path), rows)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {row.doc_id for row in packed}
    assert {k for k in range(4, 100, 2)} <= kept and not kept & set(range(1, 100, 2))
    assert len(kept & {0, *range(200, 205)}) == 1 and len(kept & {2, 302}) == 1


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
