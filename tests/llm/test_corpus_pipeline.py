"""The stages of the corpus pipeline on rows whose ids are missing or repeated."""

import random

import corpus_pipeline


def test_rows_without_an_id_and_with_a_shared_one_are_judged_one_by_one(spark, tmp_path):
    random_ = random.Random(6)
    vocabulary = ["".join(random_.choices("abdefghiklmnorstu", k=random_.randint(2, 8))) for _ in range(3000)]
    clean = [" ".join(random_.choices(vocabulary, k=150)) for _ in range(5)]
    item = "Which of these rivers runs through the old town of Port Alder? The long river Sedge, north of it."
    # Made up for the test: a text that is too short, one that holds a test item, and exact copies.
    rows = [(None, clean[0]), (None, clean[1]), (None, "too short"), (None, f"{clean[2]} {item} {clean[2]}"), (7, clean[3]), (7, clean[3]), (7, "short"), (8, clean[4]), (None, clean[0]), (9, clean[4])]
    spark.createDataFrame([(i, text, "en") for i, text in rows], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = corpus_pipeline.saved(stage(spark, documents, str(tmp_path)), "stage")
    found = sorted((row.doc_id or 0, row.text) for row in documents.collect())
    assert found == sorted([(0, clean[0]), (0, clean[1]), (7, clean[3]), (8, clean[4])])
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {None, 7, 8}
