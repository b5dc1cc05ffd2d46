import os

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture
def folder(spark, tmp_path):
    """Two insults, a copy, a benchmark passage and an invented key among clean texts and odd rows."""
    texts = [f"{prose(i, 80)} {i}" for i in range(300)]
    for i in range(0, 100, 10):
        texts[i] += " you blockhead you nincompoop"
    passage = "seven quiet foxes measured the northern harbour before dawn without lamps"
    texts[201] = texts[202]
    texts[203] += " " + passage
    texts[204] += " token=0123456789abcdefabcd0123"
    docs = documents(spark, texts + ODD_TEXTS).select("doc_id", "text", "lang", "source", "n_chars")
    docs.union(docs.where("doc_id = 205")).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    labels = [(i, 1, int(i < 100 and i % 10 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_its_own_and_keeps_the_rest(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns == columns
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect() if r.doc_id < 300))
    clean = [i for i in range(300) if i >= 100 or i % 10]
    assert ids[0] == sorted([*clean, 205])
    assert ids[1] == [i for i in clean if i != 202]
    assert ids[2] == ids[3] == [i for i in ids[1] if i != 203]
    redacted = docs.where("doc_id = 204").first()
    assert "0123456789abcdef" not in redacted.text and redacted.n_chars == len(redacted.text)


def test_whole_run_packs_what_is_left(spark, folder):
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 280
