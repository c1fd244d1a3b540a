"""The corpus pipeline over small made-up tables: what each stage removes, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

WORDS = "able baker charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row_key string, document int, shard string"


def sentence(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def save(spark, folder, documents, labels, items):
    rows = [(i, text, "en", source, 1, "k", 2, "old") for i, text, source in documents]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_what_it_should(spark, tmp_path):
    # One invented insult marks toxic texts; their labels are made up too.
    insult = " dunderhead and dunderhead"
    documents = [(i, sentence(i) + (insult if i % 5 == 0 else ""), "abc"[i % 3]) for i in range(400)]
    item = sentence(9001, 20)
    documents += [
        (1000, sentence(1) + " again", "a"), (1001, sentence(1), None), (1002, f"{sentence(8000)} {item} {sentence(8001)}", "a"),
        (1003, None, "a"), (1004, "", None), (None, sentence(8002), "b"), (None, sentence(8004), "b"), (1005, sentence(8003), "b"), (1005, sentence(8003), "b"),
    ]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(400)] + [(None, None, None), (1, 0, None)]
    folder = save(spark, tmp_path / "tables", documents, labels, [(1, item), (2, None), (3, "")])

    docs = corpus_pipeline.table(spark, folder, "documents")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.store(spark, stage(spark, docs, folder), name)
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    civil = {i for i, text, _ in documents if insult not in (text or "")}
    assert left["toxicity"] == civil
    assert left["ngram_jaccard_join"] == civil - {1000, 1001}
    assert left["benchmark_decontamination"] == civil - {1000, 1001, 1002}
    assert docs.where("doc_id = 1005").count() == 1 and docs.where("doc_id is null").count() == 2

    result = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in result.select("doc_id").collect()} <= left["benchmark_decontamination"]
    assert {r["shard"] for r in result.select("shard").collect()} <= set(range(16))


@pytest.mark.parametrize("documents", [[], [(None, None, None)]])
def test_tables_without_texts_pass_through(spark, tmp_path, documents):
    result = corpus_pipeline.run(spark, save(spark, tmp_path / "tables", documents, [], []))
    assert result.count() <= len(documents)
