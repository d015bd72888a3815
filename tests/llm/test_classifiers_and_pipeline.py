"""Held-out accuracy of the learned scores, and the pipeline from documents to token ids."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from screenloop.llm.quality_model import fit_quality_model, score_quality
from screenloop.llm.staging import written
from screenloop.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import ODD_TEXTS, documents, prose


def corpus(rng: random.Random, n: int) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Made-up texts, every fourth of them junk and every fifth with insults, and their labels."""
    texts, labels = [], []
    for i in range(n):
        text = prose(rng, rng.randint(60, 200))
        if i % 5 == 0:
            text += f" you {rng.choice(['zorgling', 'blathead'])} " + prose(rng, 20)
        if i % 4 == 0:
            text = text.replace(" ", "### ")
        texts.append(text)
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    return texts, labels


def test_scores_of_held_out_documents(spark):
    texts, labels = corpus(random.Random(6), 400)
    docs = documents(spark, texts + ODD_TEXTS)
    table = spark.createDataFrame(labels + [(10**6, 1, 1), (401, None, None)], "doc_id long, quality int, toxic int")
    known = table.filter("doc_id < 250 OR doc_id > 400")
    for scored, column in (
        (score_quality(docs, fit_quality_model(docs, known)), 1),
        (score_toxicity(docs, fit_toxicity_model(docs, known)), 2),
    ):
        scores = {r["doc_id"]: r["score"] for r in scored.collect()}
        assert len(scores) == 410 and all(0 <= s <= 1 for s in scores.values())
        right = sum((scores[row[0]] >= 0.5) == row[column] for row in labels[250:])
        assert right >= 0.95 * 150


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a b", None])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["score"] for r in score_quality(docs, fit_quality_model(docs, none)).collect()} == {0.5}
    assert len({r["score"] for r in score_toxicity(docs, fit_toxicity_model(docs, none)).collect()}) == 1


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(9)
    texts, labels = corpus(rng, 200)
    copies = {200 + i: 4 * i + 1 for i in range(10)}
    texts += [texts[original] for original in copies.values()]
    passage = " ".join(f"question{i}" for i in range(15))
    texts[1] += "\n" + passage
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} - {200} == {i for i in range(200) if i % 4}
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in rows)


def test_pipeline_keeps_rows_with_missing_and_repeated_ids(spark, tmp_path):
    rng = random.Random(12)
    texts, labels = corpus(rng, 200)
    more, _ = corpus(rng, 40)  # the first half without doc_id, the second half all with one
    more += [texts[1]] * 3 + [more[1]] * 3 + [more[21]] * 3
    number = F.col("doc_id")
    ids = F.when(number < 200, number).when((number >= 220) & (number < 240) | (number >= 246), 1000)
    docs = documents(spark, texts + more).withColumn("doc_id", ids)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = written(stage(spark, left, str(tmp_path)), name.replace(" ", "-"))
        assert left.columns == docs.columns
    expected = [(i, texts[i]) for i in range(200) if i % 4]
    expected += [(None if i < 20 else 1000, more[i]) for i in range(40) if i % 4]
    assert sorted(map(str, expected)) == sorted(str((r["doc_id"], r["text"])) for r in left.collect())
