"""The bounded sample of labels, and flattened trees against MLlib's own predictions."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from screenloop.llm.boosted_trees import _flatten, sample_labelled
from tests.llm.corpus import documents


def test_sample_stays_bounded_when_rows_repeat(spark):
    docs = documents(spark, ["b", "a", None, "c"])
    docs = docs.union(docs.filter("doc_id = 0").withColumn("text", F.lit("a")).crossJoin(spark.range(500)).drop("id"))
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (2, 1), (3, None), (None, 1), (9, 1)], "doc_id long, quality int")
    rows = sorted(map(tuple, sample_labelled(docs, labels, "quality").collect()))
    assert rows == [(0, "a", 1), (1, "a", 0), (2, None, 1)]
    assert sample_labelled(docs, labels, "quality", max_rows=2).count() <= 2


def test_flattened_trees_predict_as_the_fitted_model(spark):
    rng = np.random.default_rng(4)
    points = rng.random((600, 4)).round(2)
    rows = spark.createDataFrame(
        [(p.tolist(), float(p[0] * p[1] > 0.2 or p[2] > 0.9)) for p in points], "features array<double>, label double"
    )
    vectors = rows.select(array_to_vector("features").alias("features"), "label")
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(vectors)
    scored = model.transform(vectors).select(vector_to_array("features").alias("x"), vector_to_array("probability")[1].alias("p"))
    expected = scored.collect()
    own = _flatten(model, rows, 3).probability(np.array([r["x"] for r in expected]))
    assert np.allclose(own, [r["p"] for r in expected])
