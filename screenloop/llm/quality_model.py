"""Learned quality score of documents: boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from screenloop.llm.boosted_trees import MAX_LABELLED, BoostedTrees, fit_trees, sample_labelled
from screenloop.llm.staging import text_blocks, written
from screenloop.llm.text_statistics import quality_features

BLOCK_BYTES = 4 << 20


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> BoostedTrees:
    """Fit on ``labels`` (doc_id, quality: 1 good, 0 bad), at most ``max_rows`` of them.

    Labels that are NULL or belong to no document are passed over. Without labels of both kinds the
    model gives every document the same score.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [quality_features(t) for _, texts in text_blocks(batch, "text", BLOCK_BYTES) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), batch.column("label")], ["features", "label"]
            )

    sample = sample_labelled(docs, labels, "quality", max_rows)
    return fit_trees(written(sample.select("text", "label").mapInArrow(measure, "features array<double>, label int"), "features"))


def score_quality(docs: DataFrame, model: BoostedTrees, carried: Sequence[str] = ()) -> DataFrame:
    """Score whole texts: doc_id, ``carried`` columns and score, from 0 (bad) to 1 (good), one row per input row.

    NULL and blank texts are scored as texts without words; other columns are ignored.
    """
    trees = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *carried]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [quality_features(t) for _, texts in text_blocks(batch, "text", BLOCK_BYTES) for t in texts]
            scores = trees.value.probability(np.array(rows)) if rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(scores, pa.float64())], [*names, "score"])

    read = docs.select(*dict.fromkeys([*names, "text"]))
    return read.mapInArrow(score, StructType([read.schema[c] for c in names]).add("score", "double"))
