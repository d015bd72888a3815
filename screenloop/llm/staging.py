"""Intermediate tables in the shared folder, and small helpers for Arrow-batched functions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenloop.sources.tables import checkpoint_root


def fresh_folder(df: DataFrame, name: str) -> str:
    """A new folder name under the shared checkpoint folder; nothing is created yet."""
    return f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that every executor can read: a lost executor costs only
    its own tasks, and a table used twice is computed once.
    """
    path = fresh_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A key for a document that also tells apart rows sharing a doc_id or lacking one."""
    return F.xxhash64("doc_id", "text")


def text_blocks(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[tuple[int, list[bytes]]]:
    """Split a batch's texts into runs of about ``max_bytes``: (index of the first row, UTF-8 texts).

    NULL reads as empty text. A longer text comes alone, so working memory follows the longest
    text, not the batch.
    """
    texts = batch.column(column).cast(pa.large_binary())
    first, size, block = 0, 0, []
    for i, value in enumerate(texts):
        data = value.as_py() or b""
        if block and size + len(data) > max_bytes:
            yield first, block
            first, size, block = i, 0, []
        block.append(data)
        size += len(data)
    if block:
        yield first, block
