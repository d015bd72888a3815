"""Shards: every document in exactly one, and none above its limit."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from screenloop.llm.queries import document_shards
from screenloop.llm.shards import assign_shards, read_shards, write_shards
from tests.llm.corpus import documents


@pytest.mark.parametrize("limit", [150, 5000, 10**9])
def test_shards_fit_and_only_full_ones_split(spark, limit):
    rng = random.Random(limit)
    texts = [None, "", "é" * 4000] + ["x" * rng.choice([1, 30, 90, 140]) for _ in range(600)]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id = 5").crossJoin(spark.range(200)).drop("id"))  # one doc_id on 201 rows
    rows = assign_shards(docs, limit).collect()
    assert len(rows) == 803
    shards = defaultdict(list)
    for r in rows:
        assert r["n_bytes"] == len((texts[r["doc_id"]] or "").encode())
        shards[r["shard"]].append(r)
    for name, members in shards.items():
        size = sum(r["n_bytes"] for r in members)
        assert {(r["shard_bytes"], r["shard_docs"]) for r in members} == {(size, len(members))}
        assert size <= limit or len(members) == 1
        assert not any(name != other and other.startswith(name) for other in shards)
    for name in shards:  # what a shard was split from held too much
        above = [r for other in shards for r in shards[other] if other.startswith(name[:-1])]
        assert not name or (sum(r["n_bytes"] for r in above) > limit and len(above) > 1)
    if limit == 10**9:
        assert len(shards) == 1


def test_one_huge_text_leaves_small_ones_together(spark):
    docs = documents(spark, ["x" * 6400] + ["x"] * 100)
    rows = assign_shards(docs, 100).collect()
    huge = next(r for r in rows if r["n_bytes"] == 6400)
    assert huge["shard_docs"] == 1
    assert len({r["shard"] for r in rows}) <= len(huge["shard"]) + 1  # each split left at most one beside its path


def test_written_shards_hold_all_documents(spark, tmp_path):
    docs = documents(spark, ["a" * 50] * 40)
    write_shards(assign_shards(docs, 500), f"{tmp_path}/shards")
    back = spark.read.option("basePath", f"{tmp_path}/shards").schema(docs.schema).parquet(f"{tmp_path}/shards/*")
    assert sorted(back.select(docs.columns).collect()) == sorted(docs.collect())


def test_written_shards_keep_missing_and_repeated_ids_and_the_limit(spark, tmp_path):
    number = F.col("doc_id")
    docs = documents(spark, [f"{i:050}" for i in range(90)])
    docs = docs.withColumn("doc_id", F.when((number >= 30) & (number < 60), 7).when(number >= 60, number))
    write_shards(assign_shards(docs, 500), f"{tmp_path}/shards")
    back = read_shards(spark, f"{tmp_path}/shards", docs.schema)
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert max(r["count"] for r in back.groupBy("shard").count().collect()) <= 10


def test_job_writes_the_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("screenloop.llm.queries.fresh_folder", lambda df, name: f"{tmp_path}/{name}")
    docs = documents(spark, ["é", None, "abc"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, document_shards(spark, str(tmp_path)).collect())) == [(0, 2, "", 5, 3), (1, 0, "", 5, 3), (2, 3, "", 5, 3)]
    assert sorted(read_shards(spark, f"{tmp_path}/shards", docs.schema).select("doc_id", "text").dropna().collect()) == [(0, "é"), (2, "abc")]


def test_empty_table(spark):
    assert assign_shards(documents(spark, [])).count() == 0
