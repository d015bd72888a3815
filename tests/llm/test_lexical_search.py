"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from screenloop.llm import lexical_search
from screenloop.llm.lexical_search import build_index, search
from screenloop.llm.staging import written
from tests.llm.corpus import ODD_TEXTS, documents, prose


def terms_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(texts: list, queries: list, size: int) -> list[tuple]:
    docs = [(i, Counter(terms_of(t))) for i, t in enumerate(texts) if terms_of(t)]
    total = sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, counts in docs:
            share = 25 + 75 * counts.total() * len(docs) // total
            score = 0
            for t in terms_of(text):
                weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 8 * share))
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:size], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [256, 3])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", block)
    rng = random.Random(5)
    rare = [f"name{i}" for i in range(400)]
    texts = ODD_TEXTS + [prose(rng, rng.randrange(1, 200)) + " " + " ".join(rng.choices(rare, k=9)) for _ in range(400)]
    texts += [texts[20]] * 15 + ["stone " * 500, prose(rng, 30_000), "Name7, name7"]
    queries = [(i, " ".join(rng.choices(rare, k=4)) + " the STONE, stone") for i in range(8)]
    queries += [(8, None), (9, ""), (10, "unheard words"), (11, "name7"), (12, texts[20]), (13, "日本語 é")]
    docs = documents(spark, texts)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = sorted(map(tuple, search(docs, written(build_index(docs), "index"), asked, size=5).collect()))
    assert found == ranked(texts, queries, 5)


def test_repeated_rows_are_each_ranked(spark):
    docs = documents(spark, ["green hill", "hill", "plain", "a b c"])
    docs = docs.unionAll(docs.filter("doc_id = 1"))
    asked = spark.createDataFrame([(1, "hill"), (1, "hill")], "item_id long, text string")
    rows = search(docs, written(build_index(docs), "index"), asked).collect()
    assert sorted((r["rank"], r["doc_id"]) for r in rows) == sorted([(1, 1), (2, 1), (3, 0)] * 2)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a")], none.schema)
    for texts, asked in (([], one), (["a b"], none), ([None], one)):
        docs = documents(spark, texts)
        assert search(docs, written(build_index(docs), "index"), asked).count() == 0
