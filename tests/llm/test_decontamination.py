"""Benchmark hits against a plain search, and the removal of hit passages."""

from __future__ import annotations

import random
import re

from screenloop.llm.decontamination import cut_words, find_benchmark_hits, remove_hits
from tests.llm.corpus import ODD_TEXTS, documents, prose


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def searched(texts, items) -> dict[int, tuple]:
    windows = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    out = {}
    for doc, text in enumerate(texts):
        w, hit, found = words_of(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if names := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        out[doc] = len(w), hit, sorted(found)
    return out


def test_hits_equal_a_plain_search_in_one_or_many_blocks(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, n)) for i, n in enumerate((40, 10, 11, 9, 25, 3))] + [(6, None), (7, ""), (8, "日本語"), (9, "one")]
    items += [(10, items[0][1])]
    texts = ODD_TEXTS + [prose(rng, 300) for _ in range(20)]
    texts += [prose(rng, 50) + "; " + items[i][1].upper() + " -- " + prose(rng, 30) for i in range(5)]
    texts += [" ".join(items[0][1].split()[5:20]) + " " + prose(rng, 20), items[0][1] * 2]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = searched(texts, items)
    for limit in (32 << 20, 5000):
        rows = find_benchmark_hits(documents(spark, texts), benchmark, max_broadcast_bytes=limit).collect()
        assert len(rows) == len(texts)
        for row in rows:
            hit = {i for run in row["hits"] for i in range(run["first"], run["last"] + 1)}
            assert (row["n_words"], hit, row["item_ids"]) == expected[row["doc_id"]]


def test_passages_are_cut_and_mostly_hit_documents_go(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    around = " ".join(f"w{i}" for i in range(12))
    texts = [f"{around}. {passage.title()}! {around}", passage, around, None]
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in remove_hits(find_benchmark_hits(documents(spark, texts), benchmark)).collect()}
    assert kept == {0: f"{around}. ! {around}", 2: around, 3: None}
    assert cut_words("é-a b", [(1, 1)]) == "é- b"


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_hits(documents(spark, []), none).count() == 0
    assert find_benchmark_hits(documents(spark, ["a b"]), none).first()["hits"] == []


def test_scan_and_removal_share_one_python_process(spark):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    kept = remove_hits(find_benchmark_hits(documents(spark, ["x a b c y z w v"]), benchmark))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert kept.first()["text"] == "x  y z w v"
