"""Boilerplate removal against exact site counts."""

from __future__ import annotations

import random

from screenloop.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import ODD_TEXTS, documents, prose


def test_lines_on_many_sites_go(spark):
    rng = random.Random(8)
    texts, sources = list(ODD_TEXTS), [None] * len(ODD_TEXTS)
    for count in range(1, 30):  # one line on each number of sites, around the threshold as well
        for site in range(count):
            texts.append(f"{prose(rng, 90)}\n  Footer number {count} \n\n{prose(rng, 20)}")
            sources.append(f"site{site}")
    for _ in range(50):  # often, but on one site
        texts.append(f"{prose(rng, 90)}\nOnly here")
        sources.append("site0")
    rows = {r["doc_id"]: r for r in remove_boilerplate(documents(spark, texts, sources)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        left = [x for x in lines if not (x.startswith("  Footer") and int(x.split()[-1]) >= 10)]
        assert rows[i]["text"] == (None if text is None else "\n".join(left))
        assert rows[i]["n_removed"] == len(lines) - len(left)


def test_copies_of_whole_documents_stay(spark):
    text = prose(random.Random(1), 200)
    rows = remove_boilerplate(documents(spark, [text] * 30, [f"s{i}" for i in range(30)])).collect()
    assert {r["text"] for r in rows} == {text} and {r["n_removed"] for r in rows} == {0}


def test_short_pages_lose_their_template(spark):
    head, foot = "Home | News | About us | Contact", "All rights reserved by the publisher"
    texts = [f"{head}\nitem {i}\n\n{foot}" for i in range(30)] + [f"{head}\n \n{foot}"]
    rows = {r["doc_id"]: r for r in remove_boilerplate(documents(spark, texts, [f"s{i}" for i in range(31)])).collect()}
    assert [(rows[i]["text"], rows[i]["n_removed"]) for i in range(30)] == [(f"item {i}\n", 2) for i in range(30)]
    assert (rows[30]["text"], rows[30]["n_removed"]) == (texts[30], 0)


def test_plan_has_no_python(spark):
    plan = remove_boilerplate(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_empty_table(spark):
    assert remove_boilerplate(documents(spark, [])).count() == 0
