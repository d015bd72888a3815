"""Removed spans against a plain search for repeated strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from screenloop.llm import repeated_spans
from screenloop.llm.repeated_spans import remove_repeats
from tests.llm.corpus import ODD_TEXTS, documents, prose


def searched(texts: list[str | None], length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(d) + 1) if gone[i] != (gone[i - 1] if i else 0)]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(c for c, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize(("length", "group"), [(5, 1000), (20, 2), (64, 1000), (200, 1000), (200, 2)])
def test_spans_equal_a_plain_search(spark, monkeypatch, length, group):
    monkeypatch.setattr(repeated_spans, "MAX_GROUP", group)
    rng = random.Random(length)
    texts = list(ODD_TEXTS) + [prose(rng, n) for n in (5, 80, 400, 400)]
    shared = prose(rng, 2000)
    for _ in range(60):
        at, size = rng.randrange(9000), rng.randint(length - 3, 3 * length)
        texts.append(prose(rng, rng.randint(0, 60)) + shared[at : at + size] + prose(rng, rng.randint(0, 60)))
    texts += [shared, shared, shared[:length], shared[7 : 7 + length], "ab" * length, "é" * length, "x" * (length + 1)]
    texts += ["".join(rng.choice("ab") for _ in range(300)) for _ in range(20)]
    rows = {r["doc_id"]: r for r in remove_repeats(documents(spark, texts), length).collect()}
    assert len(rows) == len(texts)
    for i, (spans, kept) in enumerate(searched(texts, length)):
        assert [(s["start"], s["end"]) for s in rows[i]["spans"]] == spans, (i, texts[i])
        assert bytes(rows[i]["kept"]) == kept
        assert rows[i]["n_bytes"] == len((texts[i] or "").encode())


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_repeated_rows_leave_nothing(spark):
    docs = documents(spark, [prose(random.Random(1), 90), "short"])
    rows = remove_repeats(docs.union(docs)).collect()
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in rows) == [(0, b"")] * 2 + [(1, b"short")] * 2
