"""Near-duplicate groups against all pairs of small corpora."""

from __future__ import annotations

import random

import numpy as np

from screenloop.llm.components import connected_components
from screenloop.llm.near_duplicates import banding, near_duplicates, parity_bitmap
from tests.llm.corpus import ODD_TEXTS, documents


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts) -> list[tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [(len(sets[i]), find(i)) for i in range(len(texts))]


def edited(rng: random.Random, words: list[str], n: int) -> list[str]:
    out = list(words)
    for i in rng.sample(range(len(out)), n):
        out[i] = f"new{rng.randrange(10**9)}"
    return out


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS) + ["one", "ONE", "one two three four"]
    for size in (12, 60, 300):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(base).upper(), " ".join(base)]
        texts += [" ".join(edited(rng, base, rng.randint(0, max(1, size // 30)))) for _ in range(60)]
        step = base
        for _ in range(10):  # a chain: neighbours are near, the ends aren't
            step = edited(rng, step, max(1, size // 80))
            texts.append(" ".join(step))
    rng.shuffle(texts)
    rows = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, (size, group) in enumerate(expected_groups(texts)):
        assert (rows[i]["n_shingles"], rows[i]["component_id"], rows[i]["kept"]) == (size, group, group == i), texts[i]


def test_look_alikes_whose_edits_recur(spark):
    """Every edit also stands in other texts, so no shingle is a text's own; many miss the threshold."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(150):
        words = list(base)
        for at in rng.sample(range(5, 150, 12), rng.randint(0, 5)):
            words[at] = rng.choice(["red", "blue"])
        texts.append(" ".join(words))
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    expected = {i: group for i, (_, group) in enumerate(expected_groups(texts))}
    assert groups == expected and len(set(expected.values())) > 5


def test_similarity_can_be_chosen(spark):
    """Pairs with a similarity between 0.80 and 0.85."""
    texts = []
    for pair in range(40):
        words = [f"w{pair}x{i}" for i in range(104)]
        texts += [" ".join(words + ["a", "b", "c", "d"]), " ".join(words[: 104 - pair % 3] + [f"v{i}" for i in range(15)])]
    sets = [shingles(t) for t in texts]
    assert all(80 <= 100 * len(a & b) / len(a | b) < 85 for a, b in zip(sets[::2], sets[1::2]))
    docs = documents(spark, texts)
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, percent=80).collect()}
    assert groups == {i: i - i % 2 for i in range(80)}
    assert near_duplicates(docs, percent=85).filter("kept").count() == 80


def test_bands_hardly_miss_a_pair():
    assert banding(85) == (30, 6)
    for percent in range(40, 101):
        bands, size = banding(percent)
        assert (1 - (percent / 100) ** size) ** bands <= 1e-6


def test_parity_bitmap_never_overstates_the_difference():
    rng = np.random.default_rng(3)
    for shared, own_a, own_b in ((0, 1, 0), (50, 3, 4), (10, 400, 300)):
        values = rng.integers(0, 1 << 63, shared + own_a + own_b, np.uint64)
        a, b = values[: shared + own_a], np.concatenate([values[:shared], values[shared + own_a :]])
        differing = sum(int(x).bit_count() for x in (parity_bitmap(a) ^ parity_bitmap(b)).view(np.uint64))
        assert 0 < differing <= own_a + own_b


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["a b c", "a b c", "x"])
    rows = near_duplicates(docs.union(docs)).groupBy("doc_id", "component_id").count().collect()
    assert {tuple(r) for r in rows} == {(0, 0, 2), (1, 0, 2), (2, 2, 2)}
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 2), (2, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(200, 260))} | {2: 2, 3: 2}
    assert len(rows) == len(expected) and dict(map(tuple, rows)) == expected
