"""Periodic runs against a plain search at every distance."""

from __future__ import annotations

import hashlib
import random

from screenloop.llm.periodic_runs import collapse_runs, find_runs, periodic_runs, run_digests
from tests.llm.corpus import ODD_TEXTS, documents, prose


def searched(words: list) -> list[tuple[int, int, int]]:
    """Every longest stretch that matches itself at a distance, with its smallest distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end - at + period), period)
            at = max(end, at + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def stuttering(rng: random.Random, size: int, kinds: int) -> list[bytes]:
    """Random words of ``kinds`` kinds, with repeated phrases among them."""
    words: list[bytes] = []
    while len(words) < size:
        phrase = [rng.choice([b"a", b"b", b"c", b"d"][:kinds]) for _ in range(rng.randrange(1, 12))]
        words += (phrase * rng.randrange(1, 9))[: rng.randrange(1, 60)]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for size in [*range(12), *[90] * 2000, 700]:
        words = stuttering(rng, size, rng.choice([1, 2, 2, 3, 4]))
        assert find_runs(words) == searched(words)


def test_a_long_text_of_one_word_is_one_run():
    assert find_runs([b"x"] * 50_000) == [(0, 50_000, 1)]


def test_overlapping_runs_each_keep_their_first_period():
    words = b"a b a b a b a b b b b b b".split()
    assert find_runs(words) == [(0, 8, 2), (7, 6, 1)]
    assert b" ".join(collapse_runs(words, find_runs(words))) == b"a b"


def test_reports_on_odd_and_repeating_documents(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + [prose(rng, 300), "so it goes\n" * 5 + "and on " * 4, "go " * 6, "go " * 5, prose(rng, 40_000)]
    texts += [texts[11]]
    rows = {r["doc_id"]: r for r in run_digests(periodic_runs(documents(spark, texts), carried=["n_words"])).collect()}
    assert len(rows) == len(texts)
    for doc, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = searched(words) if len(words) < 1000 else find_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        left = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        listing = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        row = rows[doc]
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == hashlib.sha256(listing.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(left).hexdigest()
    # Five times three words beats four times two; without runs there is no best one.
    assert tuple(rows[11])[1:6] == (2, 0, 15, 3, 5000)
    assert tuple(rows[0])[1:6] == (0, None, None, None, None)
    assert rows[12]["exponent_milli"] == 6000 and rows[13]["n_runs"] == 0


def test_empty_table(spark):
    assert run_digests(periodic_runs(documents(spark, []))).count() == 0
