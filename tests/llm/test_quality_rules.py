"""Rule filter against a plain count over each text."""

from __future__ import annotations

import random
import re
from collections import Counter

from screenloop.llm.quality_rules import apply_quality_rules
from tests.llm.corpus import ODD_TEXTS, documents, prose


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    joined = "".join(words)
    return len(words), len(joined), len(re.findall(r"[#*$%&|<>]", joined)), len(lines) - len(set(lines)), len(covered), failed


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [prose(rng, n) for n in (3, 49, 50, 200, 3000)]
    texts += ["a b c a b c a b", "x x x x", "x x x", "same line here\nsame line here\nother | # line", prose(rng, 60) * 3]
    rows = apply_quality_rules(documents(spark, texts)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[n] for n in names) == counted(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_prose_is_kept_and_junk_is_not(spark):
    rng = random.Random(5)
    clean = " ".join(f"the {rng.randrange(10**6)} of" for _ in range(60))
    junk = [clean.replace(" ", "### "), " | ".join(clean.split()), clean.upper().replace(" ", "A ")]
    kept = {r["doc_id"]: r["kept"] for r in apply_quality_rules(documents(spark, [clean, *junk])).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False}


def test_plan_has_no_shuffle_and_no_python(spark):
    plan = apply_quality_rules(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
