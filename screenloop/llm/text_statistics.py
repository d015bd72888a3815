"""Dense statistics of texts, as features for document classifiers."""

from __future__ import annotations

import numpy as np

from screenloop.llm.quality_rules import STOP_WORDS

_STOP = frozenset(w.encode() for w in STOP_WORDS)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MARKS = b".,;:!?'\"()-"

BYTE_CLASSES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "mark": _MARKS,
    "exclamation": b"!?",
    "symbol": [c for c in range(33, 127) if not chr(c).isalnum() and c not in _MARKS],
    "foreign": range(192, 256),  # one such byte begins each non-ASCII letter
}
_CLASSES = np.zeros((256, len(BYTE_CLASSES)))
for _column, _members in enumerate(BYTE_CLASSES.values()):
    _CLASSES[list(_members), _column] = 1


def byte_classes(text: bytes) -> dict[str, float]:
    """Number of bytes of each class."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    return dict(zip(BYTE_CLASSES, counts.tolist()))


def quality_features(text: bytes) -> list[float]:
    """Length, word, character, repetition and line statistics of one text; all 0 without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return [0.0] * 15
    n, c = len(words), byte_classes(text)
    letters = c["upper"] + c["lower"] + c["foreign"]
    hashes = np.fromiter(map(hash, words), np.int64, n)
    triples = hashes[:-2] + hashes[1:-1] * 3 + hashes[2:] * 7
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        np.log1p(n),
        sum(map(len, words)) / n,
        np.log1p(max(map(len, words))),
        c["upper"] / max(1, letters),
        c["digit"] / len(text),
        c["mark"] / n,
        c["exclamation"] / n,
        c["symbol"] / n,
        c["foreign"] / max(1, letters),
        len(set(words)) / n,
        len(np.unique(triples)) / max(1, len(triples)),
        n / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(map(_STOP.__contains__, words)) / n,
        sum(len(w) == 1 for w in words) / n,
    ]
