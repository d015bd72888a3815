"""Periodic runs: stretches of a text in which the same words repeat at a fixed distance.

A run with period q is a longest stretch in which words q apart are equal, q being the smallest such
distance, and which holds at least four periods and six words. Stuck generators, spammed phrases and
copied table rows show up as such runs.

The texts are read word by word. Each distance (lag) at which the current word matches an earlier
occurrence is a diagonal of the text's comparison with itself; the diagonals under way are kept with
the place where their match began. When one breaks, its run is reported at once if it's long enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenloop.llm.staging import text_blocks

MIN_PERIODS = 4
MIN_WORDS = 6
BLOCK_BYTES = 1 << 20
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _covers(period: int, start: int, lag: int, before: int, span: int) -> bool:
    """Whether a run under way leaves nothing to find at a lag.

    Inside a run, multiples of its period match too, but as part of the same run; other lags can't
    match for as long as a period.
    """
    return start <= before and (lag % period == 0 or (period <= span and start <= before - span))


def find_runs(words: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period.

    A run matches at its lag for three periods, so a lag of 2^k or more, but below 2^(k+1), only has
    to be looked for at every 2^k-th word, where the whole 2^k words before must match as well. Each
    word is thus compared with few earlier occurrences, however common it is, and the work stays
    near n log n.
    """
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words]
    view = memoryview(pa.array(ids, pa.int32()).buffers()[1]).cast("i") if ids else ids
    latest = [-1] * len(numbers)
    earlier = [-1] * len(ids)
    begun: dict[int, int] = {}  # lag of each diagonal under way: where its match began
    runs = []

    def end(lag: int, at: int) -> None:
        start = begun.pop(lag) - lag
        if at - start >= max(MIN_WORDS, MIN_PERIODS * lag):
            runs.append((start, at - start, lag))

    for at, word in enumerate(ids):
        if begun:
            for lag in [lag for lag in begun if ids[at - lag] != word]:
                end(lag, at)
        before = earlier[at] = latest[word]
        latest[word] = at
        farthest = at - 2 * (at & -at)
        while before > farthest and before >= 0:
            lag = at - before
            span = 1 << (lag.bit_length() - 1)
            if (
                before >= span
                and lag not in begun
                and ids[before - 1] == ids[at - 1]
                and not any(_covers(short, first - short, lag, before, span) for short, first in begun.items())
                and view[before - span : before] == view[at - span : at]
            ):
                first = at - span
                while first > lag and ids[first - 1] == ids[first - 1 - lag]:
                    first -= 1
                begun[lag] = first
            before = earlier[before]
    for lag in list(begun):
        end(lag, len(ids))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words: Sequence[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repeats: of each run, only the first period stays."""
    if not runs:
        return list(words)
    kept = bytearray(b"\x01") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return [word for word, keep in zip(words, kept) if keep]


def periodic_runs(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Find the runs of every whole text and cut their repeats.

    Returns one row per input row: doc_id, the ``carried`` columns, ``runs`` (start and length in
    words from 0, period; by start, then period) and ``collapsed`` (the words left, joined by one
    space). Words are separated by ASCII white space. NULL, empty and blank texts have no runs and
    collapse to an empty text; repeated rows are each treated alike, and other columns are ignored.
    """
    names = ["doc_id", *carried]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch, "text", BLOCK_BYTES):
                found, left = [], []
                for text in texts:
                    words = text.split()
                    runs = find_runs(words)
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    left.append(b" ".join(collapse_runs(words, runs)).decode())
                columns = [batch.column(c).slice(first, len(texts)) for c in names]
                run_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(found, run_type), pa.array(left, pa.string())], [*names, "runs", "collapsed"]
                )

    read = docs.select(*dict.fromkeys([*names, "text"]))
    found = StructType.fromDDL(f"runs array<{RUN}>, collapsed string")
    return read.mapInArrow(search, StructType([*(read.schema[c] for c in names), *found]))


def most_repeated():
    """Of ``runs``, the one with the most periods; of equal ones the first, then that of the smaller
    period. NULL without runs."""

    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast(RUN)
    return F.aggregate("runs", none, better)


def run_digests(found: DataFrame) -> DataFrame:
    """Compact report on :func:`periodic_runs`: per document the number of runs, the most repeated
    one with its exponent (periods it holds, in thousandths), and digests of all runs and of the
    collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", most_repeated())
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
