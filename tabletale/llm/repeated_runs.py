"""Runs of words that repeat with a fixed period, found by frequency splitting and lag scans."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tabletale.llm.common import map_texts

#: A run has at least so many words, and so many of its periods. :func:`likely_lags` needs 4 periods or more.
LEAST_WORDS = 6
LEAST_PERIODS = 4


def frequent_segments(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ``places`` of ``words`` that can belong to a run; a gap between places ends a segment.

    Every word of a run occurs at least ``LEAST_PERIODS`` times in it. So a word that is rarer in its segment
    splits it, and the parts are split again until no word is too rare. Segments that are stable are not
    counted again.
    """
    kinds, stable = int(words.max(initial=0)) + 1, []
    while places.size:
        segment = np.cumsum(np.diff(places, prepend=places[0] - 1) != 1)
        _, pair, counts = np.unique(segment * kinds + words[places], return_inverse=True, return_counts=True)
        frequent = (counts[pair] >= LEAST_PERIODS) & (np.bincount(segment)[segment] >= LEAST_WORDS)
        settled = (np.bincount(segment, ~frequent) == 0)[segment]
        stable.append(places[settled])
        places = places[frequent & ~settled]
    return np.sort(np.concatenate(stable)) if stable else places


def likely_lags(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags that cover every run among ``words``, where the longest segment has ``longest`` words.

    For periods from s to before 2s, blocks of 2s words are compared. A run of four periods holds such a block that
    starts at a multiple of s and occurs next exactly one period later. So the lags to scan grow with the text's
    length, not with its square.
    """
    block, size = words, 1
    while LEAST_PERIODS * size <= longest:
        _, first = np.unique(block, return_inverse=True)
        _, block = np.unique(first[:-size] * (first.size + 1) + first[size:], return_inverse=True)
        order = np.argsort(block, kind="stable")
        same = block[order[1:]] == block[order[:-1]]
        following = np.zeros(block.size, np.int64)
        following[order[:-1][same]] = order[1:][same]
        at = np.arange(0, block.size, size)
        lag = following[at] - at
        likely = (lag >= size) & (lag < 2 * size)
        yield at[likely], lag[likely]
        size *= 2


def word_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text as (start, length, period), sorted by start, then period.

    A run is a stretch of words with the smallest period q, at least ``LEAST_WORDS`` and ``LEAST_PERIODS`` * q
    words long, that no neighbouring word extends.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    numbers: dict[bytes, int] = {}
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    # Places count one more after each text, which keeps texts apart.
    gaps = np.repeat(np.arange(len(texts)), sizes)
    spaced = np.zeros(words.size + len(texts), np.int64)
    spaced[np.arange(words.size) + gaps] = words
    places = frequent_segments(spaced, np.arange(words.size) + gaps)
    if not places.size:
        return found
    starts = np.flatnonzero(np.diff(places, prepend=places[0] - 2) != 1)
    # A number of its own before each segment: no block across it occurs twice.
    scanned = np.insert(spaced[places], starts, len(numbers) + np.arange(starts.size))
    origin = np.insert(places, starts, places[starts] - 1)
    bounds = np.append(starts + np.arange(starts.size), scanned.size)
    at, lag = (np.concatenate(x) for x in zip(*likely_lags(scanned, int(np.diff(bounds).max()) - 1), strict=True))
    segment = np.searchsorted(bounds, at, "right") - 1
    order = np.lexsort((at, lag, segment))
    at, lag, segment = at[order], lag[order], segment[order]
    text_starts = np.cumsum(sizes + 1) - sizes - 1
    groups = np.flatnonzero(np.diff(segment, prepend=-1) | np.diff(lag, prepend=-1))
    for low, high in zip(groups, np.append(groups[1:], at.size), strict=True):
        q, begin, end = int(lag[low]), bounds[segment[low]] + 1, bounds[segment[low] + 1]
        equal = np.concatenate([[False], scanned[begin : end - q] == scanned[begin + q : end], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
        edges = begin + edges[edges[:, 1] - edges[:, 0] >= max(LEAST_WORDS, LEAST_PERIODS * q) - q]
        # Without a likely place inside, the stretch has a smaller period.
        inside = np.searchsorted(at[low:high], edges)
        for a, b in edges[inside[:, 0] < inside[:, 1]].tolist():
            text = int(np.searchsorted(text_starts, origin[a], "right")) - 1
            found[text].append((int(origin[a] - text_starts[text]), b - a + q, q))
    for runs in found:
        runs.sort(key=lambda run: (run[0], run[2]))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: its first period stays unless another run drops it."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def repeated_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every document as ``row`` with its periodic runs and its text without their repeats.

    Adds ``runs`` (start, length and period in words, by start, then period) and ``collapsed``, the kept words
    joined by one space. Words stand between ASCII white space and are compared as they are. Null and empty texts
    have no runs and an empty ``collapsed``; repeated rows give repeated results.
    """
    names = ("start", "length", "period")
    runs = StructType([StructField(n, LongType()) for n in names])
    fields = StructType([StructField("runs", ArrayType(runs)), StructField("collapsed", StringType())])
    arrow_runs = pa.list_(pa.struct([(n, pa.int64()) for n in names]))

    def start():
        def compute(texts):
            words = [t.split() if t else [] for t in texts]
            found = word_runs(words)
            collapsed = [b" ".join(without_repeats(w, r)).decode() for w, r in zip(words, found, strict=True)]
            return [pa.array([[dict(zip(names, r, strict=True)) for r in runs] for runs in found], arrow_runs), pa.array(collapsed, pa.string())]

        return compute

    return map_texts(documents, text, fields, start)


def run_summaries(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run is the earliest of those with the most words; without runs its columns are null.
    ``exponent_milli`` is how many thousandths of its period it spans.
    """
    found = repeated_runs(documents.select("doc_id", "text"))
    # Structs compare by field: most words, then the smallest start, then the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("row.doc_id", "runs", "collapsed", longest.alias("longest"), F.array_join(lines, "").alias("lines")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
