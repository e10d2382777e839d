"""Benchmark passages in training texts, found with a generalised suffix automaton of the test items."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tabletale.llm.common import alnum_words, map_texts, stage

#: Words of a window; a shorter item is one window.
WINDOW = 10
#: Characters of test items in one automaton (some 250 MB in a worker); more items take more passes.
ITEM_CHARS = 4_000_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Recognises every word sequence that occurs in one of the items, with the items' windows."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int = WINDOW) -> None:
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = []
        for name, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in alnum_words(text)]
            if words:
                sequences.append((name, words))
                last = 0
                for word in words:
                    last = self._extend(last, word)
        #: By state: the windows that end there, as size and names of their items.
        self.windows: dict[int, dict[int, set[str]]] = {}
        self.shortest = min((min(window, len(w)) for _, w in sequences), default=0)
        for name, words in sequences:
            self._mark(name, words, min(window, len(words)))
        #: The nearest state on the way over suffix links that ends a window, itself included.
        self.marked = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.windows else self.marked[self.link[state]]

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _split(self, state: int, word: int) -> int:
        """The state for the longest sequence before ``word`` at ``state``, taken apart if it also stands for longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._copy(target, self.length[state] + 1)
        self.link[target] = clone
        self._redirect(state, word, target, clone)
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new, state = len(self.next) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _mark(self, name: str, words: list[int], size: int) -> None:
        state = 0
        for at, word in enumerate(words):
            state = self.next[state][word]
            if at + 1 >= size:
                ends = state
                while self.length[self.link[ends]] >= size:
                    ends = self.link[ends]
                self.windows.setdefault(ends, {}).setdefault(size, set()).add(name)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str], int]:
        """Spans of words (first, last) that windows cover, the windows' items, and the longest match of any kind."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        longest = 0
        if not self.shortest or len(words) < self.shortest:
            return spans, items, longest
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]]).astype(np.int8)))
        for lo, hi in edges.reshape(-1, 2).tolist():
            if hi - lo < self.shortest:
                continue
            state = length = 0
            for at, word in enumerate(ids[lo:hi].tolist(), lo):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
                longest = max(longest, length)
                ends = self.marked[state]
                while ends:
                    for size, names in self.windows[ends].items():
                        if size <= length:
                            items |= names
                            first = at - size + 1
                            while spans and spans[-1][1] >= first - 1:
                                first = min(first, spans.pop()[0])
                            spans.append((first, at))
                    ends = self.marked[self.link[ends]]
        return spans, items, longest


def _automata(items: DataFrame, item_id: str, text: str, window: int, item_chars: int) -> Iterator[ItemAutomaton]:
    """One automaton, or one for each share of the items where they hold over ``item_chars`` characters."""
    light = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(text).cast("binary").alias("text"))
    total = light.agg(F.sum(F.length("text"))).first()[0] or 0
    shares = -(-total // item_chars) or 1
    share = F.pmod(F.xxhash64("name", "text"), F.lit(shares))
    for k in range(shares):
        yield ItemAutomaton([(r["name"], r["text"]) for r in light.where(share == k).toLocalIterator()], window)


def _scan(documents: DataFrame, text: str, automaton: ItemAutomaton) -> DataFrame:
    span = StructType([StructField("first", LongType()), StructField("last", LongType())])
    fields = StructType([
        StructField("n_words", LongType()), StructField("spans", ArrayType(span)), StructField("items", ArrayType(StringType())), StructField("longest", LongType()),
    ])
    shared = documents.sparkSession.sparkContext.broadcast(automaton)
    pairs = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def start():
        def compute(texts):
            words = [alnum_words(t) for t in texts]
            found = [shared.value.find(w) for w in words]
            return [
                pa.array(map(len, words), pa.int64()),
                pa.array([[{"first": a, "last": b} for a, b in spans] for spans, _, _ in found], pairs),
                pa.array([sorted(items) for _, items, _ in found], pa.list_(pa.string())),
                pa.array([longest for _, _, longest in found], pa.int64()),
            ]

        return compute

    return map_texts(documents, text, fields, start)


def find_passages(documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, item_chars: int = ITEM_CHARS) -> DataFrame:
    """Every document as ``row`` with the benchmark passages in it.

    Adds ``n_words``, ``spans`` (first and last word of each covered stretch),
    ``items`` (sorted ids of the items whose windows occur) and ``longest``
    (words of the longest match of any kind). A window is ``window``
    consecutive words of an item, or all of a shorter one. Null and empty
    texts have no words, and items without words have no windows. The items'
    size is checked: beyond ``item_chars`` they are searched in several passes.
    """
    automata = _automata(items, item_id, item_text, window, item_chars)
    first, second = next(automata), next(automata, None)
    if second is None:
        return _scan(documents, text, first)
    keyed = stage(documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("key")))
    scan = lambda automaton: stage(_scan(keyed.select("key", "text"), "text", automaton).select("row.key", "n_words", "spans", "items", "longest"))
    parts = [scan(a) for a in chain([first, second], automata)]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    ordered = F.array_sort(F.flatten(F.collect_list("spans")))
    merged = F.aggregate(
        ordered,
        F.array().cast("array<struct<first:bigint,last:bigint>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["first"] <= F.element_at(done, -1)["last"] + 1),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    joined = every.groupBy("key").agg(
        F.max("n_words").alias("n_words"), merged.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.max("longest").alias("longest")
    )
    return keyed.join(joined, "key").select(F.col("document").alias("row"), "n_words", "spans", "items", "longest")


def without_spans(text: bytes | None, spans: list[tuple[int, int]]) -> bytes | None:
    """The text without the given spans of words; a line break marks each cut."""
    if not text or not spans:
        return text
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : places[first][0]].strip())
        at = places[last][1]
    kept.append(text[at:].lstrip(b".,;:!?").strip())
    return b"\n".join(k for k in kept if k)


def decontaminate(documents: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = 0.5, window: int = WINDOW) -> DataFrame:
    """The documents without benchmark passages.

    Passages are cut out of a text. A document goes if they cover over
    ``max_coverage`` of its words. All columns are kept, and other documents
    stay as they are.
    """
    found = find_passages(documents, items, text, window=window)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    kept = found.where(covered <= F.col("n_words") * max_coverage).select("row", F.to_json("spans").alias("spans"))

    @F.pandas_udf("string")
    def cut(texts, spans):
        return pd.Series([
            None if t is None else t if s == "[]" else without_spans(t.encode(), [(x["first"], x["last"]) for x in json.loads(s)]).decode()
            for t, s in zip(texts, spans, strict=True)
        ])

    return kept.select(*[(cut(F.col(f"row.`{c}`"), "spans") if c == text else F.col(f"row.`{c}`")).alias(c) for c in documents.columns])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 10-word passages of the benchmark's items."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "longest"
    )
