"""The best documents for each of many short texts: exact term scores, pruned by vector length and by coordinates."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tabletale.llm.common import alnum_words, map_texts
from tabletale.session import stage_columns

#: Characters of items that are searched in one pass; more are searched in several.
ITEM_CHARS = 1 << 20
#: Documents of neighbouring length that are pruned together.
BUCKET = 2048
#: Terms of an item, those that can add most, whose coordinates are looked up before a document is scored.
FOCUS = 8
#: The longest vectors, one in so many documents, are searched first: their scores prune all others.
FIRST_SHARE = 32


def impacts(weights: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What one occurrence of each term in an item adds to the score of a document, in whole numbers."""
    return weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * lengths))


class Items:
    """Items as vectors over their own vocabulary, with the weights of its terms in the corpus.

    A score is the product of an item's vector and a document's. Both hold the square root of a term's weight, so
    that the vectors' lengths bound the score well.
    """

    def __init__(self, texts: Iterable[bytes | None]) -> None:
        counted = [Counter(alnum_words(t)) for t in texts]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for c in counted for w in c))}
        self.terms = [np.array([self.vocabulary[w] for w in c], np.int64) for c in counted]
        self.counts = [np.array(list(c.values()), np.int64) for c in counted]

    def weigh(self, documents: int, total_terms: int, frequencies: dict[int, int]) -> None:
        """Set the terms' weights and the lengths of the items' vectors from the corpus's statistics."""
        self.documents, self.total_terms = documents, total_terms
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * frequencies.get(i, 0) + 1))) for i in range(len(self.vocabulary))], np.int64)
        self.roots = np.sqrt(self.weights)
        for i, (terms, counts) in enumerate(zip(self.terms, self.counts, strict=True)):
            order = np.argsort(-counts * self.weights[terms], kind="stable")
            self.terms[i], self.counts[i] = terms[order], counts[order]
        squares = [(c * self.roots[t]) ** 2 for t, c in zip(self.terms, self.counts, strict=True)]
        self.length = np.sqrt([s.sum() for s in squares])
        self.rest = np.sqrt([s[FOCUS:].sum() for s in squares])
        #: A document is of interest to an item from this score on.
        self.least = np.ones(len(self.terms), np.int64)

    def document_length(self, n_terms: np.ndarray) -> np.ndarray:
        """A document's number of terms relative to the mean, damped, in hundredths."""
        return 75 + 25 * n_terms * self.documents // max(1, self.total_terms)


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each list starts (with the end of the last)."""
    starts = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), starts - starts[0]


class Bucket:
    """Documents of neighbouring vector length, with the postings of their terms."""

    def __init__(self, items: Items, rows: pa.RecordBatch) -> None:
        self.items = items
        self.terms, self.starts = _lists(rows.column("terms"))
        counts, _ = _lists(rows.column("counts"))
        self.norms = rows.column("norm").to_numpy()
        row = np.repeat(np.arange(rows.num_rows), np.diff(self.starts))
        self.impacts = impacts(items.weights, self.terms, counts, items.document_length(rows.column("n_terms").to_numpy())[row])
        order = np.argsort(self.terms, kind="stable")
        self.rows = row[order]
        self.values = self.impacts[order] / np.maximum(items.roots[self.terms[order]], 1)
        self.bounds = np.searchsorted(self.terms[order], np.arange(len(items.vocabulary) + 1))

    def candidates(self, item: int, least: int) -> np.ndarray:
        """Documents that can reach the score ``least``: known coordinates, and the lengths of what remains."""
        items, known, squares = self.items, np.zeros(self.norms.size), np.zeros(self.norms.size)
        for term, count in zip(items.terms[item][:FOCUS].tolist(), items.counts[item][:FOCUS].tolist(), strict=True):
            part = slice(self.bounds[term], self.bounds[term + 1])
            values = self.values[part]
            known[self.rows[part]] += count * items.roots[term] * values
            squares[self.rows[part]] += values**2
        most = known + items.rest[item] * np.sqrt(np.maximum(self.norms**2 - squares, 0))
        return np.flatnonzero(most * (1 + 1e-9) + 1e-3 >= least)

    def scores(self, item: int, rows: np.ndarray) -> np.ndarray:
        """Exact scores of ``rows``; each has a term."""
        wanted = np.zeros(len(self.items.vocabulary), np.int64)
        wanted[self.items.terms[item]] = self.items.counts[item]
        sizes = self.starts[rows + 1] - self.starts[rows]
        firsts = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[rows] - firsts, sizes) + np.arange(int(sizes.sum()))
        return np.add.reduceat(wanted[self.terms[at]] * self.impacts[at], firsts)


def _search(items: Items, batches: Iterable[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """The best ``top`` rows for each item among documents that come by falling vector length."""
    n = len(items.terms)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n
    least = items.least.copy()
    for batch in batches:
        for start in range(0, batch.num_rows, BUCKET):
            bucket = Bucket(items, batch.slice(start, BUCKET))
            ids = batch.column("doc_id").slice(start, BUCKET).to_numpy()
            for item in np.flatnonzero(items.length * bucket.norms.max() * (1 + 1e-9) + 1e-3 >= least).tolist():
                rows = bucket.candidates(item, least[item])
                if not rows.size:
                    continue
                scores = bucket.scores(item, rows)
                good = scores >= least[item]
                scores, found = np.concatenate([best[item][0], scores[good]]), np.concatenate([best[item][1], ids[rows[good]]])
                order = np.lexsort((found, -scores))[:top]
                best[item] = scores[order], found[order]
                if order.size == top:
                    least[item] = scores[order[-1]]
    sizes = [scores.size for scores, _ in best]
    if sum(sizes):
        scores, ids = (np.concatenate(x) for x in zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(n), sizes), pa.int32()), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])


def _term_counts(documents: DataFrame, text: str | Column, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which of the vocabulary's it has how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    numbers = ArrayType(IntegerType())

    def start():
        number = shared.value.get

        def compute(texts):
            sizes, found = [], []
            for words in map(alnum_words, texts):
                known = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                sizes.append(len(words))
                found.append(np.unique(known[known >= 0], return_counts=True))
            ends = pa.array(np.concatenate([[0], np.cumsum([terms.size for terms, _ in found])]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int32())) for x in zip(*found, strict=True)]
            return [pa.array(sizes, pa.int64()), *lists]

        return compute

    return map_texts(documents, text, StructType([StructField("n_terms", LongType()), StructField("terms", numbers), StructField("counts", numbers)]), start)


def _with_norms(vectors: DataFrame, items: Items) -> DataFrame:
    """The documents that have a term of the items, with their vectors' lengths."""
    shared = vectors.sparkSession.sparkContext.broadcast(items)

    def run(batches):
        for batch in batches:
            known = shared.value
            terms, starts = _lists(batch.column("terms"))
            counts, _ = _lists(batch.column("counts"))
            lengths = known.document_length(batch.column("n_terms").to_numpy())
            values = impacts(known.weights, terms, counts, np.repeat(lengths, np.diff(starts))) / np.maximum(known.roots[terms], 1)
            yield batch.append_column("norm", pa.array(np.sqrt(np.add.reduceat(values**2, starts[:-1]))))

    return vectors.where(F.size("terms") > 0).mapInArrow(run, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in vectors.schema)}, norm double")


def _best(vectors: DataFrame, items: Items, top: int) -> DataFrame:
    """The best documents of each item, as ``item``, ``doc_id``, ``score`` and ``rank``."""
    shared = vectors.sparkSession.sparkContext.broadcast(items)
    found = vectors.mapInArrow(lambda batches: _search(shared.value, batches, top), "item int, doc_id long, score long")
    return _ranked(found, top)


def _ranked(found: DataFrame, top: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.select("item", "doc_id", "score").withColumn("rank", rank).where(F.col("rank") <= top)


def best_documents(documents: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", top: int = 20, item_chars: int = ITEM_CHARS) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each row of ``items``, which is returned as ``item``.

    Adds ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by ``doc_id``, which must hold whole
    numbers. Terms are lower-cased (A-Z) runs of letters, digits and non-ASCII characters. A term weighs more the
    fewer documents hold it; repeats in a document count less and less, and less in long documents. Documents with
    a null id are counted in the statistics but not returned. Null and empty texts have no terms; repeated rows of
    either table count and rank as rows of their own.

    Documents are ordered by the length of their vectors of the items' terms. The longest are searched first. Their
    scores rule out all vectors that are too short, which are then not even read, and most others by their
    coordinates; what is left is scored exactly.
    """
    parts = [_block(documents, block, items.schema, text, item_text, top) for block in _blocks(items, item_text, item_chars)]
    schema = StructType([StructField("item", items.schema), StructField("rank", IntegerType()), StructField("doc_id", LongType()), StructField("score", LongType())])
    found = documents.sparkSession.createDataFrame([], schema)
    for part in parts:
        found = found.unionByName(part)
    return found


def _blocks(items: DataFrame, text: str, chars: int) -> Iterator[list]:
    """The rows of ``items`` in lists of some ``chars`` characters."""
    total = items.agg(F.sum(F.length(text))).first()[0] or 0
    shares = -(-total // chars) or 1
    for k in range(shares):
        if rows := list(items.where(F.pmod(F.xxhash64(text), F.lit(shares)) == k).toLocalIterator()):
            yield rows


def _block(documents: DataFrame, rows: list, schema: StructType, text: str, item_text: str, top: int) -> DataFrame:
    items = Items(None if r[item_text] is None else r[item_text].encode() for r in rows)
    light = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    counted = _term_counts(light, "text", items.vocabulary).select("row.doc_id", "n_terms", "terms", "counts")
    vectors = stage_columns(counted)
    totals = vectors.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequencies = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    items.weigh(*totals, {r["term"]: r["count"] for r in frequencies})
    order = F.desc("norm"), F.col("doc_id")
    # Copies have equal norms; the id divides them among tasks.
    ordered = stage_columns(_with_norms(vectors.where("doc_id is not null"), items).repartitionByRange(*order).sortWithinPartitions(*order), instead_of=vectors)
    cut = (ordered.approxQuantile("norm", [1 - 1 / FIRST_SHARE], 0.005) or [0.0])[0]
    first = stage_columns(_best(ordered.where(F.col("norm") >= cut), items, top))
    for r in first.where(F.col("rank") == top).select("item", "score").collect():
        items.least[r["item"]] = r["score"]
    # Shorter vectors can't reach the least score of any item with terms.
    useful = items.length > 0
    shortest = float((items.least[useful] / items.length[useful]).min(initial=np.inf)) * (1 - 1e-6)
    others = _best(ordered.where((F.col("norm") < cut) & (F.col("norm") >= shortest)), items, top)
    best = _ranked(first.unionByName(others), top)
    names = documents.sparkSession.createDataFrame(list(enumerate(rows)), StructType([StructField("number", IntegerType()), StructField("row", schema)]))
    return best.join(F.broadcast(names), F.col("item") == F.col("number")).select(F.col("row").alias("item"), "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = best_documents(documents, spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text"))
    return found.select("item.item_id", "rank", "doc_id", "score")
