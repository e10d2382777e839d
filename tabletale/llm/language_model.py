"""Log-bilinear language model of a corpus, trained with noise-contrastive estimation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tabletale.llm.common import in_training_fold, map_texts, plain_words, stage

#: The commonest words are classes of their own; every other word shares a class with words of like ending.
OWN_CLASSES = 64
ENDING_CLASSES = 32
CLASSES = OWN_CLASSES + ENDING_CLASSES
#: Words whose counts every worker holds; the counts of rarer ones are joined.
COMMON_WORDS = 100_000
#: The end of a text, as a word.
END = b""
#: Added to every count; words that were never seen share one count of zero.
SMOOTHING = 0.1

DIMENSIONS = 24
NOISE_WORDS = 12
BATCH = 2048
STEPS = 1500
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 300_000


def ending_class(word: bytes) -> int:
    """The class of a word that has none of its own, by its last three bytes."""
    return OWN_CLASSES + crc32(word[-3:]) % ENDING_CLASSES


@dataclass
class LanguageModel:
    """What scoring needs; its size does not depend on the corpus."""

    #: Index of each common word; the first ones are classes of their own.
    places: dict[bytes, int]
    #: By common word: its class, and the logarithm of its smoothed count.
    classes: np.ndarray
    logs: np.ndarray
    #: By class: the logarithm of its words' smoothed counts in all.
    class_logs: np.ndarray
    #: Log-probability (base 10) of each class after each two classes.
    table: np.ndarray
    tokens: int
    types: int

    @property
    def total_log(self) -> float:
        return float(np.log10(self.tokens + SMOOTHING * (self.types + 1)))


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs, as ``word`` and ``n``; the empty word counts the texts' ends."""
    schema = pa.schema([("word", pa.string()), ("ending", pa.int32()), ("n", pa.int64())])

    def rows(counts: Counter) -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in words]), pa.array(map(ending_class, words), pa.int32()), pa.array(counts.values(), pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                counts.update(plain_words(value.as_py()))
                counts[END] += 1
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    found = documents.select(F.col(text).cast("string")).mapInArrow(count, "word string, ending int, n long")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def class_triples(documents: DataFrame, own: dict[bytes, int], text: str = "text") -> DataFrame:
    """How often each three classes follow one another in the texts, as ``cell`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = dict(own), own[END]
        counts = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                words = plain_words(value.as_py())
                for word in set(words).difference(known):
                    known[word] = ending_class(word)
                at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                at = np.concatenate([[end, end], at, [end]])
                cells, n = np.unique((at[:-2] * CLASSES + at[1:-1]) * CLASSES + at[2:], return_counts=True)
                counts[cells] += n
                if len(known) > COUNTED_AT_ONCE:
                    known = dict(own)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])

    return documents.select(F.col(text).cast("string")).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def train_classes(cells: np.ndarray, counts: np.ndarray, seed: int = 7) -> np.ndarray:
    """Normalised log-probabilities (base 10) of a class after two others.

    The context's vectors, each through its position's matrix, predict the
    next class's vector. Training tells observed classes from noise drawn
    from their overall distribution; the probabilities are then normalised
    with matrix products over all contexts.
    """
    rng = np.random.default_rng(seed)
    following = np.bincount(cells % CLASSES, counts, CLASSES) + SMOOTHING
    noise = following / following.sum()
    inputs = rng.normal(0, 0.1, (CLASSES, DIMENSIONS)).astype(np.float32)
    outputs = np.zeros((CLASSES, DIMENSIONS), np.float32)
    turns = np.stack([np.eye(DIMENSIONS, dtype=np.float32)] * 2)
    bias = np.log(noise).astype(np.float32)
    shift = np.log(NOISE_WORDS * noise).astype(np.float32)
    parameters = [inputs, outputs, turns, bias]
    squares = [np.full_like(p, 1e-6) for p in parameters]
    chances, noise_chances = np.cumsum(counts) / counts.sum(), np.cumsum(noise)
    for step in range(STEPS):
        drawn = cells[np.minimum(np.searchsorted(chances, rng.random(BATCH)), cells.size - 1)]
        first, second, true = drawn // CLASSES**2, drawn // CLASSES % CLASSES, drawn % CLASSES
        false = np.minimum(np.searchsorted(noise_chances, rng.random((BATCH, NOISE_WORDS))), CLASSES - 1)
        classes = np.concatenate([true[:, None], false], axis=1)
        context = inputs[first] @ turns[0] + inputs[second] @ turns[1]
        vectors = outputs[classes]
        scores = np.einsum("bd,bkd->bk", context, vectors) + bias[classes] - shift[classes]
        error = -1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        error[:, 0] += 1
        error = (error / BATCH).astype(np.float32)
        to_context = np.einsum("bk,bkd->bd", error, vectors)
        hot = lambda at, values: np.stack([np.bincount(at, values[:, k], CLASSES) for k in range(DIMENSIONS)], axis=1)
        spread = (error[:, :, None] * context[:, None, :]).reshape(-1, DIMENSIONS)
        gradients = [
            hot(first, to_context @ turns[0].T) + hot(second, to_context @ turns[1].T),
            hot(classes.ravel(), spread),
            np.stack([inputs[first].T @ to_context, inputs[second].T @ to_context]),
            np.bincount(classes.ravel(), error.ravel(), CLASSES),
        ]
        rate = 0.1 * (1 - step / STEPS)
        for p, g, s in zip(parameters, gradients, squares, strict=True):
            s += g * g
            p += (rate * g / np.sqrt(s)).astype(np.float32)
    context = (inputs @ turns[0])[:, None, :] + (inputs @ turns[1])[None, :, :]
    scores = context.reshape(-1, DIMENSIONS) @ outputs.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return (scores / np.log(10)).astype(np.float32)


def train_model(documents: DataFrame, text: str = "text") -> tuple[LanguageModel, DataFrame]:
    """A model of all of ``documents``, and the words' counts for scoring rare words.

    Word counts and class sequences are gathered from every text. The driver
    gets the commonest ``COMMON_WORDS`` words and at most ``CLASSES`` cubed
    counts of class sequences.
    """
    counts = stage(word_counts(documents, text))
    tokens, types = counts.agg(F.sum("n"), F.count("*")).first()
    top = counts.where("word != ''").orderBy(F.desc("n"), "word").limit(COMMON_WORDS - 1).toArrow()
    common = list(zip(top["word"].cast(pa.binary()).to_pylist(), top["ending"].to_pylist(), top["n"].to_pylist(), strict=True))
    ends = counts.where("word = ''").agg(F.sum("n")).first()[0] or 0
    common = [(END, 0, ends), *common]
    classes = np.array([i if i < OWN_CLASSES else ending for i, (_, ending, _) in enumerate(common)], np.int64)
    own = {w: i for i, (w, _, _) in enumerate(common[:OWN_CLASSES])}
    sums = {r["ending"]: (r["n"], r["types"]) for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()}
    for word, n in [(w, n) for w, _, n in common[:OWN_CLASSES]]:
        total, kinds = sums.get(ending_class(word), (0, 0))
        sums[ending_class(word)] = (total - n, kinds - 1)
    smoothed = np.array([n + SMOOTHING for _, _, n in common])
    class_counts = np.ones(CLASSES)
    class_counts[: len(own)] = smoothed[: len(own)]
    for k in range(OWN_CLASSES, CLASSES):
        n, kinds = sums.get(k, (0, 0))
        class_counts[k] = n + SMOOTHING * (max(kinds, 0) + 1)
    triples = class_triples(documents, own, text).toArrow()
    cells, n = triples["cell"].to_numpy(), triples["n"].to_numpy().astype(np.float64)
    table = train_classes(cells, n) if cells.size else np.full((CLASSES**2, CLASSES), -np.log10(CLASSES), np.float32)
    places = {w: i for i, (w, _, _) in enumerate(common)}
    return LanguageModel(places, classes, np.log10(smoothed), np.log10(class_counts), table, tokens or 0, types or 0), counts


def score_texts(documents: DataFrame, model: LanguageModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Every document as ``row`` (without its text) with log-probabilities (base 10) of its words and its end.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (single words) and ``score`` (the model: a class after two classes, then
    a word of the class). Null and empty texts have only their end. Counts of
    rare words are joined by word, so no worker holds the whole vocabulary.
    """
    fields = StructType([
        StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType()), StructField("rare", ArrayType(StringType())),
    ])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        m = shared.value
        common = len(m.places)

        def one(value):
            words = [*plain_words(value), END]
            at = np.fromiter((m.places.get(w, common) for w in words), np.int64, len(words))
            unknown = np.flatnonzero(at == common)
            rare = [words[i] for i in unknown.tolist()]
            at[unknown] = 0
            classes = m.classes[at]
            classes[unknown] = [ending_class(w) for w in rare]
            logs = m.logs[at]
            logs[unknown] = 0
            before = np.concatenate([[0, 0], classes])
            score = m.table[before[:-2] * CLASSES + before[1:-1], classes].sum(dtype=np.float64) + logs.sum() - m.class_logs[classes].sum()
            known = int((logs > np.log10(SMOOTHING) + 1e-9).sum()) - len(rare)
            return len(words), known, float(logs.sum() - len(words) * m.total_log), float(score), [w.decode() for w in rare]

        def compute(texts):
            found = [one(t) for t in texts]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string())]
            return [pa.array([x[k] for x in found], kind) for k, kind in enumerate(types)]

        return compute

    rest = F.struct(*[F.col(f"row.`{c}`") for c in documents.columns if c != text])
    partial = stage(map_texts(documents, text, fields, start).select(rest.alias("row"), *fields.names).withColumn("key", F.monotonically_increasing_id()))
    rare = partial.select("key", F.explode("rare").alias("word"))
    n = F.coalesce("n", F.lit(0))
    sums = rare.join(counts.select("word", "n"), "word", "left").groupBy("key").agg(F.sum(F.log10(n + SMOOTHING)).alias("logs"), F.count("n").alias("known"))
    logs = F.coalesce("logs", F.lit(0.0))
    return partial.join(sums, "key", "left").select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), (F.col("base_score") + logs).alias("base_score"), (F.col("score") + logs).alias("score")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model of those outside the held-out tenth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model, counts = train_model(documents.where(in_training_fold("doc_id", 10, 0)))
    scored = score_texts(documents, model, counts).select("row.doc_id", "n_tokens", "n_known", "base_score", "score")
    return scored.select("doc_id", (~in_training_fold("doc_id", 10, 0)).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
