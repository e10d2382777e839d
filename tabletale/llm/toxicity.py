"""Toxic documents by two Kneser-Ney models: how much likelier a text is among toxic ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabletale.llm.common import alnum_words, in_training_fold, map_texts, stage

#: Labelled documents that the models are fitted on at most, chosen by a hash of their ids.
SAMPLE_ROWS = 8_000
#: Documents of the sample that one task counts.
ROWS_PER_TASK = 500
#: Pairs and words seen less often than this use only the counts that both classes share.
LEAST_COUNT = 4
DISCOUNT = 0.75
#: An expression has counts of its own in each class if its rates differ by this factor (as a
#: logarithm) and by so many standard errors; all others use the shared counts, which tell nothing.
LEAST_RATIO = 1.5
LEAST_ERRORS = 2.5


def telling(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Which expressions are so much commoner in one class that chance or topic do not explain it."""
    rates = (counts + 0.5) / (totals + 1)
    ratio = np.abs(np.log(rates[:, 1] / rates[:, 0]))
    return ratio > np.maximum(LEAST_RATIO, LEAST_ERRORS * np.sqrt((1 / (counts + 0.5)).sum(axis=1)))


class ClassModels:
    """The log-likelihood ratio of toxic to ordinary text, word by word.

    Each class has interpolated Kneser-Ney bigrams that back off to its own
    continuation counts, and these to continuation counts of both classes.
    """

    def __init__(self, words: list[tuple[str, int, int]], pairs: list[tuple[str, str, int, int]], totals: list[tuple[int, int, int]], contexts: list[tuple[str, int, int, int, int]]) -> None:
        """
        ``words``: word, and its distinct predecessors in ordinary and toxic
        texts. ``pairs``: word before, word, counts in both classes.
        ``totals``: by class, the distinct pairs, distinct words and tokens.
        ``contexts``: word, and by class its followers and distinct followers.
        """
        self.ids = {w.encode(): i for i, (w, _, _) in enumerate(words)}
        n = len(self.ids)
        seen = np.array([x[1:] for x in words], float).reshape(-1, 2)
        distinct_pairs, distinct_words, _ = (np.array(x, float) for x in zip(*totals, strict=True))
        shared = np.append(seen.sum(axis=1), 1.0) / max(1.0, distinct_pairs.sum())
        #: Probability of a word after an unknown one, by word (the last stands for all others) and class.
        seen = np.vstack([seen, [0, 0]])
        self.word = (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * distinct_words * shared[:, None]) / np.maximum(distinct_pairs, 1)
        back = np.ones((n + 1, 2))
        follow = np.ones((n + 1, 2))
        for word, *counts in contexts:
            if (at := self.ids.get(word.encode())) is not None:
                for k in (0, 1):
                    total, kinds = counts[2 * k : 2 * k + 2]
                    if total:
                        back[at, k], follow[at, k] = DISCOUNT * kinds / total, total
        self.word_ratio = np.log(self.word[:, 1] / self.word[:, 0]) * telling(seen, distinct_pairs)
        rows = [(self.ids[a.encode()], self.ids[b.encode()], x, y) for a, b, x, y in pairs if a.encode() in self.ids and b.encode() in self.ids]
        table = np.array(rows, np.int64).reshape(-1, 4)
        table = table[telling(table[:, 2:], np.array([x[2] for x in totals], float))]
        before, after = table[:, 0], table[:, 1]
        chance = np.maximum(table[:, 2:] - DISCOUNT, 0) / follow[before] + back[before] * self.word[after]
        keys = before * (n + 1) + after
        order = np.argsort(keys)
        self.pairs, self.pair_ratio = keys[order], np.log(chance[:, 1] / chance[:, 0])[order]

    def ratio(self, text: bytes | None) -> float:
        """The signed square root of the mean log-likelihood ratio of a text's words; 0 without words."""
        words = alnum_words(text)
        if not words:
            return 0.0
        n = len(self.ids)
        at = np.fromiter((self.ids.get(w, n) for w in words), np.int64, len(words))
        before = np.concatenate([[n], at[:-1]])
        value = self.word_ratio[at]
        if self.pairs.size:
            keys = before * (n + 1) + at
            place = np.minimum(np.searchsorted(self.pairs, keys), self.pairs.size - 1)
            value = np.where(self.pairs[place] == keys, self.pair_ratio[place], value)
        return float(np.sqrt(abs(value.mean())) * np.sign(value.mean()))


def _counts(sample: DataFrame) -> ClassModels:
    """Models of the sample's ``text`` by its ``label``; only words and pairs seen ``LEAST_COUNT`` times reach the driver."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    pairs = F.zip_with(F.concat(F.array(F.lit("")), words), words, lambda a, b: F.struct(F.coalesce(a, F.lit("")).alias("before"), b.alias("word")))
    split = sample.select("label", F.explode(pairs).alias("pair")).select("label", "pair.*").where("word is not null")
    table = stage(split.groupBy("before", "word").agg(*[F.count(F.when(F.col("label") == k, 1)).alias(f"n{k}") for k in (0, 1)]))
    kinds = [F.sum((F.col(f"n{k}") > 0).cast("long")) for k in (0, 1)]
    sums = [F.sum(f"n{k}") for k in (0, 1)]
    known = table.groupBy("word").agg(kinds[0].alias("k0"), kinds[1].alias("k1"), (sums[0] + sums[1]).alias("n"))
    words = [(r["word"], r["k0"], r["k1"]) for r in known.where(f"n >= {LEAST_COUNT}").collect()]
    contexts = [tuple(r) for r in table.groupBy("before").agg(sums[0], kinds[0], sums[1], kinds[1], (sums[0] + sums[1]).alias("n")).where(f"n >= {LEAST_COUNT}").drop("n").collect()]
    common = [tuple(r) for r in table.where(f"n0 + n1 >= {LEAST_COUNT}").collect()]
    all_pairs = table.agg(*kinds, *sums).first()
    distinct = known.agg(*[F.sum((F.col(f"k{k}") > 0).cast("long")) for k in (0, 1)]).first()
    totals = [(all_pairs[k] or 0, distinct[k] or 0, all_pairs[2 + k] or 0) for k in (0, 1)]
    return ClassModels(words, common, totals, contexts)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a weak ridge, by Newton's method on scaled input."""
    if not x.size:
        return 0.0, 1.0
    scale = float(x.std()) or 1.0
    design, weights = np.stack([np.ones_like(x), x / scale], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - 1e-3 * weights
        weights = weights + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), gradient)
    return float(weights[0]), float(weights[1] / scale)


def _ratios(documents: DataFrame, text: str, models: ClassModels) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def start():
        return lambda texts: [pa.array([shared.value.ratio(t) for t in texts], pa.float64())]

    return map_texts(documents, text, StructType([StructField("ratio", DoubleType())]), start)


def score_toxicity(documents: DataFrame, labelled: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every document as ``row`` with a toxicity ``score`` from 0 to 1.

    ``labelled`` has ``doc_id``, ``text`` and ``label`` (1: toxic); rows with a
    null label are left out. At most ``sample_rows`` of them are used, those
    with the smallest hashes of their ids: three quarters fit the two models,
    the others turn the mean log-likelihood ratio into a probability. A null
    or empty text has ratio 0. Without labelled rows every score is 0.5.
    """
    picked = stage(
        labelled.where("label in (0, 1)").withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(sample_rows).select("turn", "text", "label")
        # A limit ends in one partition; the sample's texts are split and counted in several tasks.
        .repartition(-(-sample_rows // ROWS_PER_TASK), "turn")
    )
    fitting = F.pmod("turn", F.lit(4)) != 0
    models = _counts(picked.where(fitting))
    held = _ratios(picked.where(~fitting), "text", models).select("ratio", "row.label").collect()
    intercept, slope = _logistic(np.array([r["ratio"] for r in held]), np.array([r["label"] for r in held], float))
    score = 1 / (1 + F.exp(-(F.lit(intercept) + F.lit(slope) * F.col("ratio"))))
    return _ratios(documents, text, models).select("row", score.alias("score"))


def labelled_documents(spark: SparkSession, folder: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """A sample of labelled documents in the training folds, with their texts.

    The labels are sampled first, so that only the texts of the sample move.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(in_training_fold("doc_id", 4, 2)).where("toxic in (0, 1)")
    sample = labels.select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return documents.join(F.broadcast(sample), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from labels outside the held-out fold."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(documents, labelled_documents(spark, folder))
    return scored.select("row.doc_id", "score").select("doc_id", (~in_training_fold("doc_id", 4, 2)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labelled: DataFrame, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The documents whose toxicity score is below ``threshold``, with all their columns."""
    return score_toxicity(documents, labelled, text).where(F.col("score") < threshold).select("row.*")
