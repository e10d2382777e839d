"""Token packing with minimum bin slack: few, full sequences for training."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tabletale.llm.common import map_texts, stage

#: Distinct words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


class WordTokens(dict[bytes, bytes]):
    """Token ids (little-endian unsigned 32-bit integers) by word, found when a word is first asked for.

    The vocabulary's tokens never span ASCII white space, so a text's ids are its words' ids in order. Most words are
    letters with a punctuation mark at most. These go to the tokenizer's model directly; all others are encoded as a
    text of their own.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        #: The ids as bytes, by id.
        size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.ids = [i.to_bytes(4, "little") for i in range(size)]
        self.tokenize = self.tokenizer.model.tokenize
        self.marks = {mark.encode(): self._encoded(mark) for mark in ",.;:!?"}
        # How the tokenizer writes the bytes of a word; a text of every two-byte character has all that Latin letters have.
        latin = "".join(map(chr, range(0x80, 0x250)))
        written = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(latin)[0][0]
        self.letters = {byte: char for byte, char in zip(latin.encode(), written, strict=True)}
        probes = ["a", "straße", "éàñç", "unbelievable"]
        self.direct = all(self._modelled(p.encode()) == self._encoded(p) for p in probes)

    def _encoded(self, word: str) -> bytes:
        return b"".join([self.ids[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def _modelled(self, word: bytes) -> bytes | None:
        """The ids of a word of Latin letters; None for others, which the tokenizer's rules can change or split."""
        written = word.decode().lower()
        if not word.isalpha():
            if not written.isalpha() or max(written) >= "\u0250":
                return None
            written = written.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.ids[t.id] for t in self.tokenize(written)])

    def __missing__(self, word: bytes) -> bytes:
        mark = self.marks.get(word[-1:], b"")
        letters = self._modelled(word[:-1] if mark else word) if self.direct else None
        ids = self._encoded(word.decode()) if letters is None else letters + mark
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a text; none for null."""
        if not text:
            return b""
        # Lower case does not change the ids, but the names of special tokens have a case.
        words = (text if b"<|" in text else text.lower()).split()
        return b"".join([self[w] for w in words])


def token_pieces(documents: DataFrame, tokenizer: str, text: str = "text", capacity: int = 2048, end: int = 0) -> DataFrame:
    """Every document's tokens and an end token, cut into pieces of at most ``capacity`` ids.

    Returns ``row`` (the document's columns without the text), ``piece`` (from
    0), ``start`` (ids before it), ``length`` and ``token_ids`` (little-endian
    unsigned 32-bit integers). Only the last piece of a document is shorter
    than ``capacity``. Null and empty texts give a piece of the end token.
    ``tokenizer`` is a tokenizers file that every executor can read.
    """
    rest = [c for c in documents.columns if c != text]
    fields = StructType([StructField("pieces", ArrayType(BinaryType()))])

    def start():
        # The words go with the task, so that later stages have a worker's memory for themselves.
        words, last, size = WordTokens(tokenizer), end.to_bytes(4, "little"), 4 * capacity

        def cut(raw):
            ids = words.encode(raw) + last
            return [ids[i : i + size] for i in range(0, len(ids), size)]

        return lambda texts: [pa.array([cut(t) for t in texts], pa.list_(pa.binary()))]

    whole = map_texts(documents, text, fields, start)
    row = F.struct(*[F.col(f"row.`{c}`") for c in rest])
    return whole.select(row.alias("row"), F.posexplode("pieces").alias("piece", "token_ids")).select(
        "row", "piece", (F.col("piece").cast("long") * capacity).alias("start"), (F.length("token_ids") / 4).cast("long").alias("length"), "token_ids"
    )


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The largest available length with the other lengths that leave the least room beside it.

    Subset sums are kept as the bits of an integer: bit s is set when some
    choice of the lengths seen so far adds up to s.
    """
    first = max(counts)
    room = capacity - first
    sums, steps = 1, []
    every = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        steps.append((length, sums))
        left = min(counts[length] - (length == first), room // length)
        take = 1
        while left > 0:
            take = min(take, left)
            sums |= sums << (take * length) & every
            left -= take
            take *= 2
        if sums >> room & 1:
            steps.append((0, sums))
            break
    target = sums.bit_length() - 1
    chosen = {first: 1}
    for length, before in reversed(steps):
        while length and not before >> target & 1:
            chosen[length] = chosen.get(length, 0) + 1
            target -= length
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which pieces of each length go where: (length, first, last, copies, sequence, place).

    Pieces of one length are numbered from 0; those from ``first`` to before
    ``last`` fill ``copies`` neighbouring places from ``place`` on in the
    sequences from ``sequence`` on. A combination is repeated while its
    lengths last, so the plan's size depends on the number of distinct
    lengths, not on the number of pieces.
    """
    left = {k: v for k, v in counts.items() if v}
    used = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[k] // n for k, n in chosen.items())
        place = 0
        for length, copies in chosen.items():
            plan.append((length, used[length], used[length] + times * copies, copies, sequence, place))
            used[length] += times * copies
            left[length] -= times * copies
            place += copies * length
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(pieces: DataFrame, length: str = "length", capacity: int = 2048) -> DataFrame:
    """Every piece as struct ``row`` with its ``sequence_id`` and its ``offset`` there.

    Sequences hold at most ``capacity`` tokens and have no gaps. Packing needs
    only how many pieces each length has: at most ``capacity`` counts reach
    the driver, whatever the size of the corpus. Lengths must be 1 to
    ``capacity``; rows with other or null lengths raise an error.
    """
    packed = pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row"), F.col(length).cast("int").alias("length"))
    numbered = stage(packed.withColumn("part", F.spark_partition_id()).withColumn("turn", F.monotonically_increasing_id()))
    by_part = numbered.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.where(f"length between 1 and {capacity}").groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if sum(counts.values()) != numbered.count():
        raise ValueError(f"piece lengths must be 1 to {capacity}")
    before = by_part.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    slots = pieces.sparkSession.createDataFrame(
        packing_plan(counts, capacity), "length int, first long, last long, copies int, sequence long, place long"
    )
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("turn")) - 1
    ranked = numbered.withColumn("rank", rank).join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    step = F.col("rank") - F.col("first")
    return (
        ranked.join(F.broadcast(slots), "length")
        .where("rank >= first and rank < last")
        .select("row", (F.col("sequence") + F.floor(step / F.col("copies"))).alias("sequence_id"), (F.col("place") + step % F.col("copies") * F.col("length")).alias("offset"))
    )


def packed_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of ``documents`` in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = token_pieces(documents.select("doc_id", "text"), tokenizer)
    light = pieces.select("row.doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(light).select("row.*", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences; the tokenizer lies in ``TOKENIZER_DIR``."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
