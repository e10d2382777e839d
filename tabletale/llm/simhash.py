"""Near-duplicate documents by SimHash fingerprints, searched with pigeonring chains of segments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabletale.llm.common import map_texts, plain_words, stage
from tabletale.llm.components import connected_components

SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
#: Distinct fingerprints compared in one block; larger buckets are cut into pairs of blocks.
BLOCK = 8192
#: Shingles hashed at once, which bounds a very long text's memory.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A bit is set where it is set in more than half of the shingles' XXH64
    hashes (seed 42). A text shorter than a shingle is one shingle.
    """
    words = plain_words(text)
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    counts = np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, total - at)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, (s for s, _ in zip(shingles, range(n))) if total > n else shingles, repeat(42)), np.uint64, n)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Every document as struct ``row`` with its ``fingerprint`` (a signed long holding the 64 bits)."""

    def start():
        def compute(texts):
            values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            return [pa.array(values.view(np.int64))]

        return compute

    return map_texts(documents, text, StructType([StructField("fingerprint", LongType())]), start)


def chain_plan(max_bits: int) -> tuple[int, int]:
    """How many segments of a chain must be equal, and how many may differ in one bit in all.

    If two fingerprints differ in at most ``max_bits`` bits, then from some
    segment of the ring on, every chain of l segments differs in at most
    l * max_bits / SEGMENTS bits (the pigeonring principle).
    """
    equal = -(-SEGMENTS // max_bits) - 1
    return equal, min(SEGMENTS, -(-2 * SEGMENTS // max_bits) - 1) - equal


def chain_keys(value: Column, max_bits: int) -> Column:
    """The join keys of a fingerprint: two for each start of a chain.

    A key holds the equal segments and one half of those that may differ in
    one bit, since one half has no difference.
    """
    equal, loose = chain_plan(max_bits)
    head, half = equal * SEGMENT_BITS, loose * SEGMENT_BITS // 2
    keys = []
    for start in range(SEGMENTS):
        turn = start * SEGMENT_BITS
        ring = F.shiftleft(value, turn).bitwiseOR(F.shiftrightunsigned(value, 64 - turn)) if turn else value
        for part in (0, 1):
            kept = (1 << 64) - (1 << (64 - head)) | ((1 << half) - 1) << (64 - head - half * (part + 1))
            kept -= (kept >> 63) << 64
            keys.append(F.struct(F.lit(2 * start + part).cast("byte").alias("chain"), ring.bitwiseAND(F.lit(kept)).alias("bits")))
    return F.array(*keys)


def close_pairs(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``values`` has one column of distinct longs. Fingerprints meet in buckets
    by chain key. A bucket returns a spanning forest of its links, not all its
    pairs; buckets beyond ``BLOCK`` are compared as pairs of blocks, so no
    task holds more than two blocks of one bucket.
    """
    if not 1 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 1 to {SEGMENTS - 1}")
    name = values.columns[0]
    keyed = values.select(F.col(name).alias("value"), F.explode(chain_keys(F.col(name), max_bits)).alias("key")).select("value", "key.chain", "key.bits")
    sizes = keyed.groupBy("chain", "bits").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    shared = (
        keyed.join(sizes, ["chain", "bits"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("value", "chain", "bits", F.explode(pairs).alias("pair"))
        .select("chain", "bits", "pair.i", "pair.j", "value")
        .repartition("chain", "bits", "i", "j")
        .sortWithinPartitions("chain", "bits", "i", "j")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["chain", "bits", "i", "j", "value"]
        kept = {c: np.empty(0, np.int64) for c in names}
        for batch in batches:
            kept = {c: np.concatenate([kept[c], batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64)]) for k, c in enumerate(names)}
            ends = np.flatnonzero(np.logical_or.reduce([kept[c][1:] != kept[c][:-1] for c in names[:4]])) + 1
            if ends.size:
                yield _batch(_forests(kept["chain"], kept["value"], np.concatenate([[0], ends]), max_bits))
                kept = {c: v[ends[-1] :] for c, v in kept.items()}
        if kept["value"].size:
            yield _batch(_forests(kept["chain"], kept["value"], np.array([0, kept["value"].size]), max_bits))

    return shared.mapInArrow(link, "a long, b long")


def _batch(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    sides = [np.concatenate([x[k] for x in links]) if links else np.empty(0, np.int64) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in sides], names=["a", "b"])


def _forests(chains: np.ndarray, values: np.ndarray, ends: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    links = []
    for lo, hi in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if hi - lo > 1:
            links += spanning_links(values[lo:hi], int(chains[lo]) // 2, max_bits)
    return links


def chain_masks(start: int, max_bits: int) -> list[tuple[np.uint64, int]]:
    """Masks of the chains from one segment on, with the bits in which each may differ; the last covers all."""
    equal, _ = chain_plan(max_bits)
    checks = []
    for length in range(equal + 1, SEGMENTS + 1):
        budget = length * max_bits // SEGMENTS
        if length == SEGMENTS or (length + 1) * max_bits // SEGMENTS > budget:
            ring = ((1 << 64) - (1 << (64 - length * SEGMENT_BITS))) & ((1 << 64) - 1)
            turn = start * SEGMENT_BITS
            checks.append((np.uint64((ring >> turn | ring << (64 - turn)) & ((1 << 64) - 1)), budget))
    return checks


def spanning_links(values: np.ndarray, start: int, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of the links inside one bucket.

    A found fingerprint leaves the set still to be compared, so a dense group
    costs one comparison a member.
    """
    checks = chain_masks(start, max_bits)
    left = values.view(np.uint64)
    links = []
    while left.size > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and left.size:
            value = frontier.pop()
            differing = left ^ value
            near = np.arange(left.size)
            for mask, budget in checks:
                near = near[np.bitwise_count(differing[near] & mask) <= budget]
            if near.size:
                found = left[near]
                links.append((np.full(near.size, value).view(np.int64), found.view(np.int64)))
                frontier.extend(found)
                left = np.delete(left, near)
    return links


def grouped(documents: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``row`` without its text, ``fingerprint``, ``component`` (a fingerprint that names the group) and ``component_id``."""
    rest = [F.col(f"row.`{c}`") for c in documents.columns if c != text]
    marked = stage(fingerprints(documents, text, shingle_words).select(F.struct(*rest).alias("row"), "fingerprint"))
    smallest = marked.groupBy("fingerprint").agg(F.min(F.col(f"row.`{doc_id}`")).alias("smallest"))
    groups = connected_components(close_pairs(smallest.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    roots = smallest.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = roots.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return marked.join(roots.join(names, "component").drop("smallest"), "fingerprint")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near duplicates.

    Returns ``row`` (the document's columns without the text), ``fingerprint``
    (16 hex digits) and ``component_id``. Fingerprints within ``max_bits``
    bits link, and a group is everything reachable over links. Null and empty
    texts have fingerprint 0 and link like any other. A group without any id
    has a null ``component_id``. Repeated rows all stay.
    """
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped(documents, doc_id, text, shingle_words, max_bits).select("row", hexed.alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of 3-word shingles within 3 bits."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicates(documents).select("row.doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group, one row with the smallest id stays.

    Rows equal in id and text are repeats, of which one stays. All columns are kept.
    """
    marks = [F.xxhash64(doc_id, text).alias("mark"), F.hash(text, doc_id).alias("second_mark")]
    light = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("body"), *marks)
    groups = grouped(light, "id", "body", shingle_words, max_bits)
    order = F.struct(F.col("row.id").isNull(), "row.id", "row.mark", "row.second_mark")
    kept = groups.groupBy("component").agg(F.min(order).alias("first")).select("first.mark", "first.second_mark")
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), *marks)
    return whole.join(kept, ["mark", "second_mark"]).dropDuplicates(["mark", "second_mark"]).select("document.*")
