"""Fingerprints of documents by winnowing: a few k-gram hashes with their places, at least one in every window."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tabletale.llm.common import SLICE_ROWS, map_texts

#: Letters and digits in a k-gram: shorter matches are noise.
GRAM = 8
#: Neighbouring k-grams of which one is chosen: a match of ``GRAM`` + ``WINDOW`` - 1 letters is always found.
WINDOW = 24

#: An odd multiplier, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: By ASCII character: lower case of letters and digits, 0 for all others, which don't count.
_KEPT = np.array([ord(chr(i).lower()) if chr(i).isalnum() else 0 for i in range(128)], np.uint64)


def letters(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The characters that count, A-Z in lower case, and their places in the text (in code points)."""
    points = np.frombuffer((text or b"").decode().encode("utf-32-le"), np.uint32)
    plain = np.where(points < 128, _KEPT[np.minimum(points, 127)], points)
    places = np.flatnonzero(plain)
    return plain[places], places


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64; short tables are kept."""
    known = _powers.get(base)
    if known is not None and known.size >= n:
        return known[:n]
    found = np.full(max(n, 1 << 14), base, np.uint64)
    found[0] = 1
    found = np.cumprod(found, dtype=np.uint64)
    if found.size <= 1 << 18:
        _powers[base] = found
    return found[:n]


def gram_hashes(characters: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` characters; fewer characters are one run.

    The rolling hash is a polynomial modulo 2^64: the difference of two running sums, moved to a common power.
    """
    size = min(size, characters.size)
    if not size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(characters.size + 1, np.uint64)
    np.cumsum(characters * powers(INVERSE, characters.size), out=sums[1:])
    rolled = (sums[size:] - sums[:-size]) * powers(BASE, characters.size - size + 1)
    # The low bits of a polynomial depend on few bits of the characters.
    rolled = (rolled ^ rolled >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return rolled ^ rolled >> np.uint64(32)


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in each ``window`` neighbours, the rightmost of equals; fewer hashes are one window.

    Minima of short windows are combined into minima of windows twice as long.
    """
    window = min(window, hashes.size)
    best, size = np.arange(hashes.size), 1
    while size < window:
        step = min(size, window - size)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] <= hashes[left], right, left)
        size += step
    return best[np.diff(best, prepend=-1) != 0]


HASHES = StructType([StructField("hash", LongType()), StructField("place", LongType())])


def fingerprint_lists(texts: list[bytes | None], gram: int = GRAM, window: int = WINDOW) -> pa.ListArray:
    """The chosen k-grams of each text, as lists of ``hash`` and ``place``."""

    def one(raw):
        characters, places = letters(raw)
        hashes = gram_hashes(characters, gram)
        chosen = window_minima(hashes, window)
        return hashes[chosen].view(np.int64), places[chosen]

    found = [one(t) for t in texts]
    ends = np.concatenate([[0], np.cumsum([h.size for h, _ in found])])
    flat = [pa.array(np.concatenate(part), pa.int64()) for part in zip(*found, strict=True)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(flat, names=["hash", "place"]))


def fingerprints(documents: DataFrame, text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Every document as ``row`` with its ``fingerprint``: the chosen k-grams' ``hash`` and ``place``.

    Only letters, digits and non-ASCII characters count, and A-Z equal a-z. A place is that of a k-gram's first
    character in the text, from 0. Two texts that share ``gram`` + ``window`` - 1 such characters in a row share a
    hash, and no match of fewer than ``gram`` counts. Shorter texts have one hash; null texts and texts without
    such characters have none. Equal texts have equal fingerprints.
    """
    return map_texts(documents, text, StructType([StructField("fingerprint", ArrayType(HASHES))]), lambda: lambda texts: [fingerprint_lists(texts, gram, window)])


def likeness(a: str, b: str) -> Column:
    """How much of two fingerprints is common: the share of their different hashes that both have; 1 for two empty ones."""
    first, second = (F.array_distinct(F.col(x)["hash"]) for x in (a, b))
    both, every = F.size(F.array_intersect(first, second)), F.size(first) + F.size(second)
    return F.when(every == 0, 1.0).otherwise(2 * both / every)


def as_text(fingerprint: str) -> Column:
    """A fingerprint's hashes as text, in order: the last 8 hexadecimal digits of each."""
    return F.array_join(F.transform(F.col(fingerprint)["hash"], lambda h: F.lower(F.right(F.hex(h), F.lit(8)))), "")


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprints of every ``text`` and its ``edited`` version, and how like they and the ``following`` text are.

    Null texts count as empty. ``places`` are those of the fingerprint's hashes in the text.
    """
    versions = ["text", "edited", "following"]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = [fingerprint_lists(part.column(v).cast(pa.binary()).to_pylist()) for v in versions]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *found], names=schema.names)

    light = documents.select("doc_id", *versions)
    schema = StructType([*light.schema.fields[:3], *[StructField(f"{v}_fingerprint", ArrayType(HASHES)) for v in versions]])
    # One pass for all versions: a pass each would hold the texts in three workers at once.
    documents = light.mapInArrow(run, schema)
    edited = F.coalesce("edited", F.lit(""))
    return documents.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        as_text("text_fingerprint").alias("fingerprint"),
        as_text("edited_fingerprint").alias("edited_fingerprint"),
        likeness("text_fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("text_fingerprint", "following_fingerprint").alias("near_next"),
        F.col("text_fingerprint")["place"].alias("places"),
    )
