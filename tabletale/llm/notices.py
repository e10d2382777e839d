"""Licence and copyright notices in texts, found with exact seeds and verified with bounded errors."""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tabletale.llm.common import alnum_words, map_texts

#: Exact phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices and their labels. Errors are allowed but in square brackets, whose pattern tells licences apart.
#: Of notices that lie within a longer one, only the longer counts.
NOTICES = {
    "licensed under the apache license": "apache",
    "licensed under the apache license version [1 0]": "apache-1.0",
    "licensed under the apache license version [1 1]": "apache-1.1",
    "licensed under the apache license version [2 0]": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu general public license version [2]": "gpl-2.0",
    "licensed under the gnu general public license version [3]": "gpl-3.0",
    "licensed under the gnu [lesser] general public license": "lgpl",
    "licensed under the gnu [affero] general public license": "agpl",
    "licensed under the mozilla public license": "mpl",
    "licensed under the eclipse public license": "epl",
    "licensed under the boost software license": "bsl-1.0",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under cc [by]": "cc-by",
    "licensed under cc [by sa]": "cc-by-sa",
    "licensed under cc [by nd]": "cc-by-nd",
    "licensed under cc [by nc]": "cc-by-nc",
    "licensed under cc [by nc sa]": "cc-by-nc-sa",
    "licensed under cc [by nc nd]": "cc-by-nc-nd",
    "licensed under the creative commons attribution": "cc-by",
    "licensed under the creative commons attribution [share ?alike]": "cc-by-sa",
    "licensed under the creative commons attribution [no ?deriv(?:ative)?s]": "cc-by-nd",
    "licensed under the creative commons attribution [non ?commercial]": "cc-by-nc",
    "licensed under the creative commons attribution [non ?commercial share ?alike]": "cc-by-nc-sa",
    "licensed under the creative commons attribution [non ?commercial no ?deriv(?:ative)?s]": "cc-by-nc-nd",
    "released into the public domain": "public-domain",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
    "copyright [(?:19|20)[0-9]{2}]": "copyright",
    "copyright c [(?:19|20)[0-9]{2}]": "copyright",
    "copyright © [(?:19|20)[0-9]{2}]": "copyright",
}

#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_ERROR = 12


#: Characters of the longest text that a pattern in square brackets matches.
LONGEST_EXACT = 40


class Notice:
    """One notice: its seeds, and a pattern that allows its errors."""

    def __init__(self, words: str, label: str) -> None:
        self.label = label
        # Bytes as characters, like the texts.
        before, _, rest = words.encode().decode("latin-1").partition("[")
        exact, _, after = rest.rpartition("]")
        self.errors = len(before + after) // CHARACTERS_PER_ERROR
        #: How far a match can reach from the notice's start.
        self.length = len(before + after) + LONGEST_EXACT * bool(exact)
        # With at most ``errors`` edits before the exact part, one of these pieces occurs unchanged.
        pieces = self.errors + 1
        cuts = [round(i * len(before) / pieces) for i in range(pieces + 1)]
        self.seeds = [(before[a:b].encode("latin-1"), a) for a, b in zip(cuts, cuts[1:])]
        fuzzy = lambda part: rf"(?:{regex.escape(part)}){{e<={self.errors}}}" if part else ""
        self.pattern = regex.compile(rf"(?be)\b(?:{fuzzy(before)}{exact and f'(?:{exact})'}{fuzzy(after)})(?!\S)")

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and errors of each occurrence, by bytes of normalised text."""
        found: list[tuple[int, int, int]] = []
        for seed, offset in self.seeds:
            at = text.find(seed)
            while at >= 0:
                if not any(a <= at < b for a, b, _ in found):
                    low = max(0, at - offset - self.errors - 1)
                    window = text[low : at - offset + self.length + self.errors + 1].decode("latin-1")
                    if (match := self.pattern.search(window)) and sum(match.fuzzy_counts) <= self.errors:
                        found.append((low + match.start(), low + match.end(), sum(match.fuzzy_counts)))
                at = text.find(seed, at + 1)
        return sorted(set(found))


def outermost(found: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int, int]]:
    """The notices (label, start, end, errors) that don't lie within a longer one."""
    return [x for x in found if not any(y[1] <= x[1] and x[2] <= y[2] and y[2] - y[1] > x[2] - x[1] for y in found)]


def occurrences(text: bytes, phrase: bytes) -> list[int]:
    """Word positions at which ``phrase`` stands in text that is padded with spaces."""
    places, at, words, last = [], text.find(phrase), 0, 0
    while at >= 0:
        words += text.count(b" ", last, at)
        last = at
        places.append(words)
        at = text.find(phrase, at + 1)
    return places


def scan_notices(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every document as ``row`` with its notices.

    Adds ``n_words``; ``phrases`` (label and word position of each exact
    phrase); ``notices`` (label, first and last word, errors of each notice
    found with at most one edit in twelve characters). Words are lower-cased
    runs of letters, digits and non-ASCII characters, so punctuation and line
    breaks do not matter. Null and empty texts have no words and no notices.
    """
    fields = StructType([
        StructField("n_words", LongType()),
        StructField("phrases", ArrayType(StructType([StructField("label", StringType()), StructField("word", LongType())]))),
        StructField("notices", ArrayType(StructType([
            StructField("label", StringType()), StructField("first_word", LongType()), StructField("last_word", LongType()), StructField("errors", LongType()),
        ]))),
    ])

    def start():
        phrases = [(f" {p} ".encode(), label) for p, label in PHRASES.items()]
        notices = [Notice(words, label) for words, label in NOTICES.items()]

        def one(raw):
            words = alnum_words(raw)
            flat = b" " + b" ".join(words) + b" "
            exact = [{"label": label, "word": at} for phrase, label in phrases for at in occurrences(flat, phrase)]
            found = outermost([(n.label, *place) for n in notices for place in n.find(flat)])
            fuzzy = [{"label": label, "first_word": flat.count(b" ", 0, a) - 1, "last_word": flat.count(b" ", 0, b) - 1, "errors": e} for label, a, b, e in found]
            return len(words), exact, fuzzy

        def compute(texts):
            found = [one(t) for t in texts]
            return [pa.array([x[k] for x in found], pa_type) for k, pa_type in enumerate(arrow_types)]

        return compute

    label, word = ("label", pa.string()), pa.int64()
    arrow_types = [
        pa.int64(),
        pa.list_(pa.struct([label, ("word", word)])),
        pa.list_(pa.struct([label, ("first_word", word), ("last_word", word), ("errors", word)])),
    ]
    return map_texts(documents, text, fields, start)


def document_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all documents, with the places of exact phrases.

    ``score`` is 1 for an exact phrase, else 1 / (1 + errors) of the best
    notice, and 0 without any.
    """
    found = scan_notices(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    certainty = F.array_max(F.transform("notices", lambda n: 1 / (1 + n["errors"])))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(certainty, F.lit(0.0))).alias("score"),
        "notices",
    )
