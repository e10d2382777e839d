"""Shared helpers: passing texts to workers in bounded slices, reliable stages, ASCII word rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tabletale.session import reliable_checkpoint

#: Texts handed to a worker function at once; a slice of very long texts stays small.
SLICE_ROWS = 256

#: Bytes that separate alphanumeric words: every ASCII character but digits and letters.
_SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())
#: Lower-cases A-Z and blanks all separators; bytes of non-ASCII characters stay.
ALNUM_WORDS = bytes.maketrans(
    _SEPARATORS + bytes(range(65, 91)),
    b" " * len(_SEPARATORS) + bytes(range(97, 123)),
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space; none for null."""
    return text.lower().split() if text else []


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.translate(ALNUM_WORDS).split() if text else []


def map_texts(
    rows: DataFrame,
    text: str | Column,
    fields: StructType,
    start: Callable[[], Callable[[list[bytes | None]], list[pa.Array]]],
) -> DataFrame:
    """Every row as struct ``row``, beside ``fields`` computed from its text.

    ``start`` runs once per task and returns a function from a slice of texts
    (UTF-8, null where the text is null) to one Arrow array per field. Keeping
    the row in a struct means that its columns can have any names. A text that
    is a column of the rows is taken from there, not sent a second time.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    at_column = rows.columns.index(text) if isinstance(text, str) and (text, "string") in rows.dtypes else None
    text = F.col(text) if isinstance(text, str) else text
    packed = rows.select(row, *([] if at_column is not None else [text.cast("string").alias("text")]))
    schema = StructType([StructField("row", packed.schema["row"].dataType), *fields.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = part.column(1) if at_column is None else part.column(0).field(at_column)
                texts = texts.cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_arrays([part.column(0), *compute(texts)], names=names)

    return packed.mapInArrow(run, schema)


def stage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    return reliable_checkpoint(df)


def in_training_fold(doc_id: str, folds: int, held_out: int) -> Column:
    """Whether a row belongs to the training folds: crc32 of the id as text, null ids counting as empty."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds != held_out
