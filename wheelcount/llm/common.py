"""Helpers that the text operators share: tables in the shared folder and word splitting.

Words are maximal runs of bytes outside ``[\\x20\\x09-\\x0D]``; only A-Z are lower-cased.
``bytes.split`` and ``bytes.lower`` do exactly that, whatever the language of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import new_run_folder, shared_folder

BLANKS = " \t\n\x0b\x0c\r"


def save_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return the table read back.

    Later jobs then read finished files, which every executor sees and which outlive
    any of them. The files stay: the result of the calling operator reads them.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_partitions(df: DataFrame) -> DataFrame:
    """Like ``save_table``, but keep the partitions and the order of the rows in them."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as lower-cased UTF-8; none for a null or blank text."""
    return (text or "").encode("utf-8", "replace").lower().split()


def text_chunks(texts: pa.Array, limit: int) -> Iterator[list[str]]:
    """The texts of a column in order, null as empty, in lists of about ``limit`` characters.

    Bounds what a task holds at once by the limit and the longest single text.
    """
    held, size = [], 0
    for value in texts:
        held.append(value.as_py() or "")
        size += len(held[-1])
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held
