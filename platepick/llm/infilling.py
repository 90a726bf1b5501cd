"""Fill-in-the-middle training texts by rotating blocks in place.

A text is cut twice, at bounds of units (runs of Latin letters, or any other
single character), into prefix, middle and suffix. A model then learns to write
the middle from what surrounds it. Each part is marked with a sentinel inside a
byte buffer, and parts change places there by three reversals, so a long text
is never put together from copies of its parts. The same rotations, undone,
give the text back exactly.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platepick.llm.common import map_batches

PREFIX, SUFFIX, MIDDLE = SENTINELS = b"<P>", b"<S>", b"<M>"
BLOCK = 1 << 20
IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def unit_starts(text: bytes) -> np.ndarray:
    """For each byte of a UTF-8 text, whether a unit begins there."""
    codes = np.frombuffer(text, np.uint8)
    letters = IS_LETTER[codes]
    starts = (codes & 0xC0) != 0x80
    starts[1:] &= ~(letters[1:] & letters[:-1])
    return starts


def unit_offset(starts: np.ndarray, unit: int) -> int:
    """Byte at which a unit begins; the length of the text for the one after the last."""
    for at in range(0, len(starts), BLOCK):
        here = np.flatnonzero(starts[at:at + BLOCK])
        if unit < len(here):
            return at + int(here[unit])
        unit -= len(here)
    return len(starts)


def exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the neighbours ``start`` to ``cut`` and ``cut`` to ``end`` change places in ``buffer``."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text``, cut at two bytes, with its sentinels: ``psm`` ends in suffix and middle, ``spm`` begins with the suffix."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    exchange(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` got."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE if form == "psm" else PREFIX), len(buffer))
    for sentinel in SENTINELS:
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def characters(starts: bytes) -> int:
    """Code points in a stretch of UTF-8."""
    return int(np.count_nonzero((np.frombuffer(starts, np.uint8) & 0xC0) != 0x80))


def infilling_texts(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Every document as a fill-in-the-middle training text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each, repeats included, with ``doc_id``, ``units``, ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``. ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle) for ``suffix_first_percent``
    of the rearranged ones, or ``plain`` for ``plain_percent`` of all, for empty
    and null texts, and for texts that hold a sentinel themselves; a plain text
    stays as it is and has no prefix or middle. Cuts and form depend on ``seed`` and
    ``doc_id`` only, so equal ids are treated alike. A worker holds a few
    copies of the longest text at a time.
    """
    def transform(batch: pa.RecordBatch) -> list:
        units, forms, prefixes, middles, outputs = columns = [], [], [], [], []
        for doc_id, value in zip(batch["doc_id"], batch["text"]):
            text = value.as_py() or b""
            digest = sha256(f"{seed}:{doc_id.as_py()}".encode()).hexdigest()
            one, two, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
            starts = unit_starts(text)
            count = int(np.count_nonzero(starts))
            units.append(count)
            if not text or plain % 100 >= 100 - plain_percent or any(s in text for s in SENTINELS):
                for column, cell in zip(columns[1:], ("plain", None, None, text)):
                    column.append(cell)
                continue
            first, second = (unit_offset(starts, cut) for cut in sorted((one % (count + 1), two % (count + 1))))
            forms.append("spm" if order % 100 < suffix_first_percent else "psm")
            prefixes.append(characters(text[:first]))
            middles.append(characters(text[first:second]))
            outputs.append(rearrange(text, first, second, forms[-1]))
        return [batch["doc_id"], *columns]

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, transform, f"doc_id {id_type}, units bigint, form string, prefix_chars bigint, "
                       "middle_chars bigint, output binary").withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of :func:`infilling_texts`."""
    def texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restore(o.as_py(), f.as_py()) for o, f in zip(outputs, forms)], pa.binary())

    return F.arrow_udf(texts, "binary")(output.cast("binary"), form).cast("string")
