"""Fill-in-the-middle training texts, made and undone for whole batches of texts at once.

A text is cut into prefix, middle and suffix, and the middle goes last, behind
markers. All texts of a batch are one run of bytes: each piece moves by one
distance, so the distances are noted where pieces start, summed up along the
bytes, and a single scatter puts every byte in its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import read_table

#: Letters of the markers ``<P>``, ``<S>`` and ``<M>`` before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = b"PSM"
MARK = 3
#: Per cent of texts left as they are, and of the others those whose suffix comes first.
PLAIN, SUFFIX_FIRST = 10, 20
FORMS = ["plain", "psm", "spm"]
#: Bytes of text that are moved together, unless one text is longer.
TOGETHER = 4 << 20
SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an array of strings without nulls, and where each string starts and the last ends."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def as_strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def batches_of(texts: pa.Array) -> Iterator[slice]:
    """Rows that are moved together."""
    _, ends = text_bytes(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + TOGETHER, side="right")) - 1)
        yield slice(at, stop)
        at = stop


def moved_places(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """The new place of each of ``size`` bytes, whose pieces begin at ``starts`` and go to ``targets``.

    Starts ascend from 0. Where empty pieces share a start, the last piece counts.
    """
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(targets - starts, prepend=0))
    return np.cumsum(steps[:size], out=steps[:size]) + np.arange(size)


def find_marks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and row of every marker that lies within one text."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) >= MARK else np.zeros(0, np.int64)
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], (PREFIX, SUFFIX, MIDDLE))]
    row = np.searchsorted(ends, at, side="right") - 1
    inside = at + MARK <= ends[row + 1]
    return at[inside], row[inside]


def rearrange_texts(texts: pa.Array, draws: np.ndarray) -> pa.Array:
    """Structs of ``SCHEMA`` for texts and four random numbers each: two cuts, whether to change, and the order."""
    data, ends = text_bytes(texts)
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(chars, ends)
    n = np.diff(first)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    plain = (n == 0) | (draws[:, 2] % 100 >= 100 - PLAIN)
    plain[find_marks(data, ends)[1]] = True
    form = np.where(plain, 0, np.where(draws[:, 3] % 100 < SUFFIX_FIRST, 2, 1))

    start, stop = ends[:-1], ends[1:]
    one = np.where(plain, stop, chars[first[:-1] + cuts[:, 0]])
    two = np.where(plain, stop, chars[first[:-1] + cuts[:, 1]])
    new = np.concatenate([[0], np.cumsum(stop - start + np.where(plain, 0, 3 * MARK))])
    low = new[:-1] + np.where(plain, 0, MARK)
    prefix = low + np.where(form == 2, stop - two + MARK, 0)
    suffix = low + np.where(form == 1, one - start + MARK, 0)
    middle = new[1:] - (two - one)
    out = np.zeros(new[-1], np.uint8)
    out[moved_places(np.stack([start, one, two], 1).ravel(), np.stack([prefix, middle, suffix], 1).ravel(), len(data))] = data
    for letter, place in ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)):
        at = place[~plain] - MARK
        out[at], out[at + 1], out[at + 2] = ord("<"), letter, ord(">")
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(np.array(FORMS)[form], pa.string()), pa.array(cuts[:, 0], mask=plain),
         pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), as_strings(out, new)], [c.split()[0] for c in SCHEMA.split(", ")])


def restore_texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The original texts, from rearranged ones and their forms alone."""
    data, ends = text_bytes(outputs)
    form = np.array([FORMS.index(f) for f in forms.to_pylist()], np.int64)
    at, row = find_marks(data, ends)
    at, row = at[form[row] > 0], row[form[row] > 0]
    changed = np.flatnonzero(form)
    if not np.array_equal(row, np.repeat(changed, 3)):
        raise ValueError("a rearranged text must hold each marker once")
    marks = at.reshape(-1, 3)
    prefix, suffix, middle = ends[:-1].copy(), ends[1:].copy(), ends[1:].copy()
    flip = (form[changed] == 2).astype(int)
    pick = np.arange(len(changed))
    prefix[changed], suffix[changed], middle[changed] = marks[pick, flip] + MARK, marks[pick, 1 - flip] + MARK, marks[:, 2] + MARK
    sizes = np.stack([np.diff(ends), np.zeros_like(form), np.zeros_like(form)], 1)
    sizes[changed] = np.stack([marks[pick, flip + 1] - prefix[changed], ends[1:][changed] - middle[changed],
                               marks[pick, 2 - flip] - suffix[changed]], 1)
    stops = np.cumsum(sizes.ravel())
    sources = moved_places(stops - sizes.ravel(), np.stack([prefix, middle, suffix], 1).ravel(), int(stops[-1]))
    return as_strings(data[sources], np.append(0, stops[2::3]))


def rearranged(text: Column, key: Column, seed: str = "1") -> Column:
    """A struct of ``SCHEMA`` for a text column: the new text, its form and its cuts, in code points.

    The cuts and the form depend on the seed and the row's key only, so any run gives
    the same texts. Null counts as empty. Empty texts and texts that hold a marker
    stay as they are, in form ``plain``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])

    @F.arrow_udf(f"struct<{SCHEMA.replace(' ', ':').replace(',:', ',')}>")
    def change(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        drawn = numbers.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
        return pa.concat_arrays([rearrange_texts(texts[s], drawn[s]) for s in batches_of(texts)])

    return change(F.coalesce(text, F.lit("")), draws)


def restored(output: Column, form: Column) -> Column:
    """The text from which ``rearranged`` made ``output``."""
    @F.arrow_udf("string")
    def undo(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.concat_arrays([restore_texts(outputs[s], forms[s]) for s in batches_of(outputs)])

    return undo(output, form)


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document is rearranged for infilling, with digests of the new text and of the one restored from it."""
    docs = read_table(spark, root, "documents").select("doc_id", rearranged(F.col("text"), F.col("doc_id")).alias("new"))
    return docs.select("doc_id", "new.*").withColumn("restored", restored(F.col("output"), F.col("form"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
