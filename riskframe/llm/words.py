"""Words, shared by the text operators: SQL expressions and NumPy hashing.

Two word rules are in use. *Plain* words are runs of anything but ASCII white
space. *Alphanumeric* words are runs of ASCII letters, digits and non-ASCII
characters, compared in lower case (A-Z only).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE = r"[\x20\x09-\x0D]+"
NOT_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Bytes of lower-cased ASCII text with everything but letters and digits blanked.
ALNUM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))
#: A-Z lower-cased, all other bytes as they are.
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def split_words(text: Column, gap: str = SPACE) -> Column:
    """The words between runs of ``gap``; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), gap), lambda w: w != "")


def constant_array(values: Iterable[float], kind: str) -> Column:
    """A literal array; sent as one string, since each element of ``lit(list)`` is a call of its own."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD6E8FEB86659FD93  # odd, so its powers have inverses modulo 2**64
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hash_words(joined: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, first byte and end byte of each word of single-spaced text.

    Prefix sums of a polynomial over the bytes give all word hashes at once.
    """
    if not joined:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    data = np.frombuffer(joined, np.uint8)
    up, down = _power_table(len(data))
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64, out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of each run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
    return out
