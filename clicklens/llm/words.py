"""Words of whole Arrow columns of text, found and hashed without a Python step per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Byte table that puts A-Z in lower case and leaves every other byte, and so every other
#: character of UTF-8, as it is.
FOLD_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Bytes of words between ASCII white space.
NOT_BLANK = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])

#: Bytes of words made of a-z, 0-9 and every character beyond ASCII.
LETTERS_AND_DIGITS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

#: Most bytes of text that Python functions on the executors are handed at once.
BATCH_BYTES = 4 << 20


def map_texts(docs: DataFrame, function, schema) -> DataFrame:
    """``docs.mapInArrow`` with batches bounded by bytes, as texts differ much in length."""
    conf = docs.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4096")
    return docs.mapInArrow(function, schema)


def block_pairs(count: Column, member: Column, block: int) -> Column:
    """The tiles of a group in which ``member`` must appear to meet every other member once.

    The group's ``count`` members are dealt into blocks of about ``block`` by a hash, and each
    tile holds two blocks. A group of one block, or of unknown (null) size, is one tile.
    """
    blocks = F.ceil(F.coalesce(count, F.lit(1)) / F.lit(block))
    own = F.pmod(F.xxhash64(member), blocks)
    return F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1),
                       lambda x: F.least(x, own) * blocks + F.greatest(x, own))


_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 19
_BYTE_CODES = np.random.default_rng(2024).integers(1, 1 << 63, 256, np.uint64)[
    np.frombuffer(FOLD_ASCII, np.uint8)]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit hashes."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    steps = np.full((2, n), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    up, down = np.cumprod(steps, axis=1, dtype=np.uint64)
    return up, down


class WordReader:
    """Finds words in batches of texts and gives each a 64-bit hash, A-Z folded to a-z.

    ``letters`` marks the bytes that make up words.
    """

    def __init__(self, letters: np.ndarray = NOT_BLANK):
        self.letters = letters
        self.powers = _powers(_BLOCK)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin (one more entry).

        ``texts`` is a string array without nulls.
        """
        hashes, first, _, _ = self.read_spans(texts)
        return hashes, first

    def read_spans(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """As :meth:`read`, with the first byte of each word and the byte after it.

        Bytes are counted from the start of the first text.
        """
        wide = pa.types.is_large_string(texts.type)
        bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[
            texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        if not len(data):
            none = np.zeros(0, np.int64)
            return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), none, none
        inside = self.letters[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(stops, starts[first] + _BLOCK, "right")))
            low, high = int(starts[first]), int(stops[last - 1])
            up, down = self.powers if high - low <= _BLOCK else _powers(high - low)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_BYTE_CODES[data[low:high]] * up[:high - low], out=sums[1:])
            a, b = starts[first:last] - low, stops[first:last] - low
            hashes[first:last] = (sums[b] - sums[a]) * down[a]
            first = last
        return mix(hashes), np.searchsorted(starts, bounds), starts, stops
