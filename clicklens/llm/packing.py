"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.words import map_texts

#: How the byte-pair vocabulary splits text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"""
                 r"""\s+(?!\S)|\s+""")

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint, ids binary")


def byte_bpe_encoder(tokenizer_dir: str, name: str = "byte_bpe_50k"):
    """A function from text to its token ids (uint32 array) for a byte-level BPE vocabulary.

    Text is encoded from the vocabulary's rank file, several times faster than from its JSON
    form and with the same ids. A text that spells out a special token needs the rules of the
    JSON form, so only such texts go through it.
    """
    import tiktoken

    with open(os.path.join(tokenizer_dir, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    json_form = os.path.join(tokenizer_dir, f"{name}.json")
    with open(json_form, encoding="utf-8") as file:
        special = [token["content"] for token in json.load(file)["added_tokens"]]
    full = None

    def encode(text: str) -> np.ndarray:
        nonlocal full
        if any(s in text for s in special):
            from tokenizers import Tokenizer

            full = full or Tokenizer.from_file(json_form)
            return np.array(full.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.asarray(plain.encode_to_numpy(text, disallowed_special=()), np.uint32)

    return encode


def difference_windows(sizes: list[int], k: int) -> list[list[int]]:
    """Split items into ``k`` windows of near-equal total size; return each window's items.

    Karmarkar-Karp differencing for many ways: every item starts as a partial partition with
    one filled window. The two partial partitions with the largest spread are merged again
    and again, fullest window onto emptiest, so that their imbalances cancel.
    """
    if not sizes:
        return [[] for _ in range(k)]
    heap = []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(k, np.int64), np.full(k, -1, np.int64)
        sums[-1], nodes[-1] = size, i
        heap.append((-size, i, sums, nodes))
    heapq.heapify(heap)
    children: list[tuple[int, int]] = []
    n = len(sizes)
    for tie in range(n, 2 * n - 1):
        _, _, a_sums, a_nodes = heapq.heappop(heap)
        _, _, b_sums, b_nodes = heapq.heappop(heap)
        b_nodes = b_nodes[::-1]
        sums, nodes = a_sums + b_sums[::-1], np.maximum(a_nodes, b_nodes)
        joined = np.flatnonzero((a_nodes >= 0) & (b_nodes >= 0))
        nodes[joined] = np.arange(n + len(children), n + len(children) + len(joined))
        children.extend(zip(a_nodes[joined].tolist(), b_nodes[joined].tolist(), strict=True))
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        heapq.heappush(heap, (-int(sums[-1]), tie, sums, nodes[order]))
    windows = []
    for node in heap[0][3].tolist():
        items, stack = [], [node] if node >= 0 else []
        while stack:
            node = stack.pop()
            if node < n:
                items.append(node)
            else:
                stack.extend(children[node - n])
        windows.append(sorted(items))
    return windows


def near_equal_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows found that all hold at most ``capacity``.

    Starts from the total size and adds windows while one exceeds the capacity. No item may
    be larger than the capacity.
    """
    if any(size > capacity for size in sizes):
        raise ValueError("an item exceeds the capacity of a window")
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = difference_windows(sizes, k)
        if max(sum(sizes[i] for i in w) for w in windows) <= capacity:
            return windows
        k += 1


class _Packer:
    """Cuts one task's documents into pieces and lays them out in sequences.

    A piece is ``(doc_id, ids, start, length)`` with the ids of its whole document.
    """

    def __init__(self, capacity: int, windows: int, first_sequence: int):
        self.capacity, self.goal, self.sequence = capacity, windows * capacity, first_sequence
        self.pieces: list[tuple] = []
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._sequence([(doc_id, ids, start, self.capacity)])
        if len(ids) > whole:
            self.pieces.append((doc_id, ids, whole, len(ids) - whole))
            self.waiting += len(ids) - whole
        if self.waiting >= self.goal:
            yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        """Lay out all that waits; the last tokens make sequences of power-of-two lengths."""
        yield from self._fill()
        size = self.capacity
        while self.waiting:
            size //= 2
            if size <= self.waiting:
                self.waiting -= size
                yield from self._sequence(self._take(self.pieces, size))

    def _fill(self) -> Iterator[tuple]:
        """Lay out as many full sequences as the waiting pieces make.

        Windows come near-equal from differencing. What one holds beyond the capacity is cut
        off and fills the windows that fell short; what is then left waits for more windows.
        """
        k = self.waiting // self.capacity
        if not k:
            return
        loose, short = [], []
        for items in difference_windows([p[3] for p in self.pieces], k):
            window = [self.pieces[i] for i in items]
            total = sum(p[3] for p in window)
            if total > self.capacity:
                kept = self._take(window, self.capacity)
                loose.extend(window)
                yield from self._sequence(kept)
            elif total < self.capacity:
                short.append((window, total))
            else:
                yield from self._sequence(window)
        for window, total in short:
            yield from self._sequence(window + self._take(loose, self.capacity - total))
        self.pieces, self.waiting = loose, sum(p[3] for p in loose)

    @staticmethod
    def _take(pieces: list[tuple], size: int) -> list[tuple]:
        """Remove ``size`` tokens from the front of ``pieces``, cutting the last one taken."""
        taken, used = [], 0
        while size:
            doc_id, ids, start, length = pieces[used]
            cut = min(length, size)
            taken.append((doc_id, ids, start, cut))
            size -= cut
            if cut < length:
                pieces[used] = (doc_id, ids, start + cut, length - cut)
            else:
                used += 1
        del pieces[:used]
        return taken

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, ids, start, length in pieces:
            yield (doc_id, start, length, len(ids), self.sequence, offset,
                   ids[start:start + length].tobytes())
            offset += length
        self.sequence += 1


def pack_sequences(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 1,
                   windows: int = 256) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, with no padding.

    Each document becomes its byte-level BPE ids (``tokenizer_dir`` holds the vocabulary)
    and then ``end_id``; a null or empty text is ``end_id`` alone. Rows with equal ids or
    texts are packed once each. Returns one row per piece of a document: ``doc_id``, ``start``
    (its document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    in that sequence, and ``ids`` (little-endian unsigned 32-bit). An empty table gives none.

    Whole capacities are cut from long documents first. The rest is balanced over windows by
    differencing, about ``windows`` at a time, so a task holds the ids of that many sequences
    and its current document. All sequences are full but the last few of each task, whose
    lengths are powers of two and need no padding either. No row is shuffled: packing is
    local to the tasks that read the documents. ``capacity`` must be a power of two.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(tokenizer_dir)
        packer = _Packer(capacity, windows, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], np.uint32)
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        types = [pa.int64()] * 6 + [pa.binary()]

        def to_batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in
                                    zip(zip(*rows, strict=True), types, strict=True)], names)

        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                rows.extend(packer.add(doc_id.as_py(),
                                       np.concatenate([encode(text.as_py()), end])))
                if len(rows) >= 2048:
                    yield to_batch(rows)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield to_batch(rows)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))
    return map_texts(texts, pack, PIECE_SCHEMA)
