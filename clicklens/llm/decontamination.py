"""Removal of benchmark passages from training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.words import LETTERS_AND_DIGITS, WordReader, map_texts
from clicklens.session import scratch_path

#: Most UTF-8 bytes of benchmark text held in one automaton.
BLOCK_BYTES = 4_000_000

class ItemAutomaton:
    """A generalised suffix automaton over the words of benchmark items.

    It follows a stream of words and knows at each the longest run ending there that occurs
    in some item. ``window`` consecutive words of an item are a match; an item with fewer
    words is one match as a whole.
    """

    def __init__(self, items: list[tuple[int | None, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        by_length = sorted(range(len(self.link)), key=self.length.__getitem__)
        #: For states of at least ``window`` words, the state of their last ``window`` words.
        self.anchor = list(range(len(self.link)))
        for state in by_length[1:]:
            if self.length[self.link[state]] >= window:
                self.anchor[state] = self.anchor[self.link[state]]
        self.items: dict[int, set[int | None]] = defaultdict(set)
        own: dict[int, dict[int, set[int | None]]] = defaultdict(lambda: defaultdict(set))
        self.shortest = window
        for item_id, words in items:
            state = 0
            for place, word in enumerate(words.tolist(), 1):
                state = self.next[state][word]
                if place >= window:
                    self.items[self.anchor[state]].add(item_id)
            if 0 < len(words) < window:
                own[state][len(words)].add(item_id)
                self.shortest = min(self.shortest, len(words))
        #: For each state, the whole short items that end with it: (words, item ids).
        self.short: list[tuple] = [()] * len(self.link)
        for state in by_length[1:]:
            self.short[state] = self.short[self.link[state]] + tuple(sorted(
                own[state].items()) if state in own else ())

    def _new_state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(moves)
        self.link.append(link)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the string of state ``last``; return the state of the result."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(
                last, word, known)
        new = self._new_state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            self.link[new] = known if self.length[known] == self.length[state] + 1 else (
                self._clone(state, word, known))
        return new

    def _clone(self, state: int, word: int, known: int) -> int:
        """Split off the strings of ``known`` no longer than those of ``state`` and a word."""
        copy = self._new_state(self.length[state] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def matches(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Matches in ``words`` as (start, end) places, and the items they belong to."""
        spans, found = [], set()
        state = size = 0
        moves, link, length, window = self.next, self.link, self.length, self.window
        for end, word in enumerate(words, 1):
            while state and word not in moves[state]:
                state = link[state]
                size = length[state]
            if word in moves[state]:
                state = moves[state][word]
                size += 1
            if size >= window:
                spans.append((end - window, end))
                found |= self.items[self.anchor[state]]
            for words_of_item, items in self.short[state]:
                if words_of_item <= size:
                    spans.append((end - words_of_item, end))
                    found |= items
        return spans, found


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    """The benchmark's items with a text, in lists of bounded size."""
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        if item[1]:
            block.append((item[0], item[1]))
            size += len(item[1].encode("utf-8", "replace"))
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def _mark_block(docs: DataFrame, items: list[tuple], window: int) -> DataFrame:
    """Add one block's matches to the state columns of ``docs``."""
    columns = [c for c in docs.columns if c not in ("_hit", "_items", "_n_words", "_n_hit")]
    known = docs.sparkSession.sparkContext.broadcast(items)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(LETTERS_AND_DIGITS)
        ids = [item_id for item_id, _ in known.value]
        hashes, first = reader.read(pa.array([t for _, t in known.value], pa.string()))
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        automaton = ItemAutomaton([(i, codes[a:b]) for i, a, b in
                                   zip(ids, first, first[1:], strict=False)], window)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            hashes, first = reader.read(texts)
            if len(vocabulary):
                codes = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                inside = vocabulary[codes] == hashes
            else:
                codes, inside = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
            hit = np.zeros(len(hashes), bool)
            found: dict[int, set[int | None]] = defaultdict(set)
            # A match lies within a run of words that items have; most runs are too short.
            steps = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
            runs = np.unique(np.concatenate([np.flatnonzero(steps), first[:-1], first[1:]]))
            for a, b in zip(runs[:-1], runs[1:], strict=True):
                if b - a >= automaton.shortest and inside[a]:
                    spans, items_of_run = automaton.matches(codes[a:b].tolist())
                    for start, end in spans:
                        hit[a + start:a + end] = True
                    if spans:
                        found[int(np.searchsorted(first, a, "right")) - 1] |= items_of_run
            before = zip(batch.column("_hit").to_pylist(), batch.column("_items").to_pylist(),
                         strict=True)
            state = []
            for row, (mask, listed) in enumerate(before):
                own = hit[first[row]:first[row + 1]]
                if mask:
                    own = own | np.unpackbits(np.frombuffer(mask, np.uint8),
                                              count=len(own)).astype(bool)
                n_hit = int(own.sum())
                state.append((np.packbits(own).tobytes() if n_hit else b"", sorted(
                    (found[row] | set(listed or ())) - {None}) if n_hit else [],
                    len(own), n_hit))
            types = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns),
                 *(pa.array(c, t) for c, t in zip(zip(*state, strict=True), types, strict=True))],
                [*columns, "_hit", "_items", "_n_words", "_n_hit"])

    return map_texts(docs, mark, docs.schema)


def _mark(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """``docs`` with state columns: hit words as bits, item ids, and both word counts.

    Benchmarks beyond one block are handled block by block, each over all documents, with the
    marked documents stored in between.
    """
    spark = docs.sparkSession
    marked = docs.select(
        "*", F.lit(None).cast("binary").alias("_hit"),
        F.lit(None).cast("array<bigint>").alias("_items"),
        F.lit(None).cast("bigint").alias("_n_words"), F.lit(None).cast("bigint").alias("_n_hit"))
    for number, items in enumerate(_item_blocks(benchmark, block_bytes)):
        if number:
            path = scratch_path(spark, "decontamination")
            marked.write.parquet(path)
            marked = spark.read.parquet(path)
        marked = _mark_block(marked, items, window)
    return marked


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Count the words of each document that lie inside passages of benchmark items.

    Words are runs of letters and digits, with A-Z in lower case. A passage is ``window``
    consecutive words of an item, or a whole item of fewer words. Returns ``doc_id``,
    ``n_words``, ``n_hit`` and ``item_ids`` (sorted, distinct) for every row of ``docs``.

    Null and empty texts have no words. Items without words match nothing; items without an
    id mark words but are not listed; items that share an id are listed once.
    """
    return _mark(docs.select(F.col("doc_id").cast("bigint"), "text"), benchmark, window,
                 block_bytes).select(
        "doc_id", F.col("_n_words").alias("n_words"), F.col("_n_hit").alias("n_hit"),
        F.col("_items").alias("item_ids"))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                              max_coverage: float = 0.5,
                              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut benchmark passages (see :func:`benchmark_matches`) out of the documents' texts.

    Documents of whose words more than ``max_coverage`` are in passages go as a whole. All
    other rows stay, with all their columns; a text without passages stays as it is, null
    included.
    """
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(LETTERS_AND_DIGITS)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            masks = batch.column("_hit").to_pylist()
            for row in [i for i, mask in enumerate(masks) if mask]:
                one = pa.array([texts[row]], pa.string())
                _, _, starts, stops = reader.read_spans(one)
                hit = np.unpackbits(np.frombuffer(masks[row], np.uint8), count=len(starts))
                steps = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
                raw, kept, place = texts[row].encode(), [], 0
                for a, b in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1),
                                strict=True):
                    kept.append(raw[place:starts[a]])
                    place = stops[b - 1]
                texts[row] = b"".join([*kept, raw[place:]]).decode()
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, batch.schema.field("text").type) if c == "text"
                 else batch.column(c) for c in columns], columns)

    marked = _mark(docs, benchmark, window, block_bytes).where(
        F.col("_n_hit") <= F.lit(max_coverage) * F.col("_n_words"))
    return map_texts(marked.select(*columns, "_hit"), cut, docs.schema)
