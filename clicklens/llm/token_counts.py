"""Token counts that follow edits, by encoding only what an edit touches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.packing import byte_bpe_encoder
from clicklens.llm.words import map_texts

#: Where the vocabulary always splits a text: after a character and before a single space.
_CUT = re.compile(r"\S(?= \S)")

TREE_TYPE = "array<struct<chars:int,tokens:int>>"


def _segments(text: str, size: int) -> list[str]:
    """Cut a text into segments of about ``size`` characters that are encoded independently."""
    parts, start = [], 0
    while (cut := _CUT.search(text, start + size)) is not None:
        parts.append(text[start:cut.end()])
        start = cut.end()
    return [*parts, text[start:]]


class TokenTree:
    """A segment tree over a text: each node has the characters and tokens below it.

    Leaves are runs of whole pre-tokens, so their token counts add up to the text's.
    """

    def __init__(self, leaves: list[str], tokens: list[int]):
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.texts = leaves + [""] * (self.size - len(leaves))
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, (text, n) in enumerate(zip(leaves, tokens, strict=True), self.size):
            self.chars[i], self.tokens[i] = len(text), n
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf with the character at ``place`` (or the last one), and its offset there."""
        place, node = min(place, max(0, self.chars[1] - 1)), 1
        while node < self.size:
            node *= 2
            if place >= self.chars[node]:
                place -= self.chars[node]
                node += 1
        return node - self.size, place

    def _whole(self, first: int, last: int, text: str) -> tuple[int, int]:
        """Widen a range of leaves whose text becomes ``text`` until its ends are split points."""
        left = next((i for i in range(first - 1, -1, -1) if self.texts[i]), None)
        right = next((i for i in range(last + 1, self.size) if self.texts[i]), None)
        if left is not None and not _CUT.match(self.texts[left][-1] + text[:2]):
            first = left
        if right is not None and not _CUT.match(text[-1:] + self.texts[right][:2]):
            last = right
        return first, last

    def edit(self, start: int, end: int, replacement: str, count: Callable[[str], int]) -> int:
        """Replace characters ``start`` to ``end``; return how many characters were encoded.

        Places beyond the text count as its end. The leaves that the edit touches are encoded
        again, with neighbours only where the edit removed the split point between them.
        """
        start = max(0, min(start, self.chars[1]))
        end = max(start, min(end, self.chars[1]))
        first, offset = self._leaf_at(start)
        last = self._leaf_at(max(start, end - 1))[0]
        if start == self.chars[1] and start:
            offset = len(self.texts[first])
        old = "".join(self.texts[first:last + 1])
        text = old[:offset] + replacement + old[offset + end - start:]
        while (wider := self._whole(first, last, text)) != (first, last):
            text = ("".join(self.texts[wider[0]:first]) + text
                    + "".join(self.texts[last + 1:wider[1] + 1]))
            first, last = wider
        for leaf in range(first, last + 1):
            self._set(leaf, text if leaf == first else "", count(text) if leaf == first else 0)
        return len(text)

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.texts[leaf], node = text, leaf + self.size
        self.chars[node], self.tokens[node] = len(text), tokens
        while node > 1:
            node //= 2
            self._add_up(node)


def recount_tokens(docs: DataFrame, tokenizer_dir: str, segment_chars: int = 512) -> DataFrame:
    """Count the tokens of edited documents, encoding only the regions that edits touch.

    ``docs`` has ``doc_id``, ``text``, its ``tree`` from an earlier result (null: none yet) and
    ``edits``, an array of (start, end, replacement) that apply in order, each to the text that
    the one before left. Returns ``doc_id``, the edited ``text``, its ``tree``, ``n_before`` and
    ``n_tokens`` (tokens before and after the edits) and ``encoded_chars``. Null texts count as
    empty; null edits as none; null ends of an edit as the text's start and end.
    """
    tree_type = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(tokenizer_dir)

        def count(text: str) -> int:
            return len(encode(text))

        for batch in batches:
            rows = []
            for doc_id, text, tree, edits in zip(*(c.to_pylist() for c in batch.columns),
                                                 strict=True):
                encoded = 0
                if tree is None:
                    leaves = _segments(text, segment_chars)
                    tokens, encoded = [count(t) for t in leaves], len(text)
                else:
                    leaves, tokens, place = [], [n["tokens"] for n in tree], 0
                    for node in tree:
                        leaves.append(text[place:place + node["chars"]])
                        place += node["chars"]
                nodes = TokenTree(leaves, tokens)
                before = nodes.tokens[1]
                for edit in edits or []:
                    end = nodes.chars[1] if edit["end"] is None else edit["end"]
                    encoded += nodes.edit(edit["start"] or 0, end, edit["replacement"] or "",
                                          count)
                kept = [{"chars": len(t), "tokens": nodes.tokens[i]}
                        for i, t in enumerate(nodes.texts, nodes.size) if t]
                rows.append((doc_id, "".join(nodes.texts), kept, before, nodes.tokens[1], encoded))
            types = [pa.int64(), pa.string(), tree_type, pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                ["doc_id", "text", "tree", "n_before", "n_tokens", "encoded_chars"])

    kept = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
                       F.col("tree").cast(TREE_TYPE), "edits")
    return map_texts(kept, recount, f"doc_id bigint, text string, tree {TREE_TYPE}, "
                     "n_before bigint, n_tokens bigint, encoded_chars bigint")
