"""An interpolated modified Kneser-Ney bigram model for scoring texts.

The model is counted in Spark and stored as sorted hash arrays in the shared checkpoint
folder, one set of files per shard. Workers map the files into memory, so scoring shuffles
nothing and a worker holds only the pages that it reads.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.words import NOT_BLANK, WordReader, map_texts, mix
from clicklens.session import scratch_path

#: Stand for a text's end, which is a token, and for its start, which is not.
END, START = np.uint64(0x1D), np.uint64(0x51)

#: Tokens counted in memory before their counts are handed on.
COUNT_AT_ONCE = 2_000_000

_WORD_FIELDS = ["tokens", "before", "n1", "n2", "n3", "n4", "more"]


def _pairs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token of a batch's texts with the one before it, and where each text begins."""
    tokens = np.insert(hashes, first[1:], END)
    begins = first + np.arange(len(first))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[begins[:-1]] = START
    return before, tokens, begins


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _shards_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of hashes, numbered from 0."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _split(shard_of: np.ndarray, columns: list[np.ndarray], names: list[str],
           shards: int) -> pa.RecordBatch:
    """Rows of packed arrays, one for each shard that has entries."""
    order = np.argsort(shard_of, kind="stable")
    columns = [c[order] for c in columns]
    bounds = np.searchsorted(shard_of[order], np.arange(shards + 1))
    used = np.flatnonzero(np.diff(bounds))
    return pa.record_batch(
        [pa.array(used, pa.int64())] + [pa.array([c[bounds[i]:bounds[i + 1]].tobytes()
                                                  for i in used], pa.binary())
                                        for c in columns], ["shard", *names])


def _gather(batches: Iterator[pa.RecordBatch], types: list) -> Iterator[tuple[int, list]]:
    """Each shard of a partition with its packed arrays joined."""
    held = defaultdict(list)
    for batch in batches:
        for shard, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held[shard].append(packed)
    while held:
        shard, rows = held.popitem()
        yield shard, [np.frombuffer(b"".join(column), kind) for column, kind in
                      zip(zip(*rows, strict=True), types, strict=True)]


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array so that a repeated task replaces the file as a whole."""
    part = os.path.join(folder, f".{name}-{os.getpid()}-{os.urandom(6).hex()}")
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


@dataclass
class BigramModel:
    """A stored model: its ``folder``, number of ``shards`` and counts over all training texts.

    ``tokens`` and ``distinct`` count training tokens; ``pairs`` counts distinct pairs.
    ``pair_discounts`` and ``word_discounts`` are taken off counts of 1, 2, and 3 or more.
    """

    folder: str
    shards: int
    tokens: int
    distinct: int
    pairs: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_rest: float


def _discounts(n: list[float]) -> tuple[float, float, float]:
    """Discounts of counts 1, 2 and 3+ from how many entries have counts 1 to 4."""
    y = n[0] / max(n[0] + 2 * n[1], 1)
    found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else 0.5 * k for k in (1, 2, 3)]
    return tuple(float(min(max(d, 0.1 * k), 0.95 * k)) for k, d in enumerate(found, 1))


def fit_bigram_model(docs: DataFrame) -> BigramModel:
    """Count all texts of ``docs`` and store the model in the checkpoint folder.

    Words lie between ASCII white space, with A-Z in lower case; each text ends with an end
    token. Tasks add up pairs before they are shuffled, and shards are ranges of hashes, so a
    frequent word or pair costs no shard more than any other. There are as many shards as
    shuffle partitions; size these to the input. The folder must be one that workers can open,
    such as a mounted shared file system.
    """
    spark = docs.sparkSession
    url = urlparse(scratch_path(spark, "bigrams"))
    if url.scheme not in ("", "file"):
        raise ValueError("the checkpoint folder must be mounted on the workers, not "
                         f"{url.scheme}://, for the model to be mapped into memory")
    folder = unquote(url.path)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, waiting, size = WordReader(NOT_BLANK), [], 0

        def counted() -> pa.RecordBatch:
            before, tokens = (np.concatenate(c) for c in zip(*waiting, strict=True))
            keys, at, counts = np.unique(_pair_keys(before, tokens), return_index=True,
                                         return_counts=True)
            # In order of the first word, equal hashes lie together and compress well.
            order = np.argsort(before[at], kind="stable")
            at = at[order]
            return _split(_shards_of(keys[order], shards),
                          [before[at], tokens[at], counts[order].astype(np.uint32)],
                          ["before", "token", "n"], shards)

        for batch in batches:
            before, tokens, _ = _pairs(*reader.read(batch.column(0)))
            waiting.append((before, tokens))
            size += len(tokens)
            if size >= COUNT_AT_ONCE:
                yield counted()
                waiting, size = [], 0
        if size:
            yield counted()

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        for shard, (before, tokens, n) in _gather(batches, [np.uint64, np.uint64, np.uint32]):
            keys, at, inverse = np.unique(_pair_keys(before, tokens), return_index=True,
                                          return_inverse=True)
            counts = np.bincount(inverse, n).astype(np.int64)
            before, tokens = before[at], tokens[at]
            _save(folder, f"once-{shard}", keys[counts == 1])
            _save(folder, f"often-{shard}", keys[counts > 1])
            _save(folder, f"often-n-{shard}", counts[counts > 1])
            words, place = np.unique(np.concatenate([tokens, before]), return_inverse=True)
            last, first = place[:len(tokens)], place[len(tokens):]
            columns = [np.bincount(last, counts, len(words)),
                       np.bincount(last, minlength=len(words))]
            columns += [np.bincount(first[counts == k], minlength=len(words))
                        for k in (1, 2, 3, 4)]
            columns.append(np.bincount(first[counts > 4], minlength=len(words)))
            yield _split(_shards_of(words, shards),
                         [words, *(c.astype(np.int64) for c in columns)],
                         ["word", *_WORD_FIELDS], shards)

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (words, *columns) in _gather(batches, [np.uint64] + [np.int64] * 7):
            words, inverse = np.unique(words, return_inverse=True)
            table = np.stack([np.bincount(inverse, c).astype(np.int64) for c in columns])
            _save(folder, f"words-{shard}", words)
            _save(folder, f"words-n-{shard}", table)
            tokens, before = table[0], table[1]
            sums = [tokens.sum(), (tokens > 0).sum(), before.sum(), *table[2:6].sum(axis=1),
                    *((before == k).sum() for k in (1, 2, 3, 4)), (before > 2).sum()]
            yield pa.record_batch([pa.array([int(x)]) for x in sums],
                                  [f"s{i}" for i in range(len(sums))])

    def packed(names: list[str]) -> str:
        return ", ".join(["shard bigint", *(f"{name} binary" for name in names)])

    pairs = map_texts(docs.select(F.coalesce("text", F.lit(""))), count_pairs,
                      packed(["before", "token", "n"]))
    words = pairs.repartition(shards, "shard").mapInArrow(
        store_pairs, packed(["word", *_WORD_FIELDS]))
    sums = words.repartition(shards, "shard").mapInArrow(
        store_words, ", ".join(f"s{i} bigint" for i in range(12)))
    total = [int(x or 0) for x in sums.agg(*[F.sum(f"s{i}") for i in range(12)]).first()]
    word_discounts = _discounts(total[7:11])
    rest = np.dot(word_discounts, [total[7], total[8], total[11]]) / max(total[2], 1)
    return BigramModel(folder, shards, total[0], total[1], total[2], _discounts(total[3:7]),
                       word_discounts, float(rest) or 1.0)


class _Lookup:
    """Finds hashes in the memory-mapped files of a model."""

    def __init__(self, model: BigramModel):
        self.model, self.files = model, {}

    def _file(self, name: str) -> np.ndarray | None:
        if name not in self.files:
            path = os.path.join(self.model.folder, f"{name}.npy")
            self.files[name] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self.files[name]

    def _find(self, name: str, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard: places in ``keys`` (sorted) that it holds, and their places in it."""
        bounds = np.searchsorted(_shards_of(keys, self.model.shards),
                                 np.arange(self.model.shards + 1))
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            held = self._file(f"{name}-{shard}")
            if held is not None and len(held):
                wanted = keys[bounds[shard]:bounds[shard + 1]]
                at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                known = np.flatnonzero(held[at] == wanted)
                yield shard, known + bounds[shard], at[known]

    def words(self, keys: np.ndarray) -> np.ndarray:
        """The counts of each word, by field."""
        found = np.zeros((len(_WORD_FIELDS), len(keys)))
        for shard, places, at in self._find("words", keys):
            found[:, places] = self._file(f"words-n-{shard}")[:, at]
        return found

    def pairs(self, keys: np.ndarray) -> np.ndarray:
        """How often each pair occurs."""
        found = np.zeros(len(keys))
        for _, places, _ in self._find("once", keys):
            found[places] = 1
        for shard, places, at in self._find("often", keys):
            found[places] = self._file(f"often-n-{shard}")[at]
        return found


def _discount(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    """Counts less their discounts."""
    return counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]


def bigram_scores(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Log10 probabilities of every text: ``doc_id``, ``n_tokens``, ``n_known``, ``score``,
    ``base_score`` and ``perplexity``.

    ``n_known`` tokens occur in the training texts. ``base_score`` is the score under smoothed
    single-word frequencies (half a count added), for comparison. A null or empty text has one
    token, its end. A model of no texts gives every token the same probability.
    """
    names = ["doc_id", "n_tokens", "n_known", "score", "base_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, lookup = WordReader(NOT_BLANK), _Lookup(model)
        end = lookup.words(np.array([END]))[0, 0]
        for batch in batches:
            before, tokens, begins = _pairs(*reader.read(batch.column(1)))
            words, place = np.unique(np.concatenate([tokens, before]), return_inverse=True)
            counts = lookup.words(words)
            last, first = place[:len(tokens)], place[len(tokens):]
            known = counts[0][last]
            base = np.log10((known + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
            alone = (_discount(counts[1], model.word_discounts) / max(model.pairs, 1)
                     + model.word_rest / (model.distinct + 1))[last]
            followed = np.where(words == START, end, counts[0])
            spread = np.dot(model.pair_discounts, [counts[2], counts[3], counts[4:].sum(axis=0)])
            followed, spread = followed[first], spread[first]
            keys, back = np.unique(_pair_keys(before, tokens), return_inverse=True)
            seen = _discount(lookup.pairs(keys), model.pair_discounts)[back]
            chance = np.where(followed > 0, (seen + spread * alone) / np.maximum(followed, 1),
                              alone)
            sums = [np.add.reduceat(x, begins[:-1]) if batch.num_rows else np.zeros(0)
                    for x in (known > 0, np.log10(chance), base)]
            yield pa.record_batch(
                [batch.column(0), pa.array(np.diff(begins), pa.int64()),
                 pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                names)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))
    return map_texts(texts, score, "doc_id bigint, n_tokens bigint, n_known bigint, "
                     "score double, base_score double").withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
