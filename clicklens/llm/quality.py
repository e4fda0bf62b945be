"""A quality classifier on random-indexing word vectors pooled per document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.words import LETTERS_AND_DIGITS, NOT_BLANK, WordReader, map_texts, mix


class _TermReader:
    """Reads words and runs of punctuation, in order, as places in a vocabulary."""

    def __init__(self, vocabulary: np.ndarray | None = None):
        self.readers = [WordReader(LETTERS_AND_DIGITS),
                        WordReader(NOT_BLANK & ~LETTERS_AND_DIGITS)]
        self.vocabulary = vocabulary

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Term hashes of all texts in order, and where each text's terms begin."""
        words, first, starts, _ = self.readers[0].read_spans(texts)
        marks, mark_first, mark_starts, _ = self.readers[1].read_spans(texts)
        order = np.argsort(np.concatenate([starts, mark_starts]), kind="stable")
        return np.concatenate([words, marks])[order], first + mark_first

    def places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`hashes` with places; terms outside the vocabulary share the last one."""
        hashes, first = self.hashes(texts)
        size = len(self.vocabulary)
        if not size:
            return np.zeros(len(hashes), np.int64), first
        places = np.minimum(np.searchsorted(self.vocabulary, hashes), size - 1)
        return np.where(self.vocabulary[places] == hashes, places, size), first


@dataclass
class QualityModel:
    """Term ``vocabulary`` (sorted hashes) with ``vectors`` (one more, for other terms), the
    network's ``layers`` after scaling by ``centre`` and ``spread``, and its ``temperature``."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        _, logits = _forward(self.layers, (pooled - self.centre) / self.spread)
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def _index_vectors(vocabulary: np.ndarray, size: int, ones: int = 8) -> np.ndarray:
    """A sparse random vector of 1 and -1 for each term, fixed by its hash; 0 for others."""
    vectors = np.zeros((len(vocabulary) + 1, size))
    for i in range(ones):
        drawn = mix(vocabulary + np.uint64(i + 1))
        sign = np.where(drawn >> np.uint64(63), 1.0, -1.0)
        np.add.at(vectors, (np.arange(len(vocabulary)), (drawn % np.uint64(size)).astype(int)),
                  sign)
    return vectors


def _pool(vectors: np.ndarray, places: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean term vector of each text, with its share of other terms and its log length."""
    rows, width = len(first) - 1, len(vectors)
    counts = np.bincount(np.repeat(np.arange(rows), np.diff(first)) * width + places,
                         minlength=rows * width).reshape(rows, width)
    lengths = np.diff(first)[:, None]
    return np.hstack([counts @ vectors / np.maximum(lengths, 1),
                      counts[:, -1:] / np.maximum(lengths, 1), np.log1p(lengths)])


def _pooled(docs: DataFrame, vocabulary: np.ndarray, vectors: np.ndarray,
            *columns: str) -> DataFrame:
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _TermReader(vocabulary)
        for batch in batches:
            pooled = _pool(vectors, *reader.places(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(pooled.tolist())],
                [*columns, "pooled"])

    kept = docs.select(*columns, F.coalesce("text", F.lit("")).alias("text"))
    fields = ", ".join(f"{n} {t}" for n, t in kept.drop("text").dtypes)
    return map_texts(kept, pool, f"{fields}, pooled array<double>")


def _common_terms(docs: DataFrame, size: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _TermReader()
        for batch in batches:
            terms, counts = np.unique(reader.hashes(batch.column(0))[0], return_counts=True)
            yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(counts)],
                                  ["term", "n"])

    rows = (map_texts(docs.select(F.coalesce("text", F.lit(""))), count, "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "term").limit(size)
            .collect())
    return np.sort(np.array([r.term for r in rows], np.int64).view(np.uint64))


def _term_vectors(docs: DataFrame, vocabulary: np.ndarray, size: int, window: int) -> np.ndarray:
    """Random-indexing vectors: what stands within ``window`` terms of each, over all texts."""
    index, width = _index_vectors(vocabulary, size), len(vocabulary) + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, near = _TermReader(vocabulary), np.zeros(width * width, np.int64)
        for batch in batches:
            places, first = reader.places(batch.column(0))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for step in range(1, window + 1):
                same = text[step:] == text[:-step]
                near += np.bincount((places[:-step] * width + places[step:])[same],
                                    minlength=width * width)
        near = near.reshape(width, width)
        sums = (near + near.T) @ index
        yield pa.record_batch([pa.array(np.arange(width)), pa.array(sums.tolist())],
                              ["place", "sums"])

    rows = (map_texts(docs.select(F.coalesce("text", F.lit(""))), add_up,
                      "place bigint, sums array<double>")
            .groupBy("place").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size)])
                                  .alias("sums")).collect())
    context = np.zeros((width, size))
    for place, sums in rows:
        context[place] = sums
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return context / np.maximum(length, 1e-9) + index / np.sqrt(8)


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3][0]


def _train(x: np.ndarray, y: np.ndarray, hidden: int, seed: int, epochs: int = 60,
           rate: float = 3e-3, decay: float = 1e-3) -> list[np.ndarray]:
    """Fit the two layers with Adam on the logistic loss, in shuffled batches."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
            hidden_out, logits = _forward(layers, x[part])
            gap = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[part]) / len(part)
            back = np.outer(gap, layers[2]) * (hidden_out > 0)
            slopes = [x[part].T @ back + decay * layers[0], back.sum(axis=0),
                      hidden_out.T @ gap + decay * layers[2], np.array([gap.sum()])]
            step += 1
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope ** 2
                layers[i] = layers[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000,
                      terms: int = 1500, size: int = 64, window: int = 2, hidden: int = 32,
                      seed: int = 7) -> QualityModel:
    """Learn document quality from ``labels`` (doc_id, quality 0/1).

    At most ``max_examples`` labelled documents are used, chosen by a hash of their ids; the
    vocabulary is their most frequent ``terms``. Each term's vector adds up the random index
    vectors of the terms near it over all of ``docs``. A network with one hidden layer learns
    on four fifths of the examples; the rest set the temperature that calibrates its
    probabilities. Null labels and ids are skipped. Without examples of both classes, every
    score is the share of quality labels.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("int")).dropDuplicates(["doc_id"])
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    picked = docs.select(F.col("doc_id").cast("bigint"), "text").join(
        F.broadcast(chosen), "doc_id")
    vocabulary = _common_terms(picked, terms)
    vectors = _term_vectors(docs, vocabulary, size, window)
    rows = sorted(_pooled(picked, vocabulary, vectors, "doc_id", "quality").collect())
    y = np.array([r.quality for r in rows], float)
    if not 0 < y.sum() < len(y):
        share = (y.sum() + 0.5) / (len(y) + 1)
        layers = [np.zeros((size + 2, 1)), np.zeros(1), np.zeros(1),
                  np.array([np.log(share / (1 - share))])]
        return QualityModel(vocabulary, vectors, np.zeros(size + 2), np.ones(size + 2), layers,
                            1.0)
    x = np.array([r.pooled for r in rows])
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - centre) / spread
    rest = np.random.default_rng(seed).random(len(x)) < 0.2
    layers = _train(x[~rest], y[~rest], hidden, seed)
    temperature = 1.0
    if rest.any():
        _, logits = _forward(layers, x[rest])
        tried = np.geomspace(0.5, 10, 60)
        losses = [np.logaddexp(0, np.where(y[rest] == 1, -1, 1) * logits / t).mean()
                  for t in tried]
        temperature = float(tried[int(np.argmin(losses))])
    return QualityModel(vocabulary, vectors, centre, spread, layers, temperature)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the probability ``score`` of good quality for every document.

    Null and empty texts are scored like a text without terms.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _TermReader(model.vocabulary)
        for batch in batches:
            pooled = _pool(model.vectors, *reader.places(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(model.probabilities(pooled))],
                                  ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))
    return map_texts(texts, score, "doc_id bigint, score double")
