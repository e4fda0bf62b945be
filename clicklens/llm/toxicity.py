"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.words import LETTERS_AND_DIGITS, WordReader, map_texts

#: Examples whose largest term weights are kept together.
BLOCK = 64


@dataclass
class ExampleIndex:
    """TF-IDF vectors of labelled examples as a block-max inverted index.

    ``terms`` (sorted hashes) and ``idf`` describe the vocabulary. Postings of unit-length
    vectors lie by block, then term: those of term t in block b are
    ``bounds[b * len(terms) + t]`` and up to the next bound. ``block_max[t, b]`` is the largest
    weight among them. ``calibration`` turns a vote into a probability.
    """

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray
    members: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    neighbours: int
    calibration: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and unit-length TF-IDF weights of the known among a text's sorted terms."""
        return _unit_vector(self.terms, self.idf, terms, counts)

    def nearest(self, places: np.ndarray, values: np.ndarray,
                leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples of highest cosine and their cosines, exactly; ties by lower place.

        The two most promising blocks set a threshold. Then every block whose bound, the
        sum of its largest weights, reaches it is searched. Examples that share no term with
        the text are no neighbours.
        """
        limits = values @ self.block_max[places]
        order = np.argsort(-limits, kind="stable")
        order = order[limits[order] > 0]
        scores = np.zeros(len(self.ids), np.float64)
        self._add(scores, order[:2], places, values)
        if leave_out >= 0:
            scores[leave_out] = 0.0
        if len(order) > 2:
            k = min(self.neighbours, len(scores))
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            self._add(scores, order[2:][limits[order[2:]] * (1 + 1e-6) >= least], places, values)
            if leave_out >= 0:
                scores[leave_out] = 0.0
        found = np.flatnonzero(scores)
        best = found[np.argsort(-scores[found], kind="stable")[:self.neighbours]]
        return best, scores[best]

    def _add(self, scores: np.ndarray, blocks: np.ndarray, places: np.ndarray,
             values: np.ndarray) -> None:
        lists = (blocks[:, None] * len(self.terms) + places).ravel()
        starts, sizes = self.bounds[lists], self.bounds[lists + 1] - self.bounds[lists]
        total = int(sizes.sum())
        if total:
            at = np.arange(total) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            scores += np.bincount(self.members[at], self.weights[at] * np.repeat(
                np.tile(values, len(blocks)), sizes), len(scores))

    def vote(self, best: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """What calibration sees: the neighbours' weighted vote and whether there are any.

        A neighbour's weight is the inverse of its cosine distance.
        """
        if not len(best):
            return np.array([1.0, 0.0, 0.0])
        weights = 1.0 / (1.05 - np.minimum(cosines, 1.0))
        share = float(weights @ self.labels[best] / weights.sum())
        return np.array([1.0, 1.0, share])

    def probability(self, vote: np.ndarray) -> float:
        return float(1.0 / (1.0 + np.exp(-(vote @ np.array(self.calibration)))))


def _unit_vector(vocabulary: np.ndarray, idf: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(vocabulary) or not len(terms):
        return np.zeros(0, np.int64), np.zeros(0)
    places = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[places] == terms
    places, values = places[known], (1 + np.log(counts[known])) * idf[places[known]]
    return places, values / max(np.sqrt(values @ values), 1e-12)


def _term_counts(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with each text's distinct ``terms`` (uint64) and their ``counts`` (int64)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(LETTERS_AND_DIGITS)
        for batch in batches:
            hashes, first = reader.read(batch.column("text"))
            found = [np.unique(hashes[a:b], return_counts=True)
                     for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns),
                 pa.array([t.tobytes() for t, _ in found], pa.binary()),
                 pa.array([n.tobytes() for _, n in found], pa.binary())],
                [*columns, "terms", "counts"])

    kept = docs.select(*columns, F.coalesce("text", F.lit("")).alias("text"))
    fields = ", ".join(f"{n} {t}" for n, t in kept.drop("text").dtypes)
    return map_texts(kept, count, f"{fields}, terms binary, counts binary")


def _document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, total = WordReader(LETTERS_AND_DIGITS), np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            hashes, first = reader.read(batch.column(0))
            places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[places] == hashes)
            rows = np.searchsorted(first, known, "right") - 1
            pairs = np.unique(rows * len(vocabulary) + places[known])
            total[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            total[-1] += batch.num_rows
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)],
                              ["place", "n"])

    rows = (map_texts(docs.select(F.coalesce("text", F.lit(""))), count, "place bigint, n bigint")
            .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(len(vocabulary) + 1, np.int64)
    total[rows["place"]] = rows["n"]
    return total[:-1], int(total[-1])


def _telling_terms(terms: list[np.ndarray], labels: np.ndarray, max_terms: int) -> np.ndarray:
    """Terms whose document frequency depends on the label, by the chi-squared statistic.

    Near copies of a text mostly share their terms of the smallest hashes; of the examples that
    do, one counts, so that words of a much copied text don't pass for telling ones.
    """
    single = list({(label, *t[:3].tolist()): i for i, (t, label) in enumerate(
        zip(terms, labels.tolist(), strict=True))}.values())
    terms, labels = [terms[i] for i in single], labels[single]
    every, inverse = np.unique(np.concatenate(terms), return_inverse=True)
    toxic = np.repeat(labels, [len(t) for t in terms])
    a = np.bincount(inverse[toxic == 1], minlength=len(every)).astype(float)
    b = np.bincount(inverse[toxic == 0], minlength=len(every)).astype(float)
    n1, n0 = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
    n, both = n1 + n0, a + b
    statistic = n * (a * (n0 - b) - b * (n1 - a)) ** 2 / np.maximum(
        n1 * n0 * both * (n - both), 1.0)
    # A normal deviate's square exceeds 2 log(n) with a chance of less than 1 / n, so hardly
    # any of the terms that don't depend on the label pass, however many there are.
    best = np.argsort(-statistic, kind="stable")[:max_terms]
    return np.sort(every[best[statistic[best] > 2 * np.log(100 * len(every))]])


def fit_toxicity_index(docs: DataFrame, labels: DataFrame, examples_per_class: int = 2000,
                       neighbours: int = 15, max_terms: int = 2048) -> ExampleIndex:
    """Learn a toxicity index from the documents that ``labels`` (doc_id, toxic 0/1) marks.

    At most ``examples_per_class`` toxic and as many other examples are kept, chosen by a hash
    of their ids; this bounds the index. Its vocabulary is the terms that tell the classes
    apart, with inverse document frequencies over all of ``docs``. Votes are calibrated on the
    examples, each without itself, at the labels' own class shares. Null labels and ids are
    skipped. Without examples of both classes every score is the share of toxic labels.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"))
    sizes = {r[0]: r[1] for r in marked.groupBy("toxic").count().collect()}
    chosen = None
    for label in (0, 1):
        part = marked.where(F.col("toxic") == label).dropDuplicates(["doc_id"]).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(examples_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    picked = docs.select(F.col("doc_id").cast("bigint"), "text").join(
        F.broadcast(chosen), "doc_id")
    rows = sorted(_term_counts(picked, "doc_id", "toxic").collect())
    ids = np.array([r.doc_id for r in rows], np.int64)
    marks = np.array([r.toxic for r in rows], np.int64)
    terms = [np.frombuffer(r.terms, np.uint64) for r in rows]
    counts = [np.frombuffer(r.counts, np.int64) for r in rows]
    total = sum(sizes.values())
    prior = (sizes.get(1, 0) + 0.5) / (total + 1)
    vocabulary = (_telling_terms(terms, marks, max_terms) if 0 < marks.sum() < len(marks)
                  else np.zeros(0, np.uint64))
    if not len(vocabulary):
        none = np.zeros(0, np.int64)
        return ExampleIndex(vocabulary, np.zeros(0), none, none, np.zeros(1, np.int64), none,
                            np.zeros(0), np.zeros((0, 0)), neighbours,
                            (float(np.log(prior / (1 - prior))), 0.0, 0.0))
    frequency, n_docs = _document_frequencies(docs, vocabulary)
    idf = np.log((1 + n_docs) / (1 + frequency)) + 1
    vectors = [_unit_vector(vocabulary, idf, t, n) for t, n in zip(terms, counts, strict=True)]
    # Examples led by the same term share a block, which keeps the blocks' bounds low.
    lead = [int(p[np.argmax(v)]) if len(p) else -1 for p, v in vectors]
    order = np.lexsort((ids, lead, marks))
    index = _build(vocabulary, idf, ids[order], marks[order], [vectors[i] for i in order],
                   neighbours)
    votes = np.array([index.vote(*index.nearest(*vectors[i], leave_out=place))
                      for place, i in enumerate(order)])
    weights = np.array([sizes.get(m, 0) / max(1, int((marks == m).sum()))
                        for m in index.labels], float)
    index.calibration = tuple(fit_logistic(votes, index.labels, weights).tolist())
    return index


def _build(vocabulary: np.ndarray, idf: np.ndarray, ids: np.ndarray, labels: np.ndarray,
           vectors: list[tuple[np.ndarray, np.ndarray]], neighbours: int) -> ExampleIndex:
    sizes = [len(p) for p, _ in vectors]
    members = np.repeat(np.arange(len(ids)), sizes)
    places = np.concatenate([p for p, _ in vectors])
    weights = np.concatenate([v for _, v in vectors])
    blocks = -(-len(ids) // BLOCK)
    lists = members // BLOCK * len(vocabulary) + places
    order = np.argsort(lists, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(
        lists, minlength=blocks * len(vocabulary)))])
    block_max = np.zeros((len(vocabulary), blocks))
    np.maximum.at(block_max, (places, members // BLOCK), weights)
    return ExampleIndex(vocabulary, idf, ids, labels, bounds, members[order], weights[order],
                        block_max, neighbours)


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray,
                 ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Coefficients of a weighted logistic regression, by Newton's method."""
    beta = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        curve = (features.T * (weights * p * (1 - p))) @ features + ridge * np.eye(len(beta))
        step = np.linalg.solve(curve, features.T @ (weights * (labels - p)) - ridge * beta)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def _judge(index: ExampleIndex, reader: WordReader,
           texts: pa.Array) -> tuple[list[float], list[tuple[np.ndarray, np.ndarray]]]:
    """The score of each text and its nearest examples with their cosines."""
    hashes, first = reader.read(texts)
    known = np.isin(hashes, index.terms)
    scores, nearest = [], []
    for a, b in zip(first[:-1], first[1:], strict=True):
        terms, counts = np.unique(hashes[a:b][known[a:b]], return_counts=True)
        found = index.nearest(*index.vector(terms, counts)) if len(terms) else (
            np.zeros(0, np.int64), np.zeros(0))
        scores.append(index.probability(index.vote(*found)))
        nearest.append(found)
    return scores, nearest


def toxicity_scores(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (0 to 1) and ``evidence``.

    ``evidence`` lists the nearest labelled examples, nearest first, with their cosine and
    label. A text that shares no term with any example, such as a null or empty one, has no
    evidence and the calibrated score of such texts.
    """
    neighbour = pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()),
                           ("toxic", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(LETTERS_AND_DIGITS)
        for batch in batches:
            scores, nearest = _judge(index, reader, batch.column(1))
            evidence = [[{"doc_id": i, "cosine": c, "toxic": t} for i, c, t in zip(
                index.ids[best].tolist(), cosines.tolist(), index.labels[best].tolist(),
                strict=True)] for best, cosines in nearest]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()),
                                   pa.array(evidence, pa.list_(neighbour))],
                                  ["doc_id", "score", "evidence"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))
    return map_texts(texts, score, "doc_id bigint, score double, evidence "
                     "array<struct<doc_id:bigint,cosine:double,toxic:int>>")


def reject_toxic(docs: DataFrame, index: ExampleIndex, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score less than ``threshold``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(LETTERS_AND_DIGITS)
        for batch in batches:
            scores, _ = _judge(index, reader, batch.column("text").fill_null(""))
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return map_texts(docs, keep, docs.schema)
