"""Toxicity scores from a support vector machine over a subsequence string kernel.

The kernel compares words by the letter triples they share, in order but not
always side by side: a triple with gaps weighs less.  So an insult is still
recognised with letters inserted, left out or replaced.  Signs inside a word
are ignored, and letters written apart are joined.

The machine works on Nystroem features, the kernel's values at landmark words.
As the kernel is a sum over hashed triples, the trained machine folds into one
weight per triple, and a word is scored by a few table look-ups.

Some insults are never heard in clean texts, others resemble harmless words.
So each insult counts by the evidence of its kind, the landmark it is most
like: how much more often that kind is found in toxic texts.  A text's score is
a logistic function of the evidence in it and its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscrub.llm.samples import sampled
from clickscrub.llm.word_values import WordValues

# Labelled texts that the model is fitted on, at most about so many.
TRAINING_TEXTS = 10_000
LANDMARKS = 256
TRAINING_WORDS = 1_500
HASH_BITS = 16
# Gaps between the letters of a triple: distance of the second and third letter, and the weight.
DECAY = 0.5
TRIPLES = [(1, 2, 1.0), (1, 3, DECAY), (2, 3, DECAY), (1, 4, DECAY**2), (2, 4, DECAY**2), (3, 4, DECAY**2)]
# Words this many deviations more frequent in toxic texts than chance allows are taken as insults.
MIN_DEVIATIONS = 5.0
MAX_DEVIATIONS = 1.5
# Longer words are read in overlapping parts, each long enough for any insult.
PART, STEP = 32, 16
TEXTS_AT_ONCE = 500
ROWS_AT_ONCE = 1_000
# Weaker likeness to insults does not count.
MIN_STRENGTH = 0.5

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_LETTERS_APART = re.compile(r"(?: \S){4,}(?!\S)")


def words_of(text: str | None) -> list[str]:
    """Lower-case words; four or more letters written apart count as one word as well."""
    text = " " + (text or "").lower()
    return text.split() + [found.replace(" ", "") for found in _LETTERS_APART.findall(text)]


def word_parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Letters of each word between boundary marks, long words in parts, and the word of each part."""
    parts, owners = [], []
    for owner, word in enumerate(words):
        word = f"^{_NOT_LETTERS.sub('', word)}$"
        for start in range(0, max(1, len(word) - STEP), STEP) if len(word) > PART else (0,):
            parts.append(word[start : start + PART])
            owners.append(owner)
    return parts, np.array(owners, np.int64)


def triples(parts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Hashed letter triples, the part that each belongs to, and their weight, for each pattern of gaps."""
    lengths = np.array([len(part) for part in parts], np.int64)
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(parts)), lengths)
    for second, third, weight in TRIPLES:
        count = max(0, len(codes) - third)
        ids = codes[:count] * np.uint32(0x9E3779B1) + codes[second : second + count] * np.uint32(0x85EBCA77)
        ids = (ids ^ (ids >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + codes[third : third + count]
        ids = (ids * np.uint32(0x27D4EB2F)) >> np.uint32(32 - HASH_BITS)
        inside = owner[:count] == owner[third:]
        yield ids[inside], owner[:count][inside], weight


class Landmarks:
    """Landmark words by their weighted triples, scaled so that a word's kernel with itself is about 1.

    Only the triples that landmarks have get a row; all others share one of zeros.
    """

    def __init__(self, parts: list[str]):
        self.count = len(parts)
        found = list(triples(parts))
        used = np.unique(np.concatenate([ids for ids, _, _ in found]))
        self.place = np.full(1 << HASH_BITS, len(used), np.int32)
        self.place[used] = np.arange(len(used))
        self.rows = np.zeros((len(used) + 1, len(parts)), np.float32)
        for ids, owner, weight in found:
            np.add.at(self.rows, (self.place[ids], owner), weight)
        self.rows /= np.maximum(_norms(parts), 1e-9).astype(np.float32)

    def kernel(self, parts: list[str]) -> np.ndarray:
        """The kernel of each part with each landmark."""
        values = np.zeros((len(parts), self.count))
        for first in range(0, len(parts), ROWS_AT_ONCE):
            some = parts[first : first + ROWS_AT_ONCE]
            for ids, owner, weight in triples(some):
                owners, starts = np.unique(owner, return_index=True)
                if len(owners):
                    values[first + owners] += weight * np.add.reduceat(self.rows[self.place[ids]], starts, axis=0)
        return values / np.maximum(_norms(parts), 1e-9)[:, None]

    def weights_of_triples(self, weights: np.ndarray) -> np.ndarray:
        """A weighted sum of landmarks, folded into one weight per triple."""
        return (self.rows @ weights)[self.place]


def _norms(parts: list[str]) -> np.ndarray:
    squares = np.zeros(len(parts))
    for _, owner, weight in triples(parts):
        squares += weight**2 * np.bincount(owner, minlength=len(parts))
    return np.sqrt(squares)


@dataclass
class ToxicityModel:
    """Weights of letter triples, the kinds of insult with their evidence, and the logistic function of texts."""

    weights: np.ndarray
    bias: float
    kinds: Landmarks | None
    evidence: np.ndarray
    text_weights: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def insult_strength(self, words: list[str]) -> np.ndarray:
        """0 for harmless words up to 1 for sure insults."""
        if not words:
            return np.zeros(0)
        parts, owners = word_parts(words)
        sums = np.zeros(len(parts))
        for ids, owner, weight in triples(parts):
            sums += weight * np.bincount(owner, self.weights[ids], minlength=len(parts))
        margins = np.full(len(words), -np.inf)
        np.maximum.at(margins, owners, sums / np.maximum(_norms(parts), 1e-9) + self.bias)
        return np.clip((margins + 1) / 2, 0, 1)

    def kind_of(self, words: list[str]) -> np.ndarray:
        """The most similar kind of insult for each word."""
        parts, owners = word_parts(words)
        likeness = np.zeros((len(words), self.kinds.count))
        np.maximum.at(likeness, owners, self.kinds.kernel(parts))
        return likeness.argmax(axis=1)

    def word_evidence(self, words: list[str]) -> list[float]:
        strength = self.insult_strength(words)
        insults = np.flatnonzero(strength > MIN_STRENGTH)
        values = np.zeros(len(words))
        if len(insults):
            values[insults] = strength[insults] * self.evidence[self.kind_of([words[i] for i in insults])]
        return values.tolist()

    def text_features(self, texts: list[str | None], known: WordValues) -> np.ndarray:
        """Per text: 1, log evidence of all its words and of its distinct words, and log length."""
        words = [words_of(text) for text in texts]
        distinct = [set(found) for found in words]
        known.learn(set().union(*distinct))
        total, once = (np.array([sum(map(known.__getitem__, found)) for found in some]) for some in (words, distinct))
        length = np.array([len(found) for found in words])
        return np.stack([np.ones(len(texts)), np.log(total + 1), np.log(once + 1), np.log(length + 5)], axis=1)

    def scores(self, texts: list[str | None], known: WordValues) -> np.ndarray:
        return 1 / (1 + np.exp(-self.text_features(texts, known) @ self.text_weights))


def _word_counts(sample: DataFrame) -> DataFrame:
    """``word, texts, toxic``: in how many texts and toxic texts each word occurs."""

    def distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = [word for word in set(words_of(text)) if len(word) <= PART - 2]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array([toxic] * len(words), pa.int64())], names=["word", "toxic"]
                )

    words = sample.select("toxic", "text").mapInArrow(distinct, "word string, toxic bigint")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic")).checkpoint()


def _training_words(counts: DataFrame, toxic_share: float) -> tuple[list[str], list[str]]:
    """Words typical of toxic texts, and a choice of others: half of them frequent, half of any frequency.

    Deviations come from a likelihood ratio, so that a harmless word is as
    unlikely to pass for an insult where many texts are toxic as where few are.
    """
    toxic, clean = F.col("toxic"), F.col("texts") - F.col("toxic")

    def surprise(found: Column, share: float) -> Column:
        return F.when(found > 0, found * F.log(found / (F.col("texts") * share))).otherwise(0.0)

    ratio = F.greatest(F.lit(0.0), surprise(toxic, toxic_share) + surprise(clean, 1 - toxic_share))
    words = counts.withColumn("deviations", F.signum(toxic - F.col("texts") * toxic_share) * F.sqrt(2 * ratio))
    insults = words.where(F.col("deviations") >= MIN_DEVIATIONS).orderBy(F.desc("deviations"), "word")
    harmless = words.where(F.col("deviations") < MAX_DEVIATIONS)
    chosen = (insults, harmless.orderBy(F.desc("texts"), "word"), harmless.orderBy(F.xxhash64("word"), "word"))
    found = [[row["word"] for row in some.limit(TRAINING_WORDS).collect()] for some in chosen]
    return found[0], sorted(set(found[1] + found[2]))


def _kind_evidence(counts: DataFrame, model: ToxicityModel, insults: list[str], toxic: int, clean: int) -> np.ndarray:
    """Log ratio of each kind's frequency in toxic and clean texts, with similar kinds taken together."""
    shared = counts.sparkSession.sparkContext.broadcast(model)

    def kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            insults = np.flatnonzero(shared.value.insult_strength(words) > MIN_STRENGTH)
            if len(insults):
                found = pa.array(shared.value.kind_of([words[i] for i in insults]))
                rest = batch.take(pa.array(insults))
                yield pa.RecordBatch.from_arrays(
                    [found, rest.column("texts"), rest.column("toxic")], names=["kind", "texts", "toxic"]
                )

    totals = counts.mapInArrow(kinds, "kind bigint, texts bigint, toxic bigint").groupBy("kind").sum("texts", "toxic")
    found = np.zeros((model.kinds.count, 2))
    for kind, texts, toxic_texts in totals.collect():
        found[kind] = toxic_texts, texts - toxic_texts
    pooled = model.kinds.kernel(word_parts(insults)[0]) ** 2 @ found
    return np.maximum(0, np.log((pooled[:, 0] + 0.5) / (toxic + 1)) - np.log((pooled[:, 1] + 0.5) / (clean + 1)))


def _support_vectors(features: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, steps: int = 800) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both signs weighing the same; the last weight is the bias."""
    x = np.column_stack([features, np.ones(len(features))])
    importance = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(importance)[:, None], 2) ** 2 + penalty)
    weights = momentum = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * (x @ momentum))
        after = momentum - rate * (penalty * momentum - 2 * x.T @ (importance * signs * slack))
        momentum = after + step / (step + 3) * (after - weights)
        weights = after
    return weights


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        weights = weights - np.linalg.solve(curvature, x.T @ (p - y) + penalty * weights)
    return weights


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on about ``TRAINING_TEXTS`` rows of ``labelled`` at most, chosen by their ids.

    ``label_col`` is 1 for toxic texts and 0 for others; other values do not
    count.  With only one kind of label, every text scores that label's share.
    """
    usable = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("bigint").alias("toxic")
    )
    sample = usable.where(sampled(F.col("id"), TRAINING_TEXTS, usable.count())).checkpoint()
    texts, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = _word_counts(sample)
    insults, others = _training_words(counts, toxic / max(1, texts))
    model = _fit_words(insults, others)
    if model.kinds:
        model.evidence = _kind_evidence(counts, model, insults[: LANDMARKS // 2], toxic, texts - toxic)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordValues(shared.value.word_evidence)
        for batch in batches:
            values = shared.value.text_features(batch.column("text").to_pylist(), known)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(values.tolist())], names=["toxic", "features"]
            )

    rows = sample.select("toxic", "text").mapInArrow(features, "toxic bigint, features array<double>").collect()
    table = np.array([row["features"] for row in rows]).reshape(-1, len(model.text_weights))
    model.text_weights = _logistic(table, np.array([row["toxic"] for row in rows], float))
    return model


def _fit_words(insults: list[str], others: list[str]) -> ToxicityModel:
    """Train the machine on single words, with landmarks from both sides; each landmark insult is a kind."""
    if not insults or not others:
        return ToxicityModel(np.zeros(1 << HASH_BITS), -1.0, None, np.zeros(0))
    half = LANDMARKS // 2
    chosen = word_parts(insults[:half] + others[:: len(others) // half + 1])[0]
    landmarks = Landmarks(chosen)
    values, vectors = np.linalg.eigh(landmarks.kernel(chosen) + 1e-3 * np.eye(len(chosen)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    parts, owners = word_parts(insults + others)
    signs = np.where(owners < len(insults), 1.0, -1.0)
    *weights, bias = _support_vectors(landmarks.kernel(parts) @ whiten, signs)
    kinds = Landmarks(word_parts(insults[:half])[0])
    return ToxicityModel(landmarks.weights_of_triples(whiten @ np.array(weights)), bias, kinds, np.zeros(kinds.count))


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row, 0 to 1; null and empty texts are scored as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordValues(shared.value.word_evidence)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                scores = shared.value.scores(batch.column(1).to_pylist(), known)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    chosen = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(score, "doc_id bigint, score double")


def keep_below(docs: DataFrame, model: ToxicityModel, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores less than ``limit``, each judged by its own text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordValues(shared.value.word_evidence)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                yield batch.filter(pa.array(shared.value.scores(batch.column(place).to_pylist(), known) < limit))

    return docs.mapInArrow(keep, docs.schema)
