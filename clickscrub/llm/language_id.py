"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained with follow-the-regularised-leader and elastic-net
penalties, which leave most weights at zero, and its probabilities are then
calibrated by a temperature on texts that training did not see.  Texts are
classified in parallel by looking up their n-grams in one small weight table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscrub.llm.samples import sampled
from clickscrub.llm.text_arrays import slices

UNDETERMINED = "und"
# Texts of the training sample; the fitted model hardly changes beyond a few thousand.
TRAINING_TEXTS = 4_000
HASH_BITS = 16
NGRAM_SIZES = (1, 2, 3)
EPOCHS = 3
CALIBRATION_SHARE = 0.2
# Follow-the-regularised-leader: learning rate, its smoothing, L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.01
# Mean feature values are small; this brings scores into the range where learning is quick.
FEATURE_SCALE = 20.0


def ngram_ids(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the hashed n-grams of all texts one after the other, and each text's start among them.

    Latin capitals are lower-cased and everything but letters counts as a space.
    """
    character = (data & 0xC0) != 0x80
    edges = np.concatenate([[0], np.cumsum(character)])[offsets]
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    capital = ((codes >= 65) & (codes <= 90)) | ((codes >= 0xC0) & (codes <= 0xDE))
    codes = np.where(capital, codes + 32, codes)
    codes = np.where(((codes >= 97) & (codes <= 122)) | (codes >= 0xC0), codes, 32).astype(np.uint32)
    for size in NGRAM_SIZES:
        ids = np.full(len(codes), size, np.uint32)
        for i in range(size):
            ids[: len(codes) - i] = (ids[: len(codes) - i] ^ codes[i:]) * np.uint32(0x9E3779B1)
            ids ^= ids >> np.uint32(15)
        yield ids >> np.uint32(32 - HASH_BITS), edges


def text_lengths(edges: np.ndarray, size: int) -> np.ndarray:
    """Number of n-grams within each text."""
    return np.maximum(np.diff(edges) - size + 1, 0)


def _within_texts(edges: np.ndarray, size: int) -> np.ndarray:
    """Mask of the n-grams that do not reach into the next text."""
    inside = np.ones(edges[-1], bool)
    for i in range(1, size):
        last = edges[1:] - i
        inside[last[last >= edges[:-1]]] = False
    return inside


@dataclass
class LanguageModel:
    """Learned languages with an n-gram weight table that already holds the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray  # hashed n-gram x language
    bias: np.ndarray
    temperature: float

    def classify(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; texts without a letter are undetermined, at 0."""
        names, scores = [], []
        for _, data, offsets in slices(column):
            total = np.zeros((len(offsets) - 1, len(self.languages)))
            grams = np.zeros(len(offsets) - 1)
            for size, (ids, edges) in zip(NGRAM_SIZES, ngram_ids(data, offsets)):
                filled = np.flatnonzero(np.diff(edges))
                if len(filled):
                    inside = _within_texts(edges, size)
                    for k in range(len(self.languages)):
                        values = self.weights[:, k][ids] * inside
                        total[filled, k] += np.add.reduceat(values, edges[:-1][filled], dtype=np.float64)
                grams += text_lengths(edges, size)
            logits = (total / np.maximum(grams, 1)[:, None] + self.bias) / self.temperature
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            best = logits.argmax(axis=1)
            scores.append(odds.max(axis=1) / odds.sum(axis=1))
            names += [self.languages[k] for k in best]
        scores = np.concatenate([np.zeros(0), *scores])
        for row, text in enumerate(column):
            if not has_letter(text.as_py()):
                names[row], scores[row] = UNDETERMINED, 0.0
        return names, scores


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _training_rows(labelled: DataFrame, id_col: str, text_col: str, label_col: str) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Label, hashed n-grams and their relative frequencies of a sample of texts, in an order that depends on ids only."""

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, label, text in zip(*(column.to_pylist() for column in batch.columns)):
                data = np.frombuffer(text.encode(), np.uint8)
                found = ngram_ids(data, np.array([0, len(data)]))
                ids = np.concatenate([g[: max(0, len(g) - n + 1)] for n, (g, _) in zip(NGRAM_SIZES, found)])
                ids, counts = np.unique(ids, return_counts=True)
                rows.append((place, label, ids.astype("<u2").tobytes(), counts.astype("<u4").tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in zip(*rows)], names=["place", "label", "ids", "counts"]
                )

    usable = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    place = F.xxhash64(F.col(id_col).cast("string"))
    chosen = usable.where(sampled(F.col(id_col), TRAINING_TEXTS, labelled.count())).select(place, label_col, text_col)
    rows = chosen.mapInArrow(grams, "place bigint, label string, ids binary, counts binary").collect()
    out = []
    for row in sorted(rows, key=lambda r: (r["place"], r["label"], r["ids"])):
        counts = np.frombuffer(row["counts"], "<u4").astype(np.float64)
        out.append((row["label"], np.frombuffer(row["ids"], "<u2").astype(np.int64), counts / counts.sum()))
    return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Train on a sample of about ``TRAINING_TEXTS`` rows of ``labelled``; rows without label or letters do not count."""
    rows = _training_rows(labelled, id_col, text_col, label_col)
    if not rows:
        return LanguageModel([UNDETERMINED], np.zeros((1 << HASH_BITS, 1), np.float32), np.zeros(1), 1.0)
    languages = sorted({label for label, _, _ in rows})
    target = {name: np.eye(len(languages))[k] for k, name in enumerate(languages)}
    held = int(len(rows) * CALIBRATION_SHARE)
    unseen, seen = rows[:held], rows[held:]

    frequency = np.bincount(np.concatenate([ids for _, ids, _ in seen]), minlength=1 << HASH_BITS)
    idf = np.log((1 + len(seen)) / (1 + frequency)) + 1
    z = np.zeros((1 << HASH_BITS, len(languages)))
    n = np.zeros_like(z)
    bias = np.zeros(len(languages))

    def leader(ids: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[ids]) * np.maximum(np.abs(z[ids]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[ids])) / ALPHA + L2)

    for epoch in range(EPOCHS):
        for label, ids, shares in seen:
            x = (FEATURE_SCALE * shares * idf[ids])[:, None]
            weights = leader(ids)
            error = _softmax((x * weights).sum(axis=0) + bias) - target[label]
            gradient = x * error
            z[ids] += gradient - (np.sqrt(n[ids] + gradient**2) - np.sqrt(n[ids])) / ALPHA * weights
            n[ids] += gradient**2
            bias -= 0.01 / (1 + epoch) * error

    table = FEATURE_SCALE * leader(slice(None)) * idf[:, None]
    temperature = 1.0
    if unseen:
        logits = np.stack([(table[ids] * shares[:, None]).sum(axis=0) + bias for _, ids, shares in unseen])
        truth = np.array([languages.index(label) for label, _, _ in unseen])
        choices = np.geomspace(0.001, 10, 80)
        losses = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in choices]
        temperature = float(choices[int(np.argmin(losses))])
    return LanguageModel(languages, np.asfortranarray(table, np.float32), bias, temperature)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row: the likeliest language and its calibrated probability.

    Null texts and texts without a letter get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.classify(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    chosen = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(classify, "doc_id bigint, lang_pred string, score double")
