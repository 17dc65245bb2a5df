"""Quality rules for web texts, with a verdict on each host from how often its texts fail them.

Single texts are judged by two rules: too few words, or too many words inside
repeated three-word windows.  Hosts are judged by their rate of failing texts.
Rates of small hosts are unsteady, so each is shrunk towards the corpus by a
beta prior fitted to all hosts; a host with a high shrunk rate loses all of its
texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscrub.llm.text_arrays import (
    NEW_LINE,
    WHITE_SPACE,
    byte_table,
    hash_runs,
    mix64,
    repeats,
    runs,
    slices,
    sums_by_text,
    window_hashes,
)
from clickscrub.session import ensure_checkpoint_dir

SYMBOLS = byte_table(b"#*$%&|<>")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _within_text(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return mix64(hashes ^ mix64(rows + 1))


def count_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five counts of each text, in the order of ``COUNT_COLUMNS``."""
    texts = len(offsets) - 1
    starts, ends, rows = runs(data, offsets, WHITE_SPACE)
    characters = ((data & 0xC0) != 0x80) & ~WHITE_SPACE[data]

    windows, first = window_hashes(hash_runs(data, starts, ends), rows, 3)
    twice, _ = repeats(_within_text(windows, rows[first]))
    repeated = np.zeros(len(starts), bool)
    for i in range(3):
        repeated[first[twice] + i] = True

    line_starts, line_ends, line_rows = runs(data, offsets, NEW_LINE)
    words_before = np.searchsorted(starts, np.stack([line_starts, line_ends]))
    worded = words_before[0] < words_before[1]
    _, again = repeats(_within_text(hash_runs(data, line_starts, line_ends), line_rows)[worded])
    return [
        np.bincount(rows, minlength=texts),
        sums_by_text(characters, offsets),
        sums_by_text(SYMBOLS[data], offsets),
        np.bincount(line_rows[worded][again], minlength=texts),
        np.bincount(rows[repeated], minlength=texts),
    ]


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``doc_id, host`` and the five counts of every row; a null text has zeros.

    Words are runs of characters other than ASCII white space.  ``word_chars``
    counts the characters in them, ``n_dup_lines`` the lines that equal an
    earlier line of the text and hold a word, ``n_repeat_words`` the words
    within three-word windows that the text has twice or more.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(2)):
                part = batch.slice(first, len(offsets) - 1)
                counts = [pa.array(values.astype(np.int64)) for values in count_features(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *counts], names=["doc_id", "host", *COUNT_COLUMNS]
                )

    chosen = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(host_col).cast("string").alias("host"),
        F.col(text_col).alias("text"),
    )
    return chosen.mapInArrow(count, "doc_id bigint, host string, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS))


def host_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and weight, in texts, of the beta distribution that hosts draw their failure rates from.

    ``hosts`` has ``texts`` and ``failed`` of each host.  Rates of small hosts
    differ by chance alone, so the spread of the observed rates says too much.
    How often two texts of one host both fail does not depend on its size: on
    average it is the mean square of the true rates.  Every host with two texts
    or more counts once.
    """
    rate = F.col("failed") / F.col("texts")
    both = rate * (F.col("failed") - 1) / (F.col("texts") - 1)
    mean, square = hosts.where("texts > 1").agg(F.avg(rate), F.avg(both)).first()
    if mean is None:
        # Single texts tell nothing about how hosts differ.
        return hosts.agg(F.coalesce(F.avg(rate), F.lit(0.0))).first()[0], 1.0
    # At least one text's weight, and finite if hosts differ by no more than chance.
    return mean, max(1.0, mean * (1 - mean) / max(square - mean * mean, 1e-6) - 1)


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """``host, host_failure_rate``: each host's share of rows with ``base_failed``, shrunk by a beta prior."""
    hosts = (
        judged.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum(F.col("base_failed").cast("bigint")).alias("failed"))
    )
    mean, weight = host_prior(hosts)
    return hosts.select("host", ((F.col("failed") + mean * weight) / (F.col("texts") + weight)).alias("host_failure_rate"))


def judge_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Counts and verdicts of every row of ``docs``.

    ``base_failed`` is the text's own verdict.  ``kept`` is false for failed
    texts and for all texts of a host whose shrunk failure rate is above the
    limit.  Texts without a host are judged on their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    judged = (
        text_counts(docs, id_col, text_col, host_col)
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
        .checkpoint()
    )
    good_host = F.coalesce(F.col("host_failure_rate") <= max_host_failure_rate, F.lit(True))
    return judged.join(host_failure_rates(judged), "host", "left").select(
        "doc_id", *COUNT_COLUMNS, "base_failed", (~F.col("base_failed") & good_host).alias("kept"), "host_failure_rate"
    )
