"""Count the tokens of whole texts as a SentencePiece model splits them, without shuffling any word.

No piece of such a model has a space after a letter, so a text's tokens are
the tokens of its space-separated words.  Lengths of frequent words come from
a small table that is broadcast; each Python worker encodes other words once
and caches their lengths.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscrub.llm.text_arrays import text_bytes
from clickscrub.llm.word_values import WordValues

# The table of frequent words only saves time, so it is drawn from a sample of about this many texts.
SAMPLE_TEXTS = 2_000
FREQUENT_WORDS = 20_000
# Words that one batch of the sample may report.
BATCH_WORDS = 5_000
TEXTS_AT_ONCE = 500

_SPACED = re.compile(" +[^ ]*")


def spaced_words(text: str) -> list[str]:
    """Cut a text into words whose tokens, one after the other, are the text's tokens.

    The model puts one space before every text it encodes; that space stands for
    the one before each word here.  More spaces belong to the word after them;
    an empty word is one space at the end of the text.
    """
    if not text:
        return []
    text = text.replace("▁", " ")
    words = text.split(" ")
    return [word[1:] for word in _SPACED.findall(" " + text)] if "" in words else words


@functools.lru_cache(maxsize=2)
def _lengths(model_file: str) -> WordValues:
    """Token counts of words, each after one space; the space alone is a token as well."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return WordValues(lambda words: (len(ids) or 1 for ids in model.encode(words, num_threads=1)))


def frequent_word_lengths(docs: DataFrame, model_file: str, text_col: str = "text") -> dict[str, int]:
    """Token counts of the words found most often in a sample of ``docs``."""

    def common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(word for text in batch.column(0).to_pylist() for word in spaced_words(text or ""))
            words = [(word, n) for word, n in found.most_common(BATCH_WORDS) if n > 1 and len(word) < 32]
            yield pa.RecordBatch.from_pylist(
                [{"word": word, "n": n} for word, n in words],
                schema=pa.schema([("word", pa.string()), ("n", pa.int64())]),
            )

    fraction = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))
    total: Counter = Counter()
    for row in docs.select(text_col).sample(fraction, seed=7).mapInArrow(common, "word string, n bigint").collect():
        total[row["word"]] += row["n"]
    words = [word for word, _ in total.most_common(FREQUENT_WORDS)]
    return dict(zip(words, _lengths(model_file).evaluate(words)))


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row, in UTF-8 bytes and tokens.

    ``over_limit`` marks texts of more than ``limit`` tokens.  Null and empty
    texts have none.  Repeated rows are counted each.  ``model_file`` must be
    readable under the same path on every executor.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_word_lengths(docs, model_file, text_col))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(model_file)
        lengths.keep_frequent(frequent.value)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                words = [spaced_words(text or "") for text in batch.column(1).to_pylist()]
                lengths.learn(set().union(*words))
                tokens = np.array([sum(map(lengths.__getitem__, text)) for text in words], np.int64)
                _, offsets = text_bytes(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    chosen = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
