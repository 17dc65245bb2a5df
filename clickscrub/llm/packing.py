"""Pack tokenised documents into as few fixed-length training sequences as best-fit finds.

A document's token ids end with a separator.  Documents longer than a sequence
are cut into full pieces, after a first piece that takes the remainder.

Packing is bulk-synchronous best-fit.  Pieces are range-sorted by length and
numbered.  Pieces of one length are interchangeable, and so are gaps of one
size, so a sweep matches whole runs of them: from the longest pieces down,
each run takes its successors among the gaps (the smallest that are large
enough), one piece per gap, by rank; then the gaps are updated and what is
left goes on to the next sweep, or opens new sequences.  The sweeps see one
count per length, at most ``capacity`` numbers whatever the corpus; the pieces
themselves find their places by rank in parallel.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickscrub.llm.word_values import WordValues
from clickscrub.operators.ranking import row_number_in_order
from clickscrub.session import ensure_checkpoint_dir

SEPARATOR_ID = 0
TEXTS_AT_ONCE = 500
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Left to the slower library: the special token, and characters outside these long-assigned
# blocks, where libraries may differ in what counts as a letter or a space.
_UNUSUAL = re.compile(
    "[^\t\n\r -~ -ԯ‐-‧぀-ヿ一-龥가-힣]|<\\|endoftext\\|>"
)
_SPACE_RUN = re.compile(r" \s")
_WORD_SPACE = re.compile(r" (?=\S)")


@functools.lru_cache(maxsize=2)
def _encoder(folder: str) -> tuple:
    """Functions that encode strings as bytes of little-endian 32-bit ids: one string, and cached ones after a space."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> bytes:
        ids = full.encode(text, add_special_tokens=False).ids if _UNUSUAL.search(text) else fast.encode_ordinary(text)
        return array("I", ids).tobytes()

    return encode, WordValues(lambda words: [encode(" " + word) for word in words])


def cut_at_spaces(text: str) -> list[str]:
    """Cut a text before spaces where the split pattern always starts a new token; drops those spaces."""
    return _WORD_SPACE.split(text) if _SPACE_RUN.search(text) else text.split(" ")


def cut_into_pieces(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of each piece: full ones, after a first piece with the remainder."""
    first = tokens % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, tokens, capacity))]


def token_pieces(
    docs: DataFrame, capacity: int, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of each document: its place among the document's ids, length and checksum."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, after_space = _encoder(tokenizer_dir)
        separator = array("I", [SEPARATOR_ID]).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                words = [cut_at_spaces(text or "") for text in batch.column(1).to_pylist()]
                after_space.learn({word for text in words for word in text[1:]})
                rows = []
                for doc_id, (first, *rest) in zip(batch.column(0).to_pylist(), words):
                    ids = b"".join([encode(first), *map(after_space.__getitem__, rest), separator])
                    for piece, (start, length) in enumerate(cut_into_pieces(len(ids) // 4, capacity)):
                        part = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, piece, start, length, zlib.crc32(part)))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    chosen = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(pieces, PIECE_SCHEMA)


def best_fit_sweeps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Match runs of equal pieces with runs of equal gaps.

    ``counts`` has the number of pieces of each length.  Pieces are ranked from
    0 by descending length.  Returns rows ``(first rank, first sequence,
    offset)``, by rank: from its first rank on, each piece goes to the next
    sequence, at that offset.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: first sequence, how many
    placed, rank, sequences = [], 0, 0
    for length in sorted(counts, reverse=True):
        waiting = counts[length]
        while waiting:
            size = next((size for size in range(length, capacity + 1) if gaps[size]), None)
            if size is None:
                opened = -(-waiting // (capacity // length))
                gaps[capacity].append((sequences, opened))
                sequences += opened
                continue
            first, many = gaps[size].pop()
            taken = min(many, waiting)
            placed.append((rank, first, capacity - size))
            gaps[size - length].append((first, taken))
            if taken < many:
                gaps[size].append((first + taken, many - taken))
            rank += taken
            waiting -= taken
    return np.array(placed, np.int64).reshape(-1, 3)


def pack(
    docs: DataFrame, capacity: int, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give every piece of every document a sequence and an offset in it.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and
    ``offset``.  Pieces fill a sequence from offset 0 without gaps between
    them.  A null or empty text is a separator alone.  Rows that repeat an id
    are packed each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, capacity, tokenizer_dir, id_col, text_col).checkpoint()
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = best_fit_sweeps(counts, capacity)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy() - 1
            first, sequence, offset = places[np.searchsorted(places[:, 0], rank, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + rank - first), pa.array(offset)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    ranked = row_number_in_order(pieces, [F.desc("length"), "doc_id", "piece"], name="rank", spread_ties=True)
    return ranked.mapInArrow(place, PIECE_SCHEMA + ", sequence_id bigint, offset bigint")
