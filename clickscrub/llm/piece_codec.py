"""Encode texts as the pieces of a SentencePiece BPE model, and decode them, by suffix-array matching.

The distinct new words of a batch are joined into one text and indexed by a
suffix array.  A binary search per piece finds the range of its occurrences;
each occurrence is an edge from its first character to the one after its last.
The edges are relaxed from left to right, all words at once: for every
position only one last piece agrees with the model's merge order, namely the
one that can stand next to the piece before it.

Results are the library's own ids.  Each worker keeps the ids of words it has
seen, as no piece spans a space between words.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscrub.llm.token_counts import spaced_words
from clickscrub.llm.word_values import WordValues

SPACE = "▁"
# Stands between words; no piece holds one.
SEPARATOR = "\n"
TEXTS_AT_ONCE = 500
# New words are indexed in runs of about so many characters, as an index takes some hundred bytes for each.
CHARACTERS_AT_ONCE = 200_000
# Remembered pairs of pieces, about 150 bytes each.
MOST_NEIGHBOURS = 300_000
# Pairs whose answer is found without a look into the memory above, as a power of two.
_ANSWER_BITS = 20
# Characters of a word that are relaxed together with those of other words.
STEPS_TOGETHER = 64
# Bytes of a suffix-array key for each character.
_CODE_BYTES = 2


def written_pieces(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id stands for in a text, in UTF-8; nothing for special ids."""
    ids = range(model.get_piece_size())
    return [
        bytes([int(piece[3:5], 16)])
        if model.is_byte(i)
        else b""
        if model.is_control(i) or model.is_unknown(i)
        else piece.replace(SPACE, " ").encode()
        for i, piece in zip(ids, map(model.id_to_piece, ids))
    ]


class PieceModel:
    """Pieces of a BPE model with their merge order."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.rank = {self.pieces[i]: -model.get_score(i) for i in ids if i not in special}

        # Two more ids: the start of a word, and a character that is no piece.
        self.BEGIN, self.UNKNOWN = len(self.pieces), len(self.pieces) + 1
        self.lengths = np.array([*map(len, self.pieces), 0, 1])
        self.neighbours: dict[int, bool] = {}
        self.answered = np.full(1 << _ANSWER_BITS, -1)
        self.answers = np.zeros(1 << _ANSWER_BITS, bool)

        self.searched_ids = np.array([i for i in ids if i not in special])
        searched = [self.pieces[i] for i in self.searched_ids]
        self.alphabet = np.unique([ord(c) for piece in searched for c in piece])
        self.longest = max(map(len, searched))
        width = _CODE_BYTES * self.longest
        keys = np.array([self._codes(piece).tobytes() for piece in searched], f"S{width}")
        in_order = np.argsort(keys)
        self.searched_ids, self.lowest_keys = self.searched_ids[in_order], keys[in_order]
        self.highest_keys = np.array([key.ljust(width, b"\xff") for key in self.lowest_keys.tolist()], f"S{width}")

    def _codes(self, text: str) -> np.ndarray:
        """Two non-zero bytes per character, in one order for pieces and texts; unknown characters share the last code."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        places = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[places] == points, places, len(self.alphabet))
        return np.stack([codes // 254 + 1, codes % 254 + 1], axis=1).astype(np.uint8)

    def _suffix_order(self, codes: np.ndarray) -> np.ndarray:
        """Positions by the characters from there on, as many as the longest piece has.

        Ranks by the first four characters are joined in pairs to ranks by eight, sixteen and so on.
        """
        characters = np.concatenate([codes[:, 0] * np.uint64(256) + codes[:, 1], np.zeros(3, np.uint64)])
        keys = np.zeros(len(codes), np.uint64)
        for i in range(4):
            keys = keys << np.uint64(16) | characters[i : i + len(codes)]
        order, known = np.argsort(keys), 4
        while known < self.longest:
            keys = keys[order]
            ranks = np.zeros(len(codes) + known, np.uint64)
            ranks[order] = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))
            keys = ranks[: len(codes)] << np.uint64(32) | ranks[known:]
            order, known = np.argsort(keys), 2 * known
        return order

    def occurrences(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every piece in ``text``: starts and ids.

        A character that is no piece counts as an occurrence of ``UNKNOWN``.
        """
        codes = self._codes(text)
        width = _CODE_BYTES * self.longest
        padded = np.concatenate([codes.ravel(), np.zeros(width, np.uint8)])
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[: _CODE_BYTES * len(text) : _CODE_BYTES]
        keys = np.ascontiguousarray(suffixes).view(f"S{width}").ravel()
        order = self._suffix_order(codes)
        keys = keys[order]
        first = np.searchsorted(keys, self.lowest_keys, side="left")
        counts = np.searchsorted(keys, self.highest_keys, side="right") - first
        found = np.repeat(np.arange(len(counts)), counts)
        starts = order[np.arange(len(found)) + np.repeat(first - np.cumsum(counts) + counts, counts)]
        pieces = self.searched_ids[found]
        single = np.zeros(len(text), bool)
        single[starts[self.lengths[pieces] == 1]] = True
        unknown = np.flatnonzero(~single)
        return np.concatenate([starts, unknown]), np.concatenate([pieces, np.full(len(unknown), self.UNKNOWN)])

    @functools.cache
    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that the merge order joins last to make ``piece``; None if it is never made so."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, math.inf) for a, b in itertools.pairwise(parts)]
            best = min(ranks)
            if best == math.inf:
                return None
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) if len(parts) == 2 else None

    @functools.cache
    def edge_parts(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one end of ``piece`` while it is made, each with the rank of the merge that ends it."""
        parts, until = [], math.inf
        while piece:
            parts.append((piece, until))
            until = self.rank.get(piece, math.inf)
            merge = self.last_merge(piece) if len(piece) > 1 else None
            piece = merge[side] if merge else ""
        return parts

    def can_adjoin(self, left: int, right: int) -> bool:
        """True if the merge order makes both pieces without ever joining them across their border."""
        if right == self.UNKNOWN:
            return True
        right = self.pieces[right]
        if len(right) > 1 and not self.last_merge(right):
            return False
        if left in (self.BEGIN, self.UNKNOWN):
            return True
        starts = self.edge_parts(right, 0)
        for a, a_until in self.edge_parts(self.pieces[left], 1):
            for b, b_until in starts:
                if (rank := self.rank.get(a + b)) is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word after one space, as 32-bit integers."""
        run, characters = [], 0
        for word in words:
            run.append(word)
            characters += len(word)
            if characters >= CHARACTERS_AT_ONCE:
                yield from self._encode_run(run)
                run, characters = [], 0
        if run:
            yield from self._encode_run(run)

    def fitting(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """:meth:`can_adjoin` of many pairs; a table holds the latest answers."""
        many = len(self.lengths)
        pairs = lefts * many + rights
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _ANSWER_BITS)).astype(np.int64)
        fits = self.answers[slots]
        missing = np.flatnonzero(self.answered[slots] != pairs)
        if len(missing):
            if len(self.neighbours) > MOST_NEIGHBOURS:
                self.neighbours.clear()
            asked, places = np.unique(pairs[missing], return_inverse=True)
            found = []
            for pair in asked.tolist():
                if (answer := self.neighbours.get(pair)) is None:
                    answer = self.neighbours[pair] = self.can_adjoin(*divmod(pair, many))
                found.append(answer)
            fits[missing] = np.array(found)[places]
            self.answered[slots[missing]], self.answers[slots[missing]] = pairs[missing], fits[missing]
        return fits

    def _encode_run(self, words: list[str]) -> list[bytes]:
        words = [SPACE + word.replace(" ", SPACE) for word in words]
        sizes = np.array([len(word) + 1 for word in words])
        begins = np.cumsum(sizes) - sizes
        text = "".join(word + SEPARATOR for word in words)
        starts, pieces = self.occurrences(text)
        # A separator leads nowhere, so every word begins afresh.
        inside = np.ones(len(text), bool)
        inside[begins + sizes - 1] = False
        starts, pieces = starts[inside[starts]], pieces[inside[starts]]
        last = self._relax(starts, pieces, np.repeat(begins, sizes)[starts])

        # Walk back from the ends of all words at once and mark where the pieces on the way begin.
        chosen = np.full(len(text), -1, np.int32)
        walking, to = begins, begins + sizes - 1
        while len(to):
            piece = last[to]
            to = to - self.lengths[piece]
            chosen[to] = piece
            walking, to = walking[to > walking], to[to > walking]
        ids = chosen[chosen >= 0]
        ends = (ids.itemsize * np.cumsum(np.add.reduceat(chosen >= 0, begins, dtype=np.int64))).tolist()
        ids = ids.tobytes()
        encoded = [ids[a:b] for a, b in zip([0, *ends], ends)]
        places = np.flatnonzero(chosen == self.UNKNOWN)
        for i in np.unique(np.searchsorted(begins, places, side="right") - 1).tolist():
            encoded[i] = self._with_bytes(words[i], np.frombuffer(encoded[i], np.int32).tolist())
        return encoded

    def _relax(self, starts: np.ndarray, pieces: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The last piece at every position, from edges in any order; all words take the same step at a time."""
        ends = starts + self.lengths[pieces]
        last = np.full(int(ends.max(initial=0)) + 1, self.BEGIN)
        steps = starts - begins
        order = np.argsort(steps.astype(np.uint16) if steps.max(initial=0) < 1 << 16 else steps, kind="stable")
        borders = np.searchsorted(steps[order], np.arange(STEPS_TOGETHER + 1))
        for first, after in itertools.pairwise(borders.tolist()):
            edges = order[first:after]
            edges = edges[self.fitting(last[starts[edges]], pieces[edges])]
            last[ends[edges]] = pieces[edges]
        rest = order[borders[-1] :]
        rest = rest[np.argsort(starts[rest])]
        if len(rest):  # very long words go on alone
            fits = functools.cache(self.can_adjoin)
            reached = last.tolist()
            for start, end, piece in zip(starts[rest].tolist(), ends[rest].tolist(), pieces[rest].tolist()):
                if fits(reached[start], piece):
                    reached[end] = piece
            last = np.array(reached)
        return last

    def _with_bytes(self, text: str, ids: list[int]) -> bytes:
        """``ids`` of the word at the beginning of ``text`` with characters that are no piece written as bytes."""
        out, at = [], 0
        for piece in ids:
            out += [self.byte_ids[value] for value in text[at].encode()] if piece == self.UNKNOWN else [piece]
            at += self.lengths[piece]
        return np.array(out, np.int32).tobytes()


@functools.lru_cache(maxsize=2)
def _model(model_file: str) -> tuple[PieceModel, WordValues]:
    model = PieceModel(model_file)
    return model, WordValues(model.encode_words)


@functools.lru_cache(maxsize=2)
def _written(model_file: str) -> list[bytes]:
    return written_pieces(sentencepiece.SentencePieceProcessor(model_file=model_file))


def encode(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in ``ids_col``, replacing a column of that name.

    Null and empty texts have no ids.  ``model_file`` must be readable under
    the same path on every executor.
    """
    docs = docs.drop(ids_col)
    place = docs.columns.index(text_col)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, known = _model(model_file)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                words = [spaced_words(text or "") for text in batch.column(place).to_pylist()]
                known.learn(set().union(*words))
                ids = [b"".join(map(known.__getitem__, text)) for text in words]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                    names=[*batch.schema.names, ids_col],
                )

    return docs.mapInArrow(encode_batches, docs.withColumn(ids_col, F.lit(None).cast("array<int>")).schema)


def decode(tokens: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each row's ids in ``text_col``, replacing a column of that name; no ids give an empty text."""
    tokens = tokens.drop(text_col)
    place = tokens.columns.index(ids_col)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = _written(model_file)
        for batch in batches:
            texts = []
            for ids in batch.column(place):
                values = ids.values.to_numpy().tolist() if ids.is_valid else []
                texts.append(b"".join(map(written.__getitem__, values))[1:].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text_col]
            )

    return tokens.mapInArrow(decode_batches, tokens.withColumn(text_col, F.lit(None).cast("string")).schema)
