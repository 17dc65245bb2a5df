"""Token counts, piece ids and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickscrub.llm.packing import best_fit_sweeps, pack
from clickscrub.llm.piece_codec import PieceModel, decode, encode
from clickscrub.llm.token_counts import count_tokens
from tests.llm.conftest import ODD_TEXTS


def test_counts_match_the_library(odd_docs, piece_model):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    found = count_tokens(odd_docs, piece_model, limit=5).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    for row in found:
        text = ODD_TEXTS[row.doc_id] or ""
        tokens = len(model.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 5)


def test_pieces_match_the_library_and_decode_to_the_text(odd_docs, piece_model):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    tokens = encode(odd_docs, piece_model)
    assert tokens.columns == [*odd_docs.columns, "ids"]
    for row in decode(tokens, piece_model).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == model.encode(text)
        assert row.decoded == text.replace("▁", " ")


def test_pieces_of_random_strings_match_the_library(piece_model):
    """Few letters make many ways to cut a word; long words and unknown characters are mixed in."""
    rng = random.Random(8)
    letters = ["e", "t", "th", "in", "er", "é", "京", "😀", "\x07", "1", ".", "ing", "A"]
    words = ["".join(rng.choices(letters, k=rng.choice([1, 3, 8, 30, 200]))) for _ in range(3_000)]
    model = PieceModel(piece_model)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    for word, ids in zip(words, model.encode_words(words)):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(word), word


def test_words_with_unknown_characters_are_written_alone(piece_model):
    """Work on one word must not grow with the words that come after it."""
    written = []

    class Recorded(PieceModel):
        def _with_bytes(self, text, ids):
            written.append(len(text))
            return super()._with_bytes(text, ids)

    words = [f"\x07{i}" for i in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    found = [np.frombuffer(ids, np.int32).tolist() for ids in Recorded(piece_model).encode_words(words)]
    assert found == library.encode(words)
    assert sum(written) <= sum(len(word) + 1 for word in words)


def test_no_documents(no_docs, piece_model, tokenizer_dir):
    assert count_tokens(no_docs, piece_model).count() == 0
    assert decode(encode(no_docs, piece_model), piece_model).count() == 0
    assert pack(no_docs, 64, tokenizer_dir).count() == 0


@pytest.mark.parametrize("capacity", [64, 2048])
def test_sequences_hold_every_token_once(odd_docs, tokenizer_dir, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack(odd_docs.dropDuplicates(["doc_id"]), capacity, tokenizer_dir).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert set(pieces) == set(range(len(ODD_TEXTS)))
    for doc_id, rows in pieces.items():
        ids = tokenizer.encode(ODD_TEXTS[doc_id] or "", add_special_tokens=False).ids + [0]
        start = 0
        for number, row in enumerate(sorted(rows, key=lambda r: r.piece)):
            part = ids[start : start + row.length]
            assert (row.piece, row.start) == (number, start)
            assert row.length == capacity or number == 0
            assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            start += row.length
        assert start == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_sweeps_fill_gaps_before_opening_sequences():
    placed = best_fit_sweeps({6: 3, 4: 2, 2: 2}, 10)
    # Three sequences of 6; two take a 4, the third both pieces of 2.
    assert placed[:, 1].max() == 2 and sorted(placed[:, 2]) == [0, 6, 6, 8]
