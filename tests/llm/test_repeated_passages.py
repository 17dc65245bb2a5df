"""Removal of repeated passages against a version that looks up every passage."""

from __future__ import annotations

import random

import pytest

from clickscrub.llm import repeated_passages


def look_up_all(rows, size):
    """Expected rows: each passage's smallest document id decides whether its bytes go."""
    texts = [(float("inf") if i is None else i, i, (text or "").encode()) for i, text in rows]
    first = {}
    for order, _, data in texts:
        for at in range(len(data) - size + 1):
            key = data[at : at + size]
            first[key] = min(first.get(key, order), order)
    out = []
    for order, i, data in texts:
        gone = [False] * len(data)
        for at in range(len(data) - size + 1):
            if first[data[at : at + size]] < order:
                gone[at : at + size] = [True] * size
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out.append((i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, *r[1:]))


def random_rows(seed):
    """Made-up texts that share passages, with null texts and null and repeated ids."""
    rng = random.Random(seed)
    shared = ["".join(rng.choices("abcdé ", k=rng.randint(20, 200))) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [rng.choice(shared)[rng.randint(0, 30) :] + "".join(rng.choices("xyzw", k=rng.randint(0, 40))) for _ in range(4)]
        text = "".join(parts[: rng.randint(0, 4)])
        rows.append((rng.choice([None, i, i, i, i, 7]), rng.choice([text, text, text, None, "a" * rng.randint(0, 300)])))
    return rows


@pytest.mark.parametrize(
    ("frequent", "bucket_bytes", "sorted_bytes"), [(20_000, 8 << 20, 1 << 21), (3, 3000, 1 << 12)], ids=["usual", "tiny_groups"]
)
def test_equals_lookup_of_every_passage(spark, monkeypatch, frequent, bucket_bytes, sorted_bytes):
    monkeypatch.setattr(repeated_passages, "FREQUENT_PIECES", frequent)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", sorted_bytes)
    rows = random_rows(frequent)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = [(*r[:4], bytes(r[4])) for r in repeated_passages.remove_repeats(docs).collect()]
    assert ordered(found) == ordered(look_up_all(rows, 50))


def test_odd_documents(odd_docs):
    found = repeated_passages.remove_repeats(odd_docs).collect()
    assert len(found) == odd_docs.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[0].n_bytes == by_id[1].n_bytes == 0
    assert by_id[9].n_removed == 0 and by_id[10].kept == b""
    assert by_id[8].n_removed == 0  # repeats within one text stay


def test_no_documents(no_docs):
    assert repeated_passages.remove_repeats(no_docs).collect() == []
