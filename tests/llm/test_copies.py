"""Exact and near copies against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from clickscrub.llm import jaccard_join
from clickscrub.llm.exact_dedup import CuckooFilter, find_copies, text_digests, update_index
from clickscrub.llm.jaccard_join import link_texts
from tests.llm.conftest import ODD_TEXTS, documents


def lowered(text):
    return (text or "").encode().lower()


def test_equal_texts_share_the_largest_id(odd_docs):
    groups = defaultdict(list)
    for row in odd_docs.collect():
        groups[lowered(row.text)].append(row.doc_id)
    found = find_copies(odd_docs).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    for row in found:
        text = lowered(ODD_TEXTS[row.doc_id])
        assert row.keep_id == max(groups[text]) and row.kept == (row.doc_id == row.keep_id)
        assert row.group_size == len(groups[text])
        assert row.text_sha256 == hashlib.sha256(text).hexdigest()


def test_no_documents(no_docs):
    assert find_copies(no_docs).count() == 0
    assert link_texts(no_docs).count() == 0


def test_index_takes_new_documents_and_forgets_withdrawn_texts(spark):
    index = update_index(text_digests(documents(spark, ["a", "b", "A"])))
    assert sorted((r.keep_id, r.copies) for r in index.collect()) == [(1, 1), (2, 2)]
    withdrawn = text_digests(documents(spark, ["a"])).select("digest")
    later = update_index(text_digests(documents(spark, ["b", "a"], first_id=10)), index, withdrawn)
    assert sorted((r.keep_id, r.copies) for r in later.collect()) == [(10, 2), (11, 1)]


def test_cuckoo_filter_inserts_deletes_and_fills_up():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(400)]
    small = CuckooFilter(64)
    taken = [d for d in digests[:150] if small.insert(d)]
    assert len(taken) == 150 and all(d in small for d in taken)
    for digest in taken[:75]:
        small.delete(digest)
    assert all(d in small for d in taken[75:])
    assert sum(d in small for d in taken[:75]) < 10
    assert not all(small.insert(d) for d in digests[150:])


def brute_force_components(texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text).decode())
        grams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        sets.append(set(grams or ([tuple(words)] if words else [])))
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_copies_match_brute_force(spark):
    """Chains of texts that drift apart: neighbours are similar, the ends are not."""
    rng = random.Random(5)
    texts = list(ODD_TEXTS[:9])
    for length in (12, 60, 300):
        for _ in range(4):
            words = [f"w{rng.randrange(5000)}" for _ in range(length)]
            for _ in range(12):
                texts.append(" ".join(words))
                words[rng.randrange(length)] = f"w{rng.randrange(5000)}"
    docs = documents(spark, texts).repartition(4)
    for size, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_texts(docs, size, percent).collect()}
        assert [found[i] for i in range(len(texts))] == brute_force_components(texts, size, percent)


@pytest.mark.parametrize("own_words", [12, 40])
def test_pages_of_one_template_match_brute_force(spark, monkeypatch, own_words):
    """Pages that mostly share a template; a few are near copies of each other."""
    monkeypatch.setattr(jaccard_join, "CROWDED_TILE", 4)
    rng = random.Random(own_words)
    template = [f"t{i}" for i in range(300)]
    texts = []
    for page in range(60):
        words = template + [f"w{rng.randrange(10**6)}" for _ in range(own_words)]
        texts.append(" ".join(words))
        if page % 6 == 0:
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    for size, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_texts(documents(spark, texts), size, percent).collect()}
        assert [found[i] for i in range(len(texts))] == brute_force_components(texts, size, percent)


def test_divided_tiles_do_not_grow_with_the_tiles_a_page_comes_from(spark):
    """Each page is dealt once by its first n-grams, and similar pages still meet."""
    pages = [" ".join([*(f"t{i}" for i in range(90)), *(f"own{page // 2}x{i}" for i in range(10 + page % 2))]) for page in range(20)]
    members = [(tile, page, page, tile % 5) for tile in range(30) for page in range(20)]
    crowded = spark.createDataFrame(members, "tile bigint, doc_id bigint, component bigint, b bigint")
    rows = jaccard_join.divide_tiles(crowded, documents(spark, pages), 3, 90).collect()
    tiles = defaultdict(set)
    for row in rows:
        tiles[row.doc_id].add(row.tile)
    assert len(rows) <= 20 * (99 // 10 + 1)
    assert all(tiles[page] & tiles[page + 1] for page in range(0, 20, 2))
    assert not tiles[0] & tiles[2]


def test_odd_rows_are_all_returned(odd_docs):
    found = link_texts(odd_docs).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].component_id for i in range(5)] == list(range(5))
    assert by_id[6].component_id == 5 and by_id[10].component_id == 9


def test_small_tables_between_steps_take_few_files(spark):
    """Each file can cost an executor a process of its own."""
    conf = {"spark.sql.shuffle.partitions": "96", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        texts = spark.createDataFrame([(i, f"text number {i}") for i in range(500)], "doc_id bigint, text string")
        sets = jaccard_join.stored_sets(texts.select("doc_id"), texts, words_per_shingle=2)
        assert sets.count() == 500
        assert sets.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism < 96
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
