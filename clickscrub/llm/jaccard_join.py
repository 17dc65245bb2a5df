"""Link texts whose sets of word n-grams have a high Jaccard similarity, and group linked texts.

Texts with equal sets are taken together first.  The others meet in tiles: a
tile holds sets of one size band, as sets of too different sizes cannot be
similar, that also share a bucket of min-hashes.  Within a tile, hashed bitmap
signatures bound the overlap of two sets from above; only pairs that pass are
compared exactly, by their sorted arrays.

A tile is first compared with its smallest member alone, which links groups of
many copies with one comparison each.  Members that are not in one component
after that are compared with one more member, another one in each tile.  Only
what is still apart then is compared with all of the others, so no pair of a tile
that could still join two components is left out.

Pages made from one template can fill a tile without being similar enough.
Crowded tiles are therefore divided by the n-grams of their members, rare ones
first: similar sets share one of the first few.
"""

from __future__ import annotations

import functools
import hashlib
import math
import operator
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscrub.llm.text_arrays import (
    WHITE_SPACE,
    hash_runs,
    lower_ascii,
    mix64,
    runs,
    slices,
    window_hashes,
)
from clickscrub.operators.graph import connected_components
from clickscrub.session import checkpoint_in_few_files, ensure_checkpoint_dir

# Min-hashes that must agree for two sets to share a bucket.
BUCKET_HASHES = 5
# Chance that two sets at exactly the wanted similarity share none of their buckets.
MISS_CHANCE = 1e-8
SIGNATURE_WORDS = 16
HASHES_AT_ONCE = 4096
# Members from which it costs less to divide a tile than to compare all of them.
CROWDED_TILE = 64
# Slots that n-grams of crowded tiles are counted in; those that share one only blur the order from rare to frequent.
COUNT_SLOTS = 1 << 18


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words_per_shingle: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, with A-Z lower-cased.

    A text of fewer words is one n-gram; a text without words has none.
    """
    data = lower_ascii(data)
    starts, ends, rows = runs(data, offsets, WHITE_SPACE)
    words = hash_runs(data, starts, ends)
    shingles, first = window_hashes(words, rows, words_per_shingle)
    edges = np.searchsorted(rows[first], np.arange(len(offsets)))
    word_edges = np.searchsorted(rows, np.arange(len(offsets)))
    found = []
    for row in range(len(offsets) - 1):
        if edges[row] < edges[row + 1]:
            found.append(np.unique(shingles[edges[row] : edges[row + 1]]))
        else:
            short = words[word_edges[row] : word_edges[row + 1]]
            found.append(window_hashes(short, np.zeros(len(short)), max(1, len(short)))[0])
    return found


def signature(shingles: np.ndarray) -> np.ndarray:
    """Bits that flip with every n-gram hashed to them: two sets differ in at least as many n-grams as bits."""
    bits = np.bincount((shingles % np.uint64(64 * SIGNATURE_WORDS)).astype(np.int64), minlength=64 * SIGNATURE_WORDS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


class Tiles:
    """The tiles in which a set meets those it may be similar to."""

    def __init__(self, percent: int):
        self.percent = percent
        agree = (percent / 100) ** BUCKET_HASHES
        self.buckets = math.ceil(math.log(MISS_CHANCE) / math.log(1 - agree))
        seeds = mix64(np.arange(1, 2 * self.buckets * BUCKET_HASHES + 1))
        flips, factors = (seeds >> np.uint64(32)).astype(np.uint32).reshape(2, -1, 1)
        self.flips, self.factors = flips, factors | np.uint32(1)

    def size_bands(self, size: int) -> list[int]:
        """Bands by powers of two; a set close below the next power meets the sets of both."""
        band = size.bit_length()
        return [band, band + 1] if 100 * size >= self.percent * (1 << band) else [band]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of the tiles of one set; small sets, which only equal sets can be similar to, need none."""
        if len(shingles) * (100 - self.percent) < self.percent:
            return np.zeros(0, np.int64)
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        smallest = np.full(len(self.factors), np.uint32(0xFFFFFFFF))
        for first in range(0, len(high), HASHES_AT_ONCE):
            some = (high[None, first : first + HASHES_AT_ONCE] ^ self.flips) * self.factors
            np.minimum(smallest, some.min(axis=1), out=smallest)
        key = np.arange(self.buckets, dtype=np.uint64)
        for hashes in smallest.reshape(self.buckets, BUCKET_HASHES).T:
            key = mix64(key + hashes)
        return np.concatenate([mix64(key ^ np.uint64(band)) for band in self.size_bands(len(shingles))]).view(np.int64)


def _text_columns(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))


def describe_sets(texts: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, digest, signature, tiles`` of every text; the digest is null for empty sets."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = Tiles(percent)
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                sets = shingle_sets(data, offsets, words_per_shingle)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array([signature(s) for s in sets], pa.list_(pa.int64())),
                        pa.array([tiles.keys(s) for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "digest", "signature", "tiles"],
                )

    return texts.mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>, tiles array<bigint>"
    )


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and signatures of two sets allow the wanted similarity."""
    sizes = [F.col(f"{side}.n_shingles") for side in (a, b)]
    differing = functools.reduce(
        operator.add,
        (
            F.bit_count(F.col(f"{a}.signature")[i].bitwiseXOR(F.col(f"{b}.signature")[i]))
            for i in range(SIGNATURE_WORDS)
        ),
    )
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (
        (100 + percent) * differing <= (100 - percent) * (sizes[0] + sizes[1])
    )


def stored_sets(ids: DataFrame, texts: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id, shingles`` of the texts whose id is in ``ids``: the sorted n-gram hashes as bytes."""

    def arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                sets = [s.tobytes() for s in shingle_sets(data, offsets, words_per_shingle)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], names=["doc_id", "shingles"]
                )

    return checkpoint_in_few_files(
        texts.join(ids.distinct(), "doc_id", "left_semi")
        .select("doc_id", "text")
        .mapInArrow(arrays, "doc_id bigint, shingles binary")
        .dropDuplicates(["doc_id"])
    )


def with_sets(pairs: DataFrame, texts: DataFrame, words_per_shingle: int) -> DataFrame:
    """``pairs`` of document ids ``a, b`` with the n-gram hashes of both, ``left`` and ``right``."""
    sets = stored_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), texts, words_per_shingle)
    return pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"
    )


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which values of ``left`` are in ``right``; both are sorted."""
    return right[np.minimum(np.searchsorted(right, left), len(right) - 1)] == left


def _arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted n-gram hashes of each row."""
    return (np.frombuffer(row.as_buffer(), np.uint64) for row in column)


def exact_links(pairs: DataFrame, texts: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of document ids whose sets are similar, by intersecting their sorted arrays."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(_arrays(batch.column("left")), _arrays(batch.column("right"))):
                shared = int(_shared(left, right).sum())
                linked.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (
        with_sets(pairs, texts, words_per_shingle)
        .select("a", "b", "left", "right")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many of the stored ``sets`` have an n-gram, summed over those that share one of ``COUNT_SLOTS`` slots."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for shingles in _arrays(batch.column("shingles")):
                np.add.at(counts, shingles % np.uint64(COUNT_SLOTS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "sets"])

    counts = np.zeros(COUNT_SLOTS, np.int64)
    found = sets.mapInArrow(count, "slot bigint, sets bigint").groupBy("slot").agg(F.sum("sets").alias("sets")).toArrow()
    counts[found["slot"].to_numpy()] = found["sets"].to_numpy()
    return counts


def divide_tiles(members: DataFrame, texts: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Smaller tiles, ``tile, doc_id, component``, in which all similar ``members`` of a tile still meet.

    The n-grams of all members are put in one order, rare ones first.  Sets that
    differ in few n-grams cannot differ in all of the first ones, one more than they
    may differ in.  What a template adds to every page comes last, so pages that
    share nothing else do not meet.
    """
    documents = members.select("doc_id", "component").distinct()
    sets = stored_sets(documents.select("doc_id"), texts, words_per_shingle)
    counts = shingle_counts(sets)

    def first_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for own in _arrays(batch.column("shingles")):
                needed = len(own) + percent * -len(own) // 100 + 1
                order = np.argsort(counts[own % np.uint64(COUNT_SLOTS)], kind="stable")
                keys.append(own[order[:needed]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("component"), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "component", "tiles"],
            )

    return checkpoint_in_few_files(
        sets.join(documents, "doc_id")
        .select("doc_id", "component", "shingles")
        .mapInArrow(first_shingles, "doc_id bigint, component bigint, tiles array<bigint>")
        .select(F.explode("tiles").alias("tile"), "doc_id", "component")
    )


def link_texts(
    docs: DataFrame,
    words_per_shingle: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    Two texts are linked when their n-gram sets have a Jaccard similarity of at
    least ``percent`` / 100.  ``component_id`` is the smallest id that links
    lead to.  Null texts and texts without words are linked with nothing.
    Of rows that repeat an id, each is returned; they should hold the same text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = _text_columns(docs, id_col, text_col)
    described = checkpoint_in_few_files(describe_sets(texts, words_per_shingle, percent))
    same = checkpoint_in_few_files(
        described.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    )
    sets = (
        described.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "n_shingles", "signature", "tiles")
    )
    members = sets.select("doc_id", F.explode("tiles").alias("tile"))
    crowded = members.groupBy("tile").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    members = checkpoint_in_few_files(members.join(crowded.select("tile", "b"), "tile"))
    sizes = sets.select("doc_id", "n_shingles", "signature")
    pairs = _possible_pairs(members.where("doc_id != b").select(F.col("doc_id").alias("a"), "b"), sizes, percent)
    links = checkpoint_in_few_files(exact_links(pairs, texts, words_per_shingle, percent))

    members = _in_open_tiles(members.select("tile", "doc_id"), links)
    other = F.min_by(F.struct("doc_id", "component"), F.xxhash64("tile", "doc_id")).alias("other")
    apart = members.join(members.groupBy("tile").agg(other), "tile").where(F.col("component") != F.col("other.component"))
    more = _possible_pairs(
        apart.select(F.greatest("doc_id", "other.doc_id").alias("a"), F.least("doc_id", "other.doc_id").alias("b")), sizes, percent
    )
    links = checkpoint_in_few_files(links.unionByName(exact_links(more, texts, words_per_shingle, percent)))

    members = _in_open_tiles(members.select("tile", "doc_id"), links)
    tried = pairs.unionByName(more)
    links = links.unionByName(_links_across(members, tried, sizes, texts, words_per_shingle, percent))
    components = connected_components(links)

    first_ids = same.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component")
    )
    return described.join(first_ids, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _possible_pairs(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` of document ids ``a, b`` that may be similar."""
    return checkpoint_in_few_files(
        pairs.distinct()
        .join(sizes.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(sizes.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(may_link("x", "y", percent))
        .select("a", "b")
    )


def _of_several_components(members: DataFrame) -> DataFrame:
    """The rows of tiles that hold several components, with the smallest (``main``) and the number of ``members``."""
    tiles = members.groupBy("tile").agg(
        F.min("component").alias("main"), F.max("component").alias("last"), F.count(F.lit(1)).alias("members")
    )
    return members.join(tiles.where("main < last").drop("last"), "tile")


def _in_open_tiles(members: DataFrame, links: DataFrame) -> DataFrame:
    """The rows ``tile, doc_id`` of tiles that ``links`` leave in several components, with these."""
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    known = members.join(components, "doc_id", "left").select(
        "tile", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    return checkpoint_in_few_files(_of_several_components(known))


def _links_across(
    members: DataFrame, tried: DataFrame, sizes: DataFrame, texts: DataFrame, words_per_shingle: int, percent: int
) -> DataFrame:
    """The links that are still missing between the components of a tile; pairs in ``tried`` are known."""
    crowded = members.where(F.col("members") >= CROWDED_TILE)
    if not crowded.isEmpty():
        divided = _of_several_components(divide_tiles(crowded, texts, words_per_shingle, percent))
        members = members.where(F.col("members") < CROWDED_TILE).unionByName(divided)
    members = checkpoint_in_few_files(members.join(sizes, "doc_id"))
    outsiders = members.where("component != main")
    pairs = checkpoint_in_few_files(
        outsiders.alias("x")
        .join(
            members.alias("y"),
            (F.col("x.tile") == F.col("y.tile"))
            & (F.col("x.component") > F.col("y.component"))
            & may_link("x", "y", percent),
        )
        .select(
            F.greatest("x.doc_id", "y.doc_id").alias("a"),
            F.least("x.doc_id", "y.doc_id").alias("b"),
        )
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    return checkpoint_in_few_files(exact_links(pairs, texts, words_per_shingle, percent))
