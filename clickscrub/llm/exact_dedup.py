"""Exact deduplication over an index of live text digests, guarded by cuckoo filters.

Texts are equal when they are identical after lower-casing A-Z.  The index is
a table with one row per live text: its SHA-256 digest, the id of the document
that stays, and the number of copies.  It is spread over Spark partitions by
digest; each partition keeps a cuckoo filter in front of its entries.  Most
digests are new, and the filter says so at once; a hit is checked against the
stored entries, because filters have false positives.  A full filter is
rebuilt at twice the size from the stored digests.

Every task first merges its own copies, so a text that fills a third of the
corpus reaches its partition as one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscrub.llm.text_arrays import text_bytes
from clickscrub.session import ensure_checkpoint_dir

SLOTS = 4
MAX_MOVES = 200
INDEX_SCHEMA = "digest binary, keep_id bigint, copies bigint"

_LIVE, _WITHDRAWN, _NEW = 0, 1, 2


class CuckooFilter:
    """Approximate set of digests with deletion: 16-bit fingerprints in buckets of four slots.

    ``insert`` returns False when no free slot can be made; the caller then
    builds a larger filter from its stored digests.
    """

    def __init__(self, buckets: int = 1 << 10):
        self.buckets = buckets
        self.slots: list[list[int]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") % self.buckets
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % self.buckets)

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return mark in self.slots[first] or mark in self.slots[second]

    def insert(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        bucket = first if len(self.slots[first]) <= len(self.slots[second]) else second
        for move in range(MAX_MOVES):
            marks = self.slots[bucket]
            if len(marks) < SLOTS:
                marks.append(mark)
                return True
            mark, marks[move % SLOTS] = marks[move % SLOTS], mark
            bucket = self._other(bucket, mark)
        return False

    def delete(self, digest: bytes) -> None:
        """Forget one digest that was inserted before."""
        mark, first, second = self._places(digest)
        self.slots[first if mark in self.slots[first] else second].remove(mark)


class LiveDigests:
    """The entries of one index partition behind their cuckoo filter."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.entries: dict[bytes, tuple[int, int]] = {}

    def add(self, digest: bytes, keep_id: int, copies: int) -> None:
        known = self.entries.get(digest) if digest in self.filter else None
        if known:
            self.entries[digest] = (max(known[0], keep_id), known[1] + copies)
            return
        self.entries[digest] = (keep_id, copies)
        if not self.filter.insert(digest):
            self._grow()

    def withdraw(self, digest: bytes) -> None:
        if digest in self.filter and self.entries.pop(digest, None):
            self.filter.delete(digest)

    def _grow(self) -> None:
        size = self.filter.buckets
        while True:
            size *= 2
            self.filter = CuckooFilter(size)
            if all(map(self.filter.insert, self.entries)):
                return


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, digest)`` of every row: SHA-256 of its text with A-Z lower-cased; a null text is empty."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            lowered, edges = memoryview(data.tobytes().lower()), offsets.tolist()
            found = [hashlib.sha256(lowered[a:b]).digest() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "digest"])

    chosen = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(digest, "doc_id bigint, digest binary")


def _merge_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct digest of each batch."""
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "max"), ("doc_id", "count")])
        yield from merged.select(["digest", "doc_id_max", "doc_id_count"]).rename_columns(
            ["digest", "keep_id", "copies"]
        ).combine_chunks().to_batches()


def _apply_steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay one partition's steps in order and return the entries that are live at the end."""
    live = LiveDigests()
    for batch in batches:
        for digest, keep_id, copies, step in zip(*(column.to_pylist() for column in batch.columns)):
            if step == _WITHDRAWN:
                live.withdraw(digest)
            else:
                live.add(digest, keep_id, copies)
    keep_ids, copies = zip(*live.entries.values()) if live.entries else ((), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(live.entries, pa.binary()), pa.array(keep_ids, pa.int64()), pa.array(copies, pa.int64())],
        names=["digest", "keep_id", "copies"],
    )


def update_index(
    digests: DataFrame, index: DataFrame | None = None, withdrawn: DataFrame | None = None
) -> DataFrame:
    """The index after adding ``digests``, one row per live text.

    ``index`` is an earlier result to go on from.  Texts whose ``digest`` is in
    ``withdrawn`` leave it before the new documents are added, so that a later
    copy of a withdrawn text counts as new.  Of equal texts the largest
    document id stays.
    """
    steps = digests.mapInArrow(_merge_copies, INDEX_SCHEMA).withColumn("step", F.lit(_NEW))
    if index is not None:
        steps = steps.unionByName(index.withColumn("step", F.lit(_LIVE)))
    if withdrawn is not None:
        none = F.lit(0).cast("bigint")
        steps = steps.unionByName(
            withdrawn.select("digest", none.alias("keep_id"), none.alias("copies"), F.lit(_WITHDRAWN).alias("step"))
        )
    return (
        steps.repartition("digest")
        .sortWithinPartitions("step")
        .select("digest", "keep_id", "copies", "step")
        .mapInArrow(_apply_steps, INDEX_SCHEMA)
    )


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document of each group of equal texts stays, for every row of ``docs``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Null and empty
    texts are equal.  Rows that repeat an id count as copies; those with the
    largest id all have ``kept`` true.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digests = text_digests(docs, id_col, text_col).checkpoint()
    return digests.join(update_index(digests), "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
