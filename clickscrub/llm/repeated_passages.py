"""Remove passages that an earlier document already holds, wherever they begin.

A passage is a string of ``min_bytes`` bytes.  The texts' suffixes are sorted
around it: in suffix order, the nearest suffixes of earlier documents before and
after a suffix share the longest beginning with it (its longest previous
factor), so a look to both sides tells whether its passage was seen before.

Sorting all suffixes in one place cannot scale, so pieces of text that can share
a passage are brought together first.  Every passage is filed under its
smallest hash of 16 bytes; neighbouring passages mostly have the same one and
travel as one piece.

1. Each document asks for its hashes; those of a single document end here.
2. Pieces under shared hashes are cut out of the texts and sorted by hash.
3. The suffixes of the pieces under a hash are ordered and compared.
4. The bytes found covered are cut out of the documents.

Hashes only decide which texts meet.  A hash that very many pieces share is
split into single passages filed under their own content, and of equal pieces
that meet, only two are sorted: the first document's and one that stands for all later.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscrub.llm.text_arrays import hash_runs, mix64, text_bytes
from clickscrub.session import work_dir

MIN_BYTES = 50
GRAM_BYTES = 16
# Text that one group of documents, or of hashes, holds on average.
BUCKET_BYTES = 4 << 20
# Documents whose hashes are held at once.
DOCUMENTS_AT_ONCE = 2500
# Bytes hashed at once, so that the arrays stay in the processor's cache.
HASHED_BYTES = 1 << 17
# Slices copied or hashed in one go.
SLICES_AT_ONCE = 1 << 13
# Bytes whose suffixes are sorted at once, few enough for the processor's cache; position and two ranks fit into 64 bits.
SORTED_BYTES = 1 << 19
# A hash counts as frequent from this many pieces on, or this share of all; so at most a million are.
FREQUENT_PIECES = 20_000
FREQUENT_SHARE = 1e-6
# Documents without an id come after all others.
NO_ID = 2**63 - 1

ASKED, SHARED, FREQUENT, TEXT, PIECE, COVERED = range(6)
PACKETS = "bucket int, kind int, packet binary"

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pack(columns: Iterable[np.ndarray], data: bytes = b"") -> bytes:
    """Columns of equal length and text as compressed bytes; equal bytes of a column stand together."""
    columns = [np.ascontiguousarray(c) for c in columns]
    parts = [np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in columns]
    raw = b"".join([*parts, data])
    return np.array([len(columns[0]), len(raw)], np.int64).tobytes() + pa.compress(raw, "zstd", asbytes=True)


def _unpack(packet: pa.Buffer, types: list) -> tuple[list[np.ndarray], np.ndarray]:
    """Columns and text of a packet."""
    count, size = np.frombuffer(packet, np.int64, 2)
    raw = np.frombuffer(pa.decompress(packet[16:], int(size), "zstd", asbytes=True), np.uint8)
    columns, at = [], 0
    for kind in types:
        width = np.dtype(kind).itemsize
        columns.append(np.ascontiguousarray(raw[at : at + count * width].reshape(width, count).T).view(kind).ravel())
        at += count * width
    return columns, raw[at:]


def _slices_of(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given slices of ``data``, one after the other."""
    out = np.empty(int(sizes.sum()), np.uint8)
    done = 0
    for at in range(0, len(starts), SLICES_AT_ONCE):
        part = sizes[at : at + SLICES_AT_ONCE]
        ends = np.cumsum(part)
        if ends[-1] > HASHED_BYTES * 16:  # long slices: copy each
            for start, size in zip(starts[at : at + SLICES_AT_ONCE].tolist(), part.tolist()):
                out[done : done + size] = data[start : start + size]
                done += size
        else:
            shifts = np.repeat(starts[at : at + SLICES_AT_ONCE] - (ends - part), part)
            out[done : done + ends[-1]] = data[np.arange(ends[-1]) + shifts]
            done += int(ends[-1])
    return out


def _digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each piece's content; memory stays small as neighbouring pieces are hashed together."""
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), SLICES_AT_ONCE):
        part = slice(at, at + SLICES_AT_ONCE)
        first, last = starts[part].min(), ends[part].max()
        out[part] = hash_runs(data[first:last], starts[part] - first, ends[part] - first)
    return out


def _rows(kind: int, buckets: Iterable[int], packets: list[bytes]) -> pa.RecordBatch:
    kinds = pa.array([kind] * len(packets), pa.int32())
    return pa.record_batch([pa.array(buckets, pa.int32()), kinds, pa.array(packets, pa.binary())], ["bucket", "kind", "packet"])


def _send(kind: int, buckets: np.ndarray, columns: list[np.ndarray], text: tuple | None = None) -> pa.RecordBatch:
    """One packet for each bucket; ``text`` is (data, starts, sizes) of the slices that go with the rows."""
    order = np.argsort(buckets, kind="stable")
    found, firsts = np.unique(buckets[order], return_index=True)
    packets = []
    for rows in np.split(order, firsts[1:]) if len(found) else []:
        data = _slices_of(text[0], text[1][rows], text[2][rows]).tobytes() if text else b""
        packets.append(_pack([c[rows] for c in columns], data))
    return _rows(kind, found, packets)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[int, list[pa.Buffer]]]]:
    """The packets of each bucket by kind, from rows in order of bucket."""
    current, held = None, {}
    for batch in batches:
        packets = batch.column(2)
        for i, (bucket, kind) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            if bucket != current and held:
                yield current, held
                held = {}
            current = bucket
            held.setdefault(kind, []).append(packets[i].as_buffer())
    if held:
        yield current, held


def _gather(packets: list[pa.Buffer], types: list) -> tuple[list[np.ndarray], np.ndarray]:
    """The joined columns and text of several packets."""
    if not packets:
        return [np.zeros(0, t) for t in types], np.zeros(0, np.uint8)
    parts = [_unpack(p, types) for p in packets]
    return [np.concatenate(c) for c in zip(*(p[0] for p in parts))], np.concatenate([p[1] for p in parts])


def _grouped(packets: DataFrame) -> DataFrame:
    return packets.repartition("bucket").sortWithinPartitions("bucket")


def file_passages(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces whose passages have the same smallest hash: starts, ends and hashes of the pieces.

    Pieces overlap, and every passage of ``min_bytes`` bytes within one text is in exactly one.
    """
    found = []
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = int(np.searchsorted(offsets, offsets[first] + HASHED_BYTES, side="right")) - 1
        last = min(max(last, first + 1), texts)
        part = offsets[first : last + 1] - offsets[first]
        if part[-1] >= min_bytes:
            starts, ends, hashes = _file_part(data[offsets[first] : offsets[last]], part, min_bytes)
            found.append((starts + offsets[first], ends + offsets[first], hashes))
        first = last
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(c) for c in zip(*found))


def _file_part(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    eights = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), 0, (1,)) * _FIRST
    smallest = eights[:-8] ^ (eights[8:] >> np.uint64(29))
    smallest *= _SECOND
    smallest ^= smallest >> np.uint64(32)
    span, wanted = 1, min_bytes - GRAM_BYTES + 1
    while 2 * span <= wanted:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if span < wanted:
        smallest = np.minimum(smallest[: span - wanted], smallest[wanted - span :])
    new = np.ones(len(smallest) + 1, bool)
    new[1:-1] = smallest[1:] != smallest[:-1]
    borders = np.concatenate([offsets, offsets[1:] - min_bytes + 1])  # a text begins, its last passage has begun
    new[borders[(borders >= 0) & (borders < len(new))]] = True
    edges = np.flatnonzero(new)
    starts, ends = edges[:-1], edges[1:] + min_bytes - 1
    inside = starts + min_bytes <= offsets[np.searchsorted(offsets, starts, side="right")]
    return starts[inside], ends[inside], smallest[starts[inside]]


def _places(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash, and a number that tells it from others there."""
    hashes = mix64(hashes)
    return (hashes % np.uint64(buckets)).astype(np.uint32), (hashes // np.uint64(buckets)).astype(np.uint32)


def _homes(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each document."""
    return (mix64(ids) % np.uint64(buckets)).astype(np.int64)


def _joined(places: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return places.astype(np.uint64) << np.uint64(32) | marks


def _ask(docs: DataFrame, buckets: int, min_bytes: int) -> DataFrame:
    """Step 1, first half: each document's hashes; of documents that share one here, a single one asks on."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DOCUMENTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            ids = batch.column(0).to_numpy()
            data, offsets = text_bytes(batch.column(1))
            starts, _, hashes = file_passages(data, offsets, min_bytes)
            rows = np.searchsorted(offsets, starts, side="right") - 1
            order = np.lexsort([rows, hashes])
            hashes, rows = hashes[order], rows[order]
            new = np.ones(len(rows), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
            hashes, rows = hashes[new], rows[new]
            firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
            counts = np.diff(np.append(firsts, len(hashes)))
            places, marks = _places(hashes, buckets)
            yield _send(ASKED, places[firsts], [marks[firsts], ids[rows[firsts]], counts.astype(np.uint32)])
            known = np.repeat(counts > 1, counts)
            owners = ids[rows[known]]
            yield _send(SHARED, _homes(owners, buckets), [owners, places[known], marks[known]])

    return docs.mapInArrow(ask, PACKETS)


def _answer(asked: DataFrame, buckets: int, frequent: int) -> DataFrame:
    """Step 1, second half: tell documents which of their hashes others have too."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, held in _by_bucket(batches):
            yield _rows(SHARED, [bucket] * len(held.get(SHARED, [])), [p.to_pybytes() for p in held.get(SHARED, [])])
            (marks, ids, counts), _ = _gather(held.get(ASKED, []), [np.uint32, np.int64, np.uint32])
            found, which = np.unique(marks, return_inverse=True)
            totals = np.bincount(which, counts, len(found)).astype(np.int64)
            told = (counts == 1) & (totals[which] > 1)
            places = np.full(int(told.sum()), bucket, np.uint32)
            yield _send(SHARED, _homes(ids[told], buckets), [ids[told], places, marks[told]])
            many = found[totals >= frequent]
            yield _send(FREQUENT, np.full(len(many), bucket), [many])

    return _grouped(asked).mapInArrow(answer, PACKETS)


def _text_packets(docs: DataFrame, buckets: int) -> DataFrame:
    """All texts, sent to the buckets of their documents."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DOCUMENTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            ids = batch.column(0).to_numpy()
            data, offsets = text_bytes(batch.column(1))
            sizes = np.diff(offsets)
            yield _send(TEXT, _homes(ids, buckets), [ids, sizes], (data, offsets[:-1], sizes))

    return docs.mapInArrow(send, PACKETS)


def _read_texts(packets: list[pa.Buffer]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, joined bytes and offsets of a bucket's texts, always in the same order, so that positions stay valid."""
    (ids, sizes), data = _gather(packets, [np.int64, np.int64])
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.array(sorted(order, key=lambda i: (ids[i], data[starts[i] : starts[i] + sizes[i]].tobytes())))
    return ids[order], _slices_of(data, starts[order], sizes[order]), np.concatenate([[0], np.cumsum(sizes[order])])


def _fold(content: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal pieces, those to sort (the first document's and one later one) and those that share the later one's fate."""
    order = np.lexsort([ids, content])
    content, ids = content[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = content[1:] != content[:-1]
    later = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    first_later = later.copy()
    first_later[1:] &= ~(later[:-1] & ~new[1:])
    return np.sort(order[~later | first_later]), order[later & ~first_later]


def _cut_pieces(packets: DataFrame, buckets: int, min_bytes: int, frequent: np.ndarray) -> DataFrame:
    """Step 2: the pieces of texts that lie under a shared hash, sent to the hash's bucket."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, held in _by_bucket(batches):
            ids, data, offsets = _read_texts(held.get(TEXT, []))
            (owners, places, marks), _ = _gather(held.get(SHARED, []), [np.int64, np.uint32, np.uint32])
            shared = np.unique(mix64(owners) + mix64(_joined(places, marks)))
            starts, ends, hashes = file_passages(data, offsets, min_bytes)
            places, marks = _places(hashes, buckets)
            rows = np.searchsorted(offsets, starts, side="right") - 1
            kept = np.isin(mix64(ids[rows]) + mix64(_joined(places, marks)), shared)
            starts, ends, places, marks = starts[kept], ends[kept], places[kept], marks[kept]
            split = np.isin(_joined(places, marks), frequent)
            if split.any():
                passages = ends[split] - starts[split] - min_bytes + 1
                single = np.repeat(starts[split] - np.cumsum(passages) + passages, passages) + np.arange(passages.sum())
                own_places, own_marks = _places(_digests(data, single, single + min_bytes), buckets)
                starts = np.concatenate([starts[~split], single])
                ends = np.concatenate([ends[~split], single + min_bytes])
                places, marks = np.concatenate([places[~split], own_places]), np.concatenate([marks[~split], own_marks])
            owners = ids[np.searchsorted(offsets, starts, side="right") - 1]
            sort, covered = _fold(_digests(data, starts, ends), owners)
            yield _send(COVERED, np.full(len(covered), bucket), [starts[covered], ends[covered]])
            sizes = ends[sort] - starts[sort]
            yield _send(PIECE, places[sort], [marks[sort], owners[sort], starts[sort], sizes], (data, starts[sort], sizes))

    return _grouped(packets).mapInArrow(cut, PACKETS)


def _rank_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of positions by (high, low), equal ones as they stand, and each position's rank."""
    count = len(high)
    bits = max(int(count - 1).bit_length(), 1)
    width = max(int(low.max()).bit_length(), 1)
    if int(high.max()).bit_length() + width + bits <= 64:
        keys = np.sort((high << np.uint64(width) | low) << np.uint64(bits) | np.arange(count, dtype=np.uint64))
        order = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
        keys >>= np.uint64(bits)
        new = keys[1:] != keys[:-1]
    else:
        order = np.lexsort([low, high])
        new = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    ranks = np.empty(count, np.uint64)
    ranks[order] = np.concatenate([[0], np.cumsum(new)])
    return order, ranks


def _nearest_smaller(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each place, the nearest one before it with a smaller value, or -1; searches end where ``firsts`` is true."""
    near = np.arange(-1, len(values) - 1)
    near[firsts] = -1
    going = np.flatnonzero(near >= 0)
    while len(going):
        going = going[values[near[going]] >= values[going]]
        near[going] = near[near[going]]
        going = going[near[going] >= 0]
    return near


def seen_before(data: np.ndarray, owners: np.ndarray, starts: np.ndarray, min_bytes: int) -> np.ndarray:
    """Whether the passage at each of ``starts`` also begins in a document before its own.

    ``owners`` has the document of each start.  The suffix array comes from
    prefix doubling, to a depth of at least ``min_bytes``.
    """
    padded = np.concatenate([data, np.zeros(2 * min_bytes + 8, np.uint8)])
    depth = 5
    letters = np.ndarray((len(data),), ">u8", padded.tobytes(), 0, (1,)).astype(np.uint64) >> np.uint64(24)
    order, ranks = _rank_pairs(letters, np.zeros(len(data), np.uint64))
    while depth < min_bytes:
        after = np.zeros(len(ranks), np.uint64)
        after[:-depth] = ranks[depth:] + np.uint64(1)
        half, half_depth = ranks, depth
        order, ranks = _rank_pairs(ranks, after)
        depth *= 2
    wanted = np.full(len(data), -1, np.int64)
    wanted[starts] = np.arange(len(starts))
    suffixes = wanted[order]
    suffixes = suffixes[suffixes >= 0]
    at = starts[suffixes]
    rest = min_bytes - half_depth
    apart = np.ones(len(at) + 1, bool)  # where the common beginning with the suffix before is too short
    apart[1:-1] = (half[at[1:]] != half[at[:-1]]) | (half[at[1:] + rest] != half[at[:-1] + rest])
    documents = owners[suffixes]
    earlier = _nearest_smaller(documents, apart[:-1]) >= 0
    earlier |= _nearest_smaller(documents[::-1], apart[1:][::-1])[::-1] >= 0
    found = np.zeros(len(starts), bool)
    found[suffixes] = earlier
    return found


def _compare_pieces(packets: DataFrame, buckets: int, min_bytes: int) -> DataFrame:
    """Step 3: the bytes of each piece that earlier documents cover, sent to the document's bucket."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, held in _by_bucket(batches):
            yield _rows(COVERED, [bucket] * len(held.get(COVERED, [])), [p.to_pybytes() for p in held.get(COVERED, [])])
            (marks, ids, places, sizes), data = _gather(held.get(PIECE, []), [np.uint32, np.int64, np.int64, np.int64])
            starts = np.cumsum(sizes) - sizes
            sort, covered = _fold(_digests(data, starts, starts + sizes), ids)
            yield _send(COVERED, _homes(ids[covered], buckets), [places[covered], places[covered] + sizes[covered]])
            sort = sort[np.argsort(marks[sort], kind="stable")]
            new = np.ones(len(sort), bool)
            new[1:] = marks[sort][1:] != marks[sort][:-1]
            firsts = np.flatnonzero(new)
            ends = np.append(np.cumsum(sizes[sort])[np.append(firsts[1:], len(sort)) - 1], 0)[:-1] if len(sort) else firsts
            done = 0
            while done < len(firsts):
                before = ends[done - 1] if done else 0
                last = max(int(np.searchsorted(ends, before + SORTED_BYTES, side="right")), done + 1)
                part = sort[firsts[done] : firsts[last] if last < len(firsts) else len(sort)]
                done = last
                if (ids[part] == ids[part[0]]).all():
                    continue
                passages = sizes[part] - min_bytes + 1
                text = _slices_of(data, starts[part], sizes[part])
                within = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
                begin = np.repeat(np.cumsum(sizes[part]) - sizes[part], passages) + within
                owner = np.repeat(part, passages)
                found = seen_before(text, ids[owner], begin, min_bytes)
                joins = found.copy()
                joins[1:] &= found[:-1] & (owner[1:] == owner[:-1])
                joins[:1] = False
                heads = np.flatnonzero(found & ~joins)
                tails = np.flatnonzero(found & ~np.append(joins[1:], False))
                home = places[owner[heads]]
                yield _send(COVERED, _homes(ids[owner[heads]], buckets), [home + within[heads], home + within[tails] + min_bytes])

    return _grouped(packets).mapInArrow(compare, PACKETS)


KEPT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def _cut_texts(packets: DataFrame, id_col: str) -> DataFrame:
    """Step 4: every text without its covered bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in _by_bucket(batches):
            ids, data, offsets = _read_texts(held.get(TEXT, []))
            (starts, ends), _ = _gather(held.get(COVERED, []), [np.int64, np.int64])
            depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
            removed = np.cumsum(depth)[:-1] > 0
            heads = removed.copy()
            heads[1:] &= ~removed[:-1]
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            heads[inner] = removed[inner]
            totals = [np.concatenate([[0], np.cumsum(x)])[offsets] for x in (removed, heads)]
            kept_ends = (offsets - totals[0]).tolist()
            kept = data[~removed].tobytes()
            yield pa.record_batch(
                {
                    id_col: pa.array(ids, mask=ids == NO_ID),
                    "n_bytes": pa.array(np.diff(offsets)),
                    "n_removed": pa.array(np.diff(totals[0])),
                    "n_spans": pa.array(np.diff(totals[1])),
                    "kept": pa.array([kept[a:b] for a, b in zip(kept_ends, kept_ends[1:])], pa.binary()),
                }
            )

    return _grouped(packets).mapInArrow(cut, f"`{id_col}` bigint, {KEPT}")


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int | None = None,
) -> DataFrame:
    """Every document without the bytes of passages that also begin in a document with a smaller id.

    Returns ``id_col``, the text's UTF-8 bytes ``n_bytes``, how many were removed
    in how many runs (``n_removed``, ``n_spans``), and the rest joined in
    ``kept``, as bytes, since a run may begin or end within a character.  Passages
    do not run on from one document into the next.  Null texts count as empty;
    ids are whole numbers, and documents without one come after all others.  Rows
    with the same id are never earlier than each other.  ``min_bytes`` is 16 or more.

    ``bucket_bytes`` of text are compared at a time; a task needs about 40 times
    that memory.  Corpora of many terabytes run faster with larger buckets.
    """
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"passages need {GRAM_BYTES} bytes or more")
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    buckets = total // (bucket_bytes or BUCKET_BYTES) + 1
    frequent = max(FREQUENT_PIECES, int(FREQUENT_SHARE * total))
    path = work_dir(spark, "shared_hashes")
    _answer(_ask(docs, buckets, min_bytes), buckets, frequent).write.parquet(path)
    answers = spark.read.schema(PACKETS).parquet(path)
    many = [
        _joined(np.full(len(marks), row.bucket), marks)
        for row in answers.where(F.col("kind") == FREQUENT).collect()
        for marks in _unpack(pa.py_buffer(row.packet), [np.uint32])[0]
    ]
    many = np.concatenate([np.zeros(0, np.uint64), *many])
    texts = _text_packets(docs, buckets)
    pieces = _cut_pieces(texts.union(answers.where(F.col("kind") == SHARED)), buckets, min_bytes, many)
    return _cut_texts(texts.union(_compare_pieces(pieces, buckets, min_bytes)), id_col)
