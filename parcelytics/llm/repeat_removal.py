"""Remove every passage that an earlier document already holds, to the byte.

All windows of 50 bytes whose lowest 16-byte hash is the same form one stretch of text, and equal
windows always fall into stretches with the same hash. Hashes meet first, with a checksum of their
stretch: most stretches stand in one document only or are whole copies, and their text never
leaves its document. Only different stretches that share a hash meet as text, once each, and
sorting their suffixes shows which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.llm.shared import read, texts, whole_groups
from parcelytics.llm.suffix_sorting import equal_prefixes

GRAM = 16
#: Bytes sent of a stretch's hash and of its checksum; together they tell stretches of any corpus apart.
KEY, MARK = 6, 5


def packed(columns: list[np.ndarray], widths: tuple[int, ...]) -> bytes:
    """The lowest bytes of whole numbers, all first ones together, then all second ones, which packs well."""
    return b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8)[:, :w].T.tobytes() for c, w in zip(columns, widths, strict=True))


def unpacked(rows: list[bytes], widths: tuple[int, ...]) -> list[np.ndarray]:
    """The columns of packed rows, end to end."""
    planes = np.concatenate([np.empty((sum(widths), 0), np.uint8), *(np.frombuffer(r, np.uint8).reshape(sum(widths), -1) for r in rows)], axis=1)
    out = []
    for width, end in zip(widths, np.cumsum(widths), strict=True):
        column = np.zeros((planes.shape[1], 8), np.uint8)
        column[:, :width] = planes[end - width:end].T
        out.append(column.view(np.int64)[:, 0])
    return out


def changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before."""
    return np.logical_or.reduce([np.concatenate([[True], c[1:] != c[:-1]])[:len(c)] for c in columns])


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each stretch: neighbouring windows of ``length`` bytes with the same lowest hash."""
    n = len(text) - length + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    eight = np.empty(len(text) - 7, np.uint64)
    for i in range(8):
        eight[i::8] = np.frombuffer(text, "<u8", (len(text) - i) // 8, i)
    low = (eight[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    low = (low ^ low >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    wide, spread = 1, length - GRAM + 1
    while wide * 2 <= spread:
        low = np.minimum(low[:-wide], low[wide:])
        wide *= 2
    if wide < spread:
        low = np.minimum(low[:n], low[spread - wide:spread - wide + n])
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    return low[starts].view(np.int64), starts, np.append(starts[1:], n) + length - 1


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): texts without bytes that an earlier document holds.

    A byte goes if it lies in ``length`` equal bytes that also start in a document with a smaller
    id. Texts are judged as given, not by what is left, and matches never run over the end of a
    text. Null texts are empty. Rows with the same id are one document; rows without an id are
    neither compared nor shortened. ``kept`` holds the other bytes. Other columns are ignored.
    """
    docs = texts(documents, F.col("doc_id").cast("long").alias("doc_id"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(part: np.ndarray, ids: np.ndarray, columns: list[np.ndarray], widths: tuple[int, ...]) -> pa.Table:
        """One row for each part, with its numbers and the steps between their ids."""
        order = np.argsort(part, kind="stable")
        ids, columns = ids[order], [c[order] for c in columns]
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        filled = np.flatnonzero(np.diff(edges))
        rows = [packed([np.diff(ids[a:b], prepend=0), *(c[a:b] for c in columns)], (8, *widths)) for a, b in zip(edges[filled], edges[filled + 1], strict=True)]
        return pa.table({"part": pa.array(filled, pa.int64()), "numbers": pa.array(rows, pa.binary())})

    def gathered(table: pa.Table, widths: tuple[int, ...]) -> list[np.ndarray]:
        """The ids and numbers of a part."""
        rows = [unpacked([row], (8, *widths)) for row in table["numbers"].to_pylist()]
        return [np.concatenate([np.cumsum(r[0]) for r in rows]), *(np.concatenate([r[i] for r in rows]) for i in range(1, len(widths) + 1))]

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hashes and checksums of a batch, put together by the part that will compare them."""
        for batch in batches:
            keys, marks = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for text in batch.column("text").to_pylist():
                key, start, end = stretches(text or b"", length)
                keys.append(key)
                marks.append(np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), end.tolist(), strict=True)), np.uint64, len(key)))
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(k) for k in keys[1:]])
            key = np.concatenate(keys)
            part = (key.view(np.uint64) >> np.uint64(20)) % np.uint64(parts)
            yield from dealt(part, ids, [key, np.concatenate(marks)], (KEY, MARK)).to_batches()

    def repeated(table: pa.Table) -> pa.Table:
        """The hashes of each document whose stretches are whole copies (odd numbers) or must be compared as text (even ones)."""
        ids, keys, marks = gathered(table, (KEY, MARK))
        order = np.argsort(keys, kind="stable")
        ids, keys, marks = ids[order], keys[order], marks[order]
        starts = np.flatnonzero(changes(keys))
        shared = np.repeat(np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts), np.diff(np.append(starts, len(keys))))
        ids, keys, marks = ids[shared], keys[shared], marks[shared]
        order = np.lexsort((ids, marks, keys))
        ids, keys, marks = ids[order], keys[order], marks[order]
        new_key, new_text = changes(keys), changes(keys, marks)
        later = ids > ids[new_text][np.cumsum(new_text) - 1]
        group = np.cumsum(new_key) - 1
        differ = np.bincount(group[new_text], minlength=1)[group] > 1
        # A document may hold several stretches with one hash.
        order = np.lexsort((ids, keys))
        ids, keys, later, differ = ids[order], keys[order], later[order], differ[order]
        firsts = np.flatnonzero(changes(keys, ids))
        whole = np.logical_and.reduceat(later, firsts) if len(firsts) else later
        keep = whole | differ[firsts]
        ids, found = ids[firsts][keep], (keys[firsts] * 2 + whole)[keep]
        order = np.argsort(ids, kind="stable")
        ids, found = ids[order], found[order]
        mixed = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return dealt((mixed >> np.uint64(32)) % np.uint64(parts), ids, [found], (KEY + 1,))

    def by_document(table: pa.Table) -> pa.Table:
        ids, found = gathered(table, (KEY + 1,))
        order = np.argsort(ids, kind="stable")
        ids, found = ids[order], found[order]
        starts = np.flatnonzero(changes(ids))
        return pa.table({"doc_id": pa.array(ids[starts], pa.int64()),
                         "keys": pa.array([packed([found[a:b]], (KEY + 1,)) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)], pa.binary())})

    numbers = "part long, numbers binary"
    shared = docs.where("doc_id is not null").mapInArrow(hashes, numbers).groupBy("part").applyInArrow(repeated, numbers)
    shared = shared.groupBy("part").applyInArrow(by_document, "doc_id long, keys binary")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches to compare, with their text, and the runs that whole copies cover, without."""
        for batch in batches:
            out = []
            for doc_id, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "keys")), strict=True):
                if not wanted:
                    continue
                key, start, end = stretches(text or b"", length)
                found = unpacked([wanted], (KEY + 1,))[0]
                short = key & ((1 << 8 * KEY) - 1)
                copied = np.isin(short, found[found & 1 == 1] >> 1)
                a, b = start[copied], end[copied]
                if len(a):
                    apart = np.flatnonzero(a[1:] > b[:-1])
                    out += [(doc_id, doc_id, x, y, None) for x, y in zip(a[np.append(0, apart + 1)].tolist(), b[np.append(apart, len(b) - 1)].tolist(), strict=True)]
                at = np.isin(short, found[found & 1 == 0] >> 1)
                out += [(k, doc_id, x, y, text[x:y]) for k, x, y in zip(key[at].tolist(), start[at].tolist(), end[at].tolist(), strict=True)]
            if out:
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
                                                 names=["key", "doc_id", "start", "end", "piece"])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            copied = table.filter(table["piece"].is_null())
            table = table.filter(table["piece"].is_valid())
            ids, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
            coded = table["piece"].combine_chunks().dictionary_encode()
            code, texts_ = coded.indices.to_numpy(), coded.dictionary.to_pylist()
            first = np.full(len(texts_), np.iinfo(np.int64).max)
            np.minimum.at(first, code, ids)
            sizes = np.fromiter(map(len, texts_), np.int64, len(texts_))
            later = ids > first[code]  # all of the piece stands in an earlier document
            out = [tuple(copied[c].to_numpy() for c in ("doc_id", "start", "end")), (ids[later], starts[later], starts[later] + sizes[code[later]])]
            # Pieces that share their hash with a different piece may share some windows.
            key_of = np.empty(len(texts_), np.int64)
            key_of[code] = table["key"].to_numpy()
            _, group, count = np.unique(key_of, return_inverse=True, return_counts=True)
            mixed = np.flatnonzero(count[group] > 1)
            if len(mixed):
                lows, offsets = equal_prefixes([texts_[i] for i in mixed], first[mixed], length)
                place = np.full(len(texts_), -1)
                place[mixed] = np.arange(len(mixed))
                for row in np.flatnonzero(~later & (place[code] >= 0)).tolist():
                    p = place[code[row]]
                    hit = np.flatnonzero(lows[offsets[p]:offsets[p + 1]] < ids[row])
                    if len(hit):
                        cut = np.flatnonzero(np.diff(hit) > 1)
                        a, b = hit[np.concatenate([[0], cut + 1])], hit[np.append(cut, len(hit) - 1)]
                        out.append((np.full(len(a), ids[row]), starts[row] + a, starts[row] + b + length))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(v)) for v in zip(*out, strict=True)], names=["doc_id", "a", "b"])

    # Both joins keep all documents on their left, so Spark sends the texts to their places once and uses them twice.
    meeting = docs.join(shared, "doc_id", "left").select("doc_id", "text", "keys").mapInArrow(pieces, "key long, doc_id long, start long, end long, piece binary")
    found = meeting.repartition("key").sortWithinPartitions("key").mapInArrow(spans, "doc_id long, a long, b long")
    gone = found.groupBy("doc_id").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, a, b in zip(*(batch.column(c).to_pylist() for c in ("text", "a", "b")), strict=True):
                text = text or b""
                if not a:
                    out.append((len(text), 0, 0, text))
                    continue
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, np.array(a), 1)
                np.add.at(depth, np.array(b), -1)
                removed = np.cumsum(depth[:-1]) > 0
                spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
                out.append((len(text), int(removed.sum()), spans, np.frombuffer(text, np.uint8)[~removed].tobytes()))
            sizes, gone, n, kept = zip(*out, strict=True) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(v, pa.int64()) for v in (sizes, gone, n)), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(gone, "doc_id", "left").select("doc_id", "text", "a", "b").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because an earlier one holds them, in runs of 50 or more."""
    return remove_repeats(read(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
