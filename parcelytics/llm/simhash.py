"""Group near-duplicate texts whose 64-bit SimHash fingerprints differ in a few bits.

A fingerprint is cut into a ring of segments. Two fingerprints within the allowed distance share
at least two whole segments, so each pair of segments is a key under which candidates meet.
Candidates must then show a chain of neighbouring segments whose summed differences never exceed
their share of the distance, and only those get the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.llm.shared import connected_components, read, stored, texts, whole_groups

SEED = 42
#: Groups up to this size are compared pair by pair in one sweep; larger ones by absorbing neighbours.
SWEEP = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over all runs of ``shingle`` words, A-Z lower-cased, repeats counted."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in
                                     zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist(), strict=True)]), np.uint8)
    n, set_bits = len(hashes) // 8, np.zeros(64, np.int64)
    for first in range(0, n, 65536):  # bounded memory for very long texts
        set_bits += np.unpackbits(hashes[first * 8:(first + 65536) * 8].reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits): the fingerprint of each text as a long. Null and blank texts get 0."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text or b"", shingle) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    return texts(documents, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(work, "doc_id long, bits long")


def segment_masks(distance: int) -> np.ndarray:
    """``distance`` + 2 neighbouring segments that cover 64 bits, so that two always stay whole."""
    edges = np.linspace(0, 64, distance + 3).astype(int).tolist()
    return np.array([((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)], np.uint64)


def linked(x: np.ndarray, y: np.ndarray, masks: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs are within ``distance``: first the chain test on the ring, then all bits."""
    differing = x ^ y
    per_segment = np.bitwise_count(differing[:, None] & masks).astype(np.int16)
    m = len(masks)
    chain = np.zeros_like(per_segment)
    holds = np.ones(per_segment.shape, bool)
    for length in range(1, m + 1):
        chain += np.roll(per_segment, 1 - length, axis=1)
        holds &= chain * m <= length * distance
    kept = holds.any(axis=1)
    kept[kept] = np.bitwise_count(differing[kept]) <= distance
    return kept


def spanning_links(group: np.ndarray, masks: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Enough links to connect what is connected in ``group``: each member is linked once, when first reached."""
    rest = group
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            near = linked(np.broadcast_to(queue[-1], rest.shape), rest, masks, distance)
            at = queue.pop()
            if near.any():
                yield np.full(near.sum(), at), rest[near]
                queue.extend(rest[near])
                rest = rest[~near]


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the fingerprints ``bits`` within ``distance`` of each other.

    Copies were merged before, so a key's group holds distinct fingerprints only, and a group is
    never expanded into all its pairs.
    """
    masks = segment_masks(distance)
    keys = [F.struct(F.lit(k).alias("k"), F.col("bits").bitwiseAND(F.lit(int((a | b).astype(np.int64)))).alias("v"))
            for k, (a, b) in enumerate(combinations(masks, 2))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, bits = table["key"].to_numpy(), table["bits"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.append(starts, len(key)))
            of_size = np.repeat(sizes, sizes)
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for step in range(1, min(SWEEP, int(sizes.max()))):
                at = np.flatnonzero((key[step:] == key[:-step]) & (of_size[step:] <= SWEEP))
                near = linked(bits[at], bits[at + step], masks, distance)
                found.append((bits[at][near], bits[at + step][near]))
            for group in np.flatnonzero(sizes > SWEEP):
                found.extend(spanning_links(bits[starts[group]:starts[group] + sizes[group]], masks, distance))
            for a, b in found:
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    keyed = distinct.select("bits", F.explode(F.array(*keys)).alias("of")).select(F.xxhash64("of.k", "of.v").alias("key"), "bits")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest id reachable over links of ``distance`` bits or fewer.

    Equal texts are linked, and so are all null, empty and blank texts, whose fingerprint is zero.
    A null id never names a component unless all its members lack one. Repeated rows each get a
    row; other columns are ignored.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    members = connected_components(links(distinct, distance)).withColumnRenamed("node", "bits")
    labelled = distinct.join(members, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    named = labelled.join(labelled.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(named.select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four differing bits."""
    return near_duplicates(read(spark, folder, "documents"))
