"""Pack tokenized documents into sequences of a fixed length without padding.

Documents are cut into full sequences and a rest. How the rests are packed depends only on how
many there are of each length, so the plan is made from those counts, at most one for each
length, whatever the size of the corpus. Each step of the plan takes the longest rest left and
finds, by a subset-sum over bit sets, the other rests that fill its sequence best. The step is
repeated as often as the counts allow.

Gaps that no rest fits into are filled with slices of the rests that the plan leaves over. What
remains in the end, less than one sequence, goes into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelytics.llm.encoders import WordEncoder
from parcelytics.llm.shared import read, stored, texts

IDS_PER_RUN = 4_000_000
RUN_COLUMNS = "part int, run int, doc_ids array<long>, lengths array<int>, rests array<struct<length: int, n: long>>, ids binary"
PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many rests of each length fill ``room`` as far as possible, never beyond it.

    Longer rests are tried first, and the search ends at a perfect fill, so short rests, which
    fit anywhere, are kept for later.
    """
    within, sums, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not sums >> room:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= sums << length * copies & within
            left, copies = left - copies, copies * 2
        if sums >> room:
            break
    chosen: Counter[int] = Counter()
    total = sums.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


@dataclass
class Plan:
    """Where the rests of each length go, by their number among the rests of that length."""

    capacity: int
    #: Length -> (first number, rests a sequence, first sequence, offset there), or (first number, 0, 0, place on the ribbon).
    places: dict[int, list[tuple[int, int, int, int]]] = field(default_factory=dict)
    #: The rests left over, end to end, are a ribbon that is cut into: (place on it, slice length, first sequence, offset there).
    slices: list[tuple[int, int, int, int]] = field(default_factory=list)

    @classmethod
    def of(cls, counts: dict[int, int], capacity: int, sequence: int) -> Plan:
        """Plan sequences numbered from ``sequence`` on for ``counts`` rests of each length."""
        plan, left, used = cls(capacity), {x: n for x, n in counts.items() if n}, Counter()
        tokens, gaps = sum(x * n for x, n in left.items()), 0
        while tokens - gaps >= capacity:
            longest = max(left)
            left[longest] -= 1
            chosen = best_fill({x: n for x, n in left.items() if n}, capacity - longest)
            left[longest] += 1
            chosen[longest] += 1
            times = min((tokens - gaps) // capacity, *(left[x] // n for x, n in chosen.items()))
            filled = 0
            for length, n in chosen.items():
                plan.places.setdefault(length, []).append((used[length], n, sequence, filled))
                used[length] += n * times
                left[length] -= n * times
                filled += length * n
                if not left[length]:
                    del left[length]
            if filled < capacity:
                plan.slices.append((gaps, capacity - filled, sequence, filled))
                gaps += (capacity - filled) * times
            tokens -= filled * times
            sequence += times
        rest, place = tokens - gaps, gaps
        while rest:
            size = 1 << rest.bit_length() - 1
            plan.slices.append((place, size, sequence, 0))
            rest, place, sequence = rest - size, place + size, sequence + 1
        place = 0
        for length, n in left.items():
            plan.places.setdefault(length, []).append((used[length], 0, 0, place))
            place += length * n
        return plan

    def place(self, length: int, number: int) -> Iterator[tuple[int, int, int]]:
        """(length, sequence, offset) of each piece of one rest."""
        entries = self.places[length]
        first, each, sequence, offset = entries[bisect_right(entries, number, key=lambda e: e[0]) - 1]
        if each:
            yield length, sequence + (number - first) // each, offset + (number - first) % each * length
            return
        start = offset + (number - first) * length
        end, at = start + length, bisect_right(self.slices, start, key=lambda s: s[0]) - 1
        while start < end:
            place, size, sequence, offset = self.slices[at]
            turn, inside = divmod(start - place, size)
            stop = min(end, place + (turn + 1) * size)
            yield stop - start, sequence + turn, offset + inside
            start = stop
            if at + 1 < len(self.slices) and start == self.slices[at + 1][0]:
                at += 1


_ENCODERS: dict[tuple[str, int], WordEncoder] = {}


def tokenized_runs(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Runs of documents with their token ids and the number of rests of each length; full sequences count as ``capacity``."""
    from tokenizers import Tokenizer

    size = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (tokenizer, size)
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, WordEncoder(*key))
        end, part, run = end_id.to_bytes(size, "little"), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, held = [], [], [], 0

        def finished() -> pa.RecordBatch:
            rests = Counter(n % capacity for n in lengths)
            rests[capacity] = sum(n // capacity for n in lengths)
            row = {"part": part, "run": run, "doc_ids": doc_ids, "lengths": lengths, "ids": b"".join(ids),
                   "rests": [{"length": x, "n": n} for x, n in rests.items() if x and n]}
            return pa.RecordBatch.from_pylist([row], schema=RUN_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = encoder.encode((text.as_py() or b"").decode("utf-8", "replace")) + end
                doc_ids.append(doc_id)
                ids.append(found)
                lengths.append(len(found) // size)
                held += lengths[-1]
                if held >= IDS_PER_RUN:
                    yield finished()
                    doc_ids, lengths, ids, held, run = [], [], [], 0, run + 1
        if doc_ids:
            yield finished()

    return stored(texts(documents, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(encode, RUN_COLUMNS), "tokens")


RUN_SCHEMA = pa.schema([
    ("part", pa.int32()), ("run", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
    ("rests", pa.list_(pa.struct([("length", pa.int32()), ("n", pa.int64())]))), ("ids", pa.binary())])


def pack(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pack whole ``documents`` into sequences of ``capacity`` tokens; one row for each piece.

    ``tokenizer`` is the path of a lower-casing word BPE file of the tokenizers library that every
    executor can read. Each document ends with ``end_id``; a null or empty text is just that.
    Returns doc_id, start (the document's ids before the piece), length, ids_crc32 (over
    little-endian 32-bit integers), doc_tokens, sequence_id and offset (in the sequence). All
    sequences are full but for at most one of each smaller power of two. Repeated rows and rows
    without an id are documents of their own. Other columns are ignored.
    """
    runs = tokenized_runs(documents, tokenizer, end_id, capacity)
    rests = runs.select("part", "run", F.inline("rests"))
    counts = {r["length"]: r["n"] for r in rests.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row a length
    full = counts.pop(capacity, 0)
    plan = Plan.of(counts, capacity, full)
    before = F.sum("n").over(W.partitionBy("length").orderBy("part", "run")) - F.col("n")
    numbered = rests.withColumn("before", before).groupBy("part", "run").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                number = Counter(dict(row["before"].as_py()))
                lengths = row["lengths"].values.to_numpy()
                data = row["ids"].as_buffer()
                ids = np.frombuffer(data, f"<u{data.size // int(lengths.sum())}")
                out, first = [], 0
                for doc_id, n in zip(row["doc_ids"].as_py(), lengths.tolist(), strict=True):
                    windows, rest = divmod(n, capacity)
                    pieces = [(capacity, number[capacity] + w, 0) for w in range(windows)]
                    number[capacity] += windows
                    if rest:
                        pieces += plan.place(rest, number[rest])
                        number[rest] += 1
                    start = 0
                    for length, sequence, offset in pieces:
                        crc = zlib.crc32(ids[first + start:first + start + length].astype("<u4"))
                        out.append((doc_id, start, length, crc, n, sequence, offset))
                        start += length
                    first += n
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=PIECE_NAMES)

    return runs.select("part", "run", "doc_ids", "lengths", "ids").join(numbered, ["part", "run"]).mapInArrow(place, PIECE_COLUMNS)


PIECE_NAMES = [c.split()[0] for c in PIECE_COLUMNS.split(", ")]


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` of a folder into sequences of 2,048 tokens."""
    return pack(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
