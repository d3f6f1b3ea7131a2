"""Sort suffixes by induction, with queues that move to disk when they outgrow memory.

A suffix that is larger than the one after it (an L suffix), or smaller (an S suffix), follows
from the order of the suffixes after it. One pass upwards through the first bytes places all L
suffixes, starting from the sorted S suffixes that stand right behind an L; one pass downwards
places all S suffixes. Each entry carries how many bytes it shares with the one before it, so the
text is never compared again. Since only the first bytes up to a fixed depth matter here, the
suffixes to start from are sorted by those.
"""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

#: Entries that the queues of a pass hold in memory.
HELD = 8_000_000
#: Stands between texts; it occurs in no UTF-8 text.
BETWEEN = b"\xff"

Entries = tuple[np.ndarray, np.ndarray]  # positions, and bytes shared with the entry before


class ByteQueues:
    """A priority queue by first byte, first in first out for each; the overflow lies on disk."""

    def __init__(self, folder: str, held: int):
        self.folder, self.most, self.held, self.files = folder, held, 0, 0
        self.queues: list[deque] = [deque() for _ in range(256)]

    def push(self, byte: int, entries: Entries) -> None:
        if self.held + len(entries[0]) > self.most:
            name = f"{self.folder}/{id(self)}-{self.files}.npy"
            self.files += 1
            with open(name, "wb") as file:
                for column in entries:
                    np.save(file, column)
            self.queues[byte].append(name)
        else:
            self.held += len(entries[0])
            self.queues[byte].append(entries)

    def pop(self, byte: int, last: bool = False) -> Entries | None:
        """The next entries of a byte, or the last: a file's, or all that stand in memory up to the next file."""
        queue, found = self.queues[byte], []
        while queue and not isinstance(queue[-1 if last else 0], str):
            found.append(queue.pop() if last else queue.popleft())
        if found:
            at, common = (np.concatenate(column) for column in zip(*found[::-1 if last else 1], strict=True))
            self.held -= len(at)
            return at, common
        if not queue:
            return None
        with open(queue.pop() if last else queue.popleft(), "rb") as file:
            return np.load(file), np.load(file)


def lowest_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values[first..last]`` for many ranges at once."""
    levels = [values]
    while 1 << len(levels) <= len(values):
        half = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    out = np.empty(len(first), values.dtype)
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(levels[k][first[at]], levels[k][last[at] - (1 << int(k)) + 1])
    return out


def sorted_suffixes(text: np.ndarray, depth: int, held: int = HELD) -> Iterator[Entries]:
    """Positions in descending order of their suffixes, each with the bytes (up to ``depth``) it shares with the one before.

    The text ends with :data:`BETWEEN`; suffixes that hold it in their first ``depth`` bytes may tie.
    """
    n = len(text)
    edges = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    lengths = np.diff(np.append(edges, n))
    rises = np.append(text[edges[1:]] > text[edges[:-1]], False)
    small = np.repeat(rises, lengths)  # S suffixes
    run = np.minimum(np.repeat(edges + lengths, lengths) - np.arange(n), depth).astype(np.uint8)
    stars = edges[1:][rises[1:] & ~rises[:-1]]
    stars = stars[np.argsort(text[stars], kind="stable")]
    star_edges = np.searchsorted(text[stars], np.arange(257))
    padded = np.append(text, np.zeros(depth, np.uint8))

    def from_stars(byte: int) -> Iterator[Entries]:
        at = stars[star_edges[byte]:star_edges[byte + 1]]
        if len(at):
            starts = np.lib.stride_tricks.sliding_window_view(padded, depth)[at]
            order = np.argsort(starts.view(f"S{depth}").ravel(), kind="stable")
            starts = starts[order]
            differs = np.column_stack([starts[1:] != starts[:-1], np.ones(len(at) - 1, bool)])
            yield at[order], np.append(0, differs.argmax(1)).astype(np.uint8)

    def induce(folder: str, bytes_: range, type_: bool, others: Callable[[int], Iterator[Entries]], start: int | None) -> Iterator[tuple[int, bool, Entries]]:
        """Place the suffixes of one type; yields (byte, whether placed here, entries) in order."""
        queues = ByteQueues(folder, held)
        begun, since = np.zeros(256, bool), np.full(256, depth, np.uint8)
        if start is not None:
            queues.push(int(text[start]), (np.array([start]), np.zeros(1, np.uint8)))
            begun[text[start]] = True
            since[text[start]] = 0

        def pass_on(at: np.ndarray, common: np.ndarray) -> None:
            """Queue the suffixes that begin one byte earlier."""
            index = np.flatnonzero((at > 0) & (small[at - 1] == type_))
            byte = text[at[index] - 1]
            order = np.argsort(byte, kind="stable")
            index, byte = index[order], byte[order]
            kept = since.copy()
            np.minimum(since, common.min(), out=since)
            if not len(index):
                return
            new = np.concatenate([[True], byte[1:] != byte[:-1]])
            before = np.where(new, -1, np.concatenate([[-1], index[:-1]]))
            shared = lowest_between(common, before + 1, index)
            shared[new] = np.minimum(shared[new], kept[byte[new]])
            shared = np.minimum(shared, depth - 1) + np.uint8(1)
            firsts = np.flatnonzero(new)
            shared[firsts[~begun[byte[firsts]]]] = 0
            ends = np.append(firsts[1:], len(index))
            for a, b in zip(firsts.tolist(), ends.tolist(), strict=True):
                queues.push(int(byte[a]), (at[index[a:b]] - 1, shared[a:b]))
                rest = common[index[b - 1] + 1:]
                since[byte[a]] = rest.min() if len(rest) else depth
            begun[byte[firsts]] = True

        for byte in bytes_:
            last = None
            while entries := queues.pop(byte):
                yield byte, True, entries
                pass_on(*entries)
                last = entries[0][-1]
            for at, common in others(byte):
                if last is not None and common[0] == 0:  # both begin with a run of this byte, then part
                    common[0] = min(run[last], run[at[0]])
                yield byte, False, (at, common)
                pass_on(at, common)
                last = None

    with tempfile.TemporaryDirectory() as folder:
        large = ByteQueues(folder, held)
        for byte, placed, entries in induce(folder, range(256), False, from_stars, n - 1):
            if placed:
                large.push(byte, entries)

        def downwards(byte: int) -> Iterator[Entries]:
            carried = np.zeros(1, np.uint8)
            while entries := large.pop(byte, last=True):
                at, common = entries
                yield at[::-1], np.concatenate([carried, common[:0:-1]])
                carried = common[:1]

        for _, _, entries in induce(folder, range(255, -1, -1), True, downwards, None):
            yield entries


def equal_prefixes(texts: list[bytes], owners: np.ndarray, depth: int, held: int = HELD) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ``texts`` with ``depth`` bytes ahead: the lowest owner of a text that holds the same bytes.

    Returns those owners, text after text, and where each text's begin.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = np.frombuffer(BETWEEN.join([*texts, b""]), np.uint8)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    owner = np.repeat(owners, sizes + 1)
    lowest = np.empty(len(joined), np.int64)
    waiting: list[np.ndarray] = []

    def settle(group: np.ndarray) -> None:
        lowest[group] = owner[group].min()

    for at, common in sorted_suffixes(joined, depth, held):
        starts = np.flatnonzero(common < depth)
        if not len(starts):
            waiting.append(at)
            continue
        if starts[0] or waiting:
            waiting.append(at[:starts[0]])
            settle(np.concatenate(waiting))
        inner = at[starts[0]:starts[-1]]
        if len(inner):
            edges = starts[:-1] - starts[0]
            lowest[inner] = np.repeat(np.minimum.reduceat(owner[inner], edges), np.diff(np.append(edges, len(inner))))
        waiting = [at[starts[-1]:]]
    if waiting:
        settle(np.concatenate(waiting))
    counts = np.maximum(0, sizes - depth + 1)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(offsets[-1]) + np.repeat(begins[:-1] - offsets[:-1], counts)
    return lowest[place], offsets
