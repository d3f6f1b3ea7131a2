"""Mix overlapping sources to target weights by repeating or leaving out documents.

Documents that belong to the same sources form one pattern. A min-cost flow routes the words of
the patterns to the sources' quotas; each further copy of a document costs more than the one
before, so repetition is spread thinly. The flow sees patterns and sources, never documents.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelytics.llm.shared import read, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents are put in random order by a hash; its leading bits first narrow down where a pattern is cut.
CUT_BITS = 16


def quotas(sizes: dict[str | None, int], weights: Callable[[int], float], share: float, most: float) -> dict[str | None, float]:
    """Split ``share`` of all words by weight; no source gets over ``most`` times its size, the rest is shared anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights(i) for i, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in free}
        for s in sorted(full, key=order.index):
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def route(supply: dict[tuple, int], quota: dict[str | None, int], copies: int) -> dict[tuple, int]:
    """Words to take of each pattern: the cheapest flow that fills the quotas as far as possible.

    The c-th copy of a pattern's words costs c each. Successive shortest paths with potentials.
    """
    nodes = ["from", "to", *supply, *(("source", s) for s in quota)]
    number = {n: i for i, n in enumerate(nodes)}
    edges: list[list[int]] = []  # [to, room, cost]; the odd one after each is its way back
    out: list[list[int]] = [[] for _ in nodes]

    def add(a, b, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[number[x]].append(len(edges))
            edges.append([number[y], r, c])

    for pattern, size in supply.items():
        for c in range(1, copies + 1):
            add("from", pattern, size, c)
        for s in pattern:
            add(pattern, ("source", s), copies * size, 0)
    for s, words in quota.items():
        add(("source", s), "to", words, 0)
    potential = [0] * len(nodes)
    while True:
        cost, by, queue = {0: 0}, {}, [(0, 0)]
        while queue:
            d, at = heapq.heappop(queue)
            if d > cost[at]:
                continue
            for e in out[at]:
                to, room, c = edges[e]
                if room and (new := d + c + potential[at] - potential[to]) < cost.get(to, float("inf")):
                    cost[to], by[to] = new, e
                    heapq.heappush(queue, (new, to))
        if 1 not in cost:
            break
        furthest = max(cost.values())
        potential = [p + cost.get(i, furthest) for i, p in enumerate(potential)]
        path, at = [], 1
        while at:
            path.append(by[at])
            at = edges[by[at] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    return {p: sum(edges[e ^ 1][1] for e in out[0] if edges[e][0] == number[p]) for p in supply}


ADDED = ("size", "source_size", "target", "copies")
INTERNAL = ("sources", "_pattern", "_order", "_all", "_more", "_last", "_first")


def mix(documents: DataFrame, sources: Column, weights: Callable[[int], float], share: float = 1.5, copies: int = 2, seed: int = 7) -> DataFrame:
    """Add ``size`` (words), ``sources``, ``source_size``, ``target`` and ``copies`` (0 or more) to each document.

    ``sources`` is an array of the sources that a document belongs to; null is a source like any
    other. ``weights`` gives the weight of the i-th source by code point, null last. source_size
    and target are those of a document's first source. Null texts have size 0. Repeated rows
    share their fate. The same rows and ``seed`` always give the same mix. Columns of ``documents``
    that are named like an added one are replaced. The driver sees one row for each combination of sources.
    """
    own = F.coalesce(sources, F.array(F.lit(None).cast("string")))
    kept = [c for c in documents.columns if c not in {*ADDED, *INTERNAL}]
    sized = documents.select(*kept, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                             F.to_json(F.array_sort(F.array_distinct(own))).alias("_pattern"),
                             F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order"))
    slim = stored(sized.select("_pattern", "_order", "size"), "sizes").withColumn("_slice", F.shiftrightunsigned("_order", 64 - CUT_BITS))
    slices = stored(slim.groupBy("_pattern", "_slice").agg(F.sum("size").alias("n")), "slices")
    supply = {tuple(json.loads(r[0])): r[1] for r in slices.groupBy("_pattern").agg(F.sum("n")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, n in supply.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + n
    target = quotas(sizes, weights, share, copies)
    taken = route(supply, {s: round(t) for s, t in target.items()}, copies)

    spark = documents.sparkSession
    plan = spark.createDataFrame(
        [(json.dumps(list(p), ensure_ascii=False, separators=(",", ":")), list(p), sizes[p[0]], float(target[p[0]]),
          *(divmod(taken[p], n) if n else (0, 0))) for p, n in supply.items()],
        "_pattern string, sources array<string>, source_size long, target double, _all int, _more long")
    # The slice in which a pattern's last extra copy falls, then the document: words before it in the random order.
    before = F.sum("n").over(W.partitionBy("_pattern").orderBy("_slice")) - F.col("n")
    cut = (slices.withColumn("_before", before).join(F.broadcast(plan), "_pattern")
           .where("_before < _more and _more <= _before + n").select("_pattern", "_slice", "_before", "_more"))
    inside = slim.join(F.broadcast(cut), ["_pattern", "_slice"]).groupBy("_pattern", "_order", "_before", "_more").agg(F.sum("size").alias("size"))
    running = F.sum("size").over(W.partitionBy("_pattern").orderBy("_unsigned"))
    last = (inside.withColumn("_unsigned", F.col("_order").bitwiseXOR(F.lit(-(1 << 63)))).withColumn("_end", F.col("_before") + running)
            # A document is taken if more than half of it still fits.
            .groupBy("_pattern").agg(F.max(F.when(F.col("_end") - F.col("size") / 2 <= F.col("_more"), F.col("_unsigned"))).alias("_last"),
                                     F.min("_unsigned").alias("_first")))
    plan = stored(plan.join(last, "_pattern", "left"), "mix_plan")
    mixed = sized.join(F.broadcast(plan), "_pattern")
    place = F.col("_order").bitwiseXOR(F.lit(-(1 << 63)))
    extra = (F.col("_more") > 0) & (F.when(F.col("_last").isNotNull(), place <= F.col("_last")).otherwise(place < F.col("_first")))
    return mixed.withColumn("copies", F.col("_all") + F.coalesce(extra, F.lit(False)).cast("int")).select(*kept, *ADDED)


def cycling_weights(i: int) -> float:
    """Weights 3, 1, 2, over and over."""
    return (3.0, 1.0, 2.0)[i % 3]


def mix_by_source(documents: DataFrame) -> DataFrame:
    """``mix`` with each document's one ``source``, 150% of all words and at most two copies."""
    return mix(documents, F.array("source"), cycling_weights)


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    return mix_by_source(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
