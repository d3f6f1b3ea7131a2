"""Mine hard negatives: vectors of another label that score nearly as high as a true match.

Scores are exact inner products of whole-number vectors. They are computed by fast float32 matrix
products all the same: each product is taken modulo several small primes, so small that no sum
leaves the whole numbers a float32 holds, and the signed score is put together from the remainders.
"""

from __future__ import annotations

from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelytics.llm.shared import ship_package, stored

#: Columns multiplied at once, and the largest whole number up to which a float32 holds every one.
WIDTH = 4096
EXACT = 1 << 24
#: Scores stay below this, so that a double holds them and their hundredfold.
LARGEST = 1 << 46
#: Vector components and scores that a task holds at once.
TILE = 1 << 20
LARGE_TILE = 1 << 23
SCORES = 1 << 22


def moduli(width: int, bound: int) -> list[int]:
    """The largest primes whose remainders can be multiplied exactly, as many as scores up to ``bound`` need."""
    top = 2 * isqrt((EXACT - 8192) // min(width, WIDTH)) + 1
    chosen: list[int] = []
    for p in range(min(top, 8191), 2, -1):
        if prod(chosen) > 2 * bound:
            return chosen
        if all(p % q for q in range(2, isqrt(p) + 1)):
            chosen.append(p)
    raise ValueError("vector components are too large for exact scores")


def remainder(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p``, between -p/2 and p/2."""
    quotient = np.rint(x * x.dtype.type(1 / p))
    quotient *= p
    return x - quotient


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """One float32 matrix of remainders for each prime."""
    return [remainder(vectors.astype(float), p).astype(np.float32) for p in primes]


def scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of ``left`` with all rows of ``right``, as doubles."""
    total, modulus = None, 1
    for a, b, p in zip(left, right, primes, strict=True):
        found = np.zeros((len(a), len(b)), np.float32)
        for start in range(0, a.shape[1], WIDTH):
            found = remainder(found + remainder(a[:, start:start + WIDTH] @ b[:, start:start + WIDTH].T, p), p)
        if total is None:
            total = found.astype(float)
        else:  # the next digit of the score in the mixed base of the primes
            digit = remainder(remainder(found - remainder(total, p), p) * pow(modulus, -1, p), p)
            digit *= modulus
            total += digit
        modulus *= p
    return total


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def positives_in(vectors: pa.Table, anchors: pa.Table, primes: list[int], k: int) -> pa.Table:
    """Each anchor's best ``k`` matches of its own label within one tile."""
    out = []
    if len(vectors) and len(anchors):
        ids, labels, points = vectors["id"].to_numpy(), vectors["label"].to_numpy(), matrix(vectors["vector"])
        own_ids, own_labels, own_points = anchors["id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors["vector"])
        for label in np.unique(own_labels):
            same, asking = np.flatnonzero(labels == label), np.flatnonzero(own_labels == label)
            same = same[np.argsort(ids[same], kind="stable")]
            if not len(same):
                continue
            right, step = residues(points[same], primes), max(1, SCORES // len(same))
            for start in range(0, len(asking), step):
                rows = asking[start:start + step]
                found = scores(residues(own_points[rows], primes), right, primes)
                found[own_ids[rows][:, None] == ids[same]] = -np.inf
                for own, line in zip(own_ids[rows], found, strict=True):
                    least = np.partition(line, -k)[-k] if len(line) > k else -np.inf
                    best = np.flatnonzero((line >= least) & (line > -np.inf))
                    best = best[np.argsort(-line[best], kind="stable")][:k]
                    out.append((np.full(len(best), own), ids[same[best]], line[best].astype(np.int64)))
    return columns(out, "id", "positive_id", "positive_score")


def negatives_in(vectors: pa.Table, anchors: pa.Table, primes: list[int], k: int, low: int, high: int) -> pa.Table:
    """The best ``k`` vectors of other labels in the window below each positive, within one tile."""
    out = []
    if len(vectors) and len(anchors):
        vectors = vectors.sort_by("id")
        ids, labels, right = vectors["id"].to_numpy(), vectors["label"].to_numpy(), residues(matrix(vectors["vector"]), primes)
        own_ids, own_labels, points = anchors["id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors["vector"])
        wanted = [np.array(p, float) for p in anchors["positive_scores"].to_pylist()]
        floors = np.array([(p * low).min() for p in wanted])
        tops = np.array([(p * high).max() for p in wanted])
        step = max(1, SCORES // len(ids))
        for start in range(0, len(own_ids), step):
            rows = slice(start, start + step)
            found = scores(residues(points[rows], primes), right, primes)
            hundredfold = found * 100
            fits = (hundredfold >= floors[rows, None]) & (hundredfold <= tops[rows, None]) & (labels != own_labels[rows, None])
            for i, line in enumerate(found, start):
                near = np.flatnonzero(fits[i - start])
                near = near[np.argsort(-line[near], kind="stable")]
                falling = -100 * line[near]
                for place, score in enumerate(wanted[i].tolist()):
                    first, last = np.searchsorted(falling, -high * score, "left"), np.searchsorted(falling, -low * score, "right")
                    best = near[first:min(last, first + k)]
                    out.append((np.full(len(best), own_ids[i]), np.full(len(best), place), ids[best], line[best].astype(np.int64)))
    return columns(out, "id", "place", "negative_id", "negative_score")


def columns(parts: list[tuple], *names: str) -> pa.Table:
    whole = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[]] * len(names)
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, whole, strict=True)})


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """For each anchor and each of its best matches, the best vectors of other labels that score nearly as high.

    Both tables hold id and label (whole numbers) and vector (an array of whole numbers). An
    anchor's positives are the ``positives`` highest-scoring vectors of its label with another id.
    A negative's score lies between ``low`` and ``high`` percent of the positive's. Ties go to
    smaller ids; with fewer candidates, all are returned. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows with a null take no part, and vectors meet only those of their own length. Of anchors
    that share an id one counts; other repeated rows count each. Other columns are ignored. Every
    anchor meets every vector in tiles of bounded size, and a label shared by very many vectors is
    spread over all tiles. Scores must stay below 2^46.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        known = df.where("id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)")
        return known.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"), F.size("vector").alias("size")).where("size > 0")

    vectors = usable(vectors)
    anchors = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector", "size")).alias("row")).select("id", "row.*")
    n, width, largest = vectors.agg(F.count("*"), F.max("size"), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    n_anchors, _, own_largest = anchors.agg(F.count("*"), F.max("size"), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    width = width or 1
    bound = width * int(largest or 0) * int(own_largest or 0)
    if bound >= LARGEST:
        raise ValueError("vector components are too large for exact scores")
    primes = moduli(width, bound)
    # Larger tables are cut into larger tiles, so that each vector is copied to fewer of them.
    rows = max(TILE, min(LARGE_TILE, n * width // 256)) // width + 1
    tiles, blocks = -(-n // rows) or 1, -(-n_anchors // rows) or 1

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    key = ["size", "tile", "block"]
    everything = dealt(vectors, "tile", tiles, "block", blocks).groupBy(*key)

    def met(asking: DataFrame, work, schema: str) -> DataFrame:
        return everything.cogroup(dealt(asking, "block", blocks, "tile", tiles).groupBy(*key)).applyInArrow(work, schema)

    def best(found: DataFrame, of: list[str], candidate: str, k: int) -> DataFrame:
        rank = F.row_number().over(W.partitionBy(*of).orderBy(F.desc(f"{candidate}_score"), f"{candidate}_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    matches = met(anchors, lambda a, b: positives_in(a, b, primes, positives), "id long, positive_id long, positive_score long")
    matches = stored(best(matches, ["id"], "positive", positives).withColumn("place", F.col("rank").cast("long") - 1).drop("rank"), "positives")
    ordered = F.array_sort(F.collect_list(F.struct("place", "positive_score"))).getField("positive_score")
    asking = anchors.join(matches.groupBy("id").agg(ordered.alias("positive_scores")), "id")
    found = met(asking, lambda a, b: negatives_in(a, b, primes, negatives, low, high), "id long, place long, negative_id long, negative_score long")
    return best(found, ["id", "place"], "negative", negatives).join(matches, ["id", "place"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def fixed_point(embeddings: DataFrame, scale: int, *others: str) -> DataFrame:
    """Embeddings as whole-number vectors: (id, vector, and ``others``), each component rounded down to 1 / ``scale``.

    Rows whose embedding is null or holds a null or non-finite component are left out.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"), *others)


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every 100th of the labelled ``embeddings``, scored in whole 256ths."""
    vectors = stored(fixed_point(embeddings, 256, "label"), "vectors")
    return hard_negatives(vectors, vectors.where("id % 100 = 0"))
