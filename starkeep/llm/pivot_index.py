"""Exact search for the vectors of greatest inner product, by a pivot-distance index.

Adding one coordinate to every vector makes all of them equally long, and then
the greatest inner product is the least distance. Each vector is keyed by its
nearest pivot and its distance from it; vectors in key order are cut into
annuli. A query first meets the annulus that it lies in, which gives it a
radius. By the triangle inequality only annuli that this radius reaches, around
any pivot, can hold a better vector, and only those are searched.

Pivots come from a bounded sample; every vector is indexed. Queries travel in
blocks to each annulus, so neither side is ever gathered whole.

Vectors that are null, or hold nulls, NaN or infinities take no part. Shorter
vectors count as padded with zeros. Scores are exact up to 2^53. Equal scores
are ranked by the smaller id, and queries with fewer than ``k`` candidates get
them all. Exact repetitions of a row count once; rows that share an id but not
their vector are candidates by themselves, but never for that id's queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.llm.common import stored

PIVOTS = 32
PIVOT_SAMPLE = 2000
ANNULUS_VECTORS = 1024
QUERIES_PER_BLOCK = 4096

RING_TYPE = (
    "ring bigint, pivot int, inner double, outer double, ids binary, vectors binary, query_ids binary, queries binary, radii binary"
)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Farthest-first choice of up to ``count`` distinct vectors."""
    chosen = [0]
    distance = ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(sample)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add the coordinate that brings every vector to the squared length ``longest``."""
    return np.c_[vectors, np.sqrt(np.maximum(0, longest - (vectors**2).sum(1)))]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector (rows) from each pivot (columns)."""
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(0, squares))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` greatest scores, ties by the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= least)
        return among[np.lexsort((ids[among], -scores[among]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows, padded with zeros to ``width``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best partners of each query among all other rows.

    ``vectors`` has ``vec_id`` and ``vector``, an array of double; ``is_query``
    is a condition on its rows.
    """
    spark = vectors.sparkSession
    sound = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(sound).select("vec_id", "vector", is_query.alias("is_query")).dropDuplicates(["vec_id", "vector"])
    rows = stored(rows, "vectors")
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest, queries = rows.agg(F.max(F.size("vector")), F.max(squared), F.count_if("is_query")).first()
    result = "query_id bigint, vec_id bigint, score bigint"
    if not queries:
        return spark.createDataFrame([], f"{result}, rank int").select("query_id", "rank", "vec_id", "score")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    pivots = choose_pivots(lengthened(matrix(sample, width), longest), PIVOTS)

    @F.arrow_udf("struct<pivot:int,distance:double>")
    def locate(batch: pa.Array) -> pa.Array:
        far = distances(lengthened(matrix(batch, width), longest), pivots)
        near = far.argmin(1)
        return pa.StructArray.from_arrays([pa.array(near, pa.int32()), pa.array(far[np.arange(len(far)), near])], ["pivot", "distance"])

    def cut_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            starts = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1]]) if len(pivot) else []
            for start, end in zip(starts, [*starts[1:], len(pivot)]):
                for first in range(start, end, ANNULUS_VECTORS):
                    part = batch.slice(first, min(ANNULUS_VECTORS, end - first))
                    yield ring_of(part)

    def ring_of(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, own = part.column("vec_id").to_numpy(), matrix(part.column("vector"), width)
        distance = part.column("distance").to_numpy()
        asking = np.flatnonzero(part.column("is_query").to_numpy(zero_copy_only=False).astype(bool))
        radii = np.full(len(asking), np.inf)
        for i, row in enumerate(asking):
            scores = (own @ own[row])[ids != ids[row]]
            if len(scores) >= k:
                # squared distance of the k-th best so far, a little widened against rounding
                worst = np.partition(scores, len(scores) - k)[len(scores) - k]
                radii[i] = np.sqrt(max(0, (own[row] ** 2).sum() + longest - 2 * worst)) + 1e-6 * (1 + longest**0.5)
        values = (ids.min(), part.column("pivot")[0].as_py(), distance.min(), distance.max())
        packed = (ids, own, ids[asking], own[asking], radii)
        return pa.RecordBatch.from_pylist([dict(zip(names, [*values, *(x.tobytes() for x in packed)]))], ring_schema)

    names = ["ring", "pivot", "inner", "outer", "ids", "vectors", "query_ids", "queries", "radii"]
    ring_schema = pa.schema(list(zip(names, [pa.int64(), pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 5])))
    keyed = rows.withColumn("at", locate("vector")).select("vec_id", "vector", "is_query", "at.*")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ("pivot", "distance", "vec_id")
    rings = stored(keyed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(cut_rings, RING_TYPE), "rings")

    @F.arrow_udf("array<struct<around:int,nearest:double,farthest:double>>")
    def reach(queries: pa.Array, radii: pa.Array) -> pa.Array:
        out = []
        for asked, radius in zip(queries, radii):
            asked = np.frombuffer(asked.as_buffer()).reshape(-1, width)
            far, radius = distances(np.c_[asked, np.zeros(len(asked))], pivots), np.frombuffer(radius.as_buffer())[:, None]
            out.append([{"around": i, "nearest": a, "farthest": b} for i, (a, b) in enumerate(zip((far - radius).min(0), (far + radius).max(0)))])
        return pa.array(out, pa.list_(pa.struct([("around", pa.int32()), ("nearest", pa.float64()), ("farthest", pa.float64())])))

    blocks = -(-queries // QUERIES_PER_BLOCK)
    asking = rings.where(F.length("query_ids") > 0).select("ring", "query_ids", "queries", "radii")
    reached = (
        asking.select(F.col("ring").alias("home"), F.explode(reach("queries", "radii")).alias("r"))
        .join(rings.select("ring", "pivot", "inner", "outer"), F.col("r.around") == F.col("pivot"))
        .where("inner <= r.farthest AND outer >= r.nearest")
        .select("ring", "home")
    )
    visits = (
        reached.join(asking.withColumnRenamed("ring", "home"), "home")
        .groupBy("ring", F.pmod(F.xxhash64("home"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("query_ids", "queries", "radii")).alias("visitors"))
    )

    @F.arrow_udf(f"array<struct<{result.replace(' ', ':').replace(',:', ',')}>>")
    def search(visitors: pa.Array, ids: pa.Array, vectors: pa.Array) -> pa.Array:
        out = []
        for guests, own_ids, own in zip(visitors, ids, vectors):
            own_ids, own = np.frombuffer(own_ids.as_buffer(), np.int64), np.frombuffer(own.as_buffer()).reshape(-1, width)
            joined = lambda name, kind: np.frombuffer(b"".join(guests.values.field(name).to_pylist()), kind)
            asked_ids, asked, radii = joined("query_ids", np.int64), joined("queries", np.float64).reshape(-1, width), joined("radii", np.float64)
            least = ((asked**2).sum(1) + longest - radii**2) / 2
            found = []
            for query, scores, bound in zip(asked_ids.tolist(), asked @ own.T, least):
                among = np.flatnonzero((scores >= bound) & (own_ids != query))
                for i in among[best(scores[among], own_ids[among], k)]:
                    found.append({"query_id": query, "vec_id": int(own_ids[i]), "score": round(scores[i])})
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])))

    found = visits.join(rings.select("ring", "ids", "vectors"), "ring").select(F.explode(search("visitors", "ids", "vectors")).alias("f")).select("f.*")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
