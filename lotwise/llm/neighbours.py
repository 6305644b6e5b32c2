"""Approximate nearest neighbours by multi-index hashing of rotated binary codes.

A rotation learned on a sample turns each vector into a code of up to 64 bits that keeps near vectors near. Codes are
cut into 16-bit pieces, each with an index of its own. Two codes within a Hamming radius agree, but for an even share
of that radius, on at least one piece, so probing the pieces finds every code within the radius; true distances then
rank what is found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_BITS = 16
SAMPLE = 10_000  # vectors that the rotation and the radius are learned from
SAMPLE_QUERIES = 300
FOUND_SHARE = 0.97  # of the sample's true neighbours, that the radius must cover
INDEX_ROWS = 16_384  # in one task
QUERY_ROWS = 4_096


@dataclass
class Codes:
    """The rotation of vectors to bits, and the Hamming radius within which neighbours are looked for."""

    center: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's code as 16-bit pieces, one column for each."""
        bits = (vectors - self.center) @ self.rotation > 0
        pieces = -(-bits.shape[1] // PIECE_BITS)
        padded = np.zeros((len(bits), pieces * PIECE_BITS), dtype=bool)
        padded[:, :bits.shape[1]] = bits
        return np.packbits(padded, axis=1).view(np.uint16)


def learn_codes(sample: np.ndarray, neighbours: int) -> Codes:
    """Principal axes, turned so that rounding to signs loses least, with the radius that covers the sample's neighbours."""
    center = sample.mean(axis=0)
    moved = sample - center
    _, axes = np.linalg.eigh(moved.T @ moved)
    axes = axes[:, ::-1][:, :64]
    projected = moved @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(30):
        u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (u @ v).T
    codes = Codes(center, axes @ turn)
    asked = sample[:SAMPLE_QUERIES]
    apart = (asked**2).sum(1)[:, None] - 2 * asked @ sample.T + (sample**2).sum(1)
    np.fill_diagonal(apart, np.inf)
    nearest = np.argsort(apart, axis=1)[:, :min(neighbours, len(sample) - 1)]
    pieces = codes.of(sample)
    bits = np.bitwise_count(pieces[:len(asked), None, :] ^ pieces[nearest]).sum(axis=2)
    codes.radius = int(np.quantile(bits, FOUND_SHARE, method="higher")) if bits.size else 64
    return codes


class MultiIndex:
    """An index for each piece of the codes: its distinct values, and the rows that have each."""

    def __init__(self, pieces: np.ndarray) -> None:
        self.pieces = pieces
        self.tables = []
        for column in pieces.T:
            values, of_row, count = np.unique(column, return_inverse=True, return_counts=True)
            self.tables.append((values, np.argsort(of_row, kind="stable"), np.cumsum(count) - count, count))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        probed = np.zeros(len(self.pieces), dtype=bool)
        for piece, (values, rows, first, count) in zip(code, self.tables):
            hit = np.flatnonzero(np.bitwise_count(values ^ piece) <= radius // len(code))
            size = count[hit]
            at = np.arange(size.sum()) + np.repeat(first[hit] - np.cumsum(size) + size, size)
            probed[rows[at]] = True
        rows = np.flatnonzero(probed)
        return rows[np.bitwise_count(self.pieces[rows] ^ code).sum(axis=1) <= radius]


def usable(vector: str, dimensions: int) -> Column:
    """Whether a vector has the right length, only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: Column, neighbours: int = 10) -> DataFrame:
    """The nearest other vectors to each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` says which rows are queries. ``score`` is the Euclidean
    distance of the original vectors in double precision; of equal ones the smaller ``vec_id`` is first. A query gets
    all others if there are fewer than ``neighbours``. Vectors that are null, zero, of another length than most, or hold
    null or non-finite components take no part. Rows that repeat an id count once. An empty table gives no rows.

    Index rows and queries meet in blocks of bounded size, each pair of blocks in one task. Where the radius finds too
    few, it grows until there are enough.
    """
    spark = vectors.sparkSession
    size = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = size[0] if size else 1
    rows = vectors.where(usable("embedding", dimensions)).select("vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("asks"))
    total, asked = (int(x or 0) for x in rows.agg(F.count("*"), F.sum(F.col("asks").cast("int"))).first())
    share = min(1.0, SAMPLE / max(total, 1))
    drawn = rows.where(F.pmod(F.xxhash64(F.lit("codes"), "vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("embedding").toArrow()
    sample = drawn.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    sent = spark.sparkContext.broadcast(learn_codes(sample, neighbours) if len(sample) > 1 else Codes(np.zeros(dimensions), np.eye(dimensions)[:, :64], 64))
    shards, blocks = total // INDEX_ROWS + 1, asked // QUERY_ROWS + 1

    def spread(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    index = rows.select("vec_id", "embedding", F.lit(False).alias("asks"), part(shards).alias("shard"), spread(blocks).alias("block"))
    asking = rows.where("asks").select("vec_id", "embedding", "asks", spread(shards).alias("shard"), part(blocks).alias("block"))

    def search(table: pa.Table) -> pa.Table:
        codes = sent.value
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        all_vectors = table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        pieces = codes.of(all_vectors)
        own, stored_vectors = ids[~asks], all_vectors[~asks]
        index = MultiIndex(pieces[~asks])
        out: list[list] = [[], [], []]
        for query, vector, code in zip(ids[asks], all_vectors[asks], pieces[asks]):
            radius = codes.radius
            while True:
                found = index.within(code, radius)
                found = found[own[found] != query]
                found = found[np.unique(own[found], return_index=True)[1]]
                if len(found) >= neighbours or radius >= PIECE_BITS * len(code):
                    break
                radius += len(code)
            difference = stored_vectors[found] - vector
            distance = np.sqrt(np.einsum("ij,ij->i", difference, difference))
            best = np.lexsort((own[found], distance))[:neighbours]
            for values, value in zip(out, (np.repeat(query, len(best)), own[found[best]], distance[best])):
                values.append(value)
        joined = [np.concatenate(v) if v else np.zeros(0) for v in out]
        return pa.table({"query_id": pa.array(joined[0].astype(np.int64)), "vec_id": pa.array(joined[1].astype(np.int64)), "score": pa.array(joined[2].astype(np.float64))})

    found = index.unionByName(asking).groupBy("shard", "block").applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= neighbours)
