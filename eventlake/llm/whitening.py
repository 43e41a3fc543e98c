"""Whitened embeddings: principal components with unit variance.

Spark sums the vectors and their centred products; what is left is one covariance matrix as
wide as a vector. Its leading eigenvectors come from contour integration (FEAST): solves of
the covariance, shifted by complex points on a circle around an interval of eigenvalues, add
up to a filter that keeps the eigenvectors inside and damps all others. Rayleigh-Ritz steps
extract them from filtered vectors, and the signs of the pivots of a symmetric elimination
(the inertia) tell how many there must be, so that none is missed.

Entries are taken in whole steps of 1/64, which makes sums over any number of rows exact and
independent of their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.batches import map_batches

COMPONENTS = 32
STEPS = 64  # whole steps for each unit of an entry
OFFSET = 1_000_000  # keeps the stepped entries positive
LARGEST = 1 << 40  # entries beyond this many steps count as this many
NODES = 16
ROUNDS = 200
SMALLEST = 1e-12  # least variance of a component, as a share of the largest


def _usable(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """vec_id and vector of the rows whose vector has entries, all of them finite numbers."""
    vectors = batch.column("embedding")
    vectors = vectors.cast(pa.list_(pa.float64()))
    entries = pc.fill_null(pc.is_finite(vectors.flatten()), False)
    bad = pc.list_parent_indices(vectors).filter(pc.invert(entries))
    usable = pc.greater(pc.fill_null(pc.list_value_length(vectors), 0), 0).to_numpy(zero_copy_only=False).copy()
    usable[bad.to_numpy()] = False
    return batch.column("vec_id").filter(pa.array(usable)), vectors.filter(pa.array(usable))


def stepped(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of one width as rows of whole steps."""
    entries = vectors.flatten().to_numpy().reshape(-1, width)
    return np.clip(np.floor(STEPS * entries), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def _add_up(embeddings: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sum of the vectors of the commonest width (the larger one of equals)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            _, vectors = _usable(batch)
            widths = pc.list_value_length(vectors).to_numpy()
            for width in np.unique(widths).tolist():
                own = stepped(vectors.filter(pa.array(widths == width)), width)
                n, total = totals.get(width, (0, 0))
                totals[width] = n + len(own), total + own.sum(axis=0)
        for width, (n, total) in totals.items():
            columns = [np.full(width, width), np.arange(width), np.full(width, n), total]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["width", "place", "n", "total"])

    rows = map_batches(embeddings, add, "width bigint, place bigint, n bigint, total bigint")
    sums = rows.groupBy("width", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    widths = sums.where("place = 0").orderBy(F.desc("n"), F.desc("width")).select("width", "n").first()
    if widths is None:
        return 0, np.empty(0, np.int64)
    own = sums.where(F.col("width") == widths.width).orderBy("place").select("total").collect()
    return widths.n, np.array([r.total for r in own], np.int64)


def _covariance(embeddings: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """Covariance, with divisor n, of the vectors as wide as `total`."""
    width = len(total)
    centre = np.rint(total / n).astype(np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            _, vectors = _usable(batch)
            vectors = vectors.filter(pc.equal(pc.list_value_length(vectors), width))
            own = (stepped(vectors, width) - centre).astype(float)
            products += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int64()), pa.array([row.tobytes() for row in products])], names=["place", "products"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, float) for row in rows.column("products").to_pylist())
        return pa.table({"place": rows.column("place")[:1], "products": pa.array([total.tobytes()])})

    kind = "place bigint, products binary"
    rows = map_batches(embeddings, multiply, kind).groupBy("place").applyInArrow(add, kind).collect()
    products = np.array([np.frombuffer(r.products, float) for r in sorted(rows)]).reshape(width, width)
    rest = total / n - centre
    return products / n - np.outer(rest, rest)


def count_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed a value.

    Symmetric elimination keeps the signs of the eigenvalues (Sylvester's law of inertia). It
    takes out the largest diagonal entry or, where an entry beside the diagonal is much
    larger, the two rows and columns of that one, which hold one positive eigenvalue.
    """
    rest = matrix - value * np.eye(len(matrix))
    above = 0
    while len(rest):
        i = int(np.abs(rest.diagonal()).argmax())
        row, column = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if not rest[row, column]:
            break
        one = abs(rest[i, i]) >= 0.64 * abs(rest[row, column])
        taken = [i] if one else [row, column]
        above += int(rest[i, i] > 0) if one else 1
        kept = np.delete(np.arange(len(rest)), taken)
        beside = rest[np.ix_(kept, taken)]
        rest = rest[np.ix_(kept, kept)] - beside @ np.linalg.solve(rest[np.ix_(taken, taken)], beside.T)
    return above


def _lower_end(matrix: np.ndarray, wanted: int, top: float) -> tuple[float, int]:
    """A value with at least `wanted` eigenvalues above it, few more if they can be parted,
    and their number."""
    low, high = SMALLEST * top, top
    count = count_above(matrix, low)
    wanted = min(wanted, count)
    while count > wanted * 1.25 and high - low > 1e-9 * top:
        middle = (low + high) / 2
        if (inside := count_above(matrix, middle)) >= wanted:
            low, count = middle, inside
        else:
            high = middle
    return low, count


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as
    columns. Eigenvalues that are zero but for rounding are left out."""
    width = len(matrix)
    top = 1.01 * float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    if not top:
        return np.empty(0), np.empty((width, 0))
    low, count = _lower_end(matrix, wanted, top)
    centre, radius = (low + top) / 2, (top - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (points + 1))
    keep_inside = sum(w / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(width) - matrix, np.eye(width))).real for w, turn in zip(weights, turns, strict=True))
    vectors = np.random.default_rng(7).standard_normal((width, min(width, 2 * count + 8)))
    for _ in range(ROUNDS):
        basis = np.linalg.qr(keep_inside @ vectors)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        values, vectors = values[::-1], basis @ turned[:, ::-1]
        inside = int((values > low).sum())
        errors = np.linalg.norm(matrix @ vectors[:, :inside] - vectors[:, :inside] * values[:inside], axis=0)
        if inside == count and errors.max(initial=0.0) <= 1e-13 * top:
            return values[: min(wanted, count)], vectors[:, : min(wanted, count)]
    raise ArithmeticError(f"{count} eigenvalues lie above {low}, {inside} were found with errors up to {errors.max(initial=0.0)}")


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened components, learned from `n` vectors."""

    n: int
    total: np.ndarray  # sum of the stepped vectors
    variances: np.ndarray  # of the components, falling
    directions: np.ndarray  # a column per component
    explained: np.ndarray  # each component's share of the whole variance
    error: float  # largest difference between the whitened vectors' covariance and the identity


def fit(embeddings: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the leading components from all vectors; fewer if the vectors span fewer."""
    vectors = embeddings.select("vec_id", "embedding")
    n, total = _add_up(vectors)
    if not n:
        return Whitening(0, total, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    covariance = _covariance(vectors, n, total)
    variances, directions = leading_eigenvectors(covariance, components)
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances))).max(initial=0.0)
    return Whitening(n, total, variances, directions, variances / covariance.trace() if len(variances) else variances, float(error))


def whiten(embeddings: DataFrame, learned: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (a value per component) of every usable vector.

    deviation is the sum of (n * x - total)^2 over the vector's stepped entries x, exact; null
    if it exceeds 64 bits. Vectors that are null or empty, hold a null or an infinite entry or
    no number, or have another width than most are left out. Null and repeated ids and vectors
    stay as they are.
    """
    n, width = learned.n, len(learned.total)
    scaled = learned.directions / np.sqrt(learned.variances)
    vectors = embeddings.select("vec_id", "embedding")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if n else []:
            ids, rows = _usable(batch)
            fitting = pc.equal(pc.list_value_length(rows), width)
            away = n * stepped(rows.filter(fitting), width) - learned.total
            squares = pa.array((away * away).sum(axis=1), mask=(away.astype(float) ** 2).sum(axis=1) >= 2.0**63)
            values = (away / n) @ scaled
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays([ids.filter(fitting), squares, pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], names=["vec_id", "deviation", "whitened"])

    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation bigint, whitened array<double>"
    return map_batches(vectors, project, schema)


def whitened_embeddings(spark, sf_dir: str) -> DataFrame:
    """Whiten all embeddings; a row per vector and component, numbered from 1."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    learned = fit(embeddings)
    shares = F.array(*map(F.lit, learned.explained.tolist())).cast("array<double>")
    rows = whiten(embeddings, learned).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(learned.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(learned.error).alias("identity_error"),
    )
