"""Whiten embeddings: project them on their main components, each scaled to unit variance.

The components are eigenvectors of the covariance of all distinct vectors. The
covariance matrix itself is never formed. Spark applies it to a block of
directions in one pass over the vectors, and Chebyshev-filtered subspace
iteration needs nothing else: a polynomial of the covariance, built by a
three-term recurrence of such passes, damps the part of the spectrum that isn't
wanted; the block is made orthogonal again, and the small eigenproblem within it
(Rayleigh-Ritz) gives the next estimates. This goes on until the residual of
every component shows that it is an eigenvector to working precision.

Entries are rounded down to multiples of ``1 / Rules.scale`` first. Sums of the
resulting integers are exact, so the mean is subtracted without cancellation and
equal vectors are found reliably.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.storage import WorkFolder

_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Rules:
    """Number of components, further directions in the block, degree of the filter, and the residual to reach.

    The residual is relative to the largest eigenvalue. More ``spare`` directions
    separate the wanted part of the spectrum better and so save passes.
    """

    components: int = 16
    spare: int = 32
    degree: int = 8
    residual: float = 1e-14
    rounds: int = 60
    scale: int = 64
    seed: int = 5


def _rounder(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Usable vectors as 32-bit integers, end to end in one binary cell each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            batch = batch.filter(lists.is_valid())
            values = batch["embedding"].flatten()
            sizes = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = values.to_numpy(zero_copy_only=False).astype(np.float64)
            owner = np.repeat(np.arange(len(batch)), sizes)
            good = sizes > 0
            good[owner[~np.isfinite(numbers)]] = False  # nulls arrive as NaN
            whole = np.floor(scale * numbers[good[owner]])
            if len(whole) and np.abs(whole).max() >= 2 ** 31:
                raise ValueError(f"an embedding has an entry of {2 ** 31 // scale} or more")
            ends = np.concatenate([[0], np.cumsum(4 * sizes[good])])
            cells = pa.LargeBinaryArray.from_buffers(pa.large_binary(), int(good.sum()), [
                None, pa.py_buffer(ends), pa.py_buffer(whole.astype(np.int32))])
            yield pa.record_batch([batch["vec_id"].filter(pa.array(good)), pa.array(sizes[good], pa.int32()),
                                   cells.cast(pa.binary())], ["vec_id", "width", "vector"])
    return read


def _matrix(cells: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), np.int32).reshape(-1, width).astype(np.int64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many vectors in one cell, so that later passes read whole matrices."""
    held, size = [], 0
    for batch in batches:
        for cell in batch["vector"].to_pylist():
            held.append(cell)
            size += len(cell)
            if size >= _BLOCK_BYTES:
                yield pa.record_batch([pa.array([b"".join(held)], pa.binary())], ["vector"])
                held, size = [], 0
    if held:
        yield pa.record_batch([pa.array([b"".join(held)], pa.binary())], ["vector"])


class Fit:
    """The distinct vectors, and sums over them that Spark computes in one pass each."""

    def __init__(self, blocks: DataFrame, width: int):
        self.blocks, self.width = blocks, width
        sums = self.total(lambda x: np.append(x.sum(axis=0), len(x)), np.int64)
        self.sums, self.n = sums[:-1], int(sums[-1])

    def total(self, part: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
        """The sum of ``part`` over blocks of vectors (as integers, one in each row)."""
        width = self.width

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            whole = sum(part(_matrix(batch["vector"].slice(k, 1), width)) for batch in batches for k in range(len(batch)))
            if np.ndim(whole):
                yield pa.record_batch([pa.array(np.arange(whole.size)), pa.array(whole.ravel().astype(kind))], ["cell", "value"])

        value = "long" if kind is np.int64 else "double"
        rows = (self.blocks.mapInArrow(add, f"cell long, value {value}").groupBy("cell").agg(F.sum("value").alias("value"))
                .toArrow())
        out = np.empty(len(rows), kind)
        out[rows["cell"].to_numpy()] = rows["value"].to_numpy()
        return out

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """Subtracts the mean, in integers up to the last step."""
        n, sums = self.n, self.sums
        return lambda x: (n * x - sums) / n

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``directions``, from the vectors themselves."""
        centred, n = self.centred(), self.n

        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ directions)

        return self.total(part).reshape(directions.shape) / n


def lowest_eigenvalue(fit: Fit, start: np.ndarray, steps: int = 10) -> float:
    """A lower estimate of the covariance's smallest eigenvalue, by some Lanczos steps."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    while True:
        now = fit.covariance_times(basis[-1][:, None])[:, 0]
        diagonal.append(float(now @ basis[-1]))
        for _ in range(2):
            for other in basis:
                now = now - (now @ other) * other
        length = float(np.linalg.norm(now))
        if len(diagonal) == min(steps, fit.width) or length <= 1e-10 * max(diagonal):
            break
        beside.append(length)
        basis.append(now / length)
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))
    return max(0.0, float(values[0] - length * abs(vectors[-1, 0])))


def principal_components(fit: Fit, rules: Rules = Rules()) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of the covariance in falling order, and their unit eigenvectors as columns.

    Directions without variance are left out.
    """
    draw = np.random.default_rng(rules.seed)
    wanted = min(rules.components, fit.width)
    block = np.linalg.qr(draw.standard_normal((fit.width, min(fit.width, wanted + rules.spare))))[0]
    low = lowest_eigenvalue(fit, draw.standard_normal(fit.width)) if block.shape[1] < fit.width else 0.0
    last = np.inf
    for _ in range(rules.rounds):
        image = fit.covariance_times(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        off = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        # Below the residual asked for, rounding decides; a residual that stays there is as good as it gets.
        if off <= rules.residual * values[0] or off <= 100 * rules.residual * values[0] and off > last / 2:
            break
        last = off
        if block.shape[1] == fit.width:
            block = np.linalg.qr(block)[0]
            continue
        middle = (values[-1] + low) / 2
        half = max((values[-1] - low) / 2, 1e-6 * values[0])
        # Chebyshev polynomials of the covariance, mapped so that the unwanted eigenvalues lie in [-1, 1].
        before, now = block, (image - middle * block) / half
        for _ in range(rules.degree - 1):
            before, now = now, 2 / half * (fit.covariance_times(now) - middle * now) - before
        block = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    else:
        raise ArithmeticError(f"the components have a residual of {off / values[0]:.1e} after {rules.rounds} rounds")
    some = values[:wanted] > 1e-12 * max(values[0], 1e-300)
    vectors = block[:, :wanted][:, some]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return values[:wanted][some], vectors


def _projector(fit: Fit, values: np.ndarray, vectors: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    n, sums, width, count = fit.n, fit.sums, fit.width, len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                piece = batch.slice(at, 4096)
                if not len(piece):
                    continue
                apart = n * _matrix(piece["vector"], width) - sums
                if float(np.abs(apart).max()) ** 2 * width < 2 ** 62:
                    deviation = pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
                else:
                    deviation = pa.array([sum(int(v) ** 2 for v in row) for row in apart], pa.decimal128(38, 0))
                white = apart / n @ vectors / np.sqrt(values)
                rows = pa.array(np.repeat(np.arange(len(piece)), count))
                yield pa.record_batch([piece["vec_id"].take(rows), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(piece))),
                                       deviation.take(rows), pa.array(white.ravel())],
                                      ["vec_id", "component", "deviation", "whitened"])
    return project


def whitened(embeddings: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per usable vector of ``embeddings(vec_id, embedding, ...)`` and component, numbered from 1.

    Columns: ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (n²
    times the squared distance to their mean, in steps of ``1 / scale``, exact), ``whitened``
    (the coordinate), ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest departure of the coordinates' covariance from the identity).

    Vectors that are null or empty, or hold a null or non-finite entry, are left
    out, as are those of another length than most have. Repeated vectors are
    learned from once, and every row of theirs is returned. Without variance,
    as in an empty table, there are no components and no rows.
    """
    spark = embeddings.sparkSession
    work = WorkFolder(spark, "embedding_whitening")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = work.keep(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        _rounder(rules.scale), "vec_id long, width int, vector binary"), "vectors")
    usual = vectors.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    vectors = vectors.filter(F.col("width") == usual.width)
    fit = Fit(work.keep(vectors.select("vector").distinct().mapInArrow(_packed, "vector binary"), "distinct"), usual.width)

    values, directions = principal_components(fit, rules)
    if not len(values):
        return spark.createDataFrame([], schema)
    centred = fit.centred()
    variance = float(fit.total(lambda x: np.array([np.square(centred(x)).sum()]))[0]) / fit.n

    def squares(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ directions / np.sqrt(values)
        return white.T @ white

    error = float(np.abs(fit.total(squares).reshape(len(values), -1) / fit.n - np.eye(len(values))).max())
    share = F.element_at(F.array(*(F.lit(float(v) / variance) for v in values)), F.col("component"))
    return (vectors.select("vec_id", "vector")
            .mapInArrow(_projector(fit, values, directions), "vec_id long, component int, deviation decimal(38,0), whitened double")
            .select("vec_id", "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    share.alias("explained"), F.lit(error).alias("identity_error")))


def run_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings under ``folder`` on their 16 main components."""
    found = whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
