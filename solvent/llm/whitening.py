"""Whiten vectors: centre them, turn them to their principal components and scale these to unit variance.

The spread of the vectors is kept as a spectrum (eigenvalues and eigenvectors), never as a matrix to decompose. Each
task adds its vectors one by one as centred rank-one updates. The new eigenvalues are the roots of a secular equation;
directions that an update does not touch, and equal eigenvalues, are taken out of it first. Spectra of tasks are combined by adding the
eigenvectors of one to the other in the same way, in groups, until one is left. Its eigenvectors carry rounding errors of
many updates, so a last pass over the vectors projects their covariance on them and solves that small problem.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from solvent.llm.top_products import _matrix

GROUP = 32  # spectra that one task combines
_EPS = np.finfo(float).eps
_STATE = "part long, n long, sums array<long>, numbers array<double>"


def _roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances [j, i] from the i-th root of 1 + sum(weights / (poles - x)) to the j-th pole; one root follows each pole.

    Each root is sought from its nearer pole, so that small distances keep their precision. Steps come from a rational
    function with the two poles around the root, and from halving where that leaves the interval.
    """
    k = len(poles)
    at, half = np.arange(k), np.append(np.diff(poles), weights.sum()) / 2
    apart, weights = poles[:, None] - poles, weights[:, None]
    upper = 1 + (weights / (apart - half)).sum(0) < 0
    near = at + (upper & (at < k - 1))
    low, high = np.where(near > at, -half, np.where(upper, half, 0)), np.where(near > at, 0, np.where(upper, 2 * half, half))
    apart, below = apart[:, near], at[:, None] <= at
    x = (low + high) / 2
    for _ in range(60):
        distance = apart - x
        part = weights / distance
        slope = part / distance
        value = 1 + part.sum(0)
        done = np.abs(value) <= 64 * _EPS * (1 + np.abs(part).sum(0))  # no more than rounding errors
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        left = (slope * below).sum(0)
        right = slope.sum(0) - left
        to_left, to_right = distance[at, at], np.where(at < k - 1, distance[np.minimum(at + 1, k - 1), at], 1.0)
        c = value - left * to_left - right * to_right
        a, b = c * (to_left + to_right) + left * to_left**2 + right * to_right**2, to_left * to_right * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        step[-1] = to_left[-1] + left[-1] * to_left[-1] ** 2 / c[-1]  # no pole follows the last root
        x = np.where(done, x, np.where((x + step > low) & (x + step < high), x + step, (low + high) / 2))
    return apart - x


class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of the scatter of n vectors about their mean."""

    def __init__(self, sums: np.ndarray, n: int = 0, numbers: np.ndarray | None = None) -> None:
        size = len(sums)
        self.n, self.sums = n, sums
        self.values, self.vectors = (np.zeros(size), np.eye(size)) if numbers is None else (numbers[:size], numbers[size:].reshape(size, size))

    def update(self, v: np.ndarray) -> None:
        """Add v vᵀ."""
        z, values = v @ self.vectors, self.values
        length = np.sqrt(z @ z)
        if length == 0:
            return
        tolerance = 8 * _EPS * max(values[-1], length**2)
        cuts = np.flatnonzero(np.diff(values) > tolerance) + 1
        if len(cuts) < len(values) - 1:  # turn the vectors of equal values so that only the last of them meets v
            for start, end in zip([0, *cuts], [*cuts, len(values)]):
                if end - start > 1 and (own := np.sqrt(z[start:end] @ z[start:end])) > 0:
                    mirror = z[start:end].copy()
                    mirror[-1] += np.copysign(own, mirror[-1])
                    block = self.vectors[:, start:end]
                    self.vectors[:, start:end] = block - np.outer(block @ mirror, 2 * mirror / (mirror @ mirror))
                    z[start:end] = 0
                    z[end - 1] = -np.copysign(own, mirror[-1])
        live = np.flatnonzero(np.abs(z) * length > tolerance)
        if len(live):
            poles, k, at = values[live], len(live), np.arange(len(live))
            distance = _roots(poles, z[live] ** 2)
            # The weights for which these roots are exact give vectors at right angles, whatever error the roots have.
            others = np.where(at < at[:, None], poles - poles[:, None], np.append(poles[1:], 0) - poles[:, None])
            others[:, -1] = 1
            exact = np.copysign(np.sqrt(np.abs(np.prod(distance / others, 1))), z[live])
            turn = exact[:, None] / distance
            turn /= np.sqrt((turn**2).sum(0))
            values = values.copy()
            values[live] = poles - distance[at, at]
            self.vectors[:, live] = self.vectors[:, live] @ turn
            order = np.argsort(values, kind="stable")
            self.values, self.vectors = values[order], self.vectors[:, order]

    def add(self, x: np.ndarray) -> None:
        """Add one vector of whole numbers."""
        if self.n:
            self.update((x - self.sums / self.n) * np.sqrt(self.n / (self.n + 1)))
        self.n, self.sums = self.n + 1, self.sums + x

    def join(self, other: Spectrum) -> None:
        """Add all vectors of another spectrum."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(np.sqrt(value) * vector)
        if self.n and other.n:
            self.update((other.sums / other.n - self.sums / self.n) * np.sqrt(self.n / (self.n + other.n) * other.n))
        self.n, self.sums = self.n + other.n, self.sums + other.sums


def _state(part: int, n: int, sums: np.ndarray, *numbers: np.ndarray) -> pa.Table:
    rows = [[part], [n], [sums], [np.concatenate([x.ravel() for x in numbers])]]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
    return pa.table([pa.array(r, k) for r, k in zip(rows, kinds)], names=["part", "n", "sums", "numbers"])


def _combined(states: DataFrame, merge: Callable[[pa.Table], tuple]) -> Row:
    """One state from those of all tasks, by rounds in which each task merges a group of them."""
    states = states.checkpoint()
    last = states.agg(F.max("part")).first()[0]

    def together(key: tuple, table: pa.Table) -> pa.Table:
        return _state(key[0].as_py(), *merge(table.sort_by("part")))

    while last:
        states, last = states.groupBy(F.floor(F.col("part") / GROUP).alias("group")).applyInArrow(together, _STATE), last // GROUP
    return states.first()


def _join_spectra(table: pa.Table) -> tuple:
    whole = None
    for n, sums, numbers in zip(*(table[c].to_pylist() for c in ("n", "sums", "numbers"))):
        own = Spectrum(np.array(sums), n, np.array(numbers))
        if whole is None:
            whole = own
        else:
            whole.join(own)
    return whole.n, whole.sums, whole.values, whole.vectors


def _add_up(table: pa.Table) -> tuple:
    return sum(table["n"].to_pylist()), np.sum(table["sums"].to_pylist(), 0), np.sum(table["numbers"].to_pylist(), 0)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over each row of (n * x - sums)², exactly."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    far = (x * n - sums if most * most * len(sums) < 2**63 else x.astype(object) * n - sums.astype(object)) ** 2
    return pa.array([Decimal(int(d)) for d in far.sum(1)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64, most: int = 16) -> DataFrame:
    """Every vector on the principal components of all distinct ones: up to `most` numbers with unit variance.

    Entries become x = floor(scale * entry). Mean, components and variances are those of the distinct x vectors, each
    counted once. Returns (key, whitened, deviation, n, explained, identity_error): deviation is n² times the squared distance
    from the mean, exactly; n the number of distinct vectors; explained the share of variance of each component; identity_error
    the largest difference between the covariance of the distinct vectors' whitened numbers and the identity.

    Nulls and edge cases: a vector that is null or holds null or non-finite entries is left out; shorter vectors end in
    zeros; null and repeated keys are kept. Directions without variance are no components: equal vectors only have none.
    """
    fine = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & fine).select(
        F.col(key).alias("key"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("x")
    )
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), size - F.size("x")))
    rows = rows.select("key", padded.alias("x")).checkpoint()
    distinct = rows.select("x").distinct().select(F.spark_partition_id().cast("long").alias("part"), "x").checkpoint()

    def each_task(work: Callable[[np.ndarray, object], object], finish: Callable[[object], tuple]) -> DataFrame:
        """One state for each task that has distinct vectors."""

        def run(batches):
            part, state = None, None
            for batch in batches:
                if batch.num_rows:
                    part = batch.column(0)[0].as_py() if part is None else part
                    state = work(_matrix(batch.column(1)), state)
            if part is not None:
                yield from _state(part, *finish(state)).to_batches()

        return distinct.mapInArrow(run, _STATE)

    def collect_spectrum(x: np.ndarray, state: Spectrum | None) -> Spectrum:
        state = state or Spectrum(np.zeros(size, np.int64))
        for row in x:
            state.add(row)
        return state

    found = _combined(each_task(collect_spectrum, lambda s: (s.n, s.sums, s.values, s.vectors)), _join_spectra)
    n, sums = (found["n"], np.array(found["sums"])) if found else (0, np.zeros(size, np.int64))
    mean, variances, components, total = sums / max(n, 1), np.zeros(0), np.zeros((size, 0)), 0.0
    if n and size:
        basis = np.linalg.qr(np.array(found["numbers"][size:]).reshape(size, size))[0]

        def covariance_on(directions: np.ndarray) -> np.ndarray:
            """Covariance of the distinct vectors along the columns of `directions`."""
            width = directions.shape[1]

            def work(x: np.ndarray, state: np.ndarray | None) -> np.ndarray:
                along = (x - mean) @ directions
                return along.T @ along + (0 if state is None else state)

            added = _combined(each_task(work, lambda s: (0, np.zeros(0, np.int64), s)), _add_up)
            return np.array(added["numbers"]).reshape(width, width) / n

        values, turn = np.linalg.eigh(covariance_on(basis))
        total = float(values.sum())
        chosen = np.flatnonzero(values[::-1] > max(total, 0) * 1e-12)[:most]
        variances, components = values[::-1][chosen], (basis @ turn)[:, ::-1][:, chosen]
    scaled = components / np.sqrt(variances)
    error = float(np.abs(covariance_on(scaled) - np.eye(len(variances))).max()) if len(variances) else 0.0

    def place(batches):
        for batch in batches:
            x = _matrix(batch.column(1)).reshape(batch.num_rows, size)
            values = ((x - mean) @ scaled).ravel()
            ends = np.arange(batch.num_rows + 1) * len(variances)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)), _deviations(x, n, sums)], names=["key", "whitened", "deviation"])

    kind = rows.schema["key"].dataType.simpleString()
    explained = F.array(*(F.lit(float(v / total)) for v in variances)).cast("array<double>")
    placed = rows.mapInArrow(place, f"key {kind}, whitened array<double>, deviation decimal(38,0)")
    return placed.select(F.col("key").alias(key), "whitened", "deviation", F.lit(n).cast("long").alias("n"), explained.alias("explained"), F.lit(error).alias("identity_error"))
