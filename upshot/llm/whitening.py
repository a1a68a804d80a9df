"""Whitening of embeddings by exact linear algebra on their integer scatter.

Vectors are quantized to whole numbers, so the scatter matrix n * sum(x x') - sum(x) sum(x)' is
exact, however many rows there are: tasks add up products of their rows, Spark adds up the
tasks, and only that matrix, whose size depends on the dimensions alone, reaches the driver.

Its characteristic polynomial is exact too. Modulo each of many primes the matrix is reduced
to Hessenberg form, which gives the polynomial by a short recurrence; Spark deals the
primes out, and the Chinese remainder theorem puts the whole coefficients together. All roots are
real, so by Descartes' rule the sign changes of the polynomial shifted by r count the roots
above r. Bisection with that count isolates each root, with its multiplicity, to more digits than a double
holds. Inverse iteration in extended precision then finds the unit vectors of each root's null space.

Rows whose vector is null or holds a null, NaN or infinite entry are left out. Shorter vectors
count as 0 in their missing dimensions. Repeated rows count as often as they occur. Components without
variance cannot be scaled and have no rows; neither has an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Entries become floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 64, 1_000_000
#: Primes stay below 2 ** 31, so that products of two remainders fit 64 bits.
PRIME_BITS = 31
#: Roots are found to 2 ** -ROOT_BITS.
ROOT_BITS = 40
PRIMES_AT_ONCE = 32


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Quantized vectors without their offset, one in a row, zero beyond a vector's own length."""
    sizes = column.value_lengths().to_numpy()
    values = np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    if len(values) and np.abs(values).max() >= 2**53:
        raise ValueError("an embedding entry is too large for exact whole numbers")
    out = np.zeros((len(column), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = values.astype(np.int64)
    return out


def _scatter(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """Number, sums and products of the task's rows, as one row per dimension."""
    total = np.zeros((dimensions + 1, dimensions + 1), object)
    for batch in batches:
        rows = _matrix(batch.column("vector"), dimensions)
        rows = np.concatenate([rows, np.ones((len(rows), 1), np.int64)], axis=1)
        # Doubles are exact up to 2 ** 53, and much faster to multiply than whole numbers.
        exact = len(rows) * int(np.abs(rows).max(initial=0)) ** 2 < 2**53
        kind = float if exact else object
        products = rows.T.astype(kind) @ rows.astype(kind)
        total += products.astype(np.int64).astype(object) if exact else products
    if total[-1, -1]:
        yield pa.RecordBatch.from_pydict({"i": np.repeat(np.arange(dimensions + 1), dimensions + 1), "j": np.tile(np.arange(dimensions + 1), dimensions + 1),
                                          "product": pa.array([str(x) for x in total.reshape(-1)])})


def is_prime(n: int) -> bool:
    """Exact for numbers below 3 * 10 ** 9 (Miller-Rabin with the bases 2, 3, 5 and 7)."""
    if n < 11 or n % 2 == 0:
        return n in (2, 3, 5, 7)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(base, odd, n) == 1 or any(pow(base, odd << i, n) == n - 1 for i in range(twos)) for base in (2, 3, 5, 7))


def polynomial_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomial of a matrix of Python numbers modulo each prime, highest power last."""
    n, p = len(matrix), primes.astype(np.int64)
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in p])
    at, one = np.arange(len(p)), p[:, None]
    for k in range(n - 2):
        # Bring a non-zero entry below the diagonal; without one the column is done.
        pivot = k + 1 + np.argmax(h[:, k + 1 :, k] != 0, axis=1)
        rows = h[at, pivot].copy()
        h[at, pivot], h[:, k + 1] = h[:, k + 1].copy(), rows
        columns = h[at, :, pivot].copy()
        h[at, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), columns
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(h[:, k + 1, k], p)])
        factor = h[:, k + 2 :, k] * inverse[:, None] % one
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, k + 1, None] % one[:, None]) % one[:, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None] % one[:, None]).sum(axis=2)) % one
    leading = [np.concatenate([np.ones((len(p), 1), np.int64), np.zeros((len(p), n), np.int64)], axis=1)]
    for k in range(n):
        last = leading[k]
        new = (np.roll(last, 1, axis=1) - h[:, k, k, None] * last) % one
        below = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            new = (new - (below * h[:, i, k] % p)[:, None] * leading[i]) % one
        leading.append(new)
    return leading[n]


def characteristic_polynomial(matrix: np.ndarray, spark) -> list[int]:
    """Exact coefficients of det(x - matrix) of a symmetric matrix, highest power last."""
    n = len(matrix)
    # No root exceeds the largest absolute row sum, so no coefficient exceeds (1 + it) ** n.
    bound = 2 * (1 + max(sum(abs(x) for x in row) for row in matrix)) ** n
    primes, product, candidate = [], 1, (1 << PRIME_BITS) - 1
    while product <= bound:
        if is_prime(candidate):
            primes.append(candidate)
            product *= candidate
        candidate -= 2

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_numpy()
            for i in range(0, len(own), PRIMES_AT_ONCE):
                some = own[i : i + PRIMES_AT_ONCE]
                yield pa.RecordBatch.from_pydict({"prime": some, "coefficients": pa.array(list(polynomial_modulo(matrix, some)))})

    dealt = spark.createDataFrame([(q,) for q in primes], "prime bigint").repartition(-(-len(primes) // PRIMES_AT_ONCE))
    found = dealt.mapInArrow(reduce, "prime bigint, coefficients array<bigint>").collect()
    shares = {row["prime"]: product // row["prime"] for row in found}
    weights = {q: share * pow(share, -1, q) for q, share in shares.items()}
    out = [sum(row["coefficients"][k] * weights[row["prime"]] for row in found) % product for k in range(n + 1)]
    return [c - product if 2 * c > product else c for c in out]


def _roots_above(polynomial: list[int], shift: int) -> int:
    """How many roots, with multiplicity, exceed ``shift``; exact if all roots are real."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += shift * c[k + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The ``count`` largest positive roots of a polynomial with real roots only, falling, to 2 ** -ROOT_BITS."""
    n = len(polynomial) - 1
    # Roots of the scaled polynomial are 2 ** ROOT_BITS times larger, so whole numbers locate them.
    scaled = [c << ROOT_BITS * (n - k) for k, c in enumerate(polynomial)]
    top = 1 << max(1, (abs(polynomial[n - 1]) << ROOT_BITS).bit_length())

    def value(x: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * x + c
        return total

    found: list[int] = []
    # Intervals (low, high] with the number of roots above either end, the highest one last.
    open_intervals = [(0, _roots_above(scaled, 0), top, 0)]
    while open_intervals and len(found) < count:
        low, above_low, high, above_high = open_intervals.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            sign = value(high) > 0
            if value(high) == 0:
                low = high
            while high - low > 1:
                middle = (low + high) // 2
                at = value(middle)
                low, high = (low, middle) if at == 0 or (at > 0) == sign else (middle, high)
        if high - low <= 1:
            found += [high] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        open_intervals += [(low, above_low, middle, above), (middle, above, high, above_high)]
    return [Fraction(x, 1 << ROOT_BITS) for x in found[:count]]


def _extended(x: int | Fraction) -> np.longdouble:
    """A number in extended precision."""
    high = float(x)
    return np.longdouble(high) + np.longdouble(float(x - Fraction(high)))


def _solver(matrix: np.ndarray):
    """Solve equations with one matrix by elimination with partial pivoting, in extended precision."""
    a, n = matrix.copy(), len(matrix)
    swaps, tiny = [], np.abs(a).max() * np.finfo(np.longdouble).eps
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        swaps.append(pivot)
        a[[k, pivot]] = a[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.copy()
        for k, pivot in enumerate(swaps):
            x[[k, pivot]] = x[[pivot, k]]
        for k in range(n):
            x[k + 1 :] -= a[k + 1 :, k] * x[k]
        for k in range(n - 1, -1, -1):
            x[k] = (x[k] - a[k, k + 1 :] @ x[k + 1 :]) / a[k, k]
        return x

    return solve


def null_vectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """A unit eigenvector for each root, orthogonal to those before it, in the columns."""
    n = len(matrix)
    # One power of two brings the matrix into range without rounding.
    scale = Fraction(1, 1 << max(0, int(max(roots)).bit_length()))
    a = np.array([[_extended(x * scale) for x in row] for row in matrix], np.longdouble).reshape(n, n)
    found = np.zeros((n, 0), np.longdouble)
    rng = np.random.default_rng(0)
    for root in roots:
        solve = _solver(a - _extended(root * scale) * np.eye(n, dtype=np.longdouble))
        vector = rng.normal(size=n).astype(np.longdouble)
        for _ in range(4):
            vector = solve(vector / np.sqrt(vector @ vector))
            for _ in range(2):
                vector = vector - found @ (found.T @ vector)
        found = np.column_stack([found, vector / np.sqrt(vector @ vector)])
    return found


def _whitened(rows: np.ndarray, n: int, sums: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact deviations n * x - S of the rows, and their coordinates on scaled components."""
    largest = n * int(np.abs(rows).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest**2 * rows.shape[1] >= 2**63:
        raise ValueError("deviations of this many rows exceed 64-bit whole numbers")
    moved = n * rows - sums
    return moved, moved.astype(float) / n @ axes


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Coordinates of every vector on its leading components, each scaled to variance 1.

    Returns per row and component ``n`` (rows fitted), ``deviation`` (the exact sum of
    (n * x - S) ** 2 over the dimensions, S being their sums), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``, the largest deviation of the
    covariance of all coordinates from the identity matrix, measured on the results.
    """
    spark = vectors.sparkSession
    entries = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    sound = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & sound).select(F.col(id_col).alias("id"), entries.alias("vector"))
    numbers = StructType.fromDDL("component int, n bigint, deviation bigint, whitened double, explained double").fields
    schema = StructType([StructField("id", rows.schema["id"].dataType), *numbers])
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    parts = rows.select("vector").mapInArrow(lambda batches: _scatter(batches, dimensions), "i bigint, j bigint, product string")
    total = np.zeros((dimensions + 1, dimensions + 1), object)
    for row in parts.groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("product")).collect():
        total[row["i"], row["j"]] = int(row["product"])
    n, sums = int(total[-1, -1]), total[:-1, -1]
    scatter = n * total[:-1, :-1] - np.outer(sums, sums) if dimensions else np.zeros((0, 0), object)
    roots = largest_roots(characteristic_polynomial(scatter, spark), min(components, dimensions)) if n and dimensions and np.trace(scatter) else []
    if not roots:
        empty = spark.createDataFrame([], schema).withColumn("identity_error", F.lit(0.0))
        return empty.withColumnRenamed("id", id_col)
    explained = np.array([float(root / int(np.trace(scatter))) for root in roots])
    # The scatter is n ** 2 times the covariance, so coordinates are divided by sqrt(root) / n.
    axes = (null_vectors(scatter, roots) / np.array([np.sqrt(_extended(root / n**2)) for root in roots])).astype(float)
    shared = spark.sparkContext.broadcast((n, sums.astype(np.int64), axes))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(roots) + 1, len(roots) + 1))
        for batch in batches:
            _, own = _whitened(_matrix(batch.column("vector"), dimensions), *shared.value)
            own = np.column_stack([own, np.ones(len(own))])
            total += own.T @ own
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "product": total.reshape(-1)})

    measured = np.zeros((len(roots) + 1) ** 2)
    for row in rows.select("vector").mapInArrow(measure, "place bigint, product double").groupBy("place").agg(F.sum("product").alias("product")).collect():
        measured[row["place"]] = row["product"] / n
    measured = measured.reshape(len(roots) + 1, -1)
    covariance = measured[:-1, :-1] - np.outer(measured[:-1, -1], measured[:-1, -1])
    error = float(np.abs(covariance - np.eye(len(roots))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(roots)
        for batch in batches:
            moved, own = _whitened(_matrix(batch.column("vector"), dimensions), *shared.value)
            columns = {"component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(own)), "n": np.full(len(own) * k, n),
                       "deviation": np.repeat((moved * moved).sum(axis=1), k), "whitened": own.reshape(-1), "explained": np.tile(explained, len(own))}
            yield pa.RecordBatch.from_pydict({"id": batch.column("id").take(pa.array(np.repeat(np.arange(len(own)), k))), **columns})

    return rows.mapInArrow(project, schema).withColumn("identity_error", F.lit(error)).withColumnRenamed("id", id_col)
