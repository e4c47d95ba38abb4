"""Embedding whitening from an exact characteristic polynomial.

Vectors become whole numbers, so their scatter matrix is an exact integer
matrix, however many rows there are. Its characteristic polynomial is computed
modulo many primes, each an independent small task, and put together by Chinese
remaindering. The polynomial's roots are the eigenvalues, found to any
precision; inverse iteration then gives the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.roots import Root, real_roots

COMPONENTS = 32
STEPS = 64  # whole steps per unit of an entry
ROWS_AT_ONCE = 1 << 11
LIMB_BITS = 21  # products of two limbs, summed over ROWS_AT_ONCE rows, stay exact in doubles
PRIME_BITS = 31
PRIMES_AT_ONCE = 16
_LARGEST = 2.0 ** 62


def whole_steps(vectors: pd.Series) -> np.ndarray:
    """A matrix of floor(64 c) for each entry c; entries beyond 2**62 steps count as that."""
    matrix = np.array(vectors.tolist(), dtype=np.float64).reshape(len(vectors), -1)
    return np.clip(np.floor(matrix * STEPS), -_LARGEST, _LARGEST).astype(np.int64)


def _scatter(vectors: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """Rows, sums per dimension and sums of products, all exact, of the vectors in whole steps.

    A task cuts its numbers into limbs, multiplies these as matrices and sends
    one row per pair of dimensions and power of the limb.
    """
    upper = np.triu_indices(dimensions + 1)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rest = whole_steps(batch["vector"].iloc[start:start + ROWS_AT_ONCE])
                rest = np.hstack([rest, np.ones((len(rest), 1), dtype=np.int64)])
                limbs = []
                while not limbs or rest.any():
                    low = ((rest + (1 << LIMB_BITS - 1)) & ((1 << LIMB_BITS) - 1)) - (1 << LIMB_BITS - 1)
                    limbs.append(low.astype(np.float64))
                    rest = (rest - low) >> LIMB_BITS
                for i, a in enumerate(limbs):
                    for j, b in enumerate(limbs):
                        sums[i + j] = sums.get(i + j, 0) + (a.T @ b)[upper].astype(np.int64)
        for power, values in sums.items():
            yield pd.DataFrame({"power": power, "place": np.arange(len(values)), "value": values})

    parts = (vectors.mapInPandas(products, "power int, place int, value long")
             .groupBy("power", "place").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("value")).collect())
    matrix = np.zeros((dimensions + 1, dimensions + 1), dtype=object)
    for power, place, value in parts:
        matrix[upper[0][place], upper[1][place]] += int(value) << LIMB_BITS * power
    matrix = np.triu(matrix) + np.triu(matrix, 1).T
    return matrix[-1, -1], list(matrix[-1, :-1]), matrix[:-1, :-1]


def _is_prime(number: int) -> bool:
    """Miller-Rabin with bases that are certain below 2**32."""
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(power == 1 or any(pow(power, 1 << k, number) == number - 1 for k in range(twos))
               for power in (pow(base, odd, number) for base in (2, 7, 61)))


def _primes(product: int) -> list[int]:
    """The largest primes of ``PRIME_BITS`` bits whose product exceeds ``product``."""
    found, number, total = [], 1 << PRIME_BITS, 1
    while total <= product:
        number -= 1
        if number % 2 and _is_prime(number):
            found.append(number)
            total *= number
    return found


def _powers(base: np.ndarray, exponent: np.ndarray, p: np.ndarray) -> np.ndarray:
    result = np.ones_like(base)
    for bit in range(PRIME_BITS):
        result = np.where(exponent >> bit & 1, result * base % p, result)
        base = base * base % p
    return result


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients (constant first) of ``matrix``'s characteristic polynomial modulo each prime, a row per prime.

    Similarity transforms bring all residue matrices at once to Hessenberg
    form, from which the polynomial follows by a recurrence.
    """
    p = primes.astype(np.int64)
    size, each = len(matrix), np.arange(len(p))
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in p])
    column, block = p[:, None], p[:, None, None]
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        h[each, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[each, pivot].copy()
        h[each, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[each, :, pivot].copy()
        factors = h[:, k + 2:, k] * _powers(h[:, k + 1, k], p - 2, p)[:, None] % column
        h[:, k + 2:] = (h[:, k + 2:] - factors[:, :, None] * h[:, None, k + 1] % block) % block
        gained = (h[:, :, k + 2:] * factors[:, None, :] % block).sum(axis=2)
        h[:, :, k + 1] = (h[:, :, k + 1] + gained) % column
    found = np.zeros((size + 1, len(p), size + 1), dtype=np.int64)
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        below = np.ones(len(p), dtype=np.int64)
        for i in range(k, -1, -1):
            factor = below * h[:, i, k] % p
            found[k + 1] = (found[k + 1] - factor[:, None] * found[i]) % column
            if i:
                below = below * h[:, i, i - 1] % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a symmetric matrix of whole numbers without negative eigenvalues."""
    size = len(matrix)
    # A coefficient is a sum of products of eigenvalues, so (1 + trace / size) ** size bounds them all.
    primes = _primes(2 * (1 + int(matrix.trace()) // max(size, 1) + 1) ** size)

    def images(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PRIMES_AT_ONCE):
                part = batch["prime"].to_numpy()[start:start + PRIMES_AT_ONCE]
                yield pd.DataFrame({"prime": part, "image": list(polynomials_modulo(matrix, part))})

    tasks = -(-len(primes) // PRIMES_AT_ONCE)
    rows = (spark.createDataFrame([(q,) for q in primes], "prime long").repartition(tasks)
            .mapInPandas(images, "prime long, image array<long>").collect())
    whole = math.prod(primes)
    total = [0] * (size + 1)
    for prime, image in rows:
        others = whole // prime
        unit = others * pow(others, -1, prime)
        total = [t + unit * i for t, i in zip(total, image)]
    return [t % whole - (whole if t % whole > whole // 2 else 0) for t in total]


def eigenvectors(matrix: np.ndarray, root: Root) -> np.ndarray:
    """Unit vectors (columns) that span the null space of ``matrix`` minus ``root``, to double precision.

    Inverse iteration finds them roughly. Each correction then solves for the
    exact residual, in whole numbers, so roots that lie close do not blur.
    """
    size, count, bits = len(matrix), root.multiplicity, 120
    scale = max(1, int(matrix.trace()))
    near = (matrix / scale).astype(np.float64) - np.eye(size) * (root.value / scale)
    guess = np.random.default_rng(0).standard_normal((size, count))
    nudge = np.eye(size) * 2.0 ** -50
    for _ in range(3):
        guess = np.linalg.qr(np.linalg.solve(near + nudge, guess))[0]
    bordered = np.block([[near, guess], [guess.T, np.zeros((count, count))]])
    exact = _fixed(guess, bits)
    for _ in range(6):
        residual = (matrix.dot(exact) << root.shift) - root.scaled * exact
        residual = (residual / (scale << root.shift + bits)).astype(np.float64)
        step = np.linalg.solve(bordered, np.vstack([-residual, np.zeros((count, count))]))[:size]
        exact = exact + _fixed(step, bits)
    return np.linalg.qr((exact / (1 << bits)).astype(np.float64))[0]


def _fixed(values: np.ndarray, bits: int) -> np.ndarray:
    """Doubles as whole multiples of 2**-bits."""
    fractions, exponents = np.frexp(values)
    whole = np.ldexp(fractions, 53).astype(np.int64).astype(object)
    shifts = exponents.astype(object) - 53 + bits
    return np.where(shifts >= 0, whole * 2 ** np.maximum(shifts, 0), whole // 2 ** np.maximum(-shifts, 0))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates on the leading principal components, scaled to variance 1 and uncorrelated.

    An entry c counts as floor(64 c). Returns a row per vector and component:
    the id, ``component`` (from 1, by falling variance), ``n`` (vectors used),
    ``deviation`` (sum over dimensions of (n x - sum)^2, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest entry by which the covariance of all
    whitened coordinates, evaluated from the exact scatter, misses the identity.

    Vectors that are missing, or hold a missing or non-finite entry, are left
    out, as are those whose length is not the commonest one (the longer one in
    a tie). Repeated rows count each time. Components without variance are left
    out, so equal vectors, or a single one, give no rows, as does an empty table.
    """
    spark = vectors.sparkSession
    entry_ok = "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')"
    usable = (vectors.select(F.col(id_column), F.col(vector_column).cast("array<double>").alias("vector"))
              .where(F.col("vector").isNotNull() & (F.size("vector") > 0) & F.expr(f"forall(vector, {entry_ok})")))
    commonest = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = commonest["size"] if commonest else 0
    usable = usable.where(F.size("vector") == dimensions)
    n, sums, matrix = _scatter(usable.select("vector"), dimensions) if dimensions else (0, [], np.zeros((0, 0), object))
    total = np.array(sums, dtype=object)
    matrix = n * matrix - np.outer(total, total)
    spread = int(matrix.trace()) if dimensions else 0

    basis, shares = np.zeros((dimensions, 0)), []
    roots = real_roots(characteristic_polynomial(spark, matrix), components) if spread else []
    for root in roots:
        # The matrix is n * n times the covariance.
        basis = np.hstack([basis, eigenvectors(matrix, root) * (n / math.sqrt(root.value))])
        shares += [root.value / spread] * root.multiplicity
    basis, shares = basis[:, :components], shares[:components]
    error = 0.0
    if shares:
        covariance = basis.T @ (matrix / (n * n)).astype(np.float64) @ basis
        error = float(np.abs(covariance - np.eye(len(shares))).max())

    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for start in range(0, len(batch), ROWS_AT_ONCE):
                steps = whole_steps(batch.iloc[start:start + ROWS_AT_ONCE])
                far = n * int(np.abs(steps).max()) + max(map(abs, sums))
                fits = dimensions * far * far < 1 << 63
                centred = n * steps - total.astype(np.int64) if fits else n * steps.astype(object) - total
                parts.append(pd.DataFrame({"deviation": (centred * centred).sum(axis=1).astype(str),
                                           "whitened": list((centred / n).astype(np.float64) @ basis)}))
            yield pd.concat(parts)

    project.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    found = F.pandas_udf(project, "deviation string, whitened array<double>")("vector")
    return (usable.where(F.lit(bool(shares))).select(F.col(id_column), found.alias("found"))
            .select(id_column, F.col("found.deviation").cast("decimal(38,0)").alias("deviation"),
                    F.posexplode("found.whitened").alias("place", "whitened"))
            .select(id_column, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(F.lit(shares or [0.0]), F.col("place") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))
