"""Whitening of embeddings: coordinates along the main components, each with variance 1.

Entries become integers first, in steps of 1/256. All sums over the data are then exact, and so is everything
that follows from them:

1. Tasks add up products of entries; together they give the scatter matrix, an integer matrix.
2. Its characteristic polynomial is worked out modulo many primes, by reduction to Hessenberg form, in parallel;
   the Chinese remainder theorem puts the exact integer coefficients together.
3. All roots are real. For such a polynomial, the sign changes in the coefficients of p(x + a) count the roots
   above a, with repeated ones counted as often as they occur. Halving isolates each root to many digits.
4. Inverse iteration with a root of that precision yields the component, the null space of the shifted matrix.

Only sums of the size of the matrix reach the driver, whatever the number of vectors.

Defined results for odd input: rows whose vector is NULL or holds NULL, NaN or infinite entries are dropped, and
so are rows whose vector is shorter or longer than most; equal vectors count once for the statistics, but every
row gets its coordinates; directions without variance are no components; an empty table gives an empty result.
Columns named like the results are replaced, all others pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Context, Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import staged

STEPS = 256  # integers per unit of an entry
LIMB_BITS = 20
BLOCK_ROWS = 4096  # products of two limbs, added over a block, stay below 2 ** 53 and so are exact in doubles
ROOT_BITS = 160
DIGITS = 80


def integer_entries(vector: Column) -> Column:
    """Each entry as a whole number of steps."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS))


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(fine, F.lit(False))


def exact_products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows for 64-bit integers, as Python integers."""
    total = np.zeros((rows.shape[1],) * 2, object)
    for start in range(0, len(rows), BLOCK_ROWS):
        block = rows[start:start + BLOCK_ROWS]
        sign, size, limbs = np.sign(block), np.abs(block).astype(np.uint64), []
        while size.any():
            limbs.append((size & np.uint64((1 << LIMB_BITS) - 1)).astype(np.float64) * sign)
            size = size >> np.uint64(LIMB_BITS)
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << LIMB_BITS * (i + j)
    return total


def _sums(fit: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sum and sum of products of the integer vectors x of the most common length."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in batch["x"].groupby(batch["x"].map(len)):
                known = np.column_stack([np.ones(len(rows), np.int64), np.stack(rows.to_list()).astype(np.int64)])
                totals[size] = totals.get(size, 0) + exact_products(known)
        for size, total in totals.items():
            i, j = np.triu_indices(size + 1)
            yield pd.DataFrame({"size": size, "i": i, "j": j, "total": [Decimal(x) for x in total[i, j]]})

    parts = fit.select("x").mapInPandas(products, "size int, i int, j int, total decimal(38,0)")
    sums = parts.groupBy("size", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"))
    common = sums.filter("i = 0 AND j = 0").orderBy(F.desc("total"), F.desc("size")).first()
    if common is None:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    full = np.zeros((common["size"] + 1,) * 2, object)
    for row in sums.filter(F.col("size") == common["size"]).collect():
        full[row.i, row.j] = full[row.j, row.i] = int(row.total)
    return full[0, 0], full[0, 1:], full[1:, 1:]


def _is_prime(n: int) -> bool:
    """Exact for odd n from 11 to 2 ** 31 (Miller-Rabin with the bases 2, 3, 5 and 7)."""
    twos = ((n - 1) & -(n - 1)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, (n - 1) >> twos, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2 ** 31, the constant first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, size - 1):  # make column k - 1 zero below the subdiagonal, by similarity
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        if pivot := int(pivots[0]):
            h[[k, k + pivot]] = h[[k + pivot, k]]
            h[:, [k, k + pivot]] = h[:, [k + pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(1, size + 1):
        weights, chain = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * chain % prime
            chain = chain * int(h[i, i - 1]) % prime if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % prime).sum(axis=0)) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), the constant first, for a matrix without negative eigenvalues."""
    size = len(matrix)
    # The eigenvalues' mean bounds the product of all (1 + eigenvalue), and that bounds every coefficient.
    bits = size * (int(np.trace(matrix)) // size + 2).bit_length() + 2
    primes, candidate = [], 2 ** 31 - 1
    while 30 * len(primes) < bits:
        if _is_prime(candidate):
            primes.append(candidate)
        candidate -= 2

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "rest": [polynomial_mod(matrix, p) for p in batch["prime"].tolist()]})

    tasks = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 64))
    modulus, coefficients = math.prod(primes), [0] * (size + 1)
    for row in tasks.mapInPandas(reduce, "prime long, rest array<long>").collect():
        others = modulus // row.prime
        unit = others * pow(others, -1, row.prime)
        coefficients = [c + unit * rest for c, rest in zip(coefficients, row.rest)]
    return [(c + modulus // 2) % modulus - modulus // 2 for c in coefficients]


def roots_above(polynomial: list[int], place: int) -> int:
    """How many roots of a polynomial with only real roots are greater than place."""
    shifted = list(polynomial)
    for start in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, start - 1, -1):
            shifted[i] += place * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """Up to count positive roots, largest first, each as (r, bits): it lies above r / 2 ** bits, by one step at most."""
    size, roots = len(polynomial) - 1, []
    for number in range(min(count, roots_above(polynomial, 0))):
        low, high, bits = 0, 1 - polynomial[-2], 0  # the roots add up to minus that coefficient
        while high - low > 1 or low.bit_length() < ROOT_BITS:
            if high - low == 1:  # go on with finer steps
                more = ROOT_BITS - low.bit_length() + 1
                low, high, bits = low << more, high << more, bits + more
            # Roots times 2 ** bits are those of a polynomial with whole coefficients, too.
            scaled = [c << bits * (size - i) for i, c in enumerate(polynomial)]
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if roots_above(scaled, middle) > number else (low, middle)
        roots.append((low, bits))
    return roots


def eigenvectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """Unit eigenvectors for roots of a symmetric integer matrix, one per row, as doubles."""
    found: list[np.ndarray] = []
    size = len(matrix)
    with localcontext(Context(prec=DIGITS)):
        for number, (root, bits) in enumerate(roots):
            shifted = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
            value = Decimal(2 * root + 1) / Decimal(2 ** (bits + 1))
            shifted[np.diag_indices(size)] -= value
            least = value.scaleb(-DIGITS)
            # The start has a part along every direction, so the wanted one outgrows the others at once.
            vector = np.array([Decimal((i * 7919 + number * 104729) % 1009 + 1) for i in range(size)], object)
            steps = _elimination(shifted, least)
            for _ in range(3):
                vector = _solved(steps, vector)
                for _ in range(2):
                    for earlier in found:
                        vector = vector - earlier * (earlier @ vector)
                    vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array([[float(x) for x in vector] for vector in found]).reshape(len(found), size)


def _elimination(matrix: np.ndarray, least: Decimal) -> tuple[np.ndarray, list[int]]:
    """LU factors of matrix in place and the rows swapped; least stands for a pivot of zero."""
    swaps = []
    for k in range(len(matrix)):
        pivot = k + int(np.argmax(np.abs(matrix[k:, k])))
        swaps.append(pivot)
        matrix[[k, pivot]] = matrix[[pivot, k]]
        matrix[k, k] = matrix[k, k] or least
        matrix[k + 1:, k] = matrix[k + 1:, k] / matrix[k, k]
        matrix[k + 1:, k + 1:] -= np.outer(matrix[k + 1:, k], matrix[k, k + 1:])
    return matrix, swaps


def _solved(steps: tuple[np.ndarray, list[int]], right: np.ndarray) -> np.ndarray:
    factors, swaps = steps
    x = right.copy()
    for k, pivot in enumerate(swaps):
        x[k], x[pivot] = x[pivot], x[k]
    for k in range(len(x)):
        x[k + 1:] -= factors[k + 1:, k] * x[k]
    for k in reversed(range(len(x))):
        x[k] = x[k] / factors[k, k]
        x[:k] -= factors[:k, k] * x[k]
    return x


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the data: number and sum of the distinct vectors, and the components."""

    n: int
    total: np.ndarray  # of the integer vectors
    components: np.ndarray  # one unit vector per row
    variances: np.ndarray  # along the components, in squared steps
    explained: np.ndarray  # their shares of the whole variance

    def apply(self, x: Column) -> Column:
        """A struct of deviation, n ** 2 times the squared distance from the mean, and the whitened coordinates."""
        n, total, mean = self.n, self.total, (self.total / self.n).astype(np.float64)
        axes = (self.components / np.sqrt(self.variances)[:, None]).T
        narrow = np.array([int(s) & (1 << 64) - 1 for s in total], np.uint64).view(np.int64)

        @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
        def whiten(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = np.stack(batch.to_list()).astype(np.int64) if len(batch) else np.zeros((0, len(total)), np.int64)
                centred = rows - mean
                if n < 1 << 62 and (not len(rows) or (centred ** 2).sum(axis=1).max() * float(n) ** 2 < 1 << 62):
                    squares = ((rows * np.int64(n) - narrow) ** 2).sum(axis=1)  # wraps on the way, but ends in range
                else:
                    squares = ((rows.astype(object) * n - total) ** 2).sum(axis=1)
                yield pd.DataFrame({"deviation": [Decimal(int(s)) for s in squares], "whitened": list(centred @ axes)})

        return whiten(x)


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Whitening for the integer vectors x of fit; None without vectors."""
    n, total, products = _sums(fit)
    if not n or not len(total):
        return None
    scatter = n * products - np.outer(total, total)
    roots = largest_roots(characteristic_polynomial(fit.sparkSession, scatter), components)
    values = np.array([root / 2 ** bits for root, bits in roots])
    return Whitening(n, total, eigenvectors(scatter, roots), values / float(n) ** 2, values / float(np.trace(scatter) or 1))


def identity_error(coordinates: DataFrame, count: int) -> float:
    """How far the covariance of the coordinates w is from the identity, at most, over all its entries."""
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    if not pairs:
        return 0.0
    found = coordinates.select(*[F.get("w", F.lit(i)).alias(f"w{i}") for i in range(count)]).agg(
        *[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """vectors with n, deviation, whitened and explained (arrays by component) and identity_error.

    n counts the distinct vectors, deviation is n squared times the squared distance from their mean.
    """
    usable = vectors.filter(_usable(F.col(vector))).withColumn("_x", integer_entries(F.col(vector)))
    fit = staged(usable.select(F.col("_x").alias("x")).distinct(), "distinct-vectors")
    known = fit_whitening(fit, components)
    if known is None:
        return usable.limit(0).drop("_x").withColumns({
            "n": F.lit(0).cast("long"), "deviation": F.lit(0).cast("decimal(38,0)"), "whitened": F.array().cast("array<double>"),
            "explained": F.array().cast("array<double>"), "identity_error": F.lit(0.0)})
    fitting = F.size("x") == len(known.total)
    error = identity_error(fit.filter(fitting).select(known.apply(F.col("x"))["whitened"].alias("w")), len(known.variances))
    found = usable.filter(F.size("_x") == len(known.total)).withColumn("_found", known.apply(F.col("_x")))
    return found.withColumns({
        "n": F.lit(known.n).cast("long"), "deviation": F.col("_found.deviation"), "whitened": F.col("_found.whitened"),
        "explained": F.array(*map(F.lit, known.explained.tolist())).cast("array<double>"),
        "identity_error": F.lit(error)}).drop("_x", "_found")
