"""Hash-based column expressions: MinHash families and hyperplane weights.

All expressions are built-in Spark functions on ``long`` columns, so they run
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

# The small correlated MinHash family (modulus 2777):
# hash k (k = 0..19) is ((k + 3) * u + (k + 1)) mod 2777, and minima are
# prepended, so signature position p holds ((22 - p) * u + (20 - p)) mod 2777.
SMALL_MODULUS = 2777
SMALL_NUM_HASHES = 20

# Modulus of the seeded family: the Mersenne prime 2^31 - 1.
SEEDED_MODULUS = 2_147_483_647


def small_minhash_coefficients(num_hashes: int = SMALL_NUM_HASHES) -> list[tuple[int, int, int]]:
    """(a, b, m) of each signature position of the small correlated family."""
    return [
        (num_hashes + 2 - p, num_hashes - p, SMALL_MODULUS) for p in range(num_hashes)
    ]


def seeded_minhash_coefficients(num_hashes: int, seed: int) -> list[tuple[int, int, int]]:
    """Independent random affine hashes ``(a * u + b) mod (2^31 - 1)``."""
    rng = random.Random(seed)
    return [
        (rng.randrange(1, SEEDED_MODULUS), rng.randrange(0, SEEDED_MODULUS), SEEDED_MODULUS)
        for _ in range(num_hashes)
    ]


def affine_hash(key: Column, a: int, b: int, m: int) -> Column:
    """``(a * key + b) mod m`` in 64-bit integers without overflow.

    The key is reduced modulo ``m`` first, which leaves the result unchanged
    and keeps ``a * key`` far below 2^63 for any 64-bit key.
    """
    reduced = F.pmod(key, F.lit(m).cast("long"))
    return F.pmod(reduced * F.lit(a).cast("long") + F.lit(b).cast("long"), F.lit(m).cast("long"))


def hyperplane_weight(seed: int, bit: int | Column, key: Column) -> Column:
    """Integer weight of ``key`` on random hyperplane ``bit``.

    The sum of four independent bytes of a 64-bit hash, minus 510: symmetric
    around zero and close to normal, which is what random-hyperplane LSH needs.
    """
    bit_col = bit.cast("int") if isinstance(bit, Column) else F.lit(bit).cast("int")
    h = F.xxhash64(F.lit(seed).cast("long"), bit_col, key)
    parts = [F.shiftrightunsigned(h, 8 * i).bitwiseAND(F.lit(255)) for i in range(4)]
    return (parts[0] + parts[1] + parts[2] + parts[3] - F.lit(510)).cast("long")


def hyperplane_weights(seed: int, bits: int, dims: int) -> list[list[float]]:
    """Dense random hyperplanes for fixed-length vectors, one list per bit."""
    rng = random.Random(seed)
    return [[rng.gauss(0.0, 1.0) for _ in range(dims)] for _ in range(bits)]


def bit_permutations(seed: int, bits: int, count: int) -> list[list[int]]:
    """``count`` permutations of the signature bits, derived from the seed."""
    rng = random.Random(seed * 7919 + 17)
    perms = []
    for _ in range(count):
        order = list(range(bits))
        rng.shuffle(order)
        perms.append(order)
    return perms
