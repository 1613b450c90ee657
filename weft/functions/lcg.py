"""The JDK's documented 48-bit linear congruential generator, as Spark column expressions.

``java.util.Random`` keeps a 48-bit state s, starts from (seed xor 0x5DEECE66D) mod 2^48 and
steps s <- (0x5DEECE66D * s + 11) mod 2^48. Steps are affine maps, so k steps compose into
one map (A_k, C_k); a row holding step number k folds the precomputed maps for the set bits
of k and needs no sequential pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generator constants documented for java.util.Random: multiplier, addend and state width.
MULTIPLIER = 0x5DEECE66D
ADDEND = 0xB
STATE_BITS = 48
MASK = (1 << STATE_BITS) - 1
HALF = 24
HALF_MASK = (1 << HALF) - 1


def initial_state(seed: int) -> int:
    """State after ``new Random(seed)``; ``seed`` is a signed 64-bit value."""
    return ((seed & ((1 << 64) - 1)) ^ MULTIPLIER) & MASK


def power_steps(bits: int) -> list[tuple[int, int]]:
    """(A, C) of the map that advances the generator 2^j steps, for j in 0..bits-1."""
    steps = []
    a, c = MULTIPLIER, ADDEND
    for _ in range(bits):
        steps.append((a, c))
        a, c = (a * a) & MASK, (a * c + c) & MASK
    return steps


def _mul_mod(a_lo: Column, a_hi: Column, s: Column) -> Column:
    """(a * s) mod 2^48 for 48-bit a and s, using 24-bit halves so that no product overflows."""
    s_lo = s.bitwiseAND(F.lit(HALF_MASK))
    s_hi = F.shiftright(s, HALF)
    cross = (a_lo * s_hi + a_hi * s_lo).bitwiseAND(F.lit(HALF_MASK))
    return (a_lo * s_lo + F.shiftleft(cross, HALF)).bitwiseAND(F.lit(MASK))


def state_after(seed: int, steps: Column, bits: int = 40) -> Column:
    """Generator state after ``steps`` (a bigint column below 2^bits) calls from ``seed``."""
    table = F.array(*[
        F.struct(F.lit(1 << j).cast("bigint").alias("bit"), F.lit(a & HALF_MASK).cast("bigint").alias("lo"),
                 F.lit(a >> HALF).cast("bigint").alias("hi"), F.lit(c).cast("bigint").alias("c"))
        for j, (a, c) in enumerate(power_steps(bits))])

    def fold(acc: Column, x: Column) -> Column:
        advanced = (_mul_mod(x["lo"], x["hi"], acc) + x["c"]).bitwiseAND(F.lit(MASK))
        return F.when(steps.bitwiseAND(x["bit"]) != 0, advanced).otherwise(acc)

    return F.aggregate(table, F.lit(initial_state(seed)).cast("bigint"), fold)


def next_int_parts(state: Column, bound: int) -> tuple[Column, Column]:
    """(value, accepted) of ``nextInt(bound)`` for the 31 bits taken from ``state``.

    A power-of-two bound scales the bits and never rejects; any other bound takes the
    remainder and rejects bits whose block of ``bound`` values would pass 2^31 - 1.
    """
    r = F.shiftright(state, STATE_BITS - 31)
    if bound <= 0:
        raise ValueError("bound must be positive")
    if bound & (bound - 1) == 0:
        return F.shiftright(r * F.lit(bound), 31).cast("int"), F.lit(True)
    v = r % F.lit(bound)
    return v.cast("int"), (r - v + F.lit(bound - 1)) < F.lit(1 << 31)
