"""Fingerprints of sequences that combine without the sequences. Built-in functions only.

See Karp and Rabin, "Efficient Randomized Pattern-Matching Algorithms" (1987). An element with the
hash x is the matrix [[B, x], [0, 1]] modulo a prime, and a sequence is the product of its elements'
matrices. That product is fixed by the length n and the sum of x_i * B^i, which is what is stored.
Matrix products are associative, so the fingerprint of two sequences in a row follows from theirs.
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three greatest primes below 2**31, so that the product of two residues fits a long.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
_DIGIT_BITS, _DIGITS = 8, 4


class FingerprintMonoid:
    """A fingerprint is a struct of the ``length`` and one sum for each prime."""

    def __init__(self, seed: int = 0, primes: Sequence[int] = PRIMES):
        draw = random.Random(seed)
        self._seed = seed
        self._lanes = {
            f"sum_{n}": (p, draw.randrange(2, p)) for n, p in enumerate(primes)
        }
        self.lanes = list(self._lanes)

    def empty(self) -> Column:
        return self.of_sums(F.lit(0), [F.lit(0)] * len(self.lanes))

    def terms(self, digest: Column, place: Column) -> list[Column]:
        """What an element adds to each sum of a sequence in which it has this place, from 0."""
        return [
            F.pmod(F.xxhash64(F.lit(self._seed), F.lit(lane), digest), F.lit(prime))
            * _mod_pow(base, place, prime)
            % prime
            for lane, (prime, base) in self._lanes.items()
        ]

    def of_sums(self, length: Column, sums: Sequence[Column]) -> Column:
        """The fingerprint of a sequence, from the sums of its elements' terms."""
        reduced = (
            (total.cast("long") % prime).alias(lane)
            for total, (lane, (prime, _)) in zip(sums, self._lanes.items())
        )
        return F.struct(length.cast("long").alias("length"), *reduced)

    def product(self, head: Column, tail: Column) -> Column:
        """The fingerprint of one sequence followed by another."""
        sums = [
            head[lane] + _mod_pow(base, head["length"], prime) * tail[lane]
            for lane, (prime, base) in self._lanes.items()
        ]
        return self.of_sums(head["length"] + tail["length"], sums)


def _mod_pow(base: int, exponent: Column, prime: int) -> Column:
    """A modular power, from one small table for each digit of the exponent."""
    result, digit_values = F.lit(1), 2**_DIGIT_BITS
    for shift in range(0, _DIGITS * _DIGIT_BITS, _DIGIT_BITS):
        powers = [pow(base, digit << shift, prime) for digit in range(digit_values)]
        table = F.from_json(F.lit(str(powers)), "array<long>")
        result = (
            result
            * table[F.shiftright(exponent % (prime - 1), shift) % digit_values]
            % prime
        )
    return result
