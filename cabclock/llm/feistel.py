"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses a Feistel network with digit-wise addition, as in Bellare, Rogaway and Spies, "The FFX mode of
operation for format-preserving encryption" (2010). The two halves are the digits at even and odd
positions. Each round derives a keystream from the SHA-256 of the key and one half, and adds it to
the other half.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda x: body(x))[0]


@dataclass(frozen=True)
class Cipher:
    """A Feistel cipher. ``tweak`` provides domain separation and ``inverse`` selects decryption."""

    key: str = field(repr=False)
    tweak: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Bijectively map an array of digits, each less than its radix, to another such array."""
        rounds = range(ROUNDS)[::-1] if self.inverse else range(ROUNDS)
        return let(
            radices,
            lambda bound_radices: aggregate(
                lit(list(rounds)),
                digits.cast("array<bigint>"),
                lambda state, round_no: self._round(state, round_no, bound_radices),
            ),
        )

    def _round(self, digits: Column, round_no: Column, radices: Column) -> Column:
        unchanged_half = F.filter(digits, lambda _, index: (index + round_no) % 2 == 1)
        hash_inputs = (
            part.cast("string") for part in (round_no, radices, unchanged_half)
        )
        key_hash = sha2(lit(self.key), 256)
        seed = sha2(concat_ws("|", key_hash, lit(self.tweak), *hash_inputs), 256)

        def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
            keystream = sha2(concat(digest, index.cast("string")), 256)
            shift = conv(substring(keystream, 1, 15), 16, 10).cast("bigint")
            shifted = pmod(
                digit - shift if self.inverse else digit + shift, radices[index]
            )
            return when((index + round_no) % 2 == 0, shifted).otherwise(digit)

        return let(seed, lambda digest: transform(digits, partial(shift_digit, digest)))
