"""Composable polynomial hashes of turn sequences, as Spark expressions (Karp and Rabin, 1987).

A fingerprint is a struct with a sequence's turn count (``turns``), its character count (``chars``)
and a polynomial hash of its turns modulo each of three primes. The fingerprint of a concatenation
depends only on the fingerprints of its two parts, so a spliced conversation can be fingerprinted
without materializing it. The operation is associative, so a long conversation can also be
aggregated in separate partitions.
"""

from functools import reduce
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

from twinsight.operators.ordering import with_prefix_sums_by_range

# The largest 31-bit primes, so that the product of two residues fits in a long.
PRIMES = {"h0": 2**31 - 1, "h1": 2**31 - 19, "h2": 2**31 - 61}

# Each window partition covers at most 2 ** PARTITION_BITS turns of a conversation.
PARTITION_BITS = 12

_DIGIT_BITS = 4


class TurnMonoid:
    """Fingerprint operations for a given ``seed``. Collisions are independent across seeds."""

    def __init__(self, seed: int):
        rng = Random(seed)
        self._seed, self._primes = seed, dict(PRIMES)
        self._bases = {
            field: rng.randrange(2, prime) for field, prime in PRIMES.items()
        }

    def identity(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return self._fingerprint("0", "0", dict.fromkeys(self._primes, "0"))

    def of_turn(self, role: str, text: str) -> Column:
        hashes = {
            field: f"xxhash64('{field}:{self._seed}', {role}, {text})"
            for field in self._primes
        }
        return self._fingerprint("1", f"length({text})", hashes)

    def times(self, left: str, right: str) -> Column:
        """Return the fingerprint of the concatenation of ``left`` and ``right``."""
        hashes = {
            field: f"{left}.{field} + {self._shifted(field, right, f'{left}.turns')}"
            for field in self._primes
        }
        totals = (
            f"{left}.{count_field} + {right}.{count_field}"
            for count_field in ("turns", "chars")
        )
        return self._fingerprint(*totals, hashes)

    def running_products(
        self, turns: DataFrame, fingerprint_col: str, place: str
    ) -> DataFrame:
        """Replace ``fingerprint_col`` with ``prefix``, the cumulative product through each turn.

        ``place`` must be a zero-based, contiguous row index within each ``conv_id``.
        """
        terms = {
            field: self._shifted(field, fingerprint_col, place)
            for field in self._primes
        }
        terms["chars"] = f"{fingerprint_col}.chars"
        other_cols = [name for name in turns.columns if name != fingerprint_col]
        terms_df = turns.selectExpr(
            *other_cols, *(f"{term} AS {name}" for name, term in terms.items())
        )
        range_id = shiftright(expr(place), PARTITION_BITS)
        prefix_sum_cols = {f"{name}_before": name for name in terms}
        summed_df = with_prefix_sums_by_range(
            terms_df, ["conv_id"], range_id, [place], prefix_sum_cols
        )
        inclusive_sums = {name: f"{name}_before + {name}" for name in terms}
        prefix = self._fingerprint(
            f"{place} + 1", inclusive_sums.pop("chars"), inclusive_sums
        )
        return summed_df.select(*other_cols, prefix.alias("prefix"))

    def _fingerprint(self, turns: str, chars: str, hashes: dict[str, str]) -> Column:
        hash_exprs = (
            f"int(pmod({hashes[field]}, {p}L)) AS {field}"
            for field, p in self._primes.items()
        )
        count_exprs = f"int({turns}) AS turns, bigint({chars}) AS chars"
        return expr(f"struct({count_exprs}, {', '.join(hash_exprs)})")

    def _shifted(self, field: str, fingerprint: str, places: str) -> str:
        """Build SQL for ``hash * base ** places % prime``, with a lookup table per exponent digit."""
        base = self._bases[field]
        prime = self._primes[field]
        digits = range(2**_DIGIT_BITS)

        def multiply_by_power(acc: str, shift: int) -> str:
            powers = ", ".join(
                f"{pow(base, digit << shift, prime)}L" for digit in digits
            )
            digit = f"int(shiftright({places}, {shift}) & {digits[-1]})"
            return f"({acc} * get(array({powers}), {digit}) % {prime}L)"

        return reduce(
            multiply_by_power, range(0, 31, _DIGIT_BITS), f"{fingerprint}.{field}"
        )
