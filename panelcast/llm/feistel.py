"""A keyed permutation of mixed-radix numbers, implemented with Spark built-in functions only."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.llm.columns import let

FEISTEL_STEPS = 10


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network (Black and Rogaway, 2002), inverted if ``inverse`` is set.

    A digest of the key is embedded in the query plan, so plans and event logs are as sensitive as
    the key. This is not one of the standardised format-preserving ciphers.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self):
        if not self.key:
            raise ValueError("The key must not be empty.")

    def permute(self, symbols: Column, radices: Column, domain: str) -> Column:
        """Map an array of numbers, each below its radix, one-to-one to another such array.

        Rounds alternate between the two halves: each symbol in one half is shifted by an offset
        derived from a keyed SHA-256 of the other half. Each combination of ``domain`` and
        ``radices`` has its own permutation.
        """
        domain_key = hashlib.sha256(f"{domain}:{self.key}".encode()).hexdigest()
        direction = -1 if self.inverse else 1
        rounds = F.lit(list(range(FEISTEL_STEPS))[::direction])

        def apply_network(radix_array: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                def is_fixed(index: Column) -> Column:
                    return (index * 2 < F.size(radix_array)) == (round_index % 2 == 0)

                def shift_half(digest: Column) -> Column:
                    def shift_symbol(symbol: Column, index: Column) -> Column:
                        offset = F.pmod(F.xxhash64(digest, index), radix_array[index])
                        shifted = F.pmod(
                            symbol + offset * direction, radix_array[index]
                        )
                        return F.when(is_fixed(index), symbol).otherwise(shifted)

                    return F.transform(state, shift_symbol)

                fixed_half = F.filter(state, lambda _, index: is_fixed(index))
                parts = F.concat(
                    F.array(round_index, F.size(radix_array)), radix_array, fixed_half
                )
                message = F.concat_ws(
                    ",", F.lit(domain_key), parts.cast("array<string>")
                )
                return let(F.sha2(message, 256), shift_half)

            return F.aggregate(rounds, symbols.cast("array<bigint>"), apply_round)

        return let(radices, apply_network)
