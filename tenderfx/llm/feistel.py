"""Keyed permutations of integer ranges, using a Feistel network with cycle walking.

The construction follows Black and Rogaway (2002), with keyed BLAKE2b as the round function.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b

N_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A family of keyed permutations, one per tweak and range; set ``inverse`` to invert them."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the allowed integers below ``size``; it must be one of them."""
        modulus = math.isqrt(size - 1) + 1
        while True:
            value = self._network(value, modulus, f"{tweak}/{size}")
            if value < size and is_allowed(value):
                return value

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix integer, keeping each position in its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def _network(self, value: int, modulus: int, tweak: str) -> int:
        def round_function(round_index: int, half: int) -> int:
            return int.from_bytes(
                blake2b(f"{tweak}/{round_index}/{half}".encode(), key=self.key).digest()
            )

        left, right = divmod(value, modulus)
        if self.inverse:
            for round_index in reversed(range(N_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(N_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        return left * modulus + right
