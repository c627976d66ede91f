"""Keyed permutations of any range of integers: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class KeyedPermutation:
    """A family of permutations, one per domain size and tweak, that cannot be computed without the key.

    Set ``inverse`` to get the inverse permutations for the same key.
    """

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        if not key:
            raise ValueError("The key must not be empty")
        self._key = hashlib.blake2b(key).digest()
        self._step = -1 if inverse else 1

    def _feistel(self, value: int, size: int, tweak: str, direction: int) -> int:
        """Encrypt (direction 1) or decrypt (direction -1), cycle walking until the result is in range."""
        modulus = math.isqrt(size - 1) + 1
        while True:
            halves = list(divmod(value, modulus))
            for round_idx in range(_ROUNDS)[::direction]:
                target_idx = round_idx % 2
                other_half = halves[1 - round_idx % 2]
                digest = hashlib.blake2b(
                    f"{tweak}|{size}|{round_idx}|{other_half}".encode(), key=self._key
                ).digest()
                halves[target_idx] = (
                    halves[target_idx] + direction * int.from_bytes(digest)
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value

    def of_number(self, value: int, size: int, tweak: str) -> int:
        """Map a value in ``range(size)`` to its successor in the keyed order, avoiding fixed points if ``size > 1``."""
        return self._feistel(
            (self._feistel(value, size, tweak, 1) + self._step) % size, size, tweak, -1
        )

    def of_symbols[T](
        self, symbols: Sequence[T], alphabets: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Apply the permutation to a sequence encoded as a mixed-radix number, preserving each position's alphabet."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.of_number(number, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            number, digit = divmod(number, len(alphabet))
            result.append(alphabet[digit])
        return result[::-1]
