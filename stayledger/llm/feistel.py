"""Keyed permutations of any finite set of digit strings.

Uses an alternating Feistel network over two moduli with cycle walking (Black and Rogaway, "Ciphers with Arbitrary
Finite Domains", CT-RSA 2002) and keyed SHAKE-256 as the round function. This is not a certified FF1 implementation.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import isqrt, prod

ROUNDS = 10


@dataclass(frozen=True)
class KeyedCycle:
    """Keyed cyclic permutation of all values in a format. A value's pseudonym is its successor in the cycle.

    Unlike plain encryption, this never maps a value to itself. ``step=-1`` gives the inverse mapping.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def after(self, value: int, domain_size: int, tweak: str) -> Iterator[int]:
        """Yield the successors of ``value`` in ``[0, domain_size)`` indefinitely. Each ``tweak`` has its own cycle.

        Taking the first successor that satisfies a predicate gives a permutation of the values that satisfy it.
        """
        prefix = (
            hashlib.sha256(self.key).digest() + f"{tweak}/{domain_size:x}/".encode()
        )
        position = _permute(prefix, value, domain_size, 1)
        while True:
            position = (position + self.step) % domain_size
            yield _permute(prefix, position, domain_size, -1)

    def spellings_after(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> Iterator[list]:
        """Apply :meth:`after` to a mixed-radix string, where each position has its own alphabet."""
        encoded = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            encoded = encoded * len(alphabet) + alphabet.index(symbol)
        for successor in self.after(encoded, prod(map(len, alphabets)), tweak):
            decoded = []
            for alphabet in reversed(alphabets):
                successor, digit = divmod(successor, len(alphabet))
                decoded.append(alphabet[digit])
            yield decoded[::-1]


def _permute(prefix: bytes, value: int, domain_size: int, direction: int) -> int:
    """Encrypt (1) or decrypt (-1) a value in ``[0, domain_size)``, cycle walking until the result is in range."""
    moduli = isqrt(domain_size), domain_size // isqrt(domain_size) + 1
    digest_size = moduli[1].bit_length() // 8 + 9
    while True:
        halves = list(divmod(value, moduli[1]))
        for round_idx in range(ROUNDS)[::direction]:
            side = round_idx % 2
            round_output = hashlib.shake_256(
                b"%b%d/%x" % (prefix, round_idx, halves[1 - side])
            ).digest(digest_size)
            halves[side] = (
                halves[side] + direction * int.from_bytes(round_output, "big")
            ) % moduli[side]
        value = halves[0] * moduli[1] + halves[1]
        if value < domain_size:
            return value
