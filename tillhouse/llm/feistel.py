"""Keyed permutations of finite sets: a Feistel network with cycle walking (Black and Rogaway, CT-RSA 2002)."""

import hashlib
import hmac
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

T = TypeVar("T")

_PASSES = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed format-preserving cipher. Each ``tweak`` selects an independent family of permutations."""

    key: bytes = field(repr=False)

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Encrypt ``value`` with a keyed permutation of ``range(domain_size)``."""
        modulus = math.isqrt(domain_size - 1) + 1
        width = modulus.bit_length() // 8 + 1
        subkey = hmac.digest(self.key, f"{tweak}:{domain_size:x}".encode(), "sha256")
        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(_PASSES):
                digest = hashlib.shake_256(
                    subkey + bytes([round_idx]) + right.to_bytes(width, "big")
                ).digest(width + 8)
                left, right = right, (left + int.from_bytes(digest, "big")) % modulus
            value = left * modulus + right
            if value < domain_size:
                return value

    def permute_symbols(
        self,
        symbols: Sequence[T],
        alphabets: Sequence[Sequence[T]],
        tweak: str,
        is_valid: Callable[[list[T]], bool] = lambda _: True,
    ) -> list[T]:
        """Encrypt ``symbols`` to a sequence that has one symbol from each of ``alphabets`` and satisfies ``is_valid``.

        ``symbols`` must itself be valid to guarantee that cycle walking terminates.
        """
        value = 0
        for symbol, alphabet in zip(reversed(symbols), reversed(alphabets)):
            value = value * len(alphabet) + alphabet.index(symbol)
        domain_size = math.prod(map(len, alphabets))
        while True:
            quotient = value = self.permute(value, domain_size, tweak)
            ciphertext = []
            for alphabet in alphabets:
                quotient, index = divmod(quotient, len(alphabet))
                ciphertext.append(alphabet[index])
            if is_valid(ciphertext):
                return ciphertext
