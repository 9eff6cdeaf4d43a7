"""Validate the checksums embedded in card numbers, tokens and keys."""

from __future__ import annotations

import hashlib
import string
import zlib
from functools import reduce

# The alphabet of each encoding in value order, and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_base62_crc(token: str) -> bool:
    """Return whether the last six characters are the Base62-encoded CRC-32 of the payload after the prefix."""
    body = token.rpartition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def passes_base58_check(key: str) -> bool:
    """Return whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    data = bytes(len(key) - len(key.lstrip(BASE58[0]))) + value.to_bytes(
        (value.bit_length() + 7) // 8
    )
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def passes_bech32(key: str) -> bool:
    """Return whether the data part (after the last ``1``) ends in a valid Bech32 checksum for the key."""
    prefix, _, data = key.lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        top_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 | value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (top_bits >> bit & 1)
    return remainder == 1


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )
