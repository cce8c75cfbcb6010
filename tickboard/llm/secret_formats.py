"""Secret formats and checksum validators used for secret scanning."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

# Encoding alphabets for tokens and keys, in ascending order of digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(char for char in BASE62 if char not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class SecretFormat:
    """A secret type, defined by its prefilter keywords, regex pattern and validator.

    Every match of ``pattern`` must start with one of the ``keywords``, which are specified in
    lowercase and matched case-insensitively. Formats without a fixed prefix use ``shapes`` instead:
    templates in which ``h`` is a lowercase hex digit and ``.`` is any other character, starting one
    character before the match. The secret is the last capture group, or the full match if there is
    none, and is reported only if it passes ``is_valid``.
    """

    kind: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool]
    keywords: tuple[str, ...] = ()
    shapes: tuple[str, ...] = ()


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six Base62 digits encode the CRC-32 of the payload after ``_``."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_base58_checksum(key: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_checksum(key: str) -> bool:
    """Check that the Bech32 polymod of the prefix and the data after the last ``1`` equals 1."""
    prefix, _, data = key.lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(byte, 32) for byte in prefix.encode()))
    checksum = 1
    for value in (*high_bits, 0, *low_bits, *map(BECH32.index, data)):
        overflow = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (overflow >> bit & 1)
    return checksum == 1


def has_luhn_digit(number: str) -> bool:
    """Check that the number ends with a valid Luhn check digit."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _min_length_validator(min_length: int) -> Callable[[str], bool]:
    return lambda secret: len(secret) >= min_length


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])")


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(lambda acc, char: acc * len(alphabet) + alphabet.index(char), text, 0)


# Formats without a checksum, detected by pattern and length only.
NON_CHECKSUMMED_FORMATS = (
    SecretFormat(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        _min_length_validator(12),
        keywords=("password", "passwd", "secret", "token", "apikey", "api_key"),
    ),
    SecretFormat(
        "access",
        re.compile(r"AKIA[A-Z0-9]+"),
        _min_length_validator(18),
        keywords=("akia",),
    ),
    SecretFormat(
        "hex",
        re.compile(r"[0-9a-f]+"),
        _min_length_validator(16),
        shapes=("." + "h" * 16,),
    ),
)

CHECKSUMMED_FORMATS = (
    SecretFormat(
        "github_token",
        _compile_with_boundaries(r"gh[pousr]_[A-Za-z0-9]{36}"),
        has_crc32_suffix,
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    ),
    SecretFormat(
        "npm_token",
        _compile_with_boundaries(r"npm_[A-Za-z0-9]{36}"),
        has_crc32_suffix,
        keywords=("npm_",),
    ),
    SecretFormat(
        "age_key",
        _compile_with_boundaries(rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}"),
        has_bech32_checksum,
        keywords=("age-secret-key-1",),
    ),
    SecretFormat(
        "wallet_key",
        _compile_with_boundaries(rf"[xyz]prv[{BASE58}]{{107}}"),
        has_base58_checksum,
        keywords=("xprv", "yprv", "zprv"),
    ),
    SecretFormat(
        "payment_card",
        _compile_with_boundaries(
            r"(?<![0-9]\.)[2-6][0-9]{3}(?:[0-9]{12}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})"
        ),
        has_luhn_digit,
        shapes=("." + "h" * 16, ".hhhh" * 4),
    ),
)

ALL_FORMATS = NON_CHECKSUMMED_FORMATS + CHECKSUMMED_FORMATS
