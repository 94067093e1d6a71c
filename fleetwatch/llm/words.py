"""Words of a text as bytes, fast to split and to compare."""

from __future__ import annotations

# Bytes outside words become spaces: of ASCII only digits and letters are in words.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text in lower case: runs of digits, a-z and non-ASCII characters."""
    return (text or b"").translate(_WORDS).split()
