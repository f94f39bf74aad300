"""Word splitting on UTF-8 bytes.

Bytes above 0x7F never stand for ASCII characters in UTF-8, so ASCII rules can
be applied to the encoded text; ``bytes.split`` cuts at 0x09-0x0D and 0x20.
"""

from __future__ import annotations

_LETTERS_AND_DIGITS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_LETTERS_AND_DIGITS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as written."""
    return text.split() if text else []
