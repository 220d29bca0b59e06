"""Words of texts as UTF-8 bytes, found without a pattern per character."""

from __future__ import annotations

_WORD_BYTES = {*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
_TO_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b in _WORD_BYTES else 0x20 for b in range(256)
)


def lowered_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, ASCII letters and non-ASCII characters; only A-Z are lowered. A null text has none."""
    return text.translate(_TO_WORDS).split() if text else []
