"""Places in a text for results found in its lower-case UTF-8 bytes."""

from __future__ import annotations

import numpy as np


def lowered(text: str | None) -> bytes:
    """The text in lower case as UTF-8; null gives no bytes."""
    return (text or "").lower().encode("utf-8", "replace")


def character_of_byte(text: str) -> np.ndarray:
    """Index of the character of ``text`` that each byte of ``lowered(text)`` comes from."""
    small = text.lower()
    owners = np.cumsum(np.frombuffer(lowered(text), dtype=np.uint8) & 0xC0 != 0x80) - 1
    if len(small) != len(text):  # some letters become two in lower case
        owners = np.repeat(np.arange(len(text)), [len(char.lower()) for char in text])[owners]
    return owners
