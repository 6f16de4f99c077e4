"""Statistics of single texts, over words, lines and bytes."""

from __future__ import annotations

from collections import Counter

import numpy as np

# Classes of UTF-8 bytes, each with its members; the rest is "other".
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "line_end": b"\n",
    "punctuation": b".,;:?'\"()-",
    "exclamation": b"!",
    "symbol": b"#*$%&|<>",
    "beyond_ascii": bytes(range(128, 256)),
}
CLASS_NAMES = [*BYTE_CLASSES, "other"]
_CLASS_OF = np.full(256, len(BYTE_CLASSES), np.uint8)
for _number, _members in enumerate(BYTE_CLASSES.values()):
    _CLASS_OF[np.frombuffer(_members, np.uint8)] = _number


def words_of(text: str) -> list[bytes]:
    """The words between ASCII white space, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split()


def byte_class_shares(text: str) -> np.ndarray:
    """Share of each byte class in a text; zeros for an empty one."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return np.bincount(_CLASS_OF[data], minlength=len(CLASS_NAMES)) / max(1, len(data))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    counts = Counter(text.split("\n"))
    return sum(n - 1 for line, n in counts.items() if n > 1 and words_of(line))


def word_codes(words: list[bytes]) -> np.ndarray:
    """The words as numbers, equal for equal words, counted from 0 in order of appearance."""
    numbers: dict[bytes, int] = {}
    for word in words:
        if word not in numbers:
            numbers[word] = len(numbers)
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of three words found twice or more, its first place included."""
    if len(codes) < 4:
        return 0
    distinct = int(codes.max()) + 1
    pairs = codes[:-1] * distinct + codes[1:]
    if distinct >= 2**20:  # keep the window's code within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + codes[2:]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(windows), bool)
    again[order[:-1][same]] = again[order[1:][same]] = True
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())
