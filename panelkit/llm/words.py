"""Words of many texts as numpy arrays: 64-bit keys, positions and the text each belongs to.

A word is a run of letters; case is ignored. Equal words have equal keys in every batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

# Characters worked on at once; a longer text is a slice by itself.
SLICE_CHARS = 250_000
# Bytes of a long text that are split into words at once.
PIECE_BYTES = 1_000_000
ODD = 0x9E3779B97F4A7C15
ODD_INVERSE = pow(ODD, -1, 1 << 64)


@cache
def is_letter() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of ODD and of its inverse, modulo 2^64."""
    both = np.ones((2, n), np.uint64)
    both[0, 1:], both[1, 1:] = ODD, ODD_INVERSE
    both = np.cumprod(both, axis=1)
    return both[0], both[1]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys whose every bit depends on all bits of the given ones."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(29))


def range_keys(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A key of the values start .. start + length - 1 of every range, whatever its place."""
    n = 1 << max(20, int(len(values)).bit_length())
    up, down = powers(n)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(ODD >> 7)) * up[: len(values)], out=sums[1:])
    return mixed((sums[starts + lengths] - sums[starts]) * down[starts] + lengths.astype(np.uint64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start .. start + length - 1 of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def pieces(data: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """A text in pieces of about ``size`` bytes, cut before a space, so that no word is cut."""
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + size)
        stop = stop if stop >= 0 else len(data)
        yield data[start:stop]
        start = stop


@dataclass
class Words:
    """The words of consecutive texts ``first`` .. ``first + n_texts - 1`` of a batch."""

    first: int
    n_texts: int
    chars: np.ndarray  # code points of all texts, lower case
    text_starts: np.ndarray  # where each text begins in chars
    starts: np.ndarray  # where each word begins in chars
    lengths: np.ndarray
    keys: np.ndarray
    text: np.ndarray  # the text of each word, counted from first


def slices(texts: Iterable[str | None]) -> Iterator[Words]:
    """The words of a batch of texts, in slices of about SLICE_CHARS characters. Null is empty."""
    waiting: list[str] = []
    size = first = 0
    for text in texts:
        text = text or ""
        if waiting and size + len(text) > SLICE_CHARS:
            yield split(waiting, first)
            first += len(waiting)
            waiting, size = [], 0
        waiting.append(text)
        size += len(text)
    if waiting:
        yield split(waiting, first)


def split(texts: list[str], first: int = 0) -> Words:
    # Where lower case has another length the text stays as it is, so that positions hold.
    lower = [low if len(low := t.lower()) == len(t) else t for t in texts]
    chars = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    text_starts = np.cumsum([0, *map(len, lower)])[:-1]
    letter = np.zeros(len(chars) + 2, np.int8)
    letter[1:-1] = is_letter()[chars]
    change = np.diff(letter)
    begins, ends = change[:-1] == 1, change[1:] == -1
    inner = text_starts[(text_starts > 0) & (text_starts < len(chars))]
    begins[inner] = letter[1:-1][inner] == 1
    ends[inner - 1] = letter[1:-1][inner - 1] == 1
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    text = np.searchsorted(text_starts, starts, "right") - 1
    return Words(first, len(texts), chars, text_starts, starts, lengths, range_keys(chars, starts, lengths), text)
