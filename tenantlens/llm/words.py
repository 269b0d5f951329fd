"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; letters A-Z count as lower case. All words of a block of
texts are hashed at once: one running sum over the bytes gives every word a polynomial
hash that does not depend on its position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 19
SPACES = b" \t\n\x0b\x0c\r"
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, _U64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=_U64)
    return table


#: For ``bytes.translate``: ASCII characters other than letters become spaces.
LETTERS_ONLY = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))


def encode(text: str | None, table: bytes | None = None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased, then mapped by ``table``; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    return data.translate(table) if table else data


def hash_words(data: bytes, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start offset of every word of one byte string.

    With ``prefixes`` the hashes are a table with a row for whole words and one for the
    first so many bytes of each word (0 where a word isn't longer than that).
    """
    raw = np.frombuffer(data, np.uint8)
    space = np.concatenate(([True], _IS_SPACE[raw], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, _U64)
    np.cumsum(_BYTE_CODES[raw] * _power_table(_BASE, len(raw))[:len(raw)], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(raw) + 1)
    whole = mix((sums[ends] - sums[starts]) * inverse[starts])
    if not prefixes:
        return whole, starts
    rows = [whole]
    for size in prefixes:
        stops = np.minimum(starts + size, ends)
        part = mix((sums[stops] - sums[starts]) * inverse[starts] + _U64(size))
        rows.append(np.where(starts + size < ends, part, _U64(0)))
    return np.stack(rows), starts


def _pieces(data: bytes) -> Iterator[bytes]:
    """A long text cut at white space into blocks, so memory follows the block size."""
    at = 0
    while len(data) - at > BLOCK_BYTES:
        cut = max(data.rfind(s, at, at + BLOCK_BYTES) for s in (SPACES[i:i + 1] for i in range(6)))
        if cut <= at:
            found = [p for s in SPACES if (p := data.find(s, at + BLOCK_BYTES)) >= 0]
            cut = min(found, default=len(data))
        yield data[at:cut]
        at = cut
    yield data[at:]


def words_of_texts(texts: Iterable[str | None], prefixes: tuple[int, ...] = (),
                   table: bytes | None = None) -> Iterator[np.ndarray]:
    """The word hashes of each text, in text order; see ``hash_words`` and ``encode``."""
    group: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if group:
            hashes, starts = hash_words(b"\n".join(group), prefixes)
            ends = np.cumsum([len(x) + 1 for x in group])
            yield from np.split(hashes, np.searchsorted(starts, ends[:-1]), axis=-1)

    for text in texts:
        data = encode(text, table)
        if size + len(data) > BLOCK_BYTES:
            yield from flush()
            group, size = [], 0
        if len(data) > BLOCK_BYTES:
            yield np.concatenate([hash_words(piece, prefixes)[0] for piece in _pieces(data)], axis=-1)
            continue
        group.append(data)
        size += len(data) + 1
    yield from flush()


def fold(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words."""
    count = max(0, len(words) - width + 1)
    out = np.full(count, width, _U64)
    for i in range(width):
        out = out * _U64(_BASE) + words[i:i + count]
    return mix(out)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, a text without words has none."""
    out = fold(words, min(width, len(words))) if len(words) else words
    out.sort()
    return out[np.concatenate(([True], out[1:] != out[:-1]))] if len(out) else out
