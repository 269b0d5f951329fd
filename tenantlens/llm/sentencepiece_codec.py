"""SentencePiece encoding and decoding with batched dynamic programming in numpy.

Texts are cut into units that no piece crosses (a run of spaces with the word after it).
New units of similar length advance together, one character at a time: substring hashes
probe the sorted piece keys, and a vectorised maximum over the pieces that can end here
stores a back pointer for every unit at once.

For a unigram model the maximum is over the summed piece scores (Viterbi). A BPE model has
no such sum: its result is defined by merges. There a piece may follow the best
segmentation before it only if no merge across their border would have come first; exactly
one piece passes, so the same recursion returns the model's own ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tenantlens.llm.storage import spare_name
from tenantlens.llm.words import mix

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_memory: dict[str, dict[str, bytes]] = {}


def _piece_keys(codes: np.ndarray, longest: int) -> np.ndarray:
    """Hashes of all substrings of each row of ``codes``: [row, end - 1, length - 1], 0 if outside."""
    rows, width = codes.shape
    out = np.zeros((rows, width, longest), np.uint64)
    letters = mix(codes.astype(np.uint64) + np.uint64(1))
    rolling = np.zeros((rows, width), np.uint64)
    for size in range(1, min(longest, width) + 1):  # rolling[:, i]: the last ``size`` letters up to i
        rolling = np.concatenate([np.zeros((rows, 1), np.uint64), rolling[:, :-1]], 1) * _BASE + letters
        out[:, size - 1:, size - 1] = mix(rolling[:, size - 1:] + np.uint64(size))
    return out


class _Lookup:
    """Sorted 64-bit keys with a value for each; -1 for keys that are not there."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.known = np.zeros(1 << 20, bool)
        self.known[self.keys & np.uint64(0xFFFFF)] = True

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        out = np.full(wanted.shape, -1, np.int64)
        maybe = self.known[wanted & np.uint64(0xFFFFF)]
        some = wanted[maybe]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == some, self.values[at], -1)
        return out


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64))


@dataclass
class PieceModel:
    """The pieces of a model file as arrays. ``rank`` orders BPE merges; letters come first.

    The last three fields bound the memory of a Python worker, at the price of time: the units
    whose ids it remembers, so that frequent words are encoded once; the characters of text
    encoded together; and the substrings looked up at once.
    """

    name: str
    pieces: list[str]
    scores: np.ndarray
    is_bpe: bool
    byte_ids: list[int]
    unknown_id: int
    silent: frozenset[int]
    remembered_units: int = 400_000
    block_chars: int = 2_000_000
    table_cells: int = 1 << 20
    longest: int = 0
    lookup: _Lookup = field(init=False)

    def __post_init__(self):
        hidden = self.silent | set(self.byte_ids) | {self.unknown_id}
        usable = [i for i in range(len(self.pieces)) if i not in hidden and self.pieces[i]]
        if self.is_bpe:  # pieces of several spaces merge last, all with one priority, and are left to _spaces
            self.space_runs = {len(self.pieces[i]): i for i in usable if not self.pieces[i].strip(SPACE)}
            usable = [i for i in usable if self.pieces[i].strip(SPACE) or self.pieces[i] == SPACE]
        self.longest = max(len(self.pieces[i]) for i in usable)
        if self.is_bpe:
            self._learn_merges(usable)
        else:
            self.ids, self.letters = np.array(usable), None
            self.values = self.scores[self.ids]
        by_length: dict[int, list[int]] = {}
        for n, i in enumerate(self.ids):
            by_length.setdefault(len(self.pieces[i]), []).append(n)
        keys = np.zeros(len(self.ids), np.uint64)
        for size, group in by_length.items():
            keys[group] = _piece_keys(np.array([[ord(c) for c in self.pieces[self.ids[n]]] for n in group]), size)[:, -1, -1]
        self.lookup = _Lookup(keys, np.arange(len(self.ids)))
        self.borders = "".join(c for c in "\n\t\r" if not any(c in self.pieces[i] for i in usable))
        self.units = self._unit_pattern([self.pieces[i] for i in usable])
        self.output = [p.replace(SPACE, " ").encode("utf-8", "surrogatepass") for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            self.output[i] = bytes([value])
        for i in self.silent:
            self.output[i] = b""

    def _unit_pattern(self, pieces: list[str]) -> re.Pattern:
        """Spaces with the word after them; if no piece joins letters to other signs, words end there too."""
        numerals = "".join(sorted({c for p in pieces for c in p if c.isalnum() and not c.isalpha()}))
        letters, others = rf"[^\W\d_{numerals}]", rf"(?:[\d_{numerals}]|[^\w{SPACE}{self.borders}])"
        mixed = re.compile(f"{letters}{others}|{others}{letters}")
        words = f"[^{SPACE}{self.borders}]+" if any(map(mixed.search, pieces)) else f"(?:{letters}+|{others}+)"
        return re.compile(f"{SPACE}*{words}|{SPACE}+" + (f"|[{self.borders}]+" if self.borders else ""))

    def _learn_merges(self, usable: list[int]) -> None:
        """Order the pieces by merge priority and find the last merge that makes each one."""
        order = sorted(usable, key=lambda i: (len(self.pieces[i]) > 1, -self.scores[i], i))
        rank = {self.pieces[i]: r for r, i in enumerate(order)}
        halves = np.tile(np.arange(len(order) + 1)[:, None], 2)  # a letter's halves are itself; the last is any unknown letter
        made = np.ones(len(order), bool)
        for piece, r in rank.items():
            parts = list(piece)
            while len(parts) > 1:
                best, at = min(((rank.get(a + b, len(order)), n) for n, (a, b) in enumerate(zip(parts, parts[1:]))))
                if best == len(order):
                    break
                if len(parts) == 2:
                    halves[r] = [rank.get(p, len(order)) for p in parts]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            made[r] = len(parts) == 1
        self.letters, self.halves = len(order), halves
        joined = [(rank[p[:i]], rank[p[i:]], r) for p, r in rank.items() for i in range(1, len(p))
                  if p[:i] in rank and p[i:] in rank]
        a, b, r = (np.array(x) for x in zip(*joined))
        self.merges = _Lookup(_pair_keys(a, b), r)
        self.ids = np.array(order)
        self.values = np.where(made, 0.0, -np.inf)

    def follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps the border between two adjacent BPE pieces.

        Both are taken apart, latest merge first. If the parts at the border could merge
        earlier than the merge just undone, the border would not have survived.
        """
        left, right = left.copy(), right.copy()
        keeps = np.ones(len(left), bool)
        limit = np.full(len(left), len(self.halves) + 1)
        live = np.arange(len(left))
        while len(live):
            a, b = left[live], right[live]
            joined = self.merges(_pair_keys(a, b))
            broken = (joined >= 0) & (joined < limit[live])
            keeps[live[broken]] = False
            whole_a, whole_b = self.halves[a, 1] == a, self.halves[b, 0] == b
            undo_left = ~whole_a & ((a > b) | whole_b)
            limit[live] = np.where(undo_left, a, b + 1)
            left[live] = np.where(undo_left, self.halves[a, 1], a)
            right[live] = np.where(undo_left, b, self.halves[b, 0])
            live = live[~broken & ~(whole_a & whole_b)]
        return keeps

    def _spaces(self, count: int) -> bytes:
        """The ids of ``count`` spaces in a row: the leftmost two parts that form a piece merge first."""
        parts: list[int] = []
        waiting = count
        while True:
            at = next((i for i in range(max(0, len(parts) - 3), len(parts) - 1)
                       if parts[i] + parts[i + 1] in self.space_runs), None)
            if at is not None:
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            elif waiting:
                parts.append(1)
                waiting -= 1
            else:
                return np.array([self.space_runs[n] for n in parts], np.int32).tobytes()

    def segment(self, units: Sequence[str]) -> list[bytes]:
        """The ids of each unit, packed as int32."""
        if not self.is_bpe:
            return self._segment(units)
        spaces = {i: len(u) - len(u.lstrip(SPACE)) for i, u in enumerate(units) if u.startswith(SPACE * 2)}
        single_spaced = list(units)
        for i, n in spaces.items():
            single_spaced[i] = units[i][n - 1:] if n < len(units[i]) else ""
        out = self._segment(single_spaced)
        single = np.array([self.space_runs.get(1, -1)], np.int32).tobytes()
        for i, n in spaces.items():
            alone = n == len(units[i]) or out[i].startswith(single)
            out[i] = self._spaces(n if alone else n - 1) + (out[i][4:] if alone else out[i])
        return out

    def _segment(self, units: Sequence[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(units)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        order = np.argsort(sizes, kind="stable")
        sizes = sizes[order]
        at = int(np.searchsorted(sizes, 1))
        while at < len(order):
            widest = sizes[at] + sizes[at] // 8
            fitting = max(1, self.table_cells // int(widest * self.longest))
            group = order[at:min(at + fitting, int(np.searchsorted(sizes, widest, "right")))].tolist()
            for i, ids in zip(group, self._advance([units[i] for i in group])):
                out[i] = ids
            at += len(group)
        return out

    def _advance(self, units: list[str]) -> Iterator[bytes]:
        width = max(map(len, units))
        rows = np.arange(len(units))
        padded = "".join([u.ljust(width, "\0") for u in units]).encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(padded, np.uint32).reshape(len(units), width)
        found = self.lookup(_piece_keys(codes, self.longest))
        best = np.full((len(units), width + 1), -np.inf)
        best[:, 0] = 0.0
        last = np.full((len(units), width + 1), -1)  # the piece that ends here; -2 for an unknown letter
        length = np.zeros((len(units), width + 1), np.int64)
        lowest = float(self.values[np.isfinite(self.values)].min()) - 10
        for end in range(1, width + 1):
            reach = min(end, self.longest)
            piece = found[:, end - 1, :reach]
            before = end - 1 - np.arange(reach)
            score = np.where(piece >= 0, self.values[piece] + best[:, before], -np.inf)
            if self.is_bpe:
                row, column = np.nonzero(np.isfinite(score) & (before > 0))
                previous = last[row, before[column]]
                previous = np.where(previous == -2, self.letters, previous)
                score[row, column] = np.where(self.follows(previous, piece[row, column]), score[row, column], -np.inf)
            chosen = score.argmax(1)
            top = score[rows, chosen]
            unknown = ~np.isfinite(top) & (found[:, end - 1, 0] < 0)
            best[:, end] = np.where(unknown, best[:, end - 1] + (0 if self.is_bpe else lowest), top)
            last[:, end] = np.where(unknown, -2, np.where(np.isfinite(top), piece[rows, chosen], -1))
            length[:, end] = np.where(unknown, 1, chosen + 1)
        yield from self._trace(units, last, length)

    def _trace(self, units: list[str], last: np.ndarray, length: np.ndarray) -> Iterator[bytes]:
        """Follow the back pointers of all units at once, then write each unit's ids in order."""
        rows = np.arange(len(units))
        end = np.array([len(u) for u in units])
        steps = []
        while end.any():
            steps.append(np.where(end > 0, last[rows, end], -1))
            end = end - np.where(end > 0, length[rows, end], 0)
        pieces = np.stack(steps[::-1], 1)
        strange = (pieces == -2).any(1)
        used = pieces >= 0
        packed = self.ids[pieces[used]].astype(np.int32).tobytes()
        stops = np.cumsum(used.sum(1) * 4).tolist()
        for row, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield self._with_unknown(units[row], pieces[row]) if strange[row] else packed[start:stop]

    def _with_unknown(self, unit: str, pieces: np.ndarray) -> bytes:
        """Ids of a unit some of whose letters have no piece: their UTF-8 bytes, or the unknown id."""
        ids: list[int] = []
        at = 0
        for piece in pieces[pieces != -1].tolist():
            if piece == -2:
                letter = unit[at].encode("utf-8", "surrogatepass")
                ids.extend([self.byte_ids[b] for b in letter] if self.byte_ids else [self.unknown_id])
                at += 1
            else:
                ids.append(int(self.ids[piece]))
                at += len(self.pieces[ids[-1]])
        return np.array(ids, np.int32).tobytes()

    def _remembered(self, units: set[str]) -> dict[str, bytes]:
        """The packed ids of all ``units``; those not seen before are segmented together."""
        memory = _memory.setdefault(self.name, {})
        new = list(units.difference(memory))
        if new:
            if len(memory) + len(new) > self.remembered_units:  # units in use again are the frequent ones
                again = {u: memory[u] for u in units if u in memory}
                memory.clear()
                memory.update(again)
            memory.update(zip(new, self.segment(new)))
        return memory

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray | None]:
        """The piece ids of each text; null stays null and an empty text has none."""
        group: list[list[str] | None] = []
        held = 0
        for text in texts:
            if text is not None and len(text) > self.block_chars:
                yield from self._encode_units(group)
                group, held = [], 0
                found = (m[0] for m in self.units.finditer((SPACE + text).replace(" ", SPACE)))
                yield self._merged(np.concatenate([next(self._encode_units([list(b)])) for b in batched(found, self.block_chars // 8)]))
                continue
            group.append(None if text is None else self.units.findall((SPACE + text).replace(" ", SPACE)) if text else [])
            held += len(text or "")
            if held > self.block_chars:
                yield from self._encode_units(group)
                group, held = [], 0
        yield from self._encode_units(group)

    def _encode_units(self, group: list[list[str] | None]) -> Iterator[np.ndarray | None]:
        memory = self._remembered(set().union(*(units for units in group if units)))
        for units in group:
            yield None if units is None else self._merged(np.frombuffer(b"".join(map(memory.__getitem__, units)), np.int32))

    def _merged(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with one unknown id for each run of unknown letters."""
        unknown = ids == self.unknown_id
        return ids if self.byte_ids or not unknown.any() else ids[~unknown | ~np.concatenate(([False], unknown[:-1]))]

    def decode(self, ids: Iterable[np.ndarray | None]) -> Iterator[str | None]:
        """The text of each row of ids, without the space that encoding puts in front."""
        output = self.output
        for row in ids:
            if row is None:
                yield None
                continue
            data = b"".join(map(output.__getitem__, row.tolist()))
            yield data.removeprefix(b" ").decode("utf-8", "replace")


def load_model(path: str | None = None, **memory: int) -> PieceModel:
    """Read a model file on the driver; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR.

    ``memory`` sets the fields of ``PieceModel`` that bound a worker's memory. The model must keep texts as they are (identity normalisation, a space put in front).
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(library.get_piece_size())
    scores = np.array([library.get_score(i) for i in every])
    pieces = [library.id_to_piece(i) for i in every]
    # A BPE trainer writes the order of merges as scores; a unigram model has log probabilities.
    is_bpe = bool(np.array_equal(scores, np.round(scores)))
    return PieceModel(f"{path}:{len(pieces)}", pieces, scores, is_bpe, [i for i in every if library.is_byte(i)],
                      library.unk_id(), frozenset(i for i in every if library.is_control(i)), **memory)


def _int_lists(rows: list[np.ndarray | None]) -> pa.Array:
    ends = np.cumsum([0, *(0 if r is None else len(r) for r in rows)], dtype=np.int32)
    values = np.concatenate([*(r for r in rows if r is not None), np.zeros(0, np.int32)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=pa.array([r is None for r in rows], pa.bool_()))


def _slices(batch: pa.RecordBatch, size: int = 1000) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, size):
        yield batch.slice(at, size)


def with_token_ids(docs: DataFrame, model: PieceModel, text: str = "text", column: str = "token_ids",
                   decoded: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of each whole text (array of int; null for a null text).

    Given a name for ``decoded``, that column holds what the ids decode to, from the same
    pass over the texts: a check of the round trip without a second set of Python workers.
    """
    column = spare_name(docs, column)
    added = [StructField(column, ArrayType(IntegerType()))]
    if decoded is not None:
        added.append(StructField(decoded, StringType()))

    def run(batches):
        for batch in batches:
            for part in _slices(batch):
                ids = list(model.encode(part.column(text).to_pylist()))
                out = part.append_column(column, _int_lists(ids))
                yield out if decoded is None else out.append_column(decoded, pa.array(model.decode(ids), pa.string()))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def with_decoded_text(tokens: DataFrame, model: PieceModel, column: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with the text that each row of piece ids stands for.

    Decoding returns the encoded text, except that U+2581, the model's mark for a space,
    comes back as a space.
    """
    text = spare_name(tokens, text)

    def run(batches):
        for batch in batches:
            for part in _slices(batch):
                rows = [None if x is None else np.asarray(x, np.int32) for x in
                        (v.values.to_numpy() if v.is_valid else None for v in part.column(column))]
                yield part.append_column(text, pa.array(list(model.decode(rows)), pa.string()))

    return tokens.mapInArrow(run, StructType([*tokens.schema.fields, StructField(text, StringType())]))
