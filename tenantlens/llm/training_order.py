"""Token sequences written in training order, as shards that are read from front to back.

Documents become one stream of token ids per input partition, cut into sequences of equal
length. The sequences are stored once and counted, which numbers them from 0 to N - 1 over
all partitions. A keyed Feistel permutation of these N numbers gives every sequence its slot
in the global order, by cycle-walking where N is no power of four. A slot alone tells the
shard, a range of ``span`` slots, and the place there: all records have the same size, so a
stopped run resumes with one seek.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
import uuid
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.storage import arrow_uri, shared_uri, stored
from tenantlens.llm.words import mix
from tenantlens.sources.catalog import run_folder

#: How byte-level BPE vocabularies of this kind cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two other signs starts a token; one in a longer run of white space may not.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: How many words are remembered with their ids, and how long these are at most.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 40
#: Most partitions that shards are dealt to; beyond as many shards, one task writes several.
WRITERS = 100_000
#: How hard zstd tries on records.
LEVEL = 3
#: Stored sequences are compressed many at a time, which takes less room than each alone.
PACKED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6", "parquet.page.size": str(8 << 20), "parquet.enable.dictionary": "false"}
_memory: dict[int, tuple] = {}


def feistel_places(index: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """Map each index below ``size`` to its own place below ``size``.

    The network permutes a power of four that holds ``size``; a result outside is permuted
    again until it falls inside (cycle-walking), which keeps the map a bijection.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & low
        for r in range(rounds):
            left, right = right, left ^ (mix(right + mix(np.array([key * 64 + r], np.uint64))) & low)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


class WordTokenizer:
    """Byte-level BPE ids as packed uint16; the ids of frequent words are remembered."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.end_of_text = max(table.values()) + 1
        if self.end_of_text > 0xFFFF:
            raise ValueError("the vocabulary does not fit 16-bit ids")
        self.coder = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _pack(self, text: str) -> bytes:
        return array("H", self.coder.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, from those of its words with the space before them."""
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        first, *rest = text.split(" ")
        new = set(rest).difference(known)
        if first[-1:].isspace() or any(not word or word[-1].isspace() for word in new):
            first, *rest = WORD_START.split(text)  # white space in runs
            new = set(rest).difference(known)
        ids = {word: self._pack(" " + word) for word in new}
        known.update(ids)
        packed = self._pack(first) + b"".join(map(known.__getitem__, rest))
        for word in new:
            if len(word) > REMEMBERED_LENGTH or word[-1].isspace():
                del known[word]
        return packed


def _tokenizer(ranks: bytes) -> WordTokenizer:
    """One tokenizer for each Python worker, kept between tasks."""
    name = hash(ranks)
    if name not in _memory:
        _memory[name] = (ranks, WordTokenizer(ranks))
    return _memory[name][1]


def _streams(batches: Iterable[pa.RecordBatch], ranks: bytes) -> Iterator[tuple[object, bytes]]:
    """(key, packed ids) of each text, with the end-of-text id after it; null counts as empty."""
    tokenizer = _tokenizer(ranks)
    end = np.array([tokenizer.end_of_text], np.uint16).tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            for key, text in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                yield key, tokenizer.encode(text or "") + end


def _cut(ranks: bytes, length: int, key_type: pa.DataType):
    """Sequences of one input partition, numbered from 0."""
    def run(batches):
        part = TaskContext.get().partitionId()
        buffer, keys, done = bytearray(), [], 0
        size, first = 2 * length, None

        def out(last: bool):
            nonlocal buffer, keys, done
            rows = -(-len(buffer) // size) if last else len(buffer) // size
            if not rows:
                return
            records = [bytes(buffer[i * size:(i + 1) * size]) for i in range(rows)]
            begun = np.searchsorted([at for at, _ in keys], np.arange(rows) * size, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(rows, part)), pa.array(np.arange(done, done + rows)), pa.array([keys[i][1] for i in begun], key_type),
                 pa.array([len(r) // 2 for r in records], pa.int32()), pa.array(records, pa.binary())],
                ["part", "number", "first_key", "n_tokens", "record"])
            done += rows
            open_key = [k for k in keys if k[0] <= rows * size][-1:]
            keys = [(0, k) for _, k in open_key] + [(at - rows * size, k) for at, k in keys if at > rows * size]
            buffer = buffer[rows * size:]

        for key, ids in _streams(batches, ranks):
            keys.append((len(buffer), key))
            buffer += ids
            if len(buffer) > 4 << 20:
                yield from out(False)
        yield from out(True)
    return run


def _write_shards(uri: str, length: int, span: int, padding: int):
    """One file for each shard; rows arrive sorted by slot. A repeated task writes the same file again."""
    def run(batches):
        files, root = pyarrow.fs.FileSystem.from_uri(uri)
        shard, sink, part = None, None, ""

        def close():
            if sink is not None:
                sink.close()
                files.move(part, f"{root}/{_shard_name(shard)}")

        for batch in batches:
            for slot, tokens, record in zip(*(batch.column(c).to_pylist() for c in ("slot", "n_tokens", "record"))):
                if slot // span != shard:
                    close()
                    shard, part = slot // span, f"{root}/{uuid.uuid4().hex}.tmp"
                    sink = files.open_output_stream(part)
                ids = pa.decompress(record, 2 * tokens, "zstd", asbytes=True)
                sink.write(ids + np.full(length - tokens, padding, np.uint16).tobytes())
            yield batch.drop_columns(["record"])
        close()
    return run


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.u16"


def write_training_order(docs: DataFrame, folder: str | None = None, key: str = "doc_id", text: str = "text",
                         vocabulary: str | None = None, length: int = 2048, span: int = 10_000,
                         seed: int = 17) -> DataFrame:
    """Tokenize ``docs`` and write all sequences in a seeded order; return the index of the records.

    ``vocabulary`` is a file of BPE ranks (by default ``byte_bpe_50k.tiktoken`` in
    TOKENIZER_DIR). Records hold ``length`` ids as little-endian uint16; the last one of an
    input partition is filled up with the end-of-text id. Each shard holds ``span`` records,
    the last one the rest. The index has one row for each record: slot, shard, offset (bytes
    into the shard), first_key (of the document in which it begins), n_tokens and path. A
    null or empty text is an end-of-text id alone; no documents give no records. ``folder``
    is resolved as Spark resolves it and must be reachable by all executors.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    padding = max(int(line.split()[1]) for line in ranks.splitlines()) + 1
    spark = docs.sparkSession
    uri = shared_uri(spark, folder or run_folder(spark, "training_order"))
    files, root = pyarrow.fs.FileSystem.from_uri(uri)
    files.create_dir(root)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    key_type = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    sequences = stored(texts.mapInArrow(_cut(ranks, length, key_type),
                                        f"part long, number long, first_key {kind}, n_tokens int, record binary"), "sequences", **PACKED)
    # A row for each task of the step before: no more than Spark's driver has scheduled.
    counts = sorted(map(tuple, sequences.groupBy("part").count().collect()))
    *starts, total = itertools.accumulate((count for _, count in counts), initial=0)
    starts = spark.createDataFrame([(part, start) for (part, _), start in zip(counts, starts)], "part long, start long")

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(feistel_places(number.to_numpy(), total, seed))

    @F.pandas_udf("binary")
    def compressed(record: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd", LEVEL)
        return record.map(lambda r: codec.compress(r, asbytes=True))

    placed = sequences.join(F.broadcast(starts), "part").select(
        slot(F.col("start") + F.col("number")).alias("slot"), "first_key", "n_tokens", compressed("record").alias("record"))
    shard = F.floor(F.col("slot") / span)
    writers = min(WRITERS, max(1, -(-total // span)))
    written = stored(placed.repartitionById(writers, (shard % writers).cast("int")).sortWithinPartitions("slot").mapInArrow(
        _write_shards(uri, length, span, padding), f"slot long, first_key {kind}, n_tokens int"), "training_order")
    return written.select("slot", shard.alias("shard"), (F.col("slot") % span * 2 * length).alias("offset"), "first_key", "n_tokens",
                          F.format_string(f"{uri.replace('%', '%%')}/shard-%08d.u16", shard).alias("path"))


def read_training_order(folder: str, start: int = 0, length: int = 2048) -> Iterator[np.ndarray]:
    """The records from slot ``start`` on, in order, reading each shard from front to back.

    ``folder`` is a local one or a URI as in the index. All shards but the last are as long as the first.
    """
    files, root = pyarrow.fs.FileSystem.from_uri(arrow_uri(folder if ":/" in folder else os.path.abspath(folder)))
    span = (files.get_file_info(f"{root}/{_shard_name(0)}").size or 0) // (2 * length)
    for shard in itertools.count(start // span) if span else ():
        path = f"{root}/{_shard_name(shard)}"
        if files.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
            return
        with files.open_input_file(path) as source:
            source.seek(max(0, start - shard * span) * 2 * length)
            while record := source.read(2 * length):
                yield np.frombuffer(record, np.uint16)
