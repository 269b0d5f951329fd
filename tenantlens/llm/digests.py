"""SHA-256 over the strings of each group in a given order, without holding a group in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def _hash_groups(separator: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field("key").type
            done: list[tuple] = []
            for key, value in zip(batch.column("key").to_pylist(), batch.column("value").to_pylist()):
                if state is None or key != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update((value or "").encode("utf-8", "surrogatepass"))
            yield _rows(done, kind)
        if state is not None:
            yield _rows([(current, state.hexdigest())], kind)
    return run


def _rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                      ["key", "sha256"])


def ordered_sha256(rows: DataFrame, separator: str) -> DataFrame:
    """(key, sha256): the digest of each key's ``value`` strings, by ``place``, joined by ``separator``.

    ``rows`` has a ``key``, an orderable ``place`` and a string ``value``; null values
    count as empty. A digest needs its strings in order, so one task reads a key's rows,
    sorted by Spark (which spills), and keeps nothing of them but the state of the hash.
    """
    ordered = rows.select("key", "place", "value").repartition("key").sortWithinPartitions("key", "place")
    return ordered.select("key", "value").mapInArrow(
        _hash_groups(separator), f"key {rows.schema['key'].dataType.simpleString()}, sha256 string")
