"""Renaming, conforming and small column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Raw headers of the connection and role-assignment exports, mapped to the snake-case
# column names of the stored connections table, in the order the table stores them.
EXPORT_HEADERS = {
    "Connection Id": "connection_id",
    "Connection Name": "connection_name",
    "Gateway Id": "gateway_id",
    "Connectivity Type": "connectivity_type",
    "Connection Path": "connection_path",
    "Connection Type": "connection_type",
    "Privacy Level": "privacy_level",
    "Credential Type": "credential_type",
    "Single Sign On Type": "single_sign_on_type",
    "Connection Encryption": "connection_encryption",
    "Skip Test Connection": "skip_test_connection",
    "Connection Role Assignment Id": "connection_role_assignment_id",
    "Principal Id": "principal_id",
    "Principal Type": "principal_type",
    "Role": "role",
}


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = EXPORT_HEADERS) -> DataFrame:
    """Rename the mapped columns that are present; pass every other column through.

    Absent mapped names are ignored and column order is kept. Spark itself would accept
    two columns with the same name, so a collision is refused here, from the schema
    alone and before any job runs.
    """
    present = {old: new for old, new in mapping.items() if old in df.columns}
    result = [present.get(name, name) for name in df.columns]
    seen: dict[str, str] = {}
    for original, renamed in zip(df.columns, result):
        if renamed in seen:
            raise ValueError(
                f"renaming would give two columns named {renamed!r}: "
                f"{seen[renamed]!r} and {original!r}")
        seen[renamed] = original
    return df.withColumnsRenamed(present) if present else df


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast loose records to a declared schema, filling absent columns with typed nulls.

    Strings cast to booleans under ANSI rules ('true'/'false'), which ``DataFrame.to``
    would refuse.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_elements(df: DataFrame, column: str, element: StructType, mapping: Mapping[str, str] = EXPORT_HEADERS) -> DataFrame:
    """Rename the fields inside an array of structs and bring each element to the declared fields, by name.

    A cast would pair the fields by position. Null elements stay null; fields that are absent
    become typed nulls, others are dropped, and a name collision is refused as in
    :func:`rename_columns`.
    """
    names: dict[str, str] = {}
    for name in df.schema[column].dataType.elementType.fieldNames():
        new = mapping.get(name, name)
        if new in names:
            raise ValueError(f"renaming would give {column!r} two fields named {new!r}: {names[new]!r} and {name!r}")
        names[new] = name

    def conform(e: Column) -> Column:
        fields = [(e.getField(names[f.name]) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in element.fields]
        return F.when(e.isNotNull(), F.struct(*fields))

    return df.withColumn(column, F.transform(column, conform))


def pin_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add computed columns that later filters cannot copy back into their own condition.

    A filter on a computed column is normally pushed below the projection that computes
    it, with the expression substituted into the filter, so an expensive expression
    (a JSON parse, a rule chain) would run once for the filter and again for the
    output. Columns produced by a generator are not substituted, so the columns are
    emitted through a one-element ``inline`` and computed once per row.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))


def project_keys(df: DataFrame, key: str) -> DataFrame:
    """One key column, repeats and nulls kept, never collected."""
    return df.select(key)


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not null; empty strings are kept."""
    return df.where(F.col(key).isNotNull())


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; absent columns become null."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result


def tag_parent(df: DataFrame, column: str, value) -> DataFrame:
    """Stamp a constant parent key on every child row, replacing any such column."""
    return df.withColumn(column, F.lit(value))


def sorted_set(col: str | Column) -> Column:
    """Aggregate: the distinct non-null values of a column, sorted by code point."""
    return F.array_sort(F.collect_set(col))


def null_safe_equal(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition that matches nulls to nulls on every key."""
    cond = None
    for key in keys:
        part = left[key].eqNullSafe(right[key])
        cond = part if cond is None else cond & part
    return cond
