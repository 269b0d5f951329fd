"""Strict JSON typing on top of Spark's VARIANT type.

``from_json`` coerces (``1`` becomes ``"1"``) and cannot tell an absent key from a
JSON null, and casting a variant to boolean accepts ``1`` and ``"true"``. The helpers
here read the JSON kind of a value instead, so document rules can be checked without
coercion and without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import pin_columns


def with_single_json_value(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the variant parsed from ``text`` when it holds exactly one JSON value.

    ``try_parse_json`` stops after a complete object and ignores what follows, so the
    text is parsed inside an array with a trailing sentinel, twice with two different
    sentinels. Only when both arrays end exactly with their sentinel was the whole text
    one JSON value (surrounding white space aside). The parses sit in their own
    projection and the result is pinned, so each runs once per row even when later
    filters test the parsed value.
    """
    w0, w1 = f"_{out}_w0", f"_{out}_w1"
    parsed = df.withColumns({
        w0: F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(",0]"))),
        w1: F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(",1]"))),
    })
    whole = (
        (F.try_variant_get(w0, "$[1]", "int") == 0)
        & (F.try_variant_get(w1, "$[1]", "int") == 1)
        & F.try_variant_get(w0, "$[2]", "variant").isNull()
        & F.try_variant_get(w1, "$[2]", "variant").isNull()
    )
    root = F.when(whole, F.try_variant_get(w0, "$[0]", "variant"))
    return pin_columns(parsed, {out: root}).drop(w0, w1)


def json_kind(value: Column) -> Column:
    """JSON kind of a variant: OBJECT, ARRAY, STRING, BOOLEAN, VOID (JSON null) or a number type.

    SQL null (an absent key) gives SQL null, so presence and type checks stay apart.
    """
    return F.substring_index(F.schema_of_variant(value), "<", 1)


def field(value: Column, key: str) -> Column:
    """The member ``key`` of a JSON object as a variant; SQL null when absent.

    A member holding JSON null is returned as a variant null, so it counts as present.
    """
    return F.try_variant_get(value, f"$['{key}']", "variant")


def as_string(value: Column) -> Column:
    """The string held by a variant known to be a JSON string."""
    return F.try_variant_get(value, "$", "string")


def as_array(value: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null for any other kind."""
    return F.try_variant_get(value, "$", "array<variant>")
