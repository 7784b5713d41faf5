"""Column expressions over JSON documents held as text.

Documents stay ``STRING`` at rest so that every field, known or not, survives
and set operations still work.  Three ways of reading them are used:

* ``from_json`` with **string leaves** for typed extraction: one parse shared
  by all fields, numbers and quoted numbers both come back as text, and a
  repeated key keeps its last value.
* ``try_parse_json`` (VARIANT) where the presence of a key matters: a key
  holding JSON ``null`` is present, a missing key is SQL ``NULL``.
* ``strict_json_ok`` for RFC 8259 validity.  The VARIANT parser is strict
  about tokens but ignores text after the first value, so the text is parsed
  twice, once as the only element of an array and once as the only member of
  an object.  Trailing text can close at most one of the two wrappers, so both
  parse exactly when the text is one complete JSON value.

All of these run in the JVM inside whole-stage code generation.  A repeated
key is accepted only with ``spark.sql.variant.allowDuplicateKeys`` set, which
``configure_session`` does; the setting is read when a DataFrame is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON insignificant white space (RFC 8259, section 2).
_JSON_BLANK = "[ \\t\\r\\n]*"
_OBJECT_START = f"^{_JSON_BLANK}\\{{"
_EMPTY_OBJECT = f"^{_JSON_BLANK}\\{{{_JSON_BLANK}\\}}{_JSON_BLANK}$"
_OBJECT_END = f"\\}}{_JSON_BLANK}$"


def strict_json_ok(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value under RFC 8259; never null."""
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.coalesce(as_element.isNotNull() & as_member.isNotNull(), F.lit(False))


def strict_variant(text: Column) -> Column:
    """The VARIANT of ``text`` when it is exactly one JSON value, else NULL.

    Reuses the member-wrapped parse of ``strict_json_ok``, so a document is
    parsed twice in all, not three times.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.when(as_element.isNotNull() & as_member.isNotNull(), F.try_variant_get(as_member, "$.k", "variant"))


def starts_as_object(text: Column) -> Column:
    """For valid JSON text: True when the top-level value is an object."""
    return F.coalesce(text.rlike(_OBJECT_START), F.lit(False))


def variant_of(text: Column) -> Column:
    """Lenient VARIANT parse; NULL for text that does not parse."""
    return F.try_parse_json(text)


def json_path(path: str | Sequence[str]) -> str:
    """``current.temperature`` or ``["current", "temperature"]`` as a JSON path."""
    parts = path.split(".") if isinstance(path, str) else list(path)
    return "$" + "".join(f"['{p}']" for p in parts)


def path_present(variant: Column, path: str | Sequence[str]) -> Column:
    """True when the key path exists, JSON null included; False otherwise."""
    found = F.try_variant_get(variant, json_path(path), "variant")
    return F.coalesce(found.isNotNull(), F.lit(False))


def variant_text(variant: Column, path: str | Sequence[str]) -> Column:
    """The value at ``path`` as text (JSON null and missing give NULL)."""
    return F.try_variant_get(variant, json_path(path), "string")


def text_leaf_schema(paths: Sequence[str], arrays: Sequence[str] = ()) -> T.StructType:
    """Nested struct schema with a string leaf per dotted path.

    ``arrays`` lists paths whose leaf is an array of strings.
    """
    tree: dict = {}
    for path in list(paths) + list(arrays):
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = "array" if path in arrays else "string"

    def build(node: dict) -> T.StructType:
        fields = []
        for name, child in node.items():
            if child == "string":
                dtype: T.DataType = T.StringType()
            elif child == "array":
                dtype = T.ArrayType(T.StringType())
            else:
                dtype = build(child)
            fields.append(T.StructField(name, dtype, True))
        return T.StructType(fields)

    return build(tree)


def parse_text_leaves(text: Column, schema: T.StructType) -> Column:
    """One ``from_json`` pass returning a struct of text leaves."""
    return F.from_json(text, schema)


def leaf(parsed: Column, path: str) -> Column:
    """Field access into a struct produced by ``parse_text_leaves``."""
    col = parsed
    for part in path.split("."):
        col = col.getField(part)
    return col


def first_element(array: Column) -> Column:
    """First array element, NULL for a missing or empty array (never raises)."""
    return F.get(array, 0)


def add_top_level_member(object_text: Column, key: str, value_json: Column) -> Column:
    """Append ``"key": value`` to the text of a JSON object, keeping the rest verbatim.

    The body's own members, repeated keys, number spelling and unknown fields
    are left exactly as received; the new member goes last, so a reader that
    keeps the last of repeated keys sees it.
    """
    stem = F.regexp_replace(object_text, _OBJECT_END, "")
    separator = F.when(object_text.rlike(_EMPTY_OBJECT), F.lit("")).otherwise(F.lit(","))
    return F.concat(stem, separator, F.lit(f'"{key}":'), value_json, F.lit("}"))


def top_level_keys(text: Column) -> Column:
    """Sorted distinct top-level keys of a JSON object text, NULL otherwise."""
    return F.array_sort(F.array_distinct(F.json_object_keys(text)))
