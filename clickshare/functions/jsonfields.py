"""Reading fields of JSON text columns.

Documents are parsed with ``from_json`` into a struct whose fields are typed
``variant``: the parse accepts only standard JSON (no single quotes, unquoted
names or NaN tokens; a truncated document gives no fields at all), keys are
literal (``sdk.ver`` is one name, never a path), and a repeated top-level key
keeps one of its values.  The variant leaf keeps its JSON type, so scalars and
objects can be told apart.  Text after the document makes it invalid.

A variant rewrites numbers (``1.50`` becomes ``1.5``).  Where a number is asked
for as text it is read from the same document with its numbers put in quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}


#: A number outside strings, after everything since the last one (whole strings are passed over).
NUMBER = r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_one_document(doc: str | Column) -> Column:
    """False when text follows the first JSON value.

    Spark's readers stop at the end of a value.  Inside an array, though,
    whatever follows the value changes the number of elements or breaks the
    array; only a single value gives one element alone and two with a zero.
    """
    doc = _col(doc)
    alone = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]")))
    with_zero = F.json_array_length(F.concat(F.lit("["), doc, F.lit(",0]")))
    return (alone == 1) & (with_zero == 2)


def numbers_quoted(doc: str | Column) -> Column:
    """The document with every number turned into a string of the same characters."""
    return F.regexp_replace(_col(doc), F.lit(NUMBER), F.lit('$1"$2"'))


def parse_object(doc: str | Column, keys: Sequence[str],
                 nested: dict[str, Sequence[str]] | None = None) -> Column:
    """Struct of the top-level ``keys`` of a JSON object document, each a variant (NULL when absent).

    ``nested`` maps an object-valued key to the keys read inside it, each a
    variant; a parent that is not an object leaves them NULL without
    affecting the other fields, and a key repeated inside keeps one value.
    """
    fields = [StructField(k, VariantType(), True) for k in keys]
    fields += [StructField(outer, StructType([StructField(i, VariantType(), True) for i in inners]), True)
               for outer, inners in (nested or {}).items()]
    return F.when(is_one_document(doc), F.from_json(_col(doc), StructType(fields), STRICT_JSON))


def variant_type(leaf: Column) -> Column:
    """The JSON type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(leaf)


def scalar_text(leaf: Column, quoted: Column) -> Column:
    """A variant leaf as text: strings decoded, numbers and booleans as written;
    NULL for JSON null, objects, arrays and missing values.

    ``quoted`` is the same leaf of the document with :func:`numbers_quoted`.
    """
    t = variant_type(leaf)
    return (F.when(t.isin("STRING", "BOOLEAN"), leaf.cast("string"))
            .when(~(t.startswith("OBJECT") | t.startswith("ARRAY") | (t == F.lit("VOID"))), quoted.cast("string")))


def string_value(leaf: Column) -> Column:
    """A variant leaf that is a JSON string, decoded; NULL for every other type."""
    return F.when(variant_type(leaf) == F.lit("STRING"), leaf.cast("string"))


def nested_variant(leaf: Column, key: str) -> Column:
    """The value at a literal ``key`` of a variant object (NULL when it is not an object)."""
    quoted = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(leaf, f'$["{quoted}"]', "variant")


def field_text(doc: str | Column, key: str) -> Column:
    """Lenient: the scalar at a literal top-level key of a JSON document, as text."""
    leaf, quoted = (parse_object(d, [key]).getField(key) for d in (doc, numbers_quoted(doc)))
    return scalar_text(leaf, quoted)


def nested_field_text(doc: str | Column, outer: str, inner: str) -> Column:
    """Lenient: the scalar two levels down (``outer`` then ``inner``), as text."""
    leaf, quoted = (parse_object(d, [], {outer: [inner]}).getField(outer).getField(inner)
                    for d in (doc, numbers_quoted(doc)))
    return scalar_text(leaf, quoted)


def top_level_key_count(doc: str | Column, key: str) -> Column:
    """How many times ``key`` occurs at the top level of an object document."""
    return F.size(F.filter(F.json_object_keys(_col(doc)), lambda k: k == F.lit(key)))


def strict_field_text(doc: str | Column, key: str) -> Column:
    """Strict: the string at a literal top-level key when the document is standard
    JSON, the key occurs exactly once and holds a string; NULL otherwise."""
    leaf = parse_object(doc, [key]).getField(key)
    return F.when(top_level_key_count(doc, key) == 1, string_value(leaf))


def strict_nested_field_text(doc: str | Column, outer: str, inner: str) -> Column:
    """Strict: the string two levels down, ``outer`` once at the top and holding an
    object whose ``inner`` value is a string; NULL otherwise."""
    outer_leaf = parse_object(doc, [outer]).getField(outer)
    is_object = variant_type(outer_leaf).startswith("OBJECT")
    return F.when((top_level_key_count(doc, outer) == 1) & is_object,
                  string_value(nested_variant(outer_leaf, inner)))


def require(value: Column, message: str) -> Column:
    """``value``, or a runtime error with ``message`` when it is NULL (for jobs that must fail)."""
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(F.lit(message)))
