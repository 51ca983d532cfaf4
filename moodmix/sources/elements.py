"""Parse JSON arrays element by element, so that one type mismatch does not discard the array.

``from_json`` discards a whole array at its first mistyped element, unless it is read as strings.
In that case each element is returned as raw text: an *untyped* element. Because ``"1.5"`` would
then be indistinguishable from ``1.5``, each string in an array is first prefixed with an escaped
quote that survives parsing. A variant would also preserve the types, but it rejects duplicate keys
and loses the sign of ``-0.0``.

Expressions are passed and returned as SQL strings.
"""

from collections.abc import Iterator
from functools import cache

from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from moodmix.functions.expressions import to_sql

_JSON_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Skips object keys and their string values, stopping at the next string that is an array element.
_ELEMENT_PREFIX_PATTERN = rf'\G((?:[^":]++|:\s*+(?:"{_JSON_STRING_CONTENT_PATTERN}")?+|"{_JSON_STRING_CONTENT_PATTERN}"(?=\s*+:))*+)'
_OPENING, _LOOSE_OPENING = '"', r'"\\"'

# Valid first characters of an untyped element, by data type.
_START_CHARS_BY_TYPE = {DoubleType: "-0123456789", StringType: '"', StructType: "{"}


@cache
def document_type(fields: str) -> StructType:
    """Build a document schema from the DDL string ``fields``."""
    return StructType.fromDDL(f"struct<{fields}>")


def find_array_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Yield the path and element type of every array that is not nested in another array."""
    for field in schema:
        if isinstance(field.dataType, ArrayType):
            yield prefix + field.name, field.dataType.elementType
        elif isinstance(field.dataType, StructType):
            yield from find_array_fields(field.dataType, f"{prefix}{field.name}.")


def parse_with_untyped_arrays(body: str, schema: StructType) -> str:
    """Parse a valid JSON object with ``schema``, leaving its array elements untyped."""
    return f"from_json({_replace_array_string_prefix(body, _OPENING, _LOOSE_OPENING)}, '{_to_untyped_array_schema(schema)}')"


def matches_json_type(element: str, data_type: DataType) -> str:
    """Check whether an untyped element's JSON type matches ``data_type``; null for null input."""
    return (
        f"contains({to_sql(_START_CHARS_BY_TYPE[type(data_type)])}, left({element}, 1))"
    )


def element_to_json(element: str) -> str:
    """Convert an untyped element back to JSON."""
    string_json = f"btrim(to_json(array(substr({element}, 2))), '[]')"
    non_string_json = _replace_array_string_prefix(element, _LOOSE_OPENING, _OPENING)
    return f"if({matches_json_type(element, StringType())}, {string_json}, {non_string_json})"


def cast_to_schema(expr: str, data_type: DataType, strict: bool = False) -> str:
    """Cast ``parse_with_untyped_arrays`` output to ``data_type``; mistyped elements become null.

    As in ``from_json``, any value is coerced to text where a string is expected, unless ``strict``
    is true.
    """
    if isinstance(data_type, StructType):
        fields = (
            f"'{f.name}', {cast_to_schema(f'{expr}.{f.name}', f.dataType, strict)}"
            for f in data_type
        )
        return f"if({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if not isinstance(data_type, ArrayType):
        return expr
    element_type = data_type.elementType
    type_matches = matches_json_type("e", data_type.elementType)
    if isinstance(element_type, StructType):
        parsed = f"from_json(if({type_matches}, e, NULL), '{_to_untyped_array_schema(element_type)}')"
        return f"transform(transform({expr}, e -> {parsed}), o -> {cast_to_schema('o', element_type, strict)})"
    if isinstance(element_type, StringType):
        return f"transform({expr}, e -> if({type_matches}, substr(e, 2), {'NULL' if strict else 'e'}))"
    return f"try_cast({expr} AS {data_type.simpleString()})"


def _replace_array_string_prefix(json_expr: str, old: str, new: str) -> str:
    """Replace the prefix ``old`` with ``new`` on every string element of a JSON array."""
    pattern = f'{_ELEMENT_PREFIX_PATTERN}{old}({_JSON_STRING_CONTENT_PATTERN})"'
    replacement = f'$1{new}$2"'
    return f"regexp_replace({json_expr}, {to_sql(pattern)}, {to_sql(replacement)})"


def _to_untyped_array_schema(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (
            f"{field.name}: {_to_untyped_array_schema(field.dataType)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    return (
        "array<string>"
        if isinstance(data_type, ArrayType)
        else data_type.simpleString()
    )
