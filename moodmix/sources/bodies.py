"""Parse JSON bodies of HTTP responses without failing the job on malformed input.

A response is valid if its status is below 400 and its body is exactly one JSON object.
``from_json`` alone is more permissive: it ignores trailing content after the first value. Each body
is therefore parsed as the first element of an array, and accepted only if the second and last
element is a sentinel. The array and sentinel use a random key, so a body that closes the array
early cannot reopen it or forge the sentinel.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from moodmix.functions.expressions import with_pushdown_barrier
from moodmix.sources.elements import (
    document_type,
    parse_with_untyped_arrays,
    cast_to_schema,
)

REJECT_REASONS = ("no_response", "http_error", "bad_body")

_SENTINEL = f"mark_{uuid.uuid4().hex}"
_STRICT_JSON = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unreadable')"""


def rejection_reason() -> Column:
    """Return the rejection reason based on ``http_status`` and ``body``, or null if valid."""
    return _build_rejection_reason(
        f"exists(array({_build_framed_parse_expr('')}), bare -> {_is_single_object('bare')})"
    )


def may_contain(text: str) -> Column:
    """Return a prefilter that is true if any JSON string in ``body`` contains ``text``.

    Much cheaper than parsing, but can produce false positives.
    """
    # Escape sequences can hide a match, so also keep any body that contains a backslash.
    return col("body").contains(text) | col("body").contains("\\")


def parse_bodies(payloads: DataFrame, fields: str) -> DataFrame:
    """Add ``doc``, the body parsed as a struct of ``fields``, and the rejection ``reason``.

    ``doc`` is null for rejected responses. Each body is parsed once, and reparsed only if it does
    not match ``fields``, to distinguish malformed JSON from a type mismatch. Mismatched values
    become null, and other array elements keep their positions. Already parsed payloads are
    returned unchanged.
    """
    if "doc" in payloads.columns:
        return payloads
    matches_schema = _is_single_object("frame")
    doc_schema = document_type(f"{fields}, {_SENTINEL}: boolean")
    typed_expr = f"if(http_status < 400, {_build_framed_parse_expr(fields)}, NULL)"
    syntax_check_expr = f"if(http_status < 400 AND ({matches_schema}) IS NOT TRUE, {_build_framed_parse_expr('')}, NULL)"
    lenient_expr = f"if({_is_single_object('bare')}, {parse_with_untyped_arrays('body', doc_schema)}, NULL)"
    doc_expr = f"if({matches_schema}, get(frame.{_SENTINEL}, 0), {cast_to_schema('loose', doc_schema)}) AS doc"
    # Use intermediate columns: a lambda would break whole-stage codegen and copy every document.
    return (
        payloads.withColumn("frame", with_pushdown_barrier(expr(typed_expr)))
        .withColumn("bare", with_pushdown_barrier(expr(syntax_check_expr)))
        .withColumn("loose", with_pushdown_barrier(expr(lenient_expr)))
        .withColumn(
            "reason",
            _build_rejection_reason(f"{matches_schema} OR {_is_single_object('bare')}"),
        )
        .selectExpr("* EXCEPT (frame, bare, loose)", doc_expr)
    )


def _build_framed_parse_expr(fields: str) -> str:
    framed_body = f"""concat('{{"{_SENTINEL}":[', body, ',{{"{_SENTINEL}":true}}]}}')"""
    element_fields = ", ".join(filter(None, [fields, f"{_SENTINEL}: boolean"]))
    schema = f"{_SENTINEL} array<struct<{element_fields}>>, unreadable string"
    return f"from_json({framed_body}, '{schema}', {_STRICT_JSON})"


def _is_single_object(parsed_col: str) -> str:
    return f"""({parsed_col}.unreadable IS NULL AND size({parsed_col}.{_SENTINEL}) = 2
        AND get({parsed_col}.{_SENTINEL}, 0) IS NOT NULL AND get({parsed_col}.{_SENTINEL}, 1).{_SENTINEL})"""


def _build_rejection_reason(is_object: str) -> Column:
    return expr(f"""CASE WHEN http_status IS NULL THEN 'no_response'
                 WHEN http_status >= 400 THEN 'http_error'
                 WHEN ({is_object}) IS NOT TRUE THEN 'bad_body' END""")
