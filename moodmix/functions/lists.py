"""Helpers for URI, market and array columns. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit

from moodmix import rules


def is_valid_uri(uri: str = "uri") -> Column:
    """Return whether a URI is neither null nor empty."""
    return expr(f"{uri} IS NOT NULL AND {uri} != ''")


def distinct_non_null(values: str) -> Column:
    """Deduplicate an array and drop nulls, preserving order. A null array becomes empty."""
    return expr(f"array_except(coalesce({values}, array()), array(NULL))")


def distinct_valid_uris(uris: str = "uris") -> Column:
    """Return the distinct non-null, non-empty URIs in order of first occurrence."""
    return expr(f"array_except(coalesce({uris}, array()), array(NULL, ''))")


def format_list(values: str) -> Column:
    """Join an array's non-null elements with ``; ``. A null array becomes an empty string."""
    return concat_ws("; ", values)


def market_or_default(market: str = "market") -> Column:
    """Return the search market unchanged, or the default market if it is null."""
    return coalesce(market, lit(rules.DEFAULT_MARKET))
