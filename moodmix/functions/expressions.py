"""Expression helpers. Literal lookup maps let rules be applied without joins or UDFs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def literal_column(value: object) -> Column:
    """Build a literal column from a number, a string, or a sequence or mapping of them."""
    return expr(to_sql(value))


def map_lookup(key_col: str, mapping: Mapping, default: object = None) -> Column:
    """Look up ``key_col`` in ``mapping``, returning ``default`` for null or missing keys."""
    return expr(
        f"coalesce(try_element_at({to_sql(mapping)}, {key_col}), {to_sql(default)})"
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines projected expressions into filters, but cannot inline a generator.
    """
    return explode(array(value))


def to_sql(value: object) -> str:
    """Render a value as a SQL literal, so it takes one JVM call instead of one per element."""
    if value is None:
        return "NULL"
    if isinstance(value, Mapping):
        return f"map_from_arrays({to_sql(list(value))}, {to_sql(list(value.values()))})"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(to_sql, value))})"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"Cannot make a constant column from {type(value).__name__}")
