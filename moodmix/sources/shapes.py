"""Infer the actual fields and types of a JSON response, regardless of its expected schema."""

import json
import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_SHAPE_ARROW_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "json_type": pa.string(), "n_values": pa.int64()})
)


def infer_json_shape(body: str) -> Column:
    """Count values (``n_values``) by ``path`` and ``json_type`` throughout a valid JSON object.

    Paths look like ``tracks.items[].uri``. For duplicate keys, the last value is used. This needs
    a Python UDF because no built-in function traverses arbitrarily nested JSON.
    """

    @arrow_udf(from_arrow_type(_SHAPE_ARROW_TYPE))
    def infer_shapes(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_count_path_types(body.as_py()) for body in bodies], _SHAPE_ARROW_TYPE
        )

    return infer_shapes(make_valid_utf8(body))


def _count_path_types(body: str) -> list[tuple[bytes, str, int]]:
    counts = Counter()
    stack = list(json.loads(body, parse_int=float).items())
    while stack:
        path, value = stack.pop()
        counts[path, type(value)] += 1
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            for value_type, count in Counter(map(type, value)).items():
                if value_type in (dict, list):
                    stack += [
                        (f"{path}[]", child)
                        for child in value
                        if type(child) is value_type
                    ]
                else:
                    counts[f"{path}[]", value_type] += count
    # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
    return [
        (path.encode(errors="replace"), _JSON_TYPES[value_type], count)
        for (path, value_type), count in counts.items()
    ]
