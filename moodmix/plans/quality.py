"""Data quality jobs that monitor and repair external API responses."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from moodmix.concurrency import run_concurrently
from moodmix.functions.clock import date_of
from moodmix.functions.expressions import with_pushdown_barrier
from moodmix.operators.joins import join_lookup
from moodmix.scratch import materialize
from moodmix.sources import elements, responses
from moodmix.sources.bodies import rejection_reason
from moodmix.sources.inputs import PAYLOADS_BY_SOURCE
from moodmix.sources.shapes import infer_json_shape
from moodmix.sources.store import Store, Table

_FIELDS = {
    "weather": f"{responses.HOURLY_BODY_SCHEMA}, {responses.DAILY_BODY_SCHEMA}",
    "search": responses.SEARCH_BODY_SCHEMA,
    "track": responses.TRACK_BODY_SCHEMA,
}
_ARRAY = ["source", "payload_id", "field"]

SALVAGED = {source: Table(f"salvaged_{source}", "fetch_date") for source in _FIELDS}
MISTYPED = Table("mistyped_elements", "fetch_date")


def salvage_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store valid weather, search and track responses, quarantining type mismatches.

    Non-null array elements that do not match the declared element type are quarantined and replaced
    with null. Returns one row per mismatch, with its raw JSON and the counts of valid and null
    elements in its array. All response readers accept the stored tables in place of the raw ones.
    Responses that are already stored are skipped.
    """
    payloads = {
        source: PAYLOADS_BY_SOURCE[source].read(spark, input_dir) for source in SALVAGED
    }
    return salvage_payloads(Store(spark, output_dir), payloads)


def response_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the fields and JSON types of valid responses to detect schema drift.

    Returns one row per source, call kind, path and type, with the value count, the count and
    ``share`` of responses containing it, and their first and last fetch times. A renamed field
    appears as one path last seen when another is first seen; a type mismatch adds a second row.
    """
    keys = ["source", "kind"]
    shapes = (
        table.read(spark, input_dir)
        .filter(rejection_reason().isNull())
        .select(
            lit(source).alias("source"),
            "kind" if "kind" in table.columns else lit("").alias("kind"),
            "payload_id",
            "fetched_ts",
            infer_json_shape("body").alias("shape"),
        )
        for source, table in PAYLOADS_BY_SOURCE.items()
    )
    # Deduplicate after dropping the large bodies. The appended null sentinel counts the responses.
    field_stats = materialize(
        reduce(DataFrame.unionByName, shapes)
        .dropDuplicates(["source", "payload_id"])
        .selectExpr(*keys, "fetched_ts", "inline(array_append(shape, NULL))")
        .groupBy(*keys, "path", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            count("*").alias("n_payloads"),
            F.min("fetched_ts").alias("first_seen"),
            F.max("fetched_ts").alias("last_seen"),
        )
    )
    totals = field_stats.filter("path IS NULL").selectExpr(
        *keys, "n_payloads AS n_taken"
    )
    return join_lookup(field_stats.filter("path IS NOT NULL"), totals, keys).selectExpr(
        *field_stats.columns[:-2],
        "n_payloads / n_taken AS share",
        "first_seen",
        "last_seen",
    )


def salvage_payloads(
    store: Store, payloads_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Append new responses to ``SALVAGED`` and ``MISTYPED`` atomically and report mismatches."""
    tasks = (
        partial(_parse_and_check_types, store, *item)
        for item in payloads_by_source.items()
    )
    parsed = dict(zip(payloads_by_source, run_concurrently(store.spark, tasks)))
    mismatches = (
        df.selectExpr(
            f"'{source}' AS source", "payload_id", "inline(mistyped)", "fetch_date"
        )
        for source, df in parsed.items()
    )
    store.commit(
        MISTYPED.append(reduce(DataFrame.unionByName, mismatches)),
        *(
            SALVAGED[source].append(df.drop("mistyped"))
            for source, df in parsed.items()
        ),
    )
    return _build_type_mismatch_report(store)


def _parse_and_check_types(store: Store, source: str, payloads: DataFrame) -> DataFrame:
    """Parse each new valid response into a typed ``doc`` and an array of ``mistyped`` elements."""
    schema = elements.document_type(_FIELDS[source])
    with_fetch_date = payloads.withColumn("fetch_date", date_of("fetched_ts"))
    new_payloads = store.without_stored(SALVAGED[source], with_fetch_date, "payload_id")
    valid_payloads = new_payloads.filter(rejection_reason().isNull()).dropDuplicates(
        ["payload_id"]
    )
    mismatch_exprs = (
        f"""nvl(transform(loose.{path}, (e, slot) -> CASE WHEN NOT {elements.matches_json_type("e", element_type)}
            THEN struct('{path}' field, slot + 1 position, {elements.element_to_json("e")} raw_value)
            END), array())"""
        for path, element_type in elements.find_array_fields(schema)
    )
    untyped_doc = with_pushdown_barrier(
        expr(elements.parse_with_untyped_arrays("body", schema))
    )
    return materialize(
        valid_payloads.withColumn("loose", untyped_doc).selectExpr(
            "* EXCEPT (body, loose)",
            f"{elements.cast_to_schema('loose', schema, strict=True)} AS doc",
            f"array_compact(concat({', '.join(mismatch_exprs)})) AS mistyped",
        )
    )


def _build_type_mismatch_report(store: Store) -> DataFrame:
    def read_array_sizes(source: str) -> DataFrame:
        size_exprs = (
            f"""struct('{path}' AS field, size(doc.{path}) AS n_all,
                size(array_compact(doc.{path})) AS n_kept)"""
            for path, _ in elements.find_array_fields(
                elements.document_type(_FIELDS[source])
            )
        )
        columns = (
            f"'{source}' AS source",
            "payload_id",
            f"inline(array({', '.join(size_exprs)}))",
        )
        return store.read(SALVAGED[source]).selectExpr(*columns)

    sizes = (
        read_array_sizes(source)
        for source, table in SALVAGED.items()
        if store.has(table)
    )
    # collect_list is safe here: each group comes from one response body, so it fits in one row.
    mismatches_agg = expr("collect_list(struct(position, raw_value)) AS found")
    return (
        store.read(MISTYPED)
        .groupBy(*_ARRAY)
        .agg(mismatches_agg)
        .join(reduce(DataFrame.unionByName, sizes), _ARRAY)
        .selectExpr(
            *_ARRAY,
            "inline(found)",
            "bigint(n_kept) AS n_kept",
            "bigint(n_all - n_kept - size(found)) AS n_null",
        )
    )


JOBS = (salvage_responses, response_schema_drift)
