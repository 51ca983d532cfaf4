"""Minimum-cost structural repair of conversations of any length.

A conversation too large for one row is split into parts, with the number of parts roughly equal to
the rows per part. The boundaries are the outer checkpoints of the dynamic program in
``edit_scripts``. Each part yields a small transition cost matrix, and a backward pass over these
gives the cost-to-go at each boundary. That determines each part's exit state for every entry state,
and a forward pass resolves the actual state at each boundary. All parts are then edited in
parallel, producing the same edits as a single sequential pass.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    octet_length,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from moodmix.llm.batches import ROW_BYTES, split_batches
from moodmix.llm.edit_scripts import START, STATES, EditCosts, EditStep
from moodmix.operators.joins import join_lookup, materialize_for_joins
from moodmix.operators.ordered import with_running_measures, total
from moodmix.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")

# Allowed pairs of consecutive roles, by initial.
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_WHITESPACE = " \t\n\v\f\r"
_BYTES_PER_SPLIT = 256
# Null-safe join key: cast the id to a string and map null to the empty string.
_CHAT_KEY_EXPR = "coalesce(string(conv_id), '') AS chat"
_PART_KEY = ["chat", "part"]
_STEP_TYPE = pa.struct(
    zip(EditStep._fields, [pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int8()])
)
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", *_COUNT_COLUMNS], pa.int64())
    | dict.fromkeys(["audit", "repaired_sha256"], pa.string())
)


def repair_conversations(
    conversations: DataFrame,
    prices: EditCosts = EditCosts(),
    *,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Edit each conversation into an optional system turn, then alternating user/assistant turns.

    Input rows (``conv_id``, ``turn``, ``role``, ``text``) are ordered by turn, nulls first, then by
    role and text. Roles are identified by their initial. A row's ``fault`` is the first that applies:
    ``blank``, ``duplicate`` (same role and text as an earlier row) or ``truncated`` (does not end in
    ``.!?``). The edits are Delete (required for blanks and duplicates), Insert (an empty turn), Keep
    and Rerole. Ties between minimum-cost scripts are broken lexicographically, and the chosen script
    may delete every turn.

    Returns ``conv_id``, ``part``, ``n_parts`` and the part's ordered ``steps``, each with ``edit``,
    ``cost``, ``turn``, ``fault``, ``old_role``, ``role`` and ``text``. A part exceeds
    ``max(part_bytes, 16 * sqrt(conversation bytes))`` by at most one row. Part boundaries do not
    affect the edits, and a single text is never split, however long.

    Null roles and texts are treated as empty, repeated rows count as duplicates, and rows with a
    null id form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    if min(prices) < 0 or prices.insert == 0:
        raise ValueError("No price may be negative, and an insert must cost something")
    turns = conversations.selectExpr(
        _CHAT_KEY_EXPR,
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    ).withColumn("weight", octet_length("role") + octet_length("text") + ROW_BYTES)
    chat_sizes = turns.groupBy("chat").agg(F.sum("weight").alias("n_bytes"))
    long_chats = materialize_for_joins(chat_sizes.where(col("n_bytes") > part_bytes))
    short_chat_turns = turns.join(long_chats, "chat", "left_anti").withColumn(
        "came_before", lit(False)
    )
    parts = _aggregate_parts(short_chat_turns, ["chat"]).selectExpr(
        "*",
        "0L AS part",
        "1L AS n_parts",
        f"{START} AS state",
        "NULL::array<double> AS after",
    )
    if not long_chats.isEmpty():
        long_chat_turns = join_lookup(turns, long_chats, ["chat"], "inner")
        split_parts = materialize(
            _aggregate_parts(_split_into_parts(long_chat_turns, part_bytes), _PART_KEY)
        )
        parts = parts.unionByName(
            split_parts.join(
                _compute_boundary_states(split_parts, prices).hint("merge"), _PART_KEY
            )
        )

    script = _memoized_udf(
        partial(_compute_edit_script, prices), _STEP_TYPE, "symbols", "state", "after"
    )
    steps_expr = """zip_with(script, transform(script.row, row -> get(entries, row)), (step, old) ->
        struct(step.edit, step.cost, old.turn, old.fault, old.role AS old_role,
            coalesce(step.new_role, old.role) AS role, coalesce(old.text, '') AS text)) AS steps"""
    with_script = parts.withColumn("script", script)
    return with_script.selectExpr(
        "bigint(nullif(chat, '')) AS conv_id", "part", "n_parts", steps_expr
    )


def extract_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired ``conv_id``, ``turn``, ``role`` and ``text`` rows, renumbered from 0."""
    retained = repairs.selectExpr(
        "*", _CHAT_KEY_EXPR, "filter(steps, s -> s.edit != 'D') AS turns"
    )
    retained = materialize(retained.drop("steps"))
    part_window = Window.partitionBy("conv_id").orderBy("part")
    first_turn = F.sum(size("turns")).over(part_window) - size("turns")
    turn_offsets = retained.where("n_parts > 1").select(
        *_PART_KEY, first_turn.alias("first_turn")
    )
    return (
        retained.join(materialize_for_joins(turn_offsets), _PART_KEY, "left")
        .selectExpr("conv_id", "first_turn", "posexplode(turns) AS (place, step)")
        .selectExpr(
            "conv_id",
            "coalesce(first_turn, 0) + place AS turn",
            "step.role",
            "step.text",
        )
    )


def report_repairs(repairs: DataFrame) -> DataFrame:
    """Summarize the faults and edits from ``repair_conversations``, one row per conversation.

    Reports the number of ``gaps`` in the turn numbers, of each of the ``FAULTS`` and of ``illegal``
    adjacent role pairs, plus the total ``cost``. ``audit`` concatenates the edit codes, and
    ``repaired_sha256`` hashes the remaining ``role:text`` lines. Partial SHA-256 digests cannot be
    merged, so a long conversation's parts stream through one task, which buffers only their audit.
    """
    role_pairs_expr = (
        "transform(initials, (initial, place) -> get(initials, place - 1) || initial)"
    )
    part_reports = repairs.selectExpr(
        "*",
        "transform(array_compact(steps.old_role), role -> left(role, 1)) AS initials",
        "array_distinct(array_compact(steps.turn)) AS turns",
        "transform(filter(steps, s -> s.edit != 'D'), s -> s.role || ':' || s.text) AS lines",
    ).selectExpr(
        "* EXCEPT (steps, initials, turns, lines)",
        "coalesce(array_max(turns) - array_min(turns) + 1 - size(turns), 0) AS gaps",
        *(
            f"bigint(size(filter(steps.fault, f -> f = '{name}'))) AS {name}"
            for name in FAULTS
        ),
        f"bigint(size(filter({role_pairs_expr}, pair -> pair NOT IN {_VALID_ROLE_PAIRS}))) AS illegal",
        "aggregate(steps.cost, 0L, (so_far, cost) -> so_far + cost) AS cost",
        "array_join(steps.edit, '') AS audit",
        r"array_join(lines, '\n') AS transcript",
        "struct(initials[0] AS initial, array_min(turns) AS turn) AS head",
        "struct(element_at(initials, -1) AS initial, array_max(turns) AS turn) AS tail",
    )
    single_part = part_reports.where("n_parts = 1").withColumn(
        "repaired_sha256", sha2("transcript", 256)
    )
    multi_part = part_reports.where("n_parts > 1").withColumn(
        "transcript", col("transcript").cast("binary")
    )
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    merged_reports = sorted_parts.mapInArrow(
        _merge_reports, from_arrow_schema(_REPORT_SCHEMA)
    )
    return single_part.select(*_REPORT_SCHEMA.names).unionByName(merged_reports)


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each row a ``part``; set ``came_before`` if an earlier part has its role and text."""
    with_offsets = with_running_measures(
        turns, ["chat"], ["turn", "role", "text"], so_far=total(col("weight"))
    )
    part_size_expr = (
        f"greatest({int(part_bytes)}, ceil(sqrt(n_bytes * {_BYTES_PER_SPLIT})))"
    )
    with_parts = with_offsets.selectExpr(
        "*", f"so_far div {part_size_expr} AS part", "sha2(text, 256) AS digest"
    )
    dedup_key = ["chat", "role", "digest"]
    first_parts = with_parts.groupBy(*dedup_key).agg(F.min("part").alias("first_part"))
    in_earlier_part = col("first_part") < col("part")
    return join_lookup(with_parts, first_parts, dedup_key, "inner").withColumn(
        "came_before", in_earlier_part
    )


def _aggregate_parts(turns: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return one row per part, with sorted ``entries`` and their ``symbols`` for ``edit_scripts``."""
    duplicate_window = Window.partitionBy(*key_columns, "role", "text")
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(expr("copy > 1 OR came_before"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    initial_expr = "if(left(e.role, 1) IN ('s', 'u', 'a'), left(e.role, 1), 'o')"
    symbol_expr = f"decode(e.fault, NULL, {initial_expr}, 'truncated', upper({initial_expr}), 'x')"
    return (
        turns.repartition(*key_columns)
        .withColumn("copy", row_number().over(duplicate_window.orderBy("turn")))
        .withColumn("fault", fault)
        .groupBy(*key_columns)
        .agg(
            expr(
                "sort_array(collect_list(struct(turn, role, text, copy, fault))) AS entries"
            )
        )
        .withColumn(
            "symbols", expr(f"array_join(transform(entries, e -> {symbol_expr}), '')")
        )
    )


def _compute_boundary_states(parts: DataFrame, prices: EditCosts) -> DataFrame:
    """Compute each part's entry ``state`` and the cost-to-go ``after`` it (null for the last part)."""
    parts = parts.select(*_PART_KEY, "symbols")
    key_schema = "chat string, part bigint"
    transition_costs = _memoized_udf(
        prices.crossings, pa.list_(pa.float64()), "symbols"
    )
    costs_to_go = (
        parts.select(*_PART_KEY, transition_costs.alias("crossings"))
        .groupBy("chat")
        .applyInArrow(
            lambda cuts: _backward_pass(cuts, prices),
            f"{key_schema}, after array<double>",
        )
    )
    exit_states = _memoized_udf(
        partial(_compute_exit_states, prices), pa.int32(), "symbols", "after"
    )
    return (
        parts.join(costs_to_go.hint("merge"), _PART_KEY)
        .select(*_PART_KEY, "after", exit_states.alias("exits"))
        .groupBy("chat")
        .applyInArrow(
            _forward_pass,
            f"{key_schema}, after array<double>, state int, n_parts bigint",
        )
    )


def _memoized_udf(
    func: Callable[..., list], element_type: pa.DataType, *columns: str
) -> Column:
    """Apply ``func`` as an Arrow UDF, memoized because most conversations share a few patterns."""

    @arrow_udf(from_arrow_type(pa.list_(element_type)))
    def apply(arguments: pa.Array) -> pa.Array:
        cached_func = lru_cache(4096)(func)
        rows = zip(*(field.to_pylist() for field in arguments.flatten()))
        hashable_rows = (
            [tuple(v) if isinstance(v, list) else v for v in row] for row in rows
        )
        return pa.array(
            [cached_func(*row) for row in hashable_rows], pa.list_(element_type)
        )

    return apply(struct(*columns))


def _compute_edit_script(
    prices: EditCosts, symbols: str, state: int, after: tuple | None
) -> list[EditStep]:
    return list(prices.walk(symbols, state, after))


def _compute_exit_states(
    prices: EditCosts, symbols: str, after: tuple | None
) -> list[int]:
    return [
        _compute_edit_script(prices, symbols, state, after)[-1].state
        for state in STATES
    ]


def _backward_pass(cuts: pa.Table, prices: EditCosts) -> pa.Table:
    cuts = cuts.sort_by([("part", "descending")])
    costs_to_go = [None]
    for transition_costs in cuts["crossings"][:-1]:
        next_costs = np.array(costs_to_go[-1] or prices.at_the_end())
        costs_to_go.append(
            (np.array(transition_costs.as_py()) + next_costs[:, None])
            .min(axis=0)
            .tolist()
        )
    return cuts.select(_PART_KEY).append_column(
        "after", pa.array(costs_to_go, pa.list_(pa.float64()))
    )


def _forward_pass(cuts: pa.Table) -> pa.Table:
    cuts, states = cuts.sort_by("part"), [START]
    for exit_states in cuts["exits"][:-1]:
        states.append(exit_states[states[-1]].as_py())
    with_states = cuts.drop_columns("exits").append_column(
        "state", pa.array(states, pa.int32())
    )
    return with_states.append_column("n_parts", pa.repeat(len(cuts), len(cuts)))


def _merge_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge part reports per conversation, including gaps and illegal role pairs at boundaries."""
    rows = (
        row
        for batch in split_batches(batches, "transcript")
        for row in batch.to_pylist()
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        audit = []
        digest = hashlib.sha256()
        prev_tail, separator = None, b""
        for part in parts:
            for name in _COUNT_COLUMNS:
                counts[name] += part[name]
            if prev_tail:
                counts["illegal"] += (
                    prev_tail["initial"] + part["head"]["initial"]
                    not in _VALID_ROLE_PAIRS
                )
            if prev_tail and prev_tail["turn"] is not None:
                counts["gaps"] += max(part["head"]["turn"] - prev_tail["turn"] - 1, 0)
            if part["transcript"]:
                digest.update(separator + part["transcript"])
                separator = b"\n"
            audit.append(part["audit"])
            prev_tail = part["tail"]
        string_fields = {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **string_fields}], _REPORT_SCHEMA
        )
