"""Test conversation repair against an exhaustive edit script search. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
import tracemalloc
from collections import defaultdict, deque
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmix.llm.edit_scripts import EditCosts
from moodmix.llm.jobs import conversation_repairs, repaired_conversations
from moodmix.llm.repair import (
    FAULTS,
    repair_conversations,
    extract_repaired_turns,
    report_repairs,
)
from tests.llm.support import read_rows, table
from tests.support import MULTI_PARTITION_CONF, collect_sorted_tuples, with_settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "User", "", None]


def find_min_cost_edit_script(rows, costs=EditCosts()):
    """Run a uniform-cost search over edits to (role, text, fault) rows, breaking ties lexicographically."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, script, n_consumed, role_initials, lines = heapq.heappop(heap)
        if (n_consumed, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((n_consumed, role_initials))
        if n_consumed == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, script, lines
        candidates = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        if n_consumed < len(rows):
            role, text, fault = rows[n_consumed]
            heapq.heappush(
                heap,
                (
                    cost + costs.delete,
                    script + "D",
                    n_consumed + 1,
                    role_initials,
                    lines,
                ),
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                candidates += [
                    ("R", costs.rerole + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
                candidates += [("K", penalty, role or "?", text)]
        for edit, edit_cost, role, text in candidates:
            next_state = (
                n_consumed + (edit != "I"),
                role_initials + role[0],
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(heap, (cost + edit_cost, script + edit, *next_state))


def compute_expected_reports(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: compute_expected_report(sorted(chat))
        for conv_id, chat in chats.items()
    }


def compute_expected_report(chat):
    classified_turns, seen_messages = [], set()
    for _, _, role, text in chat:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = zip(
            FAULTS,
            [not last_char, (role, text) in seen_messages, last_char not in ".!?"],
        )
        classified_turns.append(
            (role, text, next((fault for fault, detected in checks if detected), None))
        )
        seen_messages.add((role, text))
    turn_numbers = {turn for is_numbered, turn, _, _ in chat if is_numbered}
    role_pairs = [
        previous[0][:1] + current[0][:1]
        for previous, current in pairwise(classified_turns)
    ]
    cost, script, lines = find_min_cost_edit_script(classified_turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *([row[2] for row in classified_turns].count(fault) for fault in FAULTS),
        sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        cost,
        script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def index_reports_by_id(reports_df):
    return {row[0]: row[1:] for row in collect_sorted_tuples(reports_df)}


def generate_malformed_chat(rng, conv_id, n_rows):
    def generate_message():
        message = f"say {rng.randrange(2 * n_rows)}"
        return rng.choice(
            [f"{message}."] * 5 + [f"{message}? \n", message, "é! ", " \v", "", None]
        )

    turn_numbers = [None, *range(-2, n_rows + 3)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), generate_message())
        for _ in range(n_rows)
    ]


@given(
    st.text("suaoSUAOx", max_size=14), st.builds(EditCosts, *[st.integers(1, 6)] * 4)
)
@settings(max_examples=600, deadline=None)
def test_walk_yields_lexicographically_smallest_min_cost_script(symbols, custom_costs):
    faults = [
        "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
        for symbol in symbols
    ]
    rows = [(symbol.lower(), "", fault) for symbol, fault in zip(symbols, faults)]
    for costs in (EditCosts(), custom_costs):
        steps = list(costs.walk(symbols))
        actual = sum(step.cost for step in steps), "".join(step.edit for step in steps)
        assert actual == find_min_cost_edit_script(rows, costs)[:2]


def test_walk_keeps_only_sqrt_n_cost_vectors_in_memory():
    symbols = "".join(random.Random(1).choices("uuaasUx", k=10_000))
    tracemalloc.start()
    deque(EditCosts().walk(symbols), 0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * len(symbols)


def test_repairs_conversation_with_multiple_faults(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi!"),
        (1, 5, "user", "  "),
        (1, 6, "assistant", "And then the"),
    ]
    repairs_df = repair_conversations(table(spark, rows, TURNS_SCHEMA))
    assert index_reports_by_id(report_repairs(repairs_df))[1][:-1] == (
        2,
        1,
        1,
        1,
        3,
        7,
        "KKDRDD",
    )
    assert collect_sorted_tuples(extract_repaired_turns(repairs_df)) == [
        *rows[:2],
        (1, 2, "assistant", "Hi!"),
    ]


def test_inserts_turn_when_insertion_is_cheapest(spark):
    turns_df = table(spark, [(1, 0, "user", "Anyone?")], TURNS_SCHEMA)
    assert extract_repaired_turns(repair_conversations(turns_df)).isEmpty()
    repaired_df = extract_repaired_turns(
        repair_conversations(turns_df, EditCosts(insert=1))
    )
    assert collect_sorted_tuples(repaired_df) == [
        (1, 0, "user", "Anyone?"),
        (1, 1, "assistant", ""),
    ]
    with pytest.raises(ValueError):
        repair_conversations(turns_df, EditCosts(insert=0))


@pytest.mark.parametrize("part_bytes", [1 << 20, 1])
def test_repairs_match_reference_regardless_of_part_size(spark, part_bytes):
    rng = random.Random(5)
    rows = [
        row
        for n in [None, *range(150)]
        for row in generate_malformed_chat(rng, n, rng.randint(1, 14))
    ]
    rows += (
        rows[:40]
        + generate_malformed_chat(rng, -1, 400)
        + [(-2, 0, "user", "Again.")] * 300
    )
    rows += [(-3, 0, "user", "long " * 300_000 + "."), (-3, 1, "assistant", "Yes.")]
    with with_settings(spark, MULTI_PARTITION_CONF):
        repairs_df = repair_conversations(
            table(spark, rows, TURNS_SCHEMA), part_bytes=part_bytes
        )
        reports = index_reports_by_id(report_repairs(repairs_df))
        turns = collect_sorted_tuples(extract_repaired_turns(repairs_df))
    assert reports == compute_expected_reports(rows)
    for conv_id, report in reports.items():
        conv_turns = [row for row in turns if row[0] == conv_id]
        transcript = "\n".join(f"{role}:{text}" for _, _, role, text in conv_turns)
        assert [row[1] for row in conv_turns] == list(range(len(conv_turns)))
        assert hashlib.sha256(transcript.encode()).hexdigest() == report[-1]


def test_large_conversation_is_split_into_sqrt_n_parts(spark):
    turns_df = spark.range(40_001).selectExpr(
        "7 conv_id",
        "id turn",
        "if(id % 2 = 1, 'user', 'assistant') role",
        "id || '.' text",
    )
    repairs_df = repair_conversations(turns_df, part_bytes=1000).cache()
    part_sizes = [size for (size,) in repairs_df.selectExpr("size(steps)").collect()]
    assert 100 <= len(part_sizes) <= 400 and max(part_sizes) <= 400
    assert collect_sorted_tuples(report_repairs(repairs_df), "cost", "audit") == [
        (2, "D" + "K" * 40_000)
    ]
    repairs_df.unpersist()


def test_empty_input_returns_no_rows(spark):
    repairs_df = repair_conversations(table(spark, [], TURNS_SCHEMA))
    assert (
        report_repairs(repairs_df).isEmpty()
        and extract_repaired_turns(repairs_df).isEmpty()
    )


def test_job_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    assert index_reports_by_id(
        conversation_repairs(spark, sample_dir)
    ) == compute_expected_reports(rows)


def test_repaired_table_has_alternating_turns_without_gaps(spark, tmp_path):
    # Synthetic data: a blank turn, a duplicate turn, and a reply with the wrong role.
    messages = [
        ("user", "Hi."),
        ("assistant", " "),
        ("user", "Hi."),
        ("user", "Hello!"),
    ]
    rows = [(7, 3 * turn, role, text) for turn, (role, text) in enumerate(messages)]
    turns_df = table(spark, rows, "conv_id bigint, turn int, role string, text string")
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))
    assert collect_sorted_tuples(repaired_conversations(spark, str(tmp_path))) == [
        (7, 0, "user", "Hi."),
        (7, 1, "assistant", "Hello!"),
    ]
