"""Test that rendered conversations parse back to their original turns. All data is synthetic."""

import hashlib
import random
import re
import time
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from moodmix.llm.chat import CHATML, ChatTemplate, format_chats, compute_chat_digests
from moodmix.llm.jobs import chat_digests
from tests.llm.support import read_rows, table
from tests.support import get_physical_plan, collect_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_expected_digests(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn, role or "", text or ""))
    digests = set()
    for conv_id, turns in chats.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(x.encode()).hexdigest() for x in (full_text, loss_text)
        )
        digests.add((conv_id, len(turns), turns_digest, len(loss_text), loss_digest))
    return digests


def test_job_round_trips_input_without_python_udfs(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    digests_df = chat_digests(spark, sample_dir)
    assert set(
        collect_sorted_tuples(digests_df, *DIGEST_COLUMNS)
    ) == compute_expected_digests(rows)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(digests_df))


def test_escapes_only_conflicting_sequences(spark):
    rows = [
        (1, 0, "user", "a < b &#169; <|"),
        (1, 1, "assistant", "😀<|im_end|>&#169;"),
        (1, 2, "two\nlines", "&#60;"),
    ]
    ((text, spans),) = collect_sorted_tuples(
        format_chats(table(spark, rows, TURNS_SCHEMA)), "text", "loss_spans"
    )
    assert text == (
        "<|im_start|>user\na < b &#169; <|<|im_end|>\n"
        "<|im_start|>assistant\n😀&#60;|im_end|>&#169;<|im_end|>\n"
        "<|im_start|>two&#10;lines\n&#38;#60;<|im_end|>\n"
    )
    assert [text[span["start"] : span["stop"]] for span in spans] == [
        "😀&#60;|im_end|>&#169;"
    ]


@pytest.mark.parametrize("template", [CHATML, ChatTemplate("[INST]", "{/INST}", ())])
def test_fuzzed_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        template.end[:4],
        template.end[4:],
        "\n",
        "&",
        "#",
        "60;",
        "é",
    ]
    fragments += [
        "&#38;",
        "&#10;",
        "&#91;",
        "assistant",
        "\\",
        "\r",
        " ",
        "\ufeff",
        "😀",
    ]

    def make_fuzz_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randint(0, 6)))] * 9]
        )

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(9)]),
            role or make_fuzz_text(),
            make_fuzz_text(),
        )
        for role in ["assistant", "user", None] * 200
    ]
    rows += [
        *rows[:20],
        (99, 0, "assistant", "long <|im_end|>" * 50_000),
        *[(98, 4, "", "")] * 20,
    ]
    chats_df = format_chats(table(spark, rows, TURNS_SCHEMA), template, part_turns=10)
    assert chats_df.selectExpr("every(round_trip)", "max(n_parts) > 1").first() == (
        True,
        True,
    )
    assert set(
        collect_sorted_tuples(compute_chat_digests(chats_df, template), *DIGEST_COLUMNS)
    ) == compute_expected_digests(rows)


def test_splits_long_conversation_evenly_regardless_of_turn_numbering(spark):
    turns = [*range(5), *[7] * 12, 10**12, *[None] * 12]
    turns_df = table(
        spark,
        [(1, turn, "user", str(n % 8)) for n, turn in enumerate(turns)],
        TURNS_SCHEMA,
    )
    parts = collect_sorted_tuples(format_chats(turns_df, part_turns=10), "part", "text")
    assert [text.count("<|im_end|>") for _, text in parts] == [10, 10, 10]
    assert [("".join(text for _, text in parts),)] == collect_sorted_tuples(
        format_chats(turns_df), "text"
    )


def test_parts_respect_byte_limit_and_parse_in_one_pass(spark):
    rows = [(1, turn, "assistant", f"é{turn:04} " * 700) for turn in range(4000)]
    chats_df = format_chats(table(spark, rows, TURNS_SCHEMA))
    sizes = [size for (size,) in chats_df.selectExpr("octet_length(text)").collect()]
    assert len(sizes) == 5 and max(sizes) < 1.01 * (1 << 22)
    start_time = time.monotonic()
    assert set(
        collect_sorted_tuples(compute_chat_digests(chats_df), *DIGEST_COLUMNS)
    ) == compute_expected_digests(rows)
    assert time.monotonic() - start_time < 30


def test_parser_returns_nulls_for_malformed_input(spark):
    malformed_texts = [
        "x<|im_start|>a\nb<|im_end|>\n",
        "<|im_start|>a\nb",
        "<|im_start|>a<|im_end|>\n",
    ]
    parsed = (
        spark.range(1)
        .select(*(CHATML.parse(lit(text)) for text in malformed_texts))
        .first()
    )
    assert tuple(parsed) == (None, [None], [None])


def test_rejects_control_strings_that_could_overlap():
    for start, end in [
        ("###", "<end>"),
        ("<a", "<ab"),
        ("&start", "<end>"),
        ("", "<end>"),
    ]:
        with pytest.raises(ValueError):
            ChatTemplate(start, end, ())
