"""Test benchmark matching against brute-force tiling of every pair. All items are synthetic."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmix.llm import decontamination
from moodmix.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    find_contamination,
)
from moodmix.llm.jobs import benchmark_leaks
from moodmix.llm.tiling import greedy_tiles
from moodmix.llm.words import split_words
from tests.llm.support import generate_text, read_rows, table, texts
from tests.support import collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def compute_expected_tiles(pattern, text, min_length):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        match_lengths = {}
        for i in reversed(range(len(pattern))):
            for j, token in enumerate(text):
                if token is not None and token == pattern[i]:
                    match_lengths[i, j] = 1 + match_lengths.get((i + 1, j + 1), 0)
        (i, j), length = min(
            match_lengths.items(), key=lambda kv: (-kv[1], kv[0]), default=((0, 0), 0)
        )
        if length < min_length:
            return tiles
        pattern[i : i + length] = text[j : j + length] = [None] * length
        tiles.append((i, j, length))


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(-1, 1), max_size=25)] * 2, st.integers(1, 4))
def test_rolling_hash_tiling_matches_brute_force(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == compute_expected_tiles(
        pattern, text, min_length
    )


def test_tokenizer_ignores_case_and_punctuation_and_splits_ideographs():
    input_texts = ["Él dijo: 42!", None, "", "ÉL中文 dijo"]
    words = split_words(pa.array(input_texts))
    spans = zip(words.rows, words.starts, words.stops)
    token_texts = [input_texts[row][start:stop] for row, start, stop in spans]
    assert token_texts == ["Él", "dijo", "42", "ÉL", "中", "文", "dijo"]
    assert [list(words.tokens).index(token) for token in words.tokens] == [
        0,
        1,
        2,
        0,
        4,
        5,
        1,
    ]


def test_job_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(tokenize_words(row["text"]))
        for row in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            row["doc_id"],
            any(map(" ".join(tokenize_words(row["text"])).__contains__, items)),
        )
        for row in read_rows(sample_dir, "documents")
    ]
    assert collect_sorted_tuples(
        benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
    ) == sorted(expected)
    assert any(is_contaminated for _, is_contaminated in expected)


def test_shared_boilerplate_causes_no_missed_matches(spark):
    rng = random.Random(0)
    boilerplate = generate_text(9, "stock")
    items = [
        (n, f"{boilerplate} {generate_text(rng.randint(0, 25), n)}") for n in range(15)
    ]
    documents = []
    for doc_id in range(80):
        words = rng.choice(items)[1].split()
        split_points = sorted(rng.choices(range(len(words)), k=3))
        parts = [
            " ".join(words[a:b])
            for a, b in zip([0, *split_points], [*split_points, None])
        ]
        documents.append((doc_id, " zzz ".join(rng.sample(parts, rng.randint(2, 4)))))
    expected = [
        (doc_id, item_id, coverage)
        for doc_id, text in documents
        for item_id, item in items
        for tiles in [compute_expected_tiles(item.split(), text.split(), 5)]
        if (coverage := sum(tile[2] for tile in tiles) / len(item.split())) >= 0.5
    ]
    matches_df = benchmark_matches(
        texts(spark, documents), table(spark, items, ITEMS_SCHEMA)
    )
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "item_id", "coverage") == expected
        and len(expected) > 40
    )


def test_shared_prompt_alone_generates_no_candidate_pairs(spark, monkeypatch):
    def record_candidate_count(*args, find_candidates=decontamination._candidates):
        candidate_counts.append(find_candidates(*args).count())
        return find_candidates(*args)

    candidate_counts = []
    prompt = generate_text(9, "prompt")
    monkeypatch.setattr(decontamination, "_candidates", record_candidate_count)
    items = [(n, f"{prompt} {generate_text(21, n)}") for n in range(500)]
    documents = [
        (n, f"{generate_text(30, n, 'bb')} {prompt} {generate_text(30, n, 'cc')}")
        for n in range(400)
    ]
    documents.append((-1, items[7][1]))
    matches_df = benchmark_matches(
        texts(spark, documents), table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id") == [
        (-1, 7)
    ] and candidate_counts == [1]


def test_short_items_match_when_fully_contained(spark):
    items = [
        (1, "Who wrote this play?"),
        (2, "ka"),
        (3, "to be"),
        (4, "to be or not to be"),
    ]
    documents = [
        "who wrote this play",
        "Say: WHO wrote this play, ka?",
        "who wrote this",
        "ka",
    ]
    documents += ["be to", "or not to be or not to", "wrote this play who", None]
    matches_df = benchmark_matches(
        texts(spark, enumerate(documents)), table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id") == [
        (0, 1),
        (1, 1),
        (1, 2),
        (3, 2),
        (5, 3),
        (5, 4),
    ]


def test_document_containing_entire_benchmark_is_not_rescanned_per_item(spark):
    items = [(n, generate_text(30, n)) for n in range(4000)]
    documents_df = texts(spark, [(1, "\n".join(text for _, text in items))])
    contamination_df = find_contamination(
        documents_df, table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(
        contamination_df, "n_items", "item_id", "coverage"
    ) == [(4000, 0, 1.0)]


def test_handles_reordered_passages_and_edge_case_rows(spark):
    first = generate_text(8, 1)
    second = generate_text(6, 2)
    item = f"{first}. {second}?"
    items_df = table(
        spark,
        [(8, item), (7, item), (7, item), (9, None), (10, "?!"), (11, "")],
        ITEMS_SCHEMA,
    )
    reordered = f"😀 {second.upper()}, {generate_text(50_000, 3)}: {first}"
    rows = [
        (1, None),
        (2, ""),
        (3, reordered),
        (3, reordered),
        (4, second),
        (None, item),
    ]
    documents_df = texts(spark, rows)
    results = find_contamination(documents_df, items_df).orderBy("doc_id").collect()
    clean = (False, 0, None, 0.0)
    contaminated = (True, 2, 7, 1.0)
    assert [row[1:5] for row in results] == [
        clean,
        clean,
        clean,
        contaminated,
        contaminated,
        clean,
    ]
    assert [reordered[tile.start : tile.stop] for tile in results[3].tiles] == [
        first,
        second.upper(),
    ]
    decontaminated_df = drop_contaminated(documents_df, items_df.limit(0))
    assert (
        decontaminated_df.columns == documents_df.columns
        and decontaminated_df.count() == len(rows)
    )
