"""Test that the scanner detects secrets and ignores similar non-secrets. All credentials are synthetic."""

import random
import re
import time
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from moodmix.llm.forest import fit_forest
from moodmix.llm.jobs import leaked_secrets, read_table
from moodmix.llm.secret_scan import (
    LABELLED_FINDINGS_SCHEMA,
    most_common_words,
    fit_scanner,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import generate_text, read_rows, table, texts
from tests.support import get_physical_plan, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
HEX = digits + "abcdef"
ALNUM = ascii_letters + digits
BASE64 = ALNUM + "+/"

# Hand-written separately from the seed findings, as (template, value alphabet, value length).
SECRET_TEMPLATES = [
    ("Hi Sam, the password is {}. Please change it soon.", ALNUM, 12),
    ("mysqldump --user root --password {} shop > shop.sql", ALNUM, 12),
    ("<server><username>ci</username><password>{}</password></server>", ALNUM, 12),
    ("DB_PASSWORD={}\nDB_PORT=5432", ALNUM, 12),
    ("aws_secret_access_key = {}", BASE64, 40),
    ("curl -H 'Authorization: Bearer {}' localhost", ALNUM, 32),
    ("see https://maps.example.net/geocode/json?key={} for that", ALNUM, 39),
    ("redis://default:{}@cache.example.net:6379", ALNUM, 16),
    ("Server=db;User Id=sa;Password={};Encrypt=true", ALNUM + "!#", 15),
    ("Authorization: Basic {}==", ALNUM, 26),
    # These patterns are not represented in the training data.
    ("$config = ['smtp_pass' => '{}'];", ALNUM, 14),
    ("//registry.example.net/:_authToken={}", HEX, 36),
    ("gpg --batch --passphrase {} -d backup.gpg", ALNUM, 18),
    ("X-Api-Key: {}\r\nAccept: */*", HEX, 32),
    ('client = Client(region="eu", client_secret="{}")', ALNUM + "-_", 34),
]
NON_SECRET_TEMPLATES = [
    (
        "The minutes are at https://docs.example.com/document/d/{}/edit now.",
        ALNUM + "-_",
        44,
    ),
    ("Listen: https://open.example.com/track/{} and enjoy.", ALNUM, 22),
    ('<img src="data:image/png;base64,iVBORw0KGgo{}==">', BASE64, 300),
    ("ssh-rsa AAAAB3NzaC1yc2EAAAADAQABAAABAQ{} sam@laptop", BASE64, 340),
    ("Sorry, the password is incorrect. Your ticket is {}.", digits, 9),
    ("usage: backup [--password PASSWORD] [--job {}]", digits, 4),
    ("-----BEGIN PUBLIC KEY-----\n{0}\n{0}\n-----END PUBLIC KEY-----", BASE64, 64),
    # These patterns are not represented in the training data.
    ('"integrity": "sha512-{}=="', BASE64, 86),
    ("Your parcel 1Z{} is on its way.", ascii_uppercase + digits, 16),
    ("Content-Type: multipart/form-data; boundary=----FormBoundary{}", ALNUM, 16),
    ("Donations go to 1{}, thank you!", ALNUM, 33),
    ("-----BEGIN CERTIFICATE-----\n{0}\n{0}\n-----END CERTIFICATE-----", BASE64, 64),
    ("The key to happiness is a gene like {}.", "ACGT", 60),
    ("Message-ID: <{}@mail.example.net>", ALNUM, 40),
]


def generate_random_string(alphabet, length, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def scanner(spark, sample_dir):
    return fit_scanner(read_table(spark, sample_dir, "documents"))


def extract_detected_secrets(scanner, text, path="web"):
    (spans,) = scanner.find(pa.array([text]), pa.array([path])).to_pylist()
    return [text[span["start"] : span["stop"]] for span in spans]


def test_detects_exact_token_spans_without_shuffle(spark, sample_dir, scanner):
    expected = {
        (row["doc_id"], *match.span(1))
        for row in read_rows(sample_dir, "documents")
        for match in re.finditer(r'(?i)token = "(\w{40})"', row["text"])
    }
    scanned_df = scan_secrets(read_table(spark, sample_dir, "documents"), scanner)
    findings_df = scanned_df.selectExpr("doc_id", "inline(secrets)")
    assert (
        set(collect_sorted_tuples(findings_df, "doc_id", "start", "stop")) == expected
        and expected
    )
    assert "Exchange" not in get_physical_plan(scanned_df)


@pytest.mark.parametrize(
    "frame, prefix, alphabet, length",
    [
        ("{}", "AKIA", ascii_uppercase + digits, 16),
        ("{}!!", "AKIA", ascii_uppercase, 16),
        ("{}", "ghp_", ascii_letters + digits, 36),
        ("password={}", "", HEX, 18),
        ("PASSWORD={}", "", HEX.upper(), 18),
        ('"apiKey": "{}",', "", ascii_letters + digits, 30),
        ("mysql://root:{}@host/db", "", ascii_letters + digits, 14),
    ],
)
def test_detects_credentials(scanner, frame, prefix, alphabet, length):
    for seed in range(50):
        secret = prefix + generate_random_string(alphabet, length, seed)
        text = (
            f"{generate_text(5, seed)} {frame.format(secret)} {generate_text(5, -seed)}"
        )
        assert extract_detected_secrets(scanner, text) == [secret]


def test_detects_private_key_as_single_finding(scanner):
    body = "\n".join(
        generate_random_string(ascii_letters + digits + "+/", 64, line)
        for line in range(20)
    )
    key = (
        f"-----BEGIN RSA PRIVATE KEY-----\n{body}\nAb==\n-----END RSA PRIVATE KEY-----"
    )
    assert extract_detected_secrets(scanner, f"here it is:\n{key}\nthanks") == [key]


@pytest.mark.parametrize(
    "text",
    [
        f"fixed in commit {generate_random_string(HEX, 40)} today",
        f"sha256: {generate_random_string(HEX, 64)}",
        f"order {generate_random_string(digits, 16)} has shipped",
        "request 123e4567-e89b-42d3-a456-426614174000 failed",
        'set api_key = "your_api_key_here" first',
        "password: ${DB_PASSWORD}",
        "token = [REDACTED]",
    ],
)
def test_ignores_non_secrets(scanner, text):
    assert extract_detected_secrets(scanner, text) == []


def test_precision_and_recall_on_hand_written_cases(scanner):
    def compute_detection_rate(template, alphabet, length):
        values = (generate_random_string(alphabet, length, seed) for seed in range(100))
        return np.mean(
            [
                bool(extract_detected_secrets(scanner, template.format(value)))
                for value in values
            ]
        )

    recalls, false_positive_rates = (
        {case[0]: compute_detection_rate(*case) for case in cases}
        for cases in (SECRET_TEMPLATES, NON_SECRET_TEMPLATES)
    )
    assert {template: rate for template, rate in recalls.items() if rate < 0.9} == {}
    assert {
        template: rate for template, rate in false_positive_rates.items() if rate > 0.1
    } == {}


def test_redacts_credential_dump_in_single_pass(spark, scanner):
    dump = "".join(
        f"é password={generate_random_string(HEX, 32, line)}\n"
        for line in range(30_000)
    )
    start_time = time.monotonic()
    redacted = collect_sorted_tuples(
        redact_secrets(table(spark, [(1, dump, None)], DOCUMENTS_SCHEMA), scanner),
        "text",
    )
    assert (
        redacted == [("é password=[REDACTED]\n" * 30_000,)]
        and time.monotonic() - start_time < 40
    )


def test_scans_and_redacts_edge_case_rows(spark, scanner):
    secret_text = f"é😀 secret={generate_random_string(HEX, 32)} and"
    long_text = generate_text(100_000, 1)
    redacted_text = "é😀 secret=[REDACTED] and"
    rows = [(1, None, None), (2, "", ""), (None, secret_text, None)]
    rows += [(4, f"{secret_text} {long_text} {secret_text}", "a")] * 2
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA)
    counts = collect_sorted_tuples(
        scan_secrets(documents_df, scanner), "doc_id", "n_secrets"
    )
    assert counts == [(1, 0), (2, 0), (4, 2), (4, 2), (None, 1)]
    redacted_df = redact_secrets(documents_df, scanner)
    assert (
        redacted_df.columns == documents_df.columns
        and get_physical_plan(redacted_df).count("EvalPython") == 1
    )
    expected = [
        (1, None),
        (2, ""),
        *[(4, f"{redacted_text} {long_text} {redacted_text}")] * 2,
        (None, redacted_text),
    ]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == expected


def test_scanner_learns_from_custom_labelled_findings(spark, tmp_path):
    labelled_rows = [
        (
            path,
            "token=",
            generate_random_string(HEX, 32, seed),
            None,
            path == "prod/.env",
        )
        for seed in range(50)
        for path in ("prod/.env", "tests/data")
    ]
    invalid_rows = [(None, None, None, None, True), ("prod/.env", "", "x", "", None)]
    findings_df = table(spark, labelled_rows + invalid_rows, LABELLED_FINDINGS_SCHEMA)
    scanner = fit_scanner(texts(spark, [(1, "some words")]), findings_df)
    text = f"token={generate_random_string(HEX, 32, 99)}"
    assert extract_detected_secrets(
        scanner, text, "app/.env"
    ) and not extract_detected_secrets(scanner, text, "tests/more")

    findings_df.write.parquet(str(tmp_path / "reviews.parquet"))
    documents_df = table(
        spark, [(1, text, "app/.env"), (2, text, "tests/more")], DOCUMENTS_SCHEMA
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = leaked_secrets(spark, str(tmp_path), findings="reviews")
    assert collect_sorted_tuples(result_df, "doc_id", "has_secret") == [
        (1, True),
        (2, False),
    ]


def test_most_common_words_counts_across_all_texts(spark):
    rows = [(1, "Pear, plum; PEAR fig plüm"), (2, None), (3, "kiwi plum (pear) lime")]
    assert most_common_words(texts(spark, rows), 3) == ["pear", "plum", "kiwi"]
    assert most_common_words(texts(spark, rows), None) == [
        "pear",
        "plum",
        "kiwi",
        "lime",
    ]


def test_exported_forest_matches_spark_ml_probabilities(spark):
    points = np.random.default_rng(0).random((300, 4))
    rows = [
        (point.tolist(), float(point[0] + point[1] ** 2 > point[2] + 0.3))
        for point in points
    ]
    training_df = spark.createDataFrame(
        rows, "features array<double>, label double"
    ).coalesce(1)
    vectors_df = training_df.withColumn("features", array_to_vector("features"))
    model = RandomForestClassifier(numTrees=7, maxDepth=4, seed=3).fit(vectors_df)
    expected = [row.probability[1] for row in model.transform(vectors_df).collect()]
    assert fit_forest(training_df, 7, 4, seed=3).probabilities(points) == pytest.approx(
        expected
    )


def test_exported_forest_learns_xor(spark):
    xor_rows = [([float(a), float(b)], float(a ^ b)) for a in (0, 1) for b in (0, 1)]
    training_df = spark.createDataFrame(
        xor_rows * 50, "features array<double>, label double"
    )
    forest = fit_forest(training_df.coalesce(1), n_trees=5, depth=3)
    assert list(forest.probabilities(np.array([x for x, _ in xor_rows])).round()) == [
        0,
        1,
        1,
        0,
    ]
