"""Synthetic text and small DataFrames for testing the corpus operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ren tus va ne so dar pel im ot".split(),
    "bb": "zü sch ich ung äh pf keit öl wer gau eb ach".split(),
    "cc": "qué ñi ción llo xa já ble cu óy gre hui fí".split(),
}

# Column names the operators use internally, added to test inputs to expose name collisions.
_CONFLICTING_COLUMNS = """data variant key start stop bucket spans fingerprint mask block root score lot size
    source_no name target taken secrets path host rule address item seed tokens part n_parts turns
    payload content vector routing length_class lang_pred rejected""".split()


def generate_text(n_words: int, seed: object, lang: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that collide with operator columns."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)
    return df.withColumns(
        {name: lit("?") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def texts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, text)`` rows using ``table``."""
    return table(spark, rows, "doc_id bigint, text string")


def read_rows(input_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet input table as a list of dicts."""
    return pq.read_table(Path(input_dir, f"{table_name}.parquet")).to_pylist()
