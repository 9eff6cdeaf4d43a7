"""Turn raw documents into packed training sequences: clean, deduplicate, redact, mix and pack.

Each stage consumes the previous stage's output. All but the last return exactly the five document columns,
with ``n_chars`` in sync with the text. Each stage's operator defines how nulls, duplicates and empty input are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.jobs import (
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_documents,
    resolve_tokenizer_path,
    with_ids_checksum,
)
from ledgersift.llm.mixing import mix_sources
from ledgersift.llm.packing import pack_documents
from ledgersift.llm.personal_data import detect_pii
from ledgersift.llm.quality import clean_lines
from ledgersift.llm.simhash import drop_near_duplicates
from ledgersift.sources.workspace import materialize, rolling_table, short_lived_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail a quality rule and drop rejected documents, including those with null text."""
    return _replace_text(clean_lines(docs).where("kept"), "clean_text")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id from each group of exact or near duplicates."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped, and null text stays null."""
    return _replace_text(detect_pii(docs), "redacted")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row zero to three times with its original id."""
    resampled_df = mix_sources(docs, SOURCE_WEIGHTS).withColumn(
        "copy", F.expr("explode(array_repeat(0, int(copies)))")
    )
    return resampled_df.select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 2,048-token sequences with their ids. ``doc_no`` distinguishes copies of a document."""
    return with_ids_checksum(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each result is kept as Parquet until the next one is written."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with rolling_table(spark) as checkpoint:
        for _, stage in upstream_stages:
            with short_lived_tables(spark):
                docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    return docs.withColumns(
        {"text": F.col(column), "n_chars": F.length(column).cast("long")}
    ).select(DOCUMENT_COLUMNS)
