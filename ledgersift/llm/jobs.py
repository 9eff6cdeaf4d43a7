"""Jobs that run the corpus operators on a data directory, returning digests instead of large texts and token ids."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.embeddings import find_near_duplicate_vectors
from ledgersift.llm.language import identify_language, train_language_model
from ledgersift.llm.mixing import mix_sources
from ledgersift.llm.packing import pack_documents
from ledgersift.llm.personal_data import PII_KINDS, detect_pii
from ledgersift.llm.quality import clean_lines
from ledgersift.llm.repeated_passages import remove_repeated_passages
from ledgersift.llm.secret_scan import scan_secrets
from ledgersift.llm.simhash import find_near_duplicate_texts
from ledgersift.llm.token_records import TokenRecords
from ledgersift.plans.common import resolve_output_folder
from ledgersift.sources.tables import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
RECORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def with_ids_checksum(df: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of a row's token ids."""
    return df.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    pieces_df = pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return with_ids_checksum(pieces_df).select(columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates a 50-byte span of an earlier one, with a digest of the remainder."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components_df = find_near_duplicate_texts(read_documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and component at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the email addresses, IP addresses, card numbers and phone numbers in each document."""
    return _summarize_spans(detect_pii(read_documents(spark, data_dir)), PII_KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the credentials in each document."""
    return _summarize_spans(
        scan_secrets(read_documents(spark, data_dir)), ["assign", "access", "hex"]
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes ``held_out`` rows: a 20% split, plus any with a null id."""
    is_held_out = F.expr("(crc32(binary(string(doc_id))) % 5 = 0) IS NOT FALSE")
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes quality filtering, with the underlying metrics."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return clean_lines(read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_share"
    )


def token_record_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write every document's token ids to ``<output_dir>/tokens``, then read the records back and summarize them."""
    records = TokenRecords(spark, f"{resolve_output_folder(spark, output_dir)}/tokens")
    records.write(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(RECORD_TOKENIZER, tokenizer_dir),
    )
    return with_ids_checksum(records.read()).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 5, 2 and 1 assigned round-robin."""
    mixed_df = mix_sources(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mixed_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def _summarize_spans(scanned_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a digest of its base spans, and all its spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.base)
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return scanned_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
