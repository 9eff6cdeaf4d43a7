"""Test that token record files round-trip, in order or shuffled, and that corruption is detected."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ledgersift.llm import jobs
from ledgersift.llm.token_records import (
    CorruptRecordError,
    TokenRecords,
    frame,
    decode_record,
)
from tests.llm.made_up import sort_documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows

TOKENIZER_PATH = jobs.resolve_tokenizer_path(jobs.RECORD_TOKENIZER)


def expected_records(rows: list[tuple]) -> list[tuple]:
    tokenizer, (doc_ids, texts) = Tokenizer.from_file(TOKENIZER_PATH), zip(
        *sort_documents(rows)
    )
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for text in texts
    ]
    return list(
        zip(
            doc_ids,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(bytes, ids),
        )
    )


@pytest.mark.parametrize(
    ("doc_id", "ids"), [(None, []), (0, [65_535]), (-5, [1, 65_536, 2**32 - 1])]
)
def test_record_round_trips_and_corruption_is_detected(doc_id, ids):
    record = frame(doc_id, np.array(ids, "<u4"))
    assert (decode_record(record)[0], decode_record(record)[1].tolist()) == (
        doc_id,
        ids,
    )
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)


@pytest.mark.usefixtures("tiny_batches")
def test_edge_case_documents_round_trip_in_order_and_shuffled(
    spark, documents, tmp_path
):
    rows = make_edge_case_documents() + [
        (doc_id, generate_text(doc_id)) for doc_id in range(200, 260)
    ]
    output_dir = tmp_path / "token files"
    records = TokenRecords(spark, str(output_dir))
    records.write(documents(rows), TOKENIZER_PATH, shard_bytes=10_000)

    expected = expected_records(rows)
    assert list(map(tuple, records.read().collect())) == expected
    shuffled = list(map(tuple, records.read(shuffle_seed=3).collect()))
    assert shuffled != expected and sorted(shuffled, key=lambda row: row[1]) == expected

    files = sorted((output_dir / "records").iterdir())
    assert len(files) > 3
    assert b"".join(file.read_bytes() for file in files) == b"".join(
        frame(doc_id, np.frombuffer(ids, "<u4")) for doc_id, _, _, ids in expected
    )


def test_write_rejects_existing_directory_and_read_rejects_corrupt_file(
    spark, documents, tmp_path
):
    records = TokenRecords(spark, f"{tmp_path}/tokens")
    records.write(documents([(1, generate_text(1))]), TOKENIZER_PATH)
    with pytest.raises(FileExistsError):
        records.write(documents([]), TOKENIZER_PATH)
    (file,) = tmp_path.glob("tokens/records/*")
    file.write_bytes(file.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException, match="payload is damaged"):
        records.read().collect()


def test_empty_input_round_trips(spark, documents, tmp_path):
    records = TokenRecords(spark, f"{tmp_path}/tokens")
    records.write(documents([]), TOKENIZER_PATH)
    assert records.read().count() == 0


def test_job_reports_correct_record_metadata(spark, small_dir):
    expected = expected_records(
        jobs.read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    assert_same_rows(
        jobs.token_record_files(spark, small_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
