"""Document fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture
def documents(table) -> Callable[[Iterable[Sequence]], DataFrame]:
    """Build document DataFrames from leading column values, with three partitions and conflicting extra columns."""

    def make_documents(rows: Iterable[Sequence]) -> DataFrame:
        conflicting_columns = {
            name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES
        }
        return (
            table(rows, DOCUMENTS_SCHEMA)
            .repartition(3)
            .withColumns(conflicting_columns)
        )

    return make_documents


@pytest.fixture
def tiny_batches(configure) -> None:
    """Use a small Arrow batch size so that groups and shards span multiple batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
