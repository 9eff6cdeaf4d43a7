"""Generate predictions for a stream of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgersift.model import ModelBundle
from ledgersift.operators.scoring import score_request_rows, get_requested_accounts
from ledgersift.stores.tables import BatchTable
from ledgersift.streaming.sinks import build_foreach_batch_writer


class RequestScorer:
    """Appends one prediction per request to ``predictions``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = output_dir
        self.predictions = BatchTable(
            spark,
            f"{output_dir}/predictions",
            "acct string, known boolean, model_id bigint, score double, label int",
        )

    def writer(
        self, requests: DataFrame, features: DataFrame, bundle: ModelBundle
    ) -> DataStreamWriter:
        """Build a writer that scores requests. Every batch reads ``features``, so it should be a materialized table."""

        def score_batch(batch_requests: DataFrame, batch: int) -> None:
            # Unlike the outer join, a semi join can broadcast the requests, which avoids shuffling the feature table.
            requested_features = features.join(
                get_requested_accounts(batch_requests), "acct", "left_semi"
            )
            self.predictions.append(
                score_request_rows(batch_requests, requested_features, bundle), batch
            )

        return build_foreach_batch_writer(
            requests.select("acct"), self.folder, score_batch
        )
