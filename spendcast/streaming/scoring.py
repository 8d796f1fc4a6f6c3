"""Streaming feature encoding for exam records, using fixed training statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendcast.operators.preprocessing import (
    Preprocessor,
    apply_preprocessor,
    split_accepted,
)
from spendcast.plans.features import fit_preprocessor
from spendcast.schema import EXAM_TEST
from spendcast.sources.staging import resolve_output_dir
from spendcast.sources.stored_table import StoredTable
from spendcast.streaming.feeds import (
    REPLAY_BATCHES,
    replay_table,
    run_to_end,
    start_batches,
)


class RecordScoringStream:
    """Writes streamed records to ``accepted`` with their features or to ``rejected`` with their unseen levels.

    Each micro-batch is encoded independently. For columns with too many levels to broadcast, skew handling
    therefore splits the hot keys of the current batch, regardless of earlier batches.
    """

    def __init__(
        self, records_df: DataFrame, preprocessor: Preprocessor, output_dir: str
    ):
        self._records = records_df
        self._fitted = preprocessor
        self._output_dir = output_dir
        self.accepted, self.rejected = (
            StoredTable(
                records_df.sparkSession,
                f"{output_dir}/{name}",
                df.schema.toNullable().toDDL(),
            )
            for name, df in zip(("accepted", "rejected"), self._encode(records_df))
        )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as ``"5 minutes"``, or without one process available input and stop.

        If the query stops between the two table commits, the batch is replayed and overwrites its first attempt.
        """
        return start_batches(
            self._records,
            self._output_dir,
            "scored_records",
            self._add,
            trigger_interval,
        )

    def _encode(self, records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_accepted(apply_preprocessor(self._fitted, records_df))

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        for table, df in zip((self.accepted, self.rejected), self._encode(batch_df)):
            table.add_batch(df, batch_id)


def stream_apply_preprocessor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Encode streamed exam records as features, rejecting those with a categorical level not seen in training.

    The preprocessor is fitted and saved before the first run. Restarts load it and never refit.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream_apply_preprocessor")
    if not Preprocessor.is_saved(spark, f"{job_dir}/preprocessor"):
        fit_preprocessor(spark, data_dir, job_dir)
    records_df = replay_table(spark, data_dir, EXAM_TEST, job_dir, batches)
    stream = RecordScoringStream(
        records_df, Preprocessor.load(spark, f"{job_dir}/preprocessor"), job_dir
    )
    run_to_end(stream.start())
    output_df = stream.accepted.read().unionByName(
        stream.rejected.read(), allowMissingColumns=True
    )
    return output_df.selectExpr(
        "row_id",
        "unseen IS NULL AS accepted",
        "unseen[0].column_name AS unseen_column",
        "features",
    )
