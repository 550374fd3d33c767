"""Streaming ingestion of delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.operators.exports import DELIVERY_KEY
from holdfast.sources.fact_table import FactTable
from holdfast.streaming.running import StreamJob


def ingest_records(records: DataFrame, facts: FactTable) -> StreamJob:
    """Write each micro-batch of records to the fact table as a single load.

    Deliveries can span micro-batches and arrive out of order, because the fact table resolves
    which delivery of a file is current.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts.add_records(batch_df, batch_df.select(*DELIVERY_KEY).distinct(), batch_id)

    # The checkpoint is tied to the table generation, so replacing the table also resets the stream.
    return StreamJob(
        records, write_batch, facts.read, f"{facts.path}/_checkpoint-{facts.generation}"
    )
