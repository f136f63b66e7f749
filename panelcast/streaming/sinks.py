"""Streaming sinks for stored tables, with exactly-once semantics across restarts.

Sales must be counted however late they arrive, so there are no watermarks and per-key state is
retained indefinitely.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from panelcast.filesystem import Location
from panelcast.sources.keyed import KeyedTable


def run_stream(
    writer: DataStreamWriter, folder: Location, trigger_interval: str | None
) -> None:
    """Process all new input and stop, or keep running at ``trigger_interval`` if it is set."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = (folder / "checkpoint").path
    query = (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _run_update_stream(
    aggregated_df: DataFrame,
    apply_changes: Callable[[DataFrame], None],
    folder: Location,
    trigger_interval: str | None,
) -> None:
    """Run a stream in update mode. Batches hold full totals per key, so replays are idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        try:
            apply_changes(batch_df.persist())
        finally:
            batch_df.unpersist()

    run_stream(
        aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        trigger_interval,
    )


def upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    folder: Location,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation's changed rows into ``table`` and return the table's rows."""
    _run_update_stream(aggregated_df, table.upsert, folder, trigger_interval)
    return table.read()


def upsert_stream_with_report(
    aggregated_df: DataFrame,
    table: KeyedTable,
    summarize: Callable[[DataFrame], DataFrame],
    report_table: KeyedTable,
    folder: Location,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Like ``upsert_stream``, but also maintain a summary in ``report_table`` and return it.

    ``summarize`` takes a micro-batch's changed rows and returns the report rows for their buckets.
    """

    def upsert_batch(changes: DataFrame) -> None:
        table.upsert(changes)
        report_table.upsert(summarize(changes))

    _run_update_stream(aggregated_df, upsert_batch, folder, trigger_interval)
    return report_table.read()
