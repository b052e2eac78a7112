"""Load export files into the raw table as they land in a folder.

The daily loader is a file stream: each new export file is read once (the
stream's checkpoint remembers which files were processed, so a restarted or
retried run resumes where it stopped instead of skipping or repeating files),
and every micro-batch goes through the same cleanse, watermark, last-row-wins
and upsert steps as a batch load.  ``availableNow`` processes whatever has
arrived and stops, which is the scheduled daily run; a processing-time trigger
keeps loading continuously.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kindling.plans.incident_schema import FEED_COLUMNS
from kindling.plans.ingest import cleanse_feed
from kindling.plans.refresh import load_rows
from kindling.sources.csv_files import POSITION_COLUMNS, ColumnOrderError, records_to_rows
from kindling.sources.csv_records import csv_records, with_block
from kindling.sources.store import TableStore


def _utc_clock() -> str:
    return datetime.datetime.now(datetime.UTC).replace(tzinfo=None).isoformat(sep=" ")


def start_export_ingest(
    spark: SparkSession,
    export_dir: str,
    store: TableStore,
    checkpoint: str,
    columns: Sequence[str] = FEED_COLUMNS,
    clock: Callable[[], str] = _utc_clock,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that upserts every new export file in ``export_dir`` into ``store``'s raw table.

    ``columns`` are the cleaned export column names in file order; a file with
    others, or in another order, stops the stream before any of its rows is
    loaded.  ``clock`` gives each micro-batch its load stamp as
    ``'yyyy-MM-dd HH:mm:ss'`` text.
    """
    files = with_block(spark.readStream.option("lineSep", "\n").text(export_dir))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = records_to_rows(csv_records(batch), columns)
        found = [name for name in rows.columns if name not in POSITION_COLUMNS]
        if found != list(columns):
            raise ColumnOrderError(f"expected columns {list(columns)}, found {found}")
        load_rows(store, cleanse_feed(rows), clock(), order=POSITION_COLUMNS)

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
