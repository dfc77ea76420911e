"""Streaming ingestion of uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import aggregate, union_all
from riskloom.session import map_in_parallel
from riskloom.sources.catalog import INTAKE_FILES, Table
from riskloom.sources.uploads import (
    UPLOADED_TABLES,
    compute_load_counts,
    partition_by_dataset,
    get_loaded_records,
    parse_uploads,
    get_rejections,
)
from riskloom.storage.incremental import AppendTable, UpsertTable
from riskloom.storage.scratch import materialize
from riskloom.storage.store import Store
from riskloom.streaming.runner import run_stream

_DAILY_KEY = ("dataset", "sent_date")


def stream_intake_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append uploaded records to one table per source, and return the daily load counts for each source."""
    store = Store.for_job(spark, "stream_intake_files", work_dir) / "intake_stream"
    daily_counts_table = UpsertTable(
        store / "daily_counts", _DAILY_KEY, _sum_daily_counts
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        uploads_df = partition_by_dataset(batch_df)

        def load_table(table: Table) -> tuple[DataFrame, DataFrame]:
            parsed_df = materialize(parse_uploads(uploads_df, table))
            records_df = AppendTable(store / "loaded" / table.name).append(
                get_loaded_records(parsed_df), batch_id
            )
            return records_df, get_rejections(parsed_df, table)

        record_dfs, rejected_dfs = zip(
            *map_in_parallel(spark, load_table, UPLOADED_TABLES)
        )
        quarantined_df = AppendTable(store / "rejected").append(
            union_all(rejected_dfs), batch_id
        )
        loaded_dfs = {table.name: df for table, df in zip(UPLOADED_TABLES, record_dfs)}
        daily_counts_table.upsert(
            materialize(
                compute_load_counts(uploads_df, loaded_dfs, quarantined_df, _DAILY_KEY)
            ),
            batch_id,
        )

    run_stream(store, data_dir, INTAKE_FILES, load_batch, files_per_batch)
    return daily_counts_table.read()


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return aggregate(
        counts,
        _DAILY_KEY,
        **{name: f"sum({name})" for name in counts.columns if name not in _DAILY_KEY},
    )
