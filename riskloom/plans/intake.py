"""Jobs that ingest uploaded and exported files into typed tables and upsert the corrections they contain."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.cleaning import (
    merge_customers,
    parse_numbers,
    impute_missing_values,
)
from riskloom.operators.frames import get_latest_rows, repartition_small_scan, union_all
from riskloom.operators.joins import join_lookup
from riskloom.operators.relative import ROW_ID
from riskloom.session import map_in_parallel
from riskloom.sources import catalog
from riskloom.sources.catalog import Table
from riskloom.sources.exports import read_export
from riskloom.sources.readers import read_keyed_source, read_table
from riskloom.sources.uploads import (
    LINEAGE_COLUMNS,
    UPLOADED_TABLES,
    compute_load_counts,
    partition_by_dataset,
    get_loaded_records,
    parse_uploads,
    get_rejections,
)
from riskloom.storage.incremental import AppendTable, UpsertTable
from riskloom.storage.scratch import materialize, scratch_scope
from riskloom.storage.store import Store

_FINANCIAL_COLUMNS = (*catalog.FINANCIAL_AMOUNTS, *catalog.PROVIDER_RATIOS)


def load_intake_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all uploads into one table per source, and count each source's files, records and rejections."""
    store = Store.for_job(spark, "load_intake_files", work_dir)
    uploads = partition_by_dataset(read_table(spark, data_dir, catalog.INTAKE_FILES))
    loaded_dfs = map_in_parallel(
        spark, lambda table: _parse_and_store(store, uploads, table), UPLOADED_TABLES
    )
    records_by_table = {
        table.name: df for table, df in zip(UPLOADED_TABLES, loaded_dfs)
    }
    rejected_df = union_all(
        store.read_table(f"rejected/{name}") for name in records_by_table
    )
    return compute_load_counts(
        uploads,
        records_by_table,
        rejected_df,
        ["dataset"],
        customer_count="count(DISTINCT customer_id)",
    )


def load_application_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load uploaded application CSV files with any column layout, quarantining lines with too many fields."""
    records_df = _load(
        Store.for_job(spark, "load_application_csv", work_dir),
        data_dir,
        catalog.APPLICATIONS,
    )
    return records_df.select(
        "file_id",
        "customer_id",
        "application_id",
        "application_hour",
        "application_day_of_week",
        "account_open_year",
        "marketing_campaign",
        "loan_officer_id",
        catalog.LABEL,
    )


def load_financial_jsonl(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load uploaded JSON Lines files of financial data, quarantining lines that aren't JSON objects."""
    records_df = _load(
        Store.for_job(spark, "load_financial_jsonl", work_dir),
        data_dir,
        catalog.FINANCIAL_RATIOS,
    )
    return records_df.select("file_id", "customer_id", *_FINANCIAL_COLUMNS)


def load_geographic_xml(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load uploaded XML files of regional data, quarantining malformed files."""
    records_df = _load(
        Store.for_job(spark, "load_geographic_xml", work_dir),
        data_dir,
        catalog.GEOGRAPHIC_DATA,
    )
    return records_df.select(
        "file_id", "customer_id", "state", *catalog.REGIONAL_METRICS
    )


@scratch_scope()
def clean_exported_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and save the cleaned customer table from exported text files and the credit bureau table.

    The export is read from the ``export_files`` table, falling back to the ``.csv``, ``.jsonl`` and ``.xml`` sources in
    ``data_dir``. It is parsed like uploads, except that quoted CSV fields may span multiple lines. Rejected records
    and files are quarantined.
    """
    store = Store.for_job(spark, "clean_exported_customers", work_dir) / "export"
    export_df = read_export(spark, data_dir)

    def load_source(table: Table) -> tuple[str, DataFrame]:
        if table not in UPLOADED_TABLES:
            return table.name, read_keyed_source(spark, data_dir, table)
        return table.name, _parse_and_store(
            store, export_df, table, line_breaks=True
        ).drop(*LINEAGE_COLUMNS)

    sources = dict(map_in_parallel(spark, load_source, catalog.TRAINING_SOURCES))
    return store.write_table(
        "clean_customers", impute_missing_values(merge_customers(sources)).drop(ROW_ID)
    )


def upsert_financial_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded corrections and new customers into the stored financial data.

    The original rows are stored separately from each customer's latest update, which records its source upload.
    The latest update therefore wins even when files arrive out of order or are redelivered, and each run parses
    and writes only new files.
    """
    store = Store.for_job(spark, "upsert_financial_updates", work_dir)
    table = catalog.FINANCIAL_RATIOS
    updates_store = store / "financial_updates"
    if not store.has(table.name):
        financials_df = parse_numbers(
            repartition_small_scan(read_keyed_source(spark, data_dir, table))
        )
        store.write_table(table.name, financials_df.where("customer_id IS NOT NULL"))
    updates = UpsertTable(
        updates_store / "latest", ["customer_id"], _get_latest_updates
    )
    uploads = read_table(spark, data_dir, catalog.INTAKE_FILES).where(
        f"dataset = '{table.name}'"
    )

    # Each batch's files are logged before they are applied, so an interrupted batch is replayed first.
    file_log = AppendTable(updates_store / "files")
    for batch_id in range(updates.next_batch_id(), len(file_log.batch_names()) + 1):
        new_files_df = (
            uploads.join(file_log.read().select("file_id"), "file_id", "left_anti")
            if batch_id
            else uploads
        )
        with scratch_scope():
            parsed_df = materialize(
                parse_uploads(file_log.append(new_files_df, batch_id), table)
            )
            records_df = get_loaded_records(parsed_df)
            AppendTable(updates_store / "rejected").append(
                get_rejections(parsed_df, table), batch_id
            )
            AppendTable(updates_store / "records_without_key").append(
                records_df.where("customer_id IS NULL"), batch_id
            )
            updates.upsert(records_df.where("customer_id IS NOT NULL"), batch_id)
    merged_df = apply_updates(store.read_table(table.name), updates.read())
    return merged_df.select("customer_id", "file_id", *_FINANCIAL_COLUMNS)


def apply_updates(base_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``base_df``, replacing all of an updated customer's rows with their single update."""
    flagged_df = join_lookup(
        base_df,
        updates.selectExpr("customer_id", "true AS is_updated"),
        ["customer_id"],
    )
    return (
        flagged_df.where("is_updated IS NULL")
        .drop("is_updated")
        .unionByName(updates, allowMissingColumns=True)
    )


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    return get_latest_rows(
        updates, ["customer_id"], "struct(sent_at, file_id, line_no)"
    )


def _load(store: Store, data_dir: str, table: Table) -> DataFrame:
    return _parse_and_store(
        store, read_table(store.spark, data_dir, catalog.INTAKE_FILES), table
    )


@scratch_scope()
def _parse_and_store(
    store: Store, uploads: DataFrame, table: Table, *, line_breaks: bool = False
) -> DataFrame:
    parsed_df = materialize(parse_uploads(uploads, table, line_breaks=line_breaks))
    store.write_table(f"rejected/{table.name}", get_rejections(parsed_df, table))
    return store.write_table(f"loaded/{table.name}", get_loaded_records(parsed_df))
