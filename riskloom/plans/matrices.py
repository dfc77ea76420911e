"""Jobs that transform the raw sources into encoded feature matrices for model training."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import union_all
from riskloom.preprocessing.matrix import FeatureMatrix
from riskloom.preprocessing.preparation import prepare, get_prepared_store
from riskloom.session import create_summary_table
from riskloom.sources.catalog import LABEL
from riskloom.sources.readers import read_feature_lists
from riskloom.storage.store import Store


def prepare_feature_sets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the three encoded feature sets, and report their sizes by split and label."""
    reports = prepare(Store.for_job(spark, "prepare_feature_sets", work_dir), data_dir)
    split_sizes = [
        {"feature_set": name, **split}
        for name, report in reports.items()
        for split in report["splits"]
    ]
    schema = (
        f"feature_set string, split_name string, {LABEL} bigint, customer_count bigint, row_count bigint, "
        "feature_count int, missing_cells bigint"
    )
    return create_summary_table(spark, split_sizes, schema)


def prepare_listed_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save each feature set restricted to its feature list, and report which listed features exist."""
    feature_lists = read_feature_lists(spark, data_dir)
    reports = prepare(
        Store.for_job(spark, "prepare_listed_features", work_dir),
        data_dir,
        lists=feature_lists,
    )
    feature_usage = [
        {
            "feature_set": feature_set,
            "feature_name": name,
            "list_position": position,
            "is_used": name in report["columns"],
            "rows_written": sum(
                split["row_count"]
                for split in report["splits"]
                if name in report["columns"]
            ),
        }
        for feature_set, report in reports.items()
        for position, name in enumerate(feature_lists.get(feature_set, ()), start=1)
    ]
    schema = "feature_set string, feature_name string, list_position int, is_used boolean, rows_written bigint"
    return create_summary_table(spark, feature_usage, schema)


def encoded_training_matrices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return all encoded rows of the three feature sets, as passed to model training.

    ``features`` follows the order of the set's stored ``feature_names``.
    """
    store = Store.for_job(spark, "encoded_training_matrices", work_dir)
    matrices = {
        name: FeatureMatrix.load(get_prepared_store(store, name))
        for name in prepare(store, data_dir)
    }
    return union_all(
        matrix.rows.selectExpr(
            f"'{name}' AS feature_set",
            "split_name",
            "customer_id",
            LABEL,
            f"{matrix.aligned(matrix.feature_names)} AS features",
        )
        for name, matrix in matrices.items()
    )
