"""Deterministic stratified splits and folds that depend only on the customers, their labels and the seed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.operators.distribution import HashDistribution, Measure
from riskloom.operators.frames import aggregate, union_all
from riskloom.sources.catalog import LABEL
from riskloom.storage.scratch import materialize

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5

# Columns added by ``assign_stratified_split``; neither is a feature.
SPLIT_COLUMNS = ("split_name", "draw")


def customer_labels(rows: DataFrame) -> DataFrame:
    """Return the maximum label per customer, so that any default marks the customer as a defaulter."""
    _require_label(rows)
    return aggregate(
        rows.where("customer_id IS NOT NULL"),
        ["customer_id"],
        **{LABEL: f"max({LABEL})"},
    )


def get_complete_customer_labels(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the maximum label of each customer present in all sources, using a single shuffle of the keys."""
    _require_label(next(iter(sources.values())))
    keys = union_all(
        source.selectExpr(
            "customer_id",
            f"{1 << index} AS source_bit",
            f"{'NULL' if index else LABEL} AS label",
        )
        for index, source in enumerate(sources.values())
    )
    customers = aggregate(
        keys.where("customer_id IS NOT NULL"),
        ["customer_id"],
        seen="bit_or(source_bit)",
        label="max(label)",
    )
    return customers.where(f"seen = {(1 << len(sources)) - 1}").selectExpr(
        "customer_id", f"label AS {LABEL}"
    )


def assign_stratified_split(
    labels: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Give customers a random index within each label (``draw``) and hold out the highest indices for testing.

    The test split gets exactly ``test_share`` of each label, rounded to the nearest customer. Training indices
    are consecutive from 0, so ``fold_expr`` can assign them to any number of equal-sized stratified folds.
    """
    customer_hash = Measure(f"xxhash64({seed}, customer_id)")
    ranked = HashDistribution(materialize(labels), [customer_hash], [LABEL]).rank(
        ["customer_id"]
    )
    is_test = f"below >= total - floor(total * {test_share}D + 0.5D)"
    return ranked.selectExpr(
        "customer_id",
        LABEL,
        f"IF({is_test}, 'test', 'train') AS split_name",
        "below AS draw",
    )


def fold_expr(num_folds: int) -> str:
    """Return a SQL expression that maps a customer's ``draw`` to one of ``num_folds`` folds."""
    return f"int(draw % {num_folds})"


def _require_label(applications: DataFrame) -> None:
    if LABEL not in applications.columns:
        raise ValueError(f"the applications have no {LABEL} column")
