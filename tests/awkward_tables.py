"""Generate an edge-case copy of the sample tables with extra nulls, duplicate rows and skewed customer keys."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources import catalog

NON_NULL_COLUMNS = ("row_no", "default_label", "submitted_at")
SKEWED_TABLES = (catalog.APPLICATIONS, catalog.LOAN_DETAILS)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write edge-case versions of the tables in ``source_dir`` to ``target_dir``."""
    rng = random.Random(7)
    customer_refs = (
        pq.read_table(source_dir / "application_metadata.parquet")["customer_ref"]
        .drop_null()
        .to_pylist()
    )
    for table in (
        *catalog.TRAINING_SOURCES,
        catalog.NEW_APPLICATIONS,
        catalog.MODEL_SCORES,
    ):
        source_table = pq.read_table(source_dir / f"{table.name}.parquet")
        rows = source_table.to_pylist()
        nullable_cols = (
            ["fold"]
            if table is catalog.MODEL_SCORES
            else [c for c in table.columns if c not in NON_NULL_COLUMNS]
        )
        if table is catalog.MODEL_SCORES:
            rows = list({tuple(row.values()): row for row in rows}.values())
        for row in rows:
            row.update({name: None for name in nullable_cols if rng.random() < 0.03})
        rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
        if table in SKEWED_TABLES:
            hot_key = customer_refs[10 + SKEWED_TABLES.index(table)]
            rows += [
                {**row, table.keys[0]: hot_key}
                for row in rng.sample(rows, len(rows) // 2)
            ]
        if "row_no" in table.columns:
            rows = [{**row, "row_no": row_no} for row_no, row in enumerate(rows)]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table.name}.parquet",
        )
    for table in (catalog.INTAKE_FILES, catalog.FEATURE_LISTS):
        shutil.copyfile(
            source_dir / f"{table.name}.parquet", target_dir / f"{table.name}.parquet"
        )
