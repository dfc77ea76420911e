"""Tests that wide tables project their columns outside the whole-stage codegen used for range lookup."""

import re

from riskloom.operators import distribution
from riskloom.operators.distribution import Distribution, Measure, describe_columns
from riskloom.storage.scratch import materialize


def test_wide_table_columns_are_packed_outside_whole_stage_codegen(spark, monkeypatch):
    monkeypatch.setattr(distribution, "UNCUT_ROWS", 0)
    df = materialize(
        spark.range(102).selectExpr(
            *(f"double(nullif(id, 101) + {n}) AS c{n}" for n in range(40))
        )
    )
    ranged_df = Distribution(df, [Measure(name) for name in df.columns]).ranged_values()
    assert len(ranged_df.collect()) == 101 * 40
    plan = ranged_df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    codegen_nodes = re.findall(r"\*\(\d+\) (?:Project|Filter|Generate) .*", plan)
    assert any("posexplode" in node for node in codegen_nodes) and not any(
        "c0#" in node for node in codegen_nodes
    )
    medians = [
        stats["median"] for stats in describe_columns(df, {"median": 0.5}).values()
    ]
    assert medians == [50 + n for n in range(40)]
