"""Jobs that write use the session's shared checkpoint folder."""

from __future__ import annotations

from plantwatch.plans.workspace import checkpoint_root, materialize, new_output_root


def test_outputs_go_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert conf and conf.rstrip("/").split("/")[-1] in root
    a, b = new_output_root(spark, "job"), new_output_root(spark, "job")
    assert a != b and a.startswith(root.rstrip("/"))


def test_materialize_round_trip(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    back = materialize(df, "round_trip")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert "Scan parquet" in back._jdf.queryExecution().executedPlan().toString() or \
        "FileScan" in back._jdf.queryExecution().executedPlan().toString()
