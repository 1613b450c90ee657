import pytest

from weft.session import LARGE_INPUT_CONF, checkpoint_root, materialize, scratch_path


def test_shared_folder_and_scratch_paths(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").where("id % 3 = 0")
    kept = materialize(df)
    assert sorted(tuple(r) for r in kept.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Range" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_large_input_preset_sizes_partitions():
    assert LARGE_INPUT_CONF["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
    assert int(LARGE_INPUT_CONF["spark.sql.shuffle.partitions"]) >= 10000


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://head:7077"

        def getCheckpointDir(self):
            return None

    session = type("Session", (), {"sparkContext": Context(), "conf": {"spark.sql.warehouse.dir": "file:/srv/warehouse"}})()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
