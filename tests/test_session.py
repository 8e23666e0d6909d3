"""Where jobs write when a session names a shared folder, and when it names none."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tidemark.session import warehouse_root


def session(master: str, **settings: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={k.replace("_", "."): v for k, v in settings.items()}, sparkContext=context)


def test_a_cluster_never_writes_to_one_machines_warehouse():
    for folder in ("file:/home/me/spark-warehouse", "/home/me/spark-warehouse"):
        assert warehouse_root(session("local[4]", spark_sql_warehouse_dir=folder)) == f"{folder}/tidemark"
        with pytest.raises(RuntimeError, match="shared by the cluster"):
            warehouse_root(session("spark://head:7077", spark_sql_warehouse_dir=folder))


def test_named_shared_folders_are_taken_as_they_are():
    assert warehouse_root(session("yarn", spark_sql_warehouse_dir="hdfs://nn/warehouse")) == "hdfs://nn/warehouse/tidemark"
    assert warehouse_root(session("yarn", spark_checkpoint_dir="/shared/cp", spark_sql_warehouse_dir="file:/x")) == "/shared/cp/tidemark"
    assert warehouse_root(session("yarn", tidemark_warehouse_dir="/shared/work/")) == "/shared/work"
