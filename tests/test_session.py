"""Tests for the jobs' Spark session requirements and for restoring session configuration."""

from __future__ import annotations

import subprocess
import sys
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from staycourse.catalogue.sentence_models import TokenVectorModel
from staycourse.operators.sizing import (
    BROADCAST_BYTES_CONF,
    collect_if_small,
    estimate_size,
)
from staycourse.session import conf_defaults, run_concurrently, get_shared_dir


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(session) == "hdfs:///shared"


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    model = TokenVectorModel(pa.table({"token": ["a"], "vector": [[3.0, 4.0]]}), 2)
    script = (
        "import pickle, sys; sys.modules['staycourse'] = None;"
        "print(pickle.load(sys.stdin.buffer)(['A']).tolist())"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(model),
        cwd=tmp_path,
        timeout=60,
    )
    assert output.strip() == b"[[0.6, 0.8]]"


def test_conf_defaults_respects_and_restores_user_settings(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with conf_defaults(spark, {set_key: "3", unset_key: "5"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(900).count, spark.range(2).count) == [
        900,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_size_estimate_accounts_for_long_arrays_and_strings(spark):
    df = spark.range(4).selectExpr(
        "array_repeat(1D, 500) AS vector", "repeat('é', 500) AS text"
    )
    assert estimate_size(df).bytes >= 4 * (8 * 500 + 2 * 500)
    with conf_defaults(spark, {BROADCAST_BYTES_CONF: "10000"}):
        assert collect_if_small(df) is None
        assert len(collect_if_small(df.drop("vector"))) == 4
