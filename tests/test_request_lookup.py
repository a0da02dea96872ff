"""Tests for shuffle volume when a stream looks up course vectors too large to broadcast."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from staycourse.operators.frames import create_local_df
from staycourse.operators.lookup import LookupTable
from staycourse.operators.matrices import normalise_rows
from staycourse.operators.sizing import BLOCK_SETTING, VECTOR_BROADCAST_BYTES_CONF
from staycourse.session import conf_defaults
from staycourse.settings import DEFAULTS
from staycourse.streaming.search import SearchService
from tests.event_log import recording

NUM_KEYS = 3000


@pytest.fixture
def table(spark):
    with conf_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield spark.range(NUM_KEYS).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_hot_key_is_distributed_without_replicating_other_keys(
    spark, table, tmp_path, hot
):
    df = spark.range(3000, numPartitions=4).selectExpr(
        "id", f"if(id % 9 = 0, id, {hot}) AS key"
    )
    with recording(spark, tmp_path) as event_log:
        joined_df = LookupTable(table, "key", limit=0).join(df, "left", count_keys=True)
        partition_sizes = Counter(
            joined_df.selectExpr("spark_partition_id()").collect()
        )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 1000
    assert event_log.shuffled_rows() < 1.1 * (3000 + NUM_KEYS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_count_keys_matches_plain_join_for_null_unmatched_and_duplicate_keys(
    spark, table, how
):
    df = spark.range(1200).selectExpr(
        "array(NULL, -1, 7, int(id DIV 8))[int(id % 4)] AS key"
    )
    lookup_df = table.union(spark.sql("VALUES (NULL, 1), (7, NULL), (8, 16)"))
    joined_df = LookupTable(lookup_df, "key", limit=0).join(df, how, count_keys=True)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_count_keys_handles_empty_input(spark, table):
    empty_df = create_local_df(spark, [], "key bigint")
    assert (
        LookupTable(table, "key", limit=0)
        .join(empty_df, "left", count_keys=True)
        .collect()
        == []
    )


@pytest.mark.parametrize(
    ("block_bytes", "shuffles"),
    [("1000000", 5), ("60000", 8)],
    ids=["one_leaf", "several_leaves"],
)
def test_search_service_shuffle_volume_is_bounded(
    spark, tmp_path, block_bytes, shuffles
):
    # Request each synthetic course once, by id or by vector, and make the first one a hot key.
    vectors = normalise_rows(np.random.default_rng(1).normal(size=(600, 8))).tolist()
    courses = [(str(index), vector, 1.0) for index, vector in enumerate(vectors)]
    requests = [
        (n, str(n), None, 1) if n % 3 else (n, None, v, 1)
        for n, v in enumerate(vectors)
    ]
    requests += [(n, "0", [], 1) for n in range(600, 750)]
    requests += [
        (-1, None, None, 1),
        (-2, "unlisted", None, None),
        (-3, "5", None, 0),
    ] * 2
    request_schema = (
        "request_id bigint, course_id string, query_vector array<float>, k int"
    )
    create_local_df(spark, requests, request_schema).write.parquet(
        f"{tmp_path}/requests"
    )
    stream = spark.readStream.schema(request_schema).parquet(f"{tmp_path}/requests")
    course_schema = "course_id string, unit_vector array<double>, length double"
    store = SimpleNamespace(vectors=create_local_df(spark, courses, course_schema))
    service = SearchService(spark, f"{tmp_path}/hits")
    with (
        conf_defaults(
            spark, {VECTOR_BROADCAST_BYTES_CONF: "0", BLOCK_SETTING: block_bytes}
        ),
        recording(spark, tmp_path) as event_log,
    ):
        service.run(stream, store, DEFAULTS.stream)
    hits = service.hits.read().select("request_id", "course_id").collect()
    assert sorted(hits) == [(n, str(n) if n < 600 else "0") for n in range(750)]
    expected_unserved = [(-2, "unlisted", "unknown_course"), (-1, None, "no_vector")]
    assert sorted(service.unserved.read().collect()) == expected_unserved
    assert event_log.shuffled_rows() < shuffles * len(requests) + len(courses)
