"""Skew-tolerant joins to a lookup table with unique keys. One key may cover a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.operators.sizing import is_small
from staycourse.session import materialise, shuffle_partitions

_NUM_SALTS = 32
_SALTS_PER_PARTITION, _MIN_ROWS_PER_SALT = 4, 100


class LookupTable:
    """A lookup table that is sized once and can then be joined to any number of DataFrames.

    A small table is broadcast. A large one is shuffled, and adaptive query execution (AQE) handles
    its hot keys. Streaming queries run without AQE, so their join keys are salted instead. The
    table is scanned once for sizing and once per join, so it should be persisted or materialised.
    `limit`, in bytes, overrides the session's broadcast threshold.
    """

    def __init__(self, table: DataFrame, *key: str, limit: int | None = None) -> None:
        self.table = table
        self.key = list(key)
        self.small = is_small(table, limit)
        if limit is not None and not self.small:
            # Spark sizes a vector as a single value, and could broadcast on that underestimate.
            self.table = table.hint("merge")

    def join(
        self, df: DataFrame, how: str = "inner", *, count_keys: bool = False
    ) -> DataFrame:
        """Join `df` to the table. `how` is 'inner', 'left', 'left_semi' or 'left_anti'.

        Salting shuffles one copy of the table per salt. With `count_keys`, only the hot keys
        are salted. `df` is then scanned several times, so it should be persisted or materialised.
        """
        if self.small:
            return df.join(F.broadcast(self.table), self.key, how)
        if not df.isStreaming and _is_skew_join_enabled(df):
            return df.join(self.table, self.key, how)
        if not count_keys:
            return _salted_join(df, self.table, self.key, how)
        hot_keys_df = _find_hot_keys(df, self.key)
        df, lookup_df = (
            _with_salt_counts(side, self.key, hot_keys_df) for side in (df, self.table)
        )
        return _salted_join(df, lookup_df.hint("merge"), self.key, how, "_salts").drop(
            "_salts"
        )


def _is_skew_join_enabled(df: DataFrame) -> bool:
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(df.sparkSession.conf.get(conf_key) == "true" for conf_key in conf_keys)


def _find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each hot `_key` and its `_salts` count: at most a few keys per partition at any scale."""
    target_splits = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    rows_per_salt = max(_MIN_ROWS_PER_SALT, df.count() // target_splits)
    num_salts = F.expr(f"int(ceil(count(*) / {rows_per_salt})) AS _salts")
    return materialise(
        df.groupBy(F.struct(*key).alias("_key")).agg(num_salts).filter("_salts > 1")
    )


def _with_salt_counts(
    df: DataFrame, key: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    # Struct equality is null-safe for its fields, so a hot null key is salted too.
    joined_df = df.join(
        F.broadcast(hot_keys_df), F.struct(*key) == F.col("_key"), "left"
    )
    return joined_df.drop("_key").fillna(1, "_salts")


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    num_salts: int | str = _NUM_SALTS,
) -> DataFrame:
    # Include the partition ID in the hash so that even duplicate rows are spread across salts.
    salted_df = df.selectExpr(
        "*", f"pmod(hash(spark_partition_id(), *), {num_salts}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")
