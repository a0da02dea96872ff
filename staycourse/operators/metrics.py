"""Binary classification metrics over the `label`, `prediction` and `probability` columns.

`group_cols` lists the grouping columns. If it is empty the result is one row, even for empty input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycourse.functions.numbers import SORT_KEY_SCALE, safe_divide, rounded_sort_key
from staycourse.functions.sql import double, to_columns, text
from staycourse.operators.ranking import bucketed_running_total
from staycourse.session import materialise

# The (label, prediction) pair for each cell of the confusion matrix.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

ACCURACY = safe_divide("tp + tn", "tn + fp + fn + tp")
PRECISION = safe_divide("tp", "tp + fp")
RECALL = safe_divide("tp", "tp + fn")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")

_CONFUSION_COUNT_EXPRS = [
    f"count_if(label = {label} AND prediction = {prediction}) AS {name}"
    for name, (label, prediction) in CONFUSION_CELLS.items()
]
_RATE_EXPRS = [f"{PRECISION} AS precision", f"{RECALL} AS recall", f"{F1} AS f1"]
_CONCORDANT_PAIR_RATIO = "try_divide(wins, double(positives) * negatives)"
_AUC = f"{_CONCORDANT_PAIR_RATIO} AS roc_auc"
_LIKELIHOOD = "if(label = 1, probability, 1 - probability)"
_LOG_LOSS = f"-ln(least(greatest({_LIKELIHOOD}, 1e-12D), 1 - 1e-12D))"
_RANGE_WIDTH = 10**6
_HISTOGRAM_BINS = 1 << 12


def binary_metrics(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1. Undefined metrics are 0."""
    counts_df = scored_df.groupBy(*group_cols).agg(*to_columns(*_CONFUSION_COUNT_EXPRS))
    return counts_df.selectExpr("*", f"{ACCURACY} AS accuracy", *_RATE_EXPRS)


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot the confusion counts into four rows, including cells with a zero count."""
    stack_args = ", ".join(
        f"{label}, {predicted}, {name}"
        for name, (label, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        f"stack(4, {stack_args}) AS (label, prediction, num_rows)"
    )


def classification_report(
    counts_df: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    """Build per-class, accuracy, macro average and weighted average rows from confusion counts."""
    neg_metrics = [
        safe_divide("tn", "tn + fn"),
        safe_divide("tn", "tn + fp"),
        safe_divide("2 * tn", "2 * tn + fp + fn"),
    ]
    pos_metrics = [PRECISION, RECALL, F1]
    metric_pairs = list(zip(neg_metrics, pos_metrics, strict=True))
    total = "tn + fp + fn + tp"
    weighted_avgs = [
        safe_divide(f"{neg} * (tn + fp) + {pos} * (tp + fn)", total)
        for neg, pos in metric_pairs
    ]
    report_rows = {
        class_names[0]: [*neg_metrics, "tn + fp"],
        class_names[1]: [*pos_metrics, "tp + fn"],
        "accuracy": ["NULL", "NULL", ACCURACY, total],
        "macro avg": [*(f"({neg} + {pos}) / 2" for neg, pos in metric_pairs), total],
        "weighted avg": [*weighted_avgs, total],
    }
    stack_args = ", ".join(
        f"{text(name)}, {', '.join(values)}" for name, values in report_rows.items()
    )
    return counts_df.selectExpr(
        f"stack(5, {stack_args}) AS (row_name, precision, recall, f1, support)"
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each whole-percent threshold, 0-100."""
    # Multiplying by 100 can round across an integer, so compare with the threshold to correct it.
    nearest_pct = "int(rint(probability * 100))"
    max_threshold_expr = (
        f"{nearest_pct} - int(probability < {nearest_pct} / 100D) AS passed"
    )
    histogram_df = scored_df.groupBy("label", F.expr(max_threshold_expr)).agg(
        F.expr("count(*) AS n")
    )
    placeholder_df = scored_df.sparkSession.sql(
        "SELECT 0 AS label, 0 AS passed, 0L AS n"
    )
    count_exprs = [
        f"sum(if(label = {label} AND int(passed >= threshold_pct) = {predicted}, n, 0)) AS {name}"
        for name, (label, predicted) in CONFUSION_CELLS.items()
    ]
    return (
        histogram_df.unionByName(placeholder_df)
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .groupBy("threshold_pct")
        .agg(*to_columns(*count_exprs))
        .selectExpr("*", *_RATE_EXPRS)
    )


def find_best_threshold(scored_df: DataFrame) -> float | None:
    """Return the highest probability threshold that maximises F1, or None for empty input."""
    count_cols = to_columns("sum(label) AS positives", "count(*) AS num_rows")
    bucket_expr = f"int((1 - probability) * {_HISTOGRAM_BINS}) AS bucket"
    candidates_df = materialise(
        scored_df.groupBy("probability").agg(*count_cols).selectExpr("*", bucket_expr)
    )
    [total_positives] = candidates_df.selectExpr("coalesce(sum(positives), 0)").first()
    order_by = [F.desc("probability")]
    for value_col, total_col in (("positives", "tp"), ("num_rows", "flagged")):
        candidates_df = bucketed_running_total(
            candidates_df, [], "bucket", order_by, value_col, total_col
        )
    f1_expr = f"2 * tp / (flagged + {total_positives})"
    return candidates_df.selectExpr(
        f"max(struct({f1_expr}, probability)).probability"
    ).first()[0]


def roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), rounded: bool = True
) -> DataFrame:
    """Compute the exact area under the ROC curve, with `positives` and `negatives` counts.

    AUC is the fraction of (positive, negative) pairs in which the positive has the higher
    probability, with ties counting half. It is null if there are no pairs. If `rounded`,
    probabilities are compared to nine decimal places. Pairs are counted by merging progressively
    wider probability bins, so no task sorts an entire group.
    """
    return _aggregate_probability_bins(scored_df, group_cols, rounded).selectExpr(
        *group_cols, "positives", "negatives", _AUC
    )


def evaluate(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `binary_metrics` and `roc_auc` in a single pass over the data."""
    totals_df = _aggregate_probability_bins(
        scored_df, group_cols, True, _CONFUSION_COUNT_EXPRS
    )
    return totals_df.selectExpr(
        *group_cols, *CONFUSION_CELLS, f"{ACCURACY} AS accuracy", *_RATE_EXPRS, _AUC
    )


def train_test_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts and mean log loss for each `is_train` split, plus the test ROC AUC."""
    # Mask the label and probability of training rows so they form no pairs and shuffle as one row.
    masked_df = scored_df.selectExpr(
        *group_cols,
        "is_train",
        f"{_LOG_LOSS} AS loss",
        "if(is_train, NULL, label) AS label",
        "if(is_train, 0D, probability) AS probability",
    )
    agg_exprs = [
        "count_if(is_train) AS num_train",
        "count_if(NOT is_train) AS num_test",
        "sum(if(is_train, loss, 0D)) AS train_loss",
        "sum(if(is_train, 0D, loss)) AS test_loss",
    ]
    return _aggregate_probability_bins(
        masked_df, group_cols, False, agg_exprs
    ).selectExpr(
        *group_cols,
        "num_train",
        "num_test",
        "try_divide(train_loss, num_train) AS train_log_loss",
        "try_divide(test_loss, num_test) AS test_log_loss",
        f"{_CONCORDANT_PAIR_RATIO} AS test_roc_auc",
    )


def approx_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Estimate `roc_auc` from a small histogram, guaranteed within `tolerance` of the exact value.

    Only pairs in the same bin can be miscounted, each by 0.5. Groups whose probabilities are
    concentrated in too few bins to meet the tolerance fall back to the exact computation.
    """
    has_distinct_scores = "min(probability) < max(probability)"
    error_bound_expr = f"if({has_distinct_scores}, double(count_if(label = 1)) * count_if(label = 0) / 2, 0D) AS doubt"
    bins_df = _count_by_bin(
        scored_df,
        group_cols,
        f"floor(probability * {_HISTOGRAM_BINS})",
        [error_bound_expr],
    )
    estimates_df = materialise(
        _merge(bins_df, group_cols).selectExpr(
            *group_cols,
            "positives",
            "negatives",
            _AUC,
            f"doubt <= {double(tolerance)} * positives * negatives AS certain",
        )
    )
    accepted_df = estimates_df.filter("certain").drop("certain")
    fallback_df = estimates_df.filter("NOT certain")
    if fallback_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        roc_auc(
            scored_df.join(fallback_df, list(group_cols), "left_semi"),
            group_cols,
            False,
        )
    )


def _aggregate_probability_bins(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    rounded: bool,
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each group in stages: a million 1e-9 bins per range, then the thousand ranges."""
    if rounded:
        bins_df = _count_by_bin(
            scored_df,
            group_cols,
            f"bigint({rounded_sort_key('probability')})",
            extra_aggs,
        )
    else:
        bins_df = _count_by_bin(scored_df, group_cols, "probability", extra_aggs)
        bins_df = _coarsen_bins(
            bins_df, group_cols, f"floor(place * {double(SORT_KEY_SCALE)})"
        )
    return _merge(
        _coarsen_bins(bins_df, group_cols, f"place div {_RANGE_WIDTH}"), group_cols
    )


def _count_by_bin(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    bin_expr: str,
    extra_aggs: Sequence[str],
) -> DataFrame:
    """Count positives and negatives per bin (`place`), treating pairs within a bin as ties."""
    label_count_exprs = [
        "count_if(label = 1) AS positives",
        "count_if(label = 0) AS negatives",
    ]
    return (
        scored_df.groupBy(*group_cols, F.expr(f"{bin_expr} AS place"))
        .agg(*to_columns(*label_count_exprs, *extra_aggs))
        .selectExpr("*", "double(positives) * negatives / 2 AS wins")
    )


def _coarsen_bins(
    bins_df: DataFrame, group_cols: Sequence[str], coarse_bin_expr: str
) -> DataFrame:
    merged_df = _merge(
        bins_df.withColumn("wider", F.expr(coarse_bin_expr)), [*group_cols, "wider"]
    )
    return merged_df.withColumnRenamed("wider", "place")


def _merge(bins_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum each group's bins, counting positives as concordant with all negatives in lower bins."""
    lower_bins = (
        Window.partitionBy(*group_cols)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in bins_df.drop(*group_cols, "place").columns
    ]
    return (
        bins_df.withColumn("beaten", F.sum("negatives").over(lower_bins))
        .withColumn("wins", F.expr("wins + double(positives) * coalesce(beaten, 0)"))
        .groupBy(*group_cols)
        .agg(*to_columns(*sum_exprs))
    )
