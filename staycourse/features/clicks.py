"""Click features per enrolment.

The click log is first pre-aggregated into summaries, one per enrolment and 64-day block. A summary
holds integer aggregates and a bitmap of active days, so it supports map-side aggregation regardless
of skew and merges exactly. Batch, incremental and streaming jobs all share the same aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.numbers import safe_divide
from staycourse.functions.sql import to_columns, is_in, text
from staycourse.operators.frames import fill_missing
from staycourse.schemas import ENROLMENT_KEY

CLICK_FEATURES = (
    "total_clicks",
    "avg_clicks_per_day",
    "std_clicks",
    "first_access",
    "last_access",
    "days_active",
    "days_since_last_access",
    "engagement_span",
    "engagement_intensity",
)
ACTIVITY_TYPES = (
    "homepage",
    "reading",
    "forum",
    "quiz",
    "video",
    "link",
    "wiki",
    "glossary",
)
ACTIVITY_FEATURES = tuple(f"clicks_{name}" for name in (*ACTIVITY_TYPES, "other"))

# Sum the high and low bits of each square separately to keep the sum exact without overflow.
_SQUARE = "bigint(sum_click) * sum_click"
_LOW_BITS = 31

# Output column -> (aggregate function used to build and merge it, per-row input expression).
_CLICK_AGG_SPECS = {
    "num_counts": ("sum", "int(sum_click IS NOT NULL)"),
    "total_clicks": ("sum", "coalesce(sum_click, 0)"),
    "squares_high": ("sum", f"shiftright({_SQUARE}, {_LOW_BITS})"),
    "squares_low": ("sum", f"({_SQUARE}) & {2**_LOW_BITS - 1}"),
    "first_access": ("min", "date"),
    "last_access": ("max", "date"),
}
CLICK_AGG_EXPRS = [
    f"{agg_fn}({expr}) AS {name}" for name, (agg_fn, expr) in _CLICK_AGG_SPECS.items()
]
_MERGE_AGG_EXPRS = [
    f"{agg_fn}({name}) AS {name}" for name, (agg_fn, _) in _CLICK_AGG_SPECS.items()
]


def click_features(clicks: DataFrame, cutoff_day: int) -> DataFrame:
    """Compute the nine click features for each enrolment key with rows up to the cut-off day."""
    return compute_features_from_summaries(
        summarise_clicks(clicks, cutoff_day), cutoff_day
    )


def summarise_clicks(
    clicks: DataFrame, cutoff_day: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate clicks up to the cut-off day by enrolment, `group_by` and 64-day block.

    Blocks are counted back from the cut-off day, so most enrolments have only one.
    """
    block_expr = f"shiftright({cutoff_day} - bigint(date), 6) AS day_block"
    day_bitmap_expr = "bit_or(shiftleft(1L, date & 63)) AS day_bits"
    return (
        clicks.filter(f"date <= {cutoff_day}")
        .groupBy(*ENROLMENT_KEY, *to_columns(*group_by, block_expr))
        .agg(*to_columns("count(*) AS num_rows", *CLICK_AGG_EXPRS, day_bitmap_expr))
    )


def merge_summaries(summaries: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Merge summaries by enrolment and day block, also summing the columns listed in `sums`."""
    agg_exprs = [
        *_MERGE_AGG_EXPRS,
        "bit_or(day_bits) AS day_bits",
        *(f"sum({c}) AS {c}" for c in sums),
    ]
    return summaries.groupBy(*ENROLMENT_KEY, "day_block").agg(*to_columns(*agg_exprs))


def compute_features_from_summaries(
    summaries: DataFrame,
    cutoff_day: int | str,
    group_by: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute features by enrolment and `group_by`. A group's summaries must cover disjoint days."""
    agg_exprs = [*_MERGE_AGG_EXPRS, "sum(bit_count(day_bits)) AS days_active"]
    return (
        summaries.groupBy(*ENROLMENT_KEY, *group_by)
        .agg(*to_columns(*agg_exprs, *(f"sum({name}) AS {name}" for name in sums)))
        .selectExpr(*ENROLMENT_KEY, *group_by, *click_feature_exprs(cutoff_day), *sums)
    )


def click_feature_exprs(cutoff_day: int | str) -> list[str]:
    """Return expressions deriving the nine features from `CLICK_AGG_EXPRS` and `days_active`.

    Despite its name, `avg_clicks_per_day` is the mean per log row. The mean per active day is
    `engagement_intensity`.
    """
    sum_of_squares = (
        f"(CAST(squares_high AS decimal(20)) * {2**_LOW_BITS} + squares_low)"
    )
    variance_numerator = f"double(num_counts * {sum_of_squares} - CAST(total_clicks AS decimal(20)) * total_clicks)"
    return [
        "total_clicks",
        f"{safe_divide('total_clicks', 'num_counts')} AS avg_clicks_per_day",
        f"sqrt({safe_divide(variance_numerator, 'num_counts * (num_counts - 1D)')}) AS std_clicks",
        "bigint(first_access) AS first_access",
        "bigint(last_access) AS last_access",
        "bigint(days_active) AS days_active",
        f"{cutoff_day} - bigint(last_access) AS days_since_last_access",
        "bigint(last_access) - first_access AS engagement_span",
        f"{safe_divide('total_clicks', 'days_active')} AS engagement_intensity",
    ]


def compute_click_features_as_of(
    clicks: DataFrame, cutoff_days: Sequence[int]
) -> DataFrame:
    """Compute click features as of each `cutoff_day` in a single scan of the log.

    Each row is aggregated once, under the earliest cut-off that includes it. Only the summaries are
    then replicated for the later cut-offs.
    """
    days = sorted(set(cutoff_days))
    first_cutoff = (
        f"CASE {' '.join(f'WHEN date <= {day} THEN {day}' for day in days)} END AS due"
    )
    summaries = explode_cutoff_days(
        summarise_clicks(clicks, days[-1], [first_cutoff]), days
    )
    return compute_features_from_summaries(
        summaries.filter("due <= cutoff_day"), "cutoff_day", ["cutoff_day"]
    )


def build_click_snapshots(
    enrolments: DataFrame, clicks: DataFrame, cutoff_days: Sequence[int]
) -> DataFrame:
    """Build click features for every enrolment and cut-off, zero-filled before its first click."""
    spine = explode_cutoff_days(enrolments.select(*ENROLMENT_KEY), cutoff_days)
    return fill_missing(
        spine.join(
            compute_click_features_as_of(clicks, cutoff_days), spine.columns, "left"
        )
    )


def explode_cutoff_days(df: DataFrame, cutoff_days: Sequence[int]) -> DataFrame:
    """Replicate each row once per distinct `cutoff_day`."""
    days_sql = ", ".join(map(str, sorted(set(cutoff_days))))
    return df.selectExpr("*", f"explode(array({days_sql})) AS cutoff_day")


def with_activity_clicks(
    enrolments: DataFrame, clicks: DataFrame, resources: DataFrame, cutoff_day: int
) -> DataFrame:
    """Add each enrolment's click totals up to the cut-off day, pivoted by activity type."""
    clicks_by_site = (
        clicks.filter(f"date <= {cutoff_day}")
        .groupBy(*ENROLMENT_KEY, "id_site")
        .agg(F.expr("sum(sum_click) AS clicks"))
    )
    known_resources = resources.filter(is_in("activity_type", ACTIVITY_TYPES))
    pivot_exprs = [
        f"sum(if(activity_type <=> {type_literal}, clicks, 0)) AS {name}"
        for type_literal, name in zip(
            [*map(text, ACTIVITY_TYPES), "NULL"], ACTIVITY_FEATURES, strict=True
        )
    ]
    clicks_by_activity = (
        clicks_by_site.join(
            known_resources.select("id_site", "activity_type"), "id_site", "left"
        )
        .groupBy(*ENROLMENT_KEY)
        .agg(*to_columns(*pivot_exprs))
    )
    return enrolments.join(clicks_by_activity, ENROLMENT_KEY, "left").fillna(
        0, list(ACTIVITY_FEATURES)
    )
