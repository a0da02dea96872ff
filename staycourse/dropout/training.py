"""Feature scaling, class balancing and fitting for one or more models at once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from staycourse.dropout.inputs import NEIGHBOUR_KEY
from staycourse.functions.sql import to_columns
from staycourse.operators.frames import union_all
from staycourse.operators.logistic import LinearModel, LogisticObjective, fit_logistic
from staycourse.operators.oversampling import ClassCounts, generate_smote_rows
from staycourse.operators.scaling import Scaling, fit_scalings
from staycourse.session import materialise, run_concurrently
from staycourse.settings import ModelSettings


def fit_models(
    rows: DataFrame, variants: Mapping[int, ModelSettings]
) -> dict[int, LinearModel]:
    """Fit each numbered variant on the rows whose `models` array contains its number.

    Scaling and class balancing use only a variant's own training rows, which prevents data leakage.
    Variants missing either class are skipped. `rows` is scanned repeatedly, so it should be stored
    or materialised.
    """
    spark = rows.sparkSession
    members = rows.selectExpr("explode(models) AS model", "label", "features")
    scaling_methods = {number: variant.scaling for number, variant in variants.items()}
    sizes, scalings = run_concurrently(
        spark,
        partial(_get_class_sizes, members),
        partial(fit_scalings, members, scaling_methods),
    )
    objectives = {
        number: LogisticObjective(
            scalings[number], variant.c, variant.max_iterations, variant.solver
        )
        for number, variant in variants.items()
        if number in sizes and min(sizes[number]) > 0
    }
    smote_tasks = [
        partial(
            _generate_synthetic_rows,
            rows,
            number,
            variants[number],
            scalings[number],
            sizes[number],
        )
        for number in objectives
        if variants[number].balancing and sizes[number].shortfall
    ]
    original_rows = rows.filter("size(models) > 0").select(
        "models", "label", "features"
    )
    return fit_logistic(
        union_all([original_rows, *run_concurrently(spark, *smote_tasks)]), objectives
    )


def _get_class_sizes(members: DataFrame) -> dict[int, ClassCounts]:
    counts = members.groupBy("model").agg(
        *to_columns("count_if(label = 0)", "count_if(label = 1)")
    )
    return {number: ClassCounts(*sizes) for number, *sizes in counts.collect()}


def _generate_synthetic_rows(
    rows: DataFrame,
    number: int,
    variant: ModelSettings,
    scaling: Scaling,
    sizes: ClassCounts,
) -> DataFrame:
    """Generate synthetic minority-class rows for one variant with SMOTE.

    The neighbour search uses scaled features. Scaling is linear, so the unscaled features can be
    interpolated directly.
    """
    variant_rows = rows.filter(f"array_contains(models, {number})")
    synthetic_rows = generate_smote_rows(
        variant_rows.selectExpr("*", f"{scaling.of('features')} AS vector"),
        NEIGHBOUR_KEY,
        sizes,
        variant.seed,
        variant.neighbours,
        variant.approximate_neighbours,
    )
    return materialise(
        synthetic_rows.selectExpr(f"array({number}) AS models", "label", "features")
    )
