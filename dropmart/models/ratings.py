"""On-time rates of hubs and couriers, each adjusted for the other.

The on-time rate is modelled as the overall mean plus a hub effect plus a courier effect, fitted
by ridge regression. Given the hub effects, each courier's effect has a closed form, so couriers can
be eliminated, leaving one equation per hub. That system is solved by conjugate gradients. The
solver's vectors are DataFrame columns, only scalar aggregates are collected to the driver, and the
hub-by-hub matrix is never built.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions.events import is_event_type
from dropmart.functions.measures import has_drop_times, is_on_time
from dropmart.sources.folders import Scratch, materialize

# Convergence threshold for the largest scaled residual of any hub, in percentage points.
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 1_000


def adjusted_on_time_rates(deliveries: DataFrame, damping: float = 10.0) -> DataFrame:
    """Compute the raw and adjusted on-time rate of every hub and courier.

    ``damping`` is the ridge penalty: each member is rated as if it had that many more drops at the
    overall mean.
    """
    pair_stats = materialize(
        deliveries.filter(is_event_type("drop") & has_drop_times())
        .filter("hub_id IS NOT NULL AND courier_id IS NOT NULL")
        .groupBy("hub_id", "courier_id")
        .agg(F.count("*").alias("drops"), (F.sum(is_on_time()) * 100.0).alias("points"))
    )
    mean = pair_stats.selectExpr("sum(points) / sum(drops)").first()[0] or 0.0
    pair_stats = pair_stats.withColumn(
        "surplus", F.col("points") - F.col("drops") * mean
    )
    with_effects = pair_stats.join(_solve_hub_effects(pair_stats, damping), "hub_id")

    def aggregate_rates(kind: str, effect: Column) -> DataFrame:
        group_cols = [
            F.lit(kind).alias("member_kind"),
            F.col(f"{kind}_id").alias("member_id"),
        ]
        return with_effects.groupBy(group_cols).agg(
            F.sum("drops").alias("drops"),
            (F.sum("points") / F.sum("drops")).alias("raw_rate"),
            (effect + mean).alias("adjusted_rate"),
        )

    courier_effect = F.expr("sum(surplus - drops * effect)") / (
        F.sum("drops") + damping
    )
    return aggregate_rates("hub", F.max("effect")).unionByName(
        aggregate_rates("courier", courier_effect)
    )


def _solve_hub_effects(pair_stats: DataFrame, damping: float) -> DataFrame:
    """Solve the normal equations with couriers eliminated, returning ``hub_id`` and ``effect``."""
    # Each courier has at most one row per hub, which bounds the window partition size.
    courier_window = Window.partitionBy("courier_id")
    weight = F.col("drops") / (F.sum("drops").over(courier_window) + damping)

    def remove_courier_effect(value: Column) -> Column:
        """Subtract the part of a hub-courier value that the courier effect explains."""
        return value - weight * F.sum(value).over(courier_window)

    def sum_by_hub(df: DataFrame, **exprs: Column) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in exprs]
        return df.withColumns(exprs).groupBy("hub_id").agg(*sums)

    def matvec(hubs: DataFrame) -> DataFrame:
        joined = pair_stats.join(hubs.select("hub_id", "direction"), "hub_id")
        products = sum_by_hub(
            joined, image=remove_courier_effect(F.expr("drops * direction"))
        )
        regularized = F.col("image") + damping * F.col("direction")
        return hubs.join(products, "hub_id").withColumn("image", regularized)

    system = sum_by_hub(
        pair_stats,
        residual=remove_courier_effect(F.col("surplus")),
        diagonal=F.col("drops") * (1 - weight),
    )
    system = system.withColumn("diagonal", F.col("diagonal") + damping)
    return _solve_conjugate_gradient(system, matvec).select("hub_id", "effect")


def _solve_conjugate_gradient(
    system: DataFrame, matvec: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve a positive definite system with one row per unknown, adding the solution as ``effect``.

    ``system`` holds the matrix ``diagonal`` (the Jacobi preconditioner) and the right-hand side as
    ``residual``. ``matvec`` adds ``image``, the product of the matrix and ``direction``.
    """
    residual, direction, product = map(F.col, ("residual", "direction", "image"))
    scaled_residual = residual / F.col("diagonal")
    state = system.withColumns({"effect": F.lit(0.0), "direction": scaled_residual})
    with Scratch(system.sparkSession) as scratch:
        for _ in range(_MAX_ITERATIONS):
            state = scratch.store(matvec(state))
            error, residual_norm_sq, curvature, cross_term, product_norm_sq = state.agg(
                F.zeroifnull(F.max(F.abs(scaled_residual))),
                *map(
                    F.sum,
                    (
                        scaled_residual * residual,
                        direction * product,
                        scaled_residual * product,
                    ),
                ),
                F.sum(product * product / F.col("diagonal")),
            ).first()
            if error <= _TOLERANCE:
                return scratch.result(state)
            alpha = residual_norm_sq / curvature
            # Derive the next residual's weighted norm from these sums to save a pass per iteration.
            beta = (
                residual_norm_sq - 2 * alpha * cross_term + alpha**2 * product_norm_sq
            ) / residual_norm_sq
            state = (
                state.withColumn("effect", F.col("effect") + alpha * direction)
                .withColumn("residual", residual - alpha * product)
                .withColumn("direction", scaled_residual + beta * direction)
                .drop("image")
            )
    raise ArithmeticError(
        f"The hub effects did not settle within {_MAX_ITERATIONS} steps"
    )
