"""Detect fuel claims far above the fleet's expected cost for the distance driven."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from kerbside.operators.expenses import CLAIM_KEY

# An outlier exceeds the fitted cost by more than this multiple of the RMSE, and by more than a cent.
OUTLIER_RESIDUALS = 3
MIN_EXCESS = 0.01


def flag_outliers(claims: DataFrame) -> DataFrame:
    """Return current claims with a positive distance, with expected fuel cost and an outlier flag.

    Fits a least-squares regression of fuel cost on distance. The coefficients and the RMSE are both
    derived from moments computed in a single pass.
    """
    fuel = col("fuel_cost")
    distance = col("distance_covered")
    eligible_claims = claims.filter(distance > 0).select(*CLAIM_KEY, distance, fuel)

    covariance = covar_pop(fuel, distance)
    distances_differ = F.min(distance) < F.max(distance)
    slope = zeroifnull(
        when(distances_differ, try_divide(covariance, var_pop(distance)))
    )
    regression = eligible_claims.agg(
        struct(
            slope.alias("slope"),
            (avg(fuel) - slope * avg(distance)).alias("intercept"),
            sqrt(greatest(var_pop(fuel) - slope * covariance, lit(0.0))).alias(
                "residual"
            ),
        )
    )

    expected = col("line.intercept") + col("line.slope") * distance
    threshold = greatest(OUTLIER_RESIDUALS * col("line.residual"), lit(MIN_EXCESS))
    return eligible_claims.withColumn("line", regression.scalar()).select(
        *eligible_claims.columns,
        expected.alias("expected_fuel_cost"),
        (fuel - expected > threshold).alias("outlier"),
    )
