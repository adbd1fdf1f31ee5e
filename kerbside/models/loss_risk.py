"""Predict a vehicle's daily loss probability with logistic regression on its history."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    tanh,
    try_divide,
    zeroifnull,
)

from kerbside.domain import UNPROFITABLE
from kerbside.journal import BATCH_LOGGER
from kerbside.operators import reports
from kerbside.operators.profitability import VEHICLE_DAY_KEY
from kerbside.operators.sequences import preceding_frame
from kerbside.session import materialize

FEATURES = ["loss_rate", "repair_rate", "headroom", "fuel_share", "is_new"]

# Smooth with two pseudo-observations of a typical day, so one bad day doesn't give a rate of 1.
_PRIOR_DAYS = 2
# Daily earnings net of fuel needed to cover a typical repair.
_USUAL_REPAIR = 100.0
_REGULARIZATION = 1e-3
# Round weights well above the floating-point noise caused by distributed summation order.
_WEIGHT_DECIMALS = 4


def features(vehicle_days: DataFrame) -> DataFrame:
    """Return each vehicle-day's label, with features from that vehicle's earlier days only."""
    history_window = preceding_frame(
        Window.partitionBy("vehicle_id").orderBy("report_date")
    )
    is_loss = reports.has_status(UNPROFITABLE)
    earnings = col("earnings")
    fuel = col("fuel_cost")

    def smoothed_mean(value: Column, prior: float) -> Column:
        total = zeroifnull(F.sum(value.cast("double")).over(history_window))
        return (total + prior * _PRIOR_DAYS) / (
            count(value).over(history_window) + _PRIOR_DAYS
        )

    return vehicle_days.select(
        *VEHICLE_DAY_KEY,
        is_loss.alias("unprofitable"),
        smoothed_mean(is_loss, 0.25).alias("loss_rate"),
        smoothed_mean(col("maintenance_cost") > 0, 0.15).alias("repair_rate"),
        smoothed_mean(tanh((earnings - fuel) / _USUAL_REPAIR), 0.25).alias("headroom"),
        smoothed_mean(try_divide(fuel, earnings + fuel), 0.35).alias("fuel_share"),
        (count("*").over(history_window) == 0).cast("double").alias("is_new"),
    )


def _fit(training: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over the features."""
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        training.withColumn("label", col("unprofitable").cast("double"))
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION, tol=1e-3
    )
    model = regression.fit(examples)
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    terms = (weight * col(name) for weight, name in zip(weights, FEATURES, strict=True))
    return 1 / (1 + exp(-sum(terms, lit(intercept))))


def predict(vehicle_days: DataFrame, split_date: date) -> DataFrame:
    """Train on days before `split_date` and predict a loss `probability` for the remaining rows.

    Logs the holdout mean squared error of the model and of a baseline that always predicts the
    training loss rate. Falls back to that baseline if the training set has only one class.
    """
    examples = materialize(features(vehicle_days))
    label = col("unprofitable").cast("double")
    is_training = col("report_date") < split_date
    training = examples.filter(is_training)
    training_rows, loss_rate = training.agg(count("*"), avg(label)).first()
    baseline = loss_rate if training_rows else 0.5

    probability = (
        _fit(training) if training_rows and 0 < baseline < 1 else lit(baseline)
    )
    scored = examples.filter(~is_training).select(
        *VEHICLE_DAY_KEY, "unprofitable", probability.alias("probability")
    )
    metrics = scored.agg(
        count("*").alias("scored_rows"),
        avg((col("probability") - label) ** 2).alias("squared_error"),
        avg((baseline - label) ** 2).alias("baseline_squared_error"),
    ).first()
    BATCH_LOGGER.info(
        "modelling",
        "loss_risk_evaluated",
        training_rows=training_rows,
        **metrics.asDict(),
    )
    return scored
