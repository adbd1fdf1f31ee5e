"""Render human-readable alert messages from templates.

The {value_text} placeholder is replaced with the observed value. Any other {name} is replaced with
the value of that label, or with an empty string if the alert has no such label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    split,
    substr,
    transform,
    when,
    zeroifnull,
)

from kerbside.functions.numbers import format_fixed_point

_DEFAULT_DESCRIPTION = "The observed value is {value_text}."


def _extract_label(name: Column) -> Column:
    """Extract a label's value from `label_set`.

    Values are not escaped, so a comma is only a delimiter when followed by another `name=`.
    """
    prefix = concat(name, lit("="))
    pairs = F.filter(
        split("label_set", r",(?=\w+=)"), lambda pair: pair.startswith(prefix)
    )
    return substr(get(pairs, 0), length(prefix) + 1)


def _render_template(template: Column) -> Column:
    def render_token(token: Column, index: Column) -> Column:
        replacement = when(token == "value_text", col("value_text")).otherwise(
            _extract_label(token)
        )
        return when(index % 2 == 0, token).otherwise(replacement)

    return array_join(transform(split(template, "[{}]"), render_token), "")


def with_messages(alerts: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `value_text`, `summary` and `description` to rows with a rule, labels and a value.

    `texts` has one row of templates per rule (`schemas.ALERT_TEXT`). If a rule has no row, its
    summary defaults to the rule name.
    """
    value_text = format_fixed_point(col("observed"), zeroifnull("decimals"))
    with_templates = alerts.join(texts, "rule_name", "left").withColumn(
        "value_text", value_text
    )
    return with_templates.select(
        *alerts.columns,
        "value_text",
        coalesce(_render_template(col("summary")), "rule_name").alias("summary"),
        _render_template(coalesce("description", lit(_DEFAULT_DESCRIPTION))).alias(
            "description"
        ),
    )
