"""Compare column functions with plain Python equivalents. Malformed inputs are synthetic."""

import json
import math
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from kerbside.domain import ServiceArea
from kerbside.functions import geo, json_text, money, numbers, times
from tests.builders import at, make_df
from tests.compare import collect_rows


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate the expression for each value of column x and return the results."""
    df = make_df(spark, f"x {data_type}", [{"x": value} for value in values])
    return [row["y"] for row in collect_rows(df.select(expression.alias("y")))]


def strict_instant(text):
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    offset_pattern = r"(Z|[+-]((0\d|1[0-7])(:?[0-5]\d)?|18(:?00)?))?"
    if not re.fullmatch(datetime_pattern + offset_pattern, text.strip(" "), re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def add_typos(rng, text):
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", "", *"0159-+:.TZ \t٣", "+00:00", "UTC"])
        text = text[:position] + replacement + text[position + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_parse_timestamp_is_strict_in_any_session_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    rng = Random(7)
    valid_texts = [
        f"2026-03-08T02:30:15{fraction}{offset}"
        for fraction in ("", ".5", ".123456", ".123456789")
        for offset in ("", "Z", "+00:00", "+05:30", "-0800")
    ]
    texts = [add_typos(rng, text) for text in valid_texts * 400]
    texts += ["12026-3-08T02:30:15Z", "    -2026-2-1T1:1:1Z"]
    texts += ["2026-03-08T02:30:1Z+00:00", "02:30:15"]
    expected = list(map(strict_instant, texts))
    assert 0.3 < expected.count(None) / len(texts) < 0.7
    parsed = evaluate_expression(spark, "string", texts, times.parse_timestamp("x"))
    assert [row for row in zip(texts, parsed, expected) if row[1] != row[2]] == []


def test_parse_date_rejects_invalid_and_incomplete_dates(spark):
    invalid = [
        "2026-02-29",
        "2026-3-1",
        "2026-03",
        "2026-03-01T00",
        "\t2026-03-01",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", [" 2024-02-29 ", *invalid], times.parse_date("x")
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid)


def test_periods_before_the_epoch_round_down(spark):
    timestamps = [at("1969-12-31 23:59:59.999999"), at("1970-01-01 00:00")]
    assert evaluate_expression(
        spark, "timestamp", timestamps, times.period_number("x", times.HOUR)
    ) == [-1, 0]
    assert evaluate_expression(spark, "timestamp", timestamps, times.utc_date("x")) == [
        ts.date() for ts in timestamps
    ]


def test_time_of_day_labels(spark):
    hours = [at(f"{hour:02}:59:59") for hour in range(24)]
    labels = (
        ["night"] * 6 + ["morning_peak"] * 4 + ["midday"] * 6 + ["evening_peak"] * 4
    )
    assert (
        evaluate_expression(spark, "timestamp", hours, times.time_of_day("x"))
        == labels + ["night"] * 4
    )


def test_boundary_points_map_to_north_and_east_zones(spark):
    area = ServiceArea("Lima", -12.05, -77.04)
    east = evaluate_expression(
        spark, "double", [-12.05, -12.06], geo.zone("x", "-77.04D", area)
    )
    west = evaluate_expression(
        spark, "double", [-12.05, -12.06], geo.zone("x", "-77.05D", area)
    )
    assert east + west == [
        "Lima_Northeast",
        "Lima_Southeast",
        "Lima_Northwest",
        "Lima_Southwest",
    ]


def test_distances_along_the_equator(spark):
    km = evaluate_expression(
        spark,
        "double",
        [0.0, 1e-6, 90.0, 180.0],
        geo.great_circle_km("0", "0", "0", "x"),
    )
    assert km == pytest.approx(
        [6371 * math.radians(degrees) for degrees in (0, 1e-6, 90, 180)]
    )


def test_money_functions_match_decimal_arithmetic_exactly(spark):
    rng = Random(3)

    def generate_amount():
        return round(
            rng.uniform(-1, 1) * 10 ** rng.randrange(6), rng.choice([2, 2, 2, 7])
        )

    pairs = [
        {"batch": n % 200, "a": generate_amount(), "b": generate_amount()}
        for n in range(800)
    ]
    df = make_df(spark, "batch int, a double, b double", pairs)
    result_df = df.select("a", "b", money.add("a", "b"), money.subtract("a", "b"))
    for a, b, actual_sum, actual_diff in result_df.collect():
        a, b = Decimal(repr(a)), Decimal(repr(b))
        assert (actual_sum, actual_diff) == (float(a + b), float(a - b))
    for batch, total in df.groupBy("batch").agg(money.total("a")).collect():
        assert total == float(
            sum(Decimal(repr(p["a"])) for p in pairs if p["batch"] == batch)
        )


@pytest.mark.parametrize(
    "amounts, total",
    [
        ([], 0),
        ([None], 0),
        ([1e300, 1e300, 0.1], 2e300),
        ([1e-300], 1e-300),
        ([1e308] * 2, math.inf),
    ],
)
def test_sum_handles_missing_and_extreme_amounts(spark, amounts, total):
    assert evaluate_expression(spark, "double", amounts, money.total("x")) == [total]


@pytest.mark.parametrize("partitions", [1, 4, 7])
def test_large_sums_are_exact_regardless_of_partitioning(spark, partitions):
    for amount in ("400000000.01", "123456789012345.67", "1e-12"):
        df = spark.range(0, 30_000, 1, partitions).selectExpr(f"{amount}D AS x")
        assert df.agg(money.total("x")).first()[0] == float(30_000 * Decimal(amount))
    assert evaluate_expression(
        spark, "double", [1e17, 0.01, -1e17], money.total("x")
    ) == [0.01]


@pytest.mark.parametrize("decimals", [0, 2])
def test_format_fixed_point_uses_exact_binary_value(spark, decimals):
    rng = Random(6)
    values = [
        0.0,
        0.5,
        1.5,
        2.5,
        0.125,
        0.375,
        2.675,
        0.005,
        -0.005,
        0.015,
        1234567.891,
        1e-300,
    ]
    values += [
        2.0**53,
        2.0**63,
        -1e23,
        1.7976931348623157e308,
        2.0**52 + 1,
        123456789012345.67,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(20) for _ in range(300)]
    formatted_col = numbers.format_fixed_point(col("x"), lit(decimals))
    expected = [f"{value:.{decimals}f}" for value in values] + ["+Inf", "-Inf"]
    assert (
        evaluate_expression(
            spark, "double", [*values, math.inf, -math.inf], formatted_col
        )
        == expected
    )


def test_percentages_and_cents_use_decimal_rounding(spark):
    percentages = evaluate_expression(
        spark, "double", [0.7, 0.0007, 0.0], money.percent("0.07D", "x")
    )
    assert percentages == [10, 10000, None]
    amounts = [2.675, -1.005, 1e7]
    assert evaluate_expression(spark, "double", amounts, money.round_to_cents("x")) == [
        2.68,
        -1.01,
        1e7,
    ]
    formatted = evaluate_expression(spark, "double", amounts, money.format_amount("x"))
    assert formatted == ["2.68", "-1.01", "10000000.00"]


def test_parse_number_accepts_only_decimal_numbers(spark):
    texts = ["1.5", " -2e2 ", ".5", "12d", "0x1p3", "1,5", "NaN", ""]
    parsed = evaluate_expression(spark, "string", texts, numbers.parse_number(col("x")))
    assert parsed == [1.5, -200, 0.5] + [None] * 5


def test_parse_object_accepts_only_well_formed_json_objects(spark):
    invalid = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}}',
        '[{"n": 1}]',
        "{'n': 1}",
        "1",
        "",
        None,
    ]
    invalid += [
        '{"n": 1},"x":1',
        'null,"body":{"n": 1}',
        "{},{}",
        '{},{"seal":0}]',
        "{}] x",
        "null",
    ]
    invalid += [
        "{1: 2}",
        '{"n": 01}',
        '{"n": +1}',
        '{"n": 1.}',
        '{"t": "x\\1}',
        '{"t": "x, 1}',
    ]
    texts = ['{"n": [2], "t": 3}', *invalid]
    parsed_col = json_text.parse_object(
        col("x"), {"n": json_text.NUMBER, "t": json_text.ANY_TEXT}
    )
    parsed = evaluate_expression(spark, "string", texts, parsed_col)
    assert parsed == [{"n": None, "t": "3"}] + [None] * len(invalid)


def random_json(rng, depth):
    scalars = [
        None,
        True,
        10.0,
        -3,
        2**70,
        1.5e-7,
        "",
        "ts",
        'a"}],\\',
        "é\n\U0001f695",
    ]
    if depth == 0 or rng.random() < 0.25:
        return rng.choice(scalars)
    values = [random_json(rng, depth - 1) for _ in range(rng.randrange(4))]
    return rng.choice([values, dict(zip(["ts", "b", 'c"'], values))])


def test_drop_fields_preserves_other_non_null_fields(spark):
    rng = Random(5)
    names = ["ts", "level", "tsx", "a", "ü", '"', ""]
    objects = [
        {name: random_json(rng, 9) for name in rng.sample(names, rng.randrange(6))}
        for _ in range(400)
    ]
    objects.append({"trace": 'line "one"\n' * 50_000, "list": [[]] * 20_000})
    dump_options = [
        {},
        {"indent": 1},
        {"separators": (",", ":"), "ensure_ascii": False},
    ]
    texts = [json.dumps(item, **rng.choice(dump_options)) for item in objects]
    texts.append('{"t\\u0073": 1, "a": 2}')
    results = evaluate_expression(
        spark, "string", texts, json_text.drop_fields(col("x"), ["ts", "level"])
    )
    for text, result in zip(texts, results, strict=True):
        fields = json.loads(text).items()
        expected = {
            n: v for n, v in fields if v is not None and n not in ("ts", "level")
        }
        assert json.loads(result) == expected


@pytest.mark.parametrize("depth", [1, 7, 200])
def test_drop_fields_preserves_raw_literals_at_any_depth(spark, depth):
    nested = '{"k":[' * depth + '1.50,"1.50|",{"a":1,"a":2}' + "]}" * depth
    retained_fields = f'"a":10.0,"b":NaN,"c":"NaN","d":"true","e":"[1]","deep":{nested}'
    result_col = json_text.drop_fields(col("x"), ["ts"])
    assert evaluate_expression(
        spark, "string", [f'{{"ts":1,{retained_fields}}}'], result_col
    ) == [f"{{{retained_fields}}}"]
