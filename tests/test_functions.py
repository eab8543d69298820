"""Scalar expressions: season, cohort, stored age, key padding, title case, colour tone,
department clean-up, price rounding and growth percentage."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar.functions import (
    clean_department,
    date_key,
    generation_cohort,
    growth_pct,
    main_tone,
    padded_article_key,
    season,
    stored_age,
    title_case,
    to_price,
    trim_spaces,
    upper_trimmed,
)


def one_column(spark, values, expr, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_season_by_month(spark):
    months = [1, 2, 3, 5, 6, 8, 9, 11, 12]
    assert one_column(spark, months, season, "x int") == [
        "Invierno", "Invierno", "Primavera", "Primavera", "Verano", "Verano", "Otoño", "Otoño", "Invierno"]


def test_cohort_uses_unrounded_age_and_stores_half_even(spark):
    ages = [24.5, 25.0, 25.5, 40.0, 40.5, 41.5, 59.0, 59.5, None]
    cohorts = one_column(spark, ages, generation_cohort, "x double")
    stored = one_column(spark, ages, stored_age, "x double")
    assert cohorts == ["Gen Z", "Millennial", "Millennial", "Millennial", "Gen X", "Gen X", "Gen X", "Boomer", "Boomer"]
    assert stored == [24, 25, 26, 40, 40, 42, 59, 60, None]


def test_article_key_padding_never_truncates(spark):
    ids = [123, 108000001, 1234567890, 12345678901]
    assert one_column(spark, ids, padded_article_key, "x long") == [
        "0000000123", "0108000001", "1234567890", "12345678901"]


def test_title_case_splits_on_any_non_alphanumeric(spark):
    values = ["cap/peaked", "3d PRINT", "men's top", "t-shirt", "", None, "ÉTÉ robe"]
    assert one_column(spark, values, title_case, "x string") == [
        "Cap/Peaked", "3d Print", "Men'S Top", "T-Shirt", "", None, "Été Robe"]


def test_trim_removes_spaces_but_not_tabs(spark):
    values = ["  Lower body ", " upper body\t", None]
    assert one_column(spark, values, trim_spaces, "x string") == ["Lower body", "upper body\t", None]
    assert one_column(spark, values, upper_trimmed, "x string") == ["LOWER BODY", "UPPER BODY\t", None]


def test_main_tone_leading_capitals_or_null(spark):
    values = ["Light Pink", "Off-White", " Black", "2 tone", "Écru", "dark blue", None]
    assert one_column(spark, values, main_tone, "x string") == ["LIGHT", "OFF", None, None, None, "DARK", None]


def test_clean_department_keeps_ascii_alnum_and_whitespace(spark):
    values = ["Denim/Trousers", "Tops & Tees", "Niño 2-8", "Outdoor – Jackets", None]
    assert one_column(spark, values, clean_department, "x string") == [
        "DenimTrousers", "Tops  Tees", "Nio 28", "Outdoor  Jackets", None]


def test_price_rounds_half_away_from_zero(spark):
    values = [0.05083051, 0.0000005, 0.1234565, 2.5e-7, 9999.999999]
    assert one_column(spark, values, to_price, "x double") == [
        Decimal("0.050831"), Decimal("0.000001"), Decimal("0.123457"), Decimal("0.000000"), Decimal("9999.999999")]


def test_price_out_of_range_is_null_only_in_wide_form(spark):
    assert one_column(spark, [12345.678], lambda c: to_price(c, wide=True), "x double") == [Decimal("12345.678000")]


def test_growth_pct(spark):
    rows = [(Decimal("0.050831"), Decimal("0.06")), (Decimal("0.30"), Decimal("0.15")),
            (Decimal("0.15"), Decimal("0.20")), (Decimal("0.04"), Decimal("0.00")), (Decimal("1"), None),
            (Decimal("1.000005"), Decimal("0.6")), (Decimal("-0.00001"), Decimal("0.00003"))]
    df = spark.createDataFrame(rows, "cur decimal(20,6), prev decimal(20,6)")
    got = [r[0] for r in df.select(growth_pct("cur", "prev")).collect()]
    assert got == [Decimal("-15.28"), Decimal("100.00"), Decimal("-25.00"), None, None,
                   Decimal("66.67"), Decimal("-133.33")]


def test_date_key(spark):
    import datetime as dt
    got = one_column(spark, [dt.date(2019, 1, 5), dt.date(2020, 12, 31)], date_key, "x date")
    assert got == [20190105, 20201231]


@pytest.mark.parametrize("expr", [title_case, main_tone, clean_department, padded_article_key])
def test_expressions_stay_in_the_jvm(spark, expr):
    df = spark.createDataFrame([("a",)], "x string").select(expr(F.col("x")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
