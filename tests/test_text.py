"""Keyword flags and slugs."""

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions.text import keyword_flags, slugify


@pytest.mark.parametrize("title,expected", [
    ("Metropolitan view", {"near_subway"}),
    ("whirlpool suite", set()),
    ("éwifi", set()),
    ("carpool spot", set()),
    ("Wi-Fi and POOL", {"has_wifi", "has_pool"}),
    ("casa-jardín", {"has_garden"}),
    ("lujo\ttotal", {"is_luxury"}),
    (None, set()),
    ("", set()),
    ("_wifi", set()),
    ("2wifi", set()),
    ("(piscina)", {"has_pool"}),
])
def test_keyword_flags(spark, title, expected):
    df = spark.createDataFrame([(title,)], "name string")
    row = df.select(*keyword_flags(F.col("name"))).first().asDict()
    assert {k for k, v in row.items() if v} == expected
    assert all(v is not None for v in row.values())


@pytest.mark.parametrize("name,expected", [
    (" My API/v2 ", "my-api-v2"),
    ("Año--2025!", "año-2025"),
    ("_-_", "source"),
    ("a__b", "a__b"),
    ("Rates API/v2 ", "rates-api-v2"),
    ("\tTabs\n", "tabs"),
    ("", "source"),
])
def test_slugify(spark, name, expected):
    df = spark.createDataFrame([(name,)], "name string")
    assert df.select(slugify(F.col("name"))).first()[0] == expected
