"""Generic operators against brute-force Python versions on generated inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from lodgeflow.operators.dedup import keep_first, keep_first_where_repeated
from lodgeflow.operators.histogram import equal_width_histogram, histogram_edges
from lodgeflow.operators.keys import dense_rank_in_ranges
from lodgeflow.operators.quantiles import quantile_bounds, selected_quantiles
from lodgeflow.operators.stats import pearson

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), st.integers(-5, 40)), min_size=1, max_size=60),
       ranges=st.integers(1, 6))
def test_dense_rank_in_ranges_equals_global_rank(spark, keys, ranges):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k bigint, i bigint")
    got = {r["i"]: r["key"] for r in dense_rank_in_ranges(df, F.coalesce("k", F.lit(-1)), "key", ranges).collect()}
    values = sorted({-1 if k is None else k for k in keys})
    want = {i: values.index(-1 if k is None else k) + 1 for i, k in enumerate(keys)}
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 10_000)),
                     min_size=1, max_size=50, unique_by=lambda t: t[1]))
def test_keep_first_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, line bigint")
    got = sorted(((r["id"], r["line"]) for r in keep_first(df, ["id"], ["line"]).collect()), key=str)
    pdf = pd.DataFrame(rows, columns=["id", "line"]).sort_values("line").drop_duplicates(subset=["id"], keep="first")
    want = sorted(((None if pd.isna(a) else int(a), int(b)) for a, b in pdf.itertuples(index=False)), key=str)
    assert got == want


def brute_histogram(values, bins=50):
    edges = histogram_edges(min(values), max(values), bins)
    counts = [0] * bins
    for v in values:
        for i in range(bins):
            if edges[i] <= v < edges[i + 1] or (i == bins - 1 and v == edges[bins]):
                counts[i] += 1
                break
    return edges, counts


@SETTINGS
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=80))
def test_histogram_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = sorted((r["bin"], r["lo"], r["hi"], r["count"]) for r in equal_width_histogram(df, ["x"], 50).collect())
    edges, counts = brute_histogram(values)
    assert [g[3] for g in got] == counts
    assert [g[1] for g in got] == edges[:-1] and got[-1][2] == edges[-1]
    assert sum(counts) == len(values)


@SETTINGS
@given(values=st.lists(st.integers(1, 500).map(float), min_size=1, max_size=80))
def test_exact_bounds_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "price double")
    lo, hi, n = quantile_bounds(df, "price", 0.01, 0.99)
    assert n == len(values)
    assert lo == pytest.approx(float(np.percentile(values, 1)))
    assert hi == pytest.approx(float(np.percentile(values, 99)))


def test_pearson_degenerate_cases(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 5), (2, 3, 1), (3, None, 2), (3, 4, 4), (3, 6, 9)],
                               "g int, x bigint, y bigint")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(pearson("x", "y").alias("r")).collect()}
    assert got[1] is None and got[2] is None
    assert got[3] == pytest.approx(float(np.corrcoef([4, 6], [4, 9])[0, 1]))
    assert not any(isinstance(v, float) and math.isnan(v) for v in got.values())


@pytest.mark.parametrize("values", [
    "xxhash64(id) / 7.0",  # every value differs
    "exp(id % 700)",  # a range that equal steps would not divide
    "if(id % 3 = 0, 5, id)",  # one value holds a third of the rows
    "if(id % 50 = 0, null, id % 2)",
    "42",
])
def test_selected_quantiles_equal_percentile(spark, values):
    df = spark.range(20_001).selectExpr(f"cast({values} as double) as v")
    wanted = [0.0, 0.01, 0.3333, 0.5, 0.99, 1.0]
    expected = df.agg(F.percentile("v", wanted)).first()[0]
    assert selected_quantiles(df, "v", wanted, most_held=50) == pytest.approx(expected, rel=1e-12)


def test_bounds_are_the_same_whichever_way_they_are_found(spark):
    df = spark.range(3_000).selectExpr("sqrt(id) as v")
    assert quantile_bounds(df, "v", 0.01, 0.99, most_counters=100) == pytest.approx(quantile_bounds(df, "v", 0.01, 0.99))
    assert selected_quantiles(df.limit(0), "v", [0.5]) is None
    assert quantile_bounds(df.limit(0), "v", 0.01, 0.99) == (None, None, 0)


@pytest.mark.parametrize("most_repeated", [0, 100])
def test_first_rows_where_keys_repeat_equal_those_of_sorting_all(spark, most_repeated):
    rows = [(i % 70 if i % 11 else None, i // 2, f"row {i // 2}") for i in range(100)] + [(7, 0, "row 0")] * 2
    df = spark.createDataFrame(rows, "id long, line long, text string").select("text", "id", "line")
    got = keep_first_where_repeated(df, "id", ["line"], most_repeated)
    assert got.columns == df.columns
    assert sorted(got.select("id", "line").collect(), key=str) == sorted(keep_first(df, ["id"], ["line"]).select("id", "line").collect(), key=str)


def test_rows_with_a_key_of_their_own_stay_where_they_are_read(spark):
    home = spark.range(0, 1000, 1, 4).select("id", F.spark_partition_id().alias("home"))
    got = keep_first_where_repeated(home, "id", ["home"]).select("home", F.spark_partition_id().alias("now")).collect()
    assert len(got) == 1000 and all(r.home == r.now for r in got)
