"""Streams resume from their checkpoint without double counting, whatever the arrival order."""

import os

import pyarrow.parquet as pq

from helpers import assert_same_rows, rows_of
from lodgeflow.streaming import metrics, metrics_sql


def split_into_files(source: str, target: str, parts: int, reverse: bool = False) -> list[str]:
    """Write the rows of a Parquet file as ``parts`` files, optionally newest rows first."""
    table = pq.read_table(source)
    n = table.num_rows
    idx = list(range(n))[::-1] if reverse else list(range(n))
    table = table.take(idx)
    os.makedirs(target, exist_ok=True)
    names = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = f"{target}/part-{i:03d}.parquet"
        pq.write_table(chunk, name)
        names.append(name)
    return names


def staged_run(spark, fn, source, tmp_path, key):
    """Run a stream on the first half of the files, stop, add the rest, resume, then rerun."""
    staging = str(tmp_path / f"{key}-all")
    feed = str(tmp_path / f"{key}-feed")
    files = split_into_files(source, staging, 6, reverse=True)
    os.makedirs(feed)
    home = str(tmp_path / f"{key}-home")
    for f in files[:3]:
        os.link(f, f"{feed}/{os.path.basename(f)}")
    fn(spark, feed, max_files_per_trigger=1, home=home).collect()
    for f in files[3:]:
        os.link(f, f"{feed}/{os.path.basename(f)}")
    first = rows_of(fn(spark, feed, max_files_per_trigger=2, home=home).collect())
    again = rows_of(fn(spark, feed, home=home).collect())
    assert sorted(first, key=str) == sorted(again, key=str)
    return fn(spark, feed, home=home)


def test_snapshot_metrics_resume(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    df = staged_run(spark, metrics.snapshot_metrics, f"{folder}/listings_raw.parquet", tmp_path, "listings")
    assert_same_rows(df, folder, metrics_sql.SNAPSHOT_METRICS_STREAM_SQL)


def test_fetch_status_resume(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    df = staged_run(spark, metrics.fetch_status, f"{folder}/fetch_attempts.parquet", tmp_path, "attempts")
    assert_same_rows(df, folder, metrics_sql.FETCH_STATUS_STREAM_SQL)


def test_document_landing_resume(spark, data_root, tmp_path):
    import json
    folder = f"{data_root}/odd"
    df = staged_run(spark, metrics.document_landing, f"{folder}/raw_documents.parquet", tmp_path, "docs")
    expected: dict = {}
    for d in pq.read_table(f"{folder}/raw_documents.parquet").to_pylist():
        e = expected.setdefault(d["source"], [0, 0, set(), None])
        e[0] += 1
        try:
            json.loads(d["payload"])
        except ValueError:
            e[1] += 1
        e[2].add(d["file_name"])
        e[3] = d["fetched_at"] if e[3] is None or d["fetched_at"] > e[3] else e[3]
    want = sorted((s, v[0], v[1], len(v[2]), v[3]) for s, v in expected.items())
    assert sorted(rows_of(df.collect())) == sorted(rows_of(want))


def test_stream_queries_on_table_files(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert_same_rows(metrics.snapshot_metrics_stream(spark, folder), folder, metrics_sql.SNAPSHOT_METRICS_STREAM_SQL)
    assert_same_rows(metrics.fetch_status_stream(spark, folder), folder, metrics_sql.FETCH_STATUS_STREAM_SQL)
