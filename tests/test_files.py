"""Landing-folder inventory, validation and manifest reconciliation."""

import datetime as dt

import pytest

from helpers import assert_same_rows
from lodgeflow.plans import files, files_sql
from lodgeflow.sources.files import read_landing_folder

FILES_SCHEMA = "path string, content binary, modified_at timestamp_ntz"


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_inventory_and_manifest_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(files.raw_file_inventory(spark, folder), folder, files_sql.RAW_FILE_INVENTORY_SQL)
    assert_same_rows(files.manifest_verify(spark, folder), folder, files_sql.MANIFEST_VERIFY_SQL)


def test_validation_rows(spark):
    t = dt.datetime(2026, 9, 1)
    body = b'{"k": "' + b"v" * 120 + b'"}'
    rows = [
        ("a/empty.json", b"", t), ("a/small.json", b"{}", t), ("a/ok.JSON", body, t),
        ("a/trunc.json", body[:-1] + b" " * 5, t), ("a/_manifest.csv", b"x" * 200, t),
        ("_bookkeeping/ok.csv", b"a,b\n" + b"1,2\n" * 40, t), ("a/bad.csv", b"a,b\n1,2,3\n" + b"1,2\n" * 40, t),
        ("a/notes.txt", b"n" * 120, t), ("a/blob.bin", bytes(range(256)), t),
    ]
    report = {r["path"]: r for r in files.validate_files(spark.createDataFrame(rows, FILES_SCHEMA)).collect()}
    assert "a/_manifest.csv" not in report
    assert report["_bookkeeping/ok.csv"]["valid"] is True
    assert (report["a/empty.json"]["bytes"], report["a/empty.json"]["valid"], report["a/empty.json"]["detail"]) == (0, False, "")
    assert report["a/small.json"]["valid"] is False and report["a/small.json"]["detail"] == ""
    assert report["a/ok.JSON"]["format"] == "json" and report["a/ok.JSON"]["valid"] is True
    assert report["a/trunc.json"]["detail"].startswith("invalid json: ")
    assert report["a/bad.csv"]["detail"].startswith("invalid csv: ")
    assert report["a/notes.txt"]["format"] == "other" and report["a/blob.bin"]["valid"] is True


def test_folder_source_includes_empty_files(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "external").mkdir(parents=True)
    (root / "external" / "doc.json").write_bytes(b'{"a": 1}')
    (root / "empty.csv").write_bytes(b"")
    (root / "_manifest.csv").write_bytes(b"source,type\n")
    got = {r["path"]: len(r["content"]) for r in read_landing_folder(spark, str(root)).collect()}
    assert got == {"external/doc.json": 8, "empty.csv": 0}
    inv = {r["path"] for r in files.inventory(read_landing_folder(spark, str(root))).collect()}
    assert inv == {"external/doc.json", "empty.csv"}
