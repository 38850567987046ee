"""Strict JSON validity, the CSV prefix probe and the per-file checks."""

import pytest

from lodgeflow.functions.validation import file_check, probe_csv_text, probe_json_text


@pytest.mark.parametrize("text,valid,is_object", [
    ('{"a": 1}', True, True),
    ('  [1, 2]\n', True, False),
    ('{"a": NaN, "b": Infinity}', True, True),
    ('{"a": 1, "a": 2}', True, True),
    ('{"a": 1} trailing', False, False),
    ('{"a": ', False, False),
    ('', False, False),
    (None, False, False),
    ('"just text"', True, False),
])
def test_json_probe(text, valid, is_object):
    ok, obj, err, _ = probe_json_text(text)
    assert (ok, obj) == (valid, is_object)
    assert (err is None) == valid


def test_csv_probe():
    header = "a,b,c\n"
    assert probe_csv_text(header + "1,2,3\n4,5\n") is None
    assert probe_csv_text(header + '1,"x, y",3\n"multi\nline",2,3\n') is None
    assert probe_csv_text(header + '1,"say ""hi""",3\n') is None
    assert "expected 3 fields" in probe_csv_text(header + "1,2,3,4\n")
    assert "never closes" in probe_csv_text(header + '1,"open,3\n4,5,6\n')
    rows = "".join(f"{i},{i},{i}\n" for i in range(5))
    assert probe_csv_text(header + rows + "1,2,3,4,5\n") is None
    assert probe_csv_text(header + "\n\n1,2,3\n") is None


@pytest.mark.parametrize("name,content,valid,detail_prefix", [
    ("x.json", b"", False, ""),
    ("x.json", b'{"a": "' + b"x" * 90 + b'"}', False, ""),
    ("x.json", b'{"a": "' + b"x" * 91 + b'"}', True, ""),
    ("x.JSON", b'{"a": "' + b"x" * 200 + b'"} tail', False, "invalid json: "),
    ("x.json", b'{"a": "' + b"x" * 200, False, "invalid json: "),
    ("x.CSV", b"a,b\n" + b"1,2\n" * 40, True, ""),
    ("x.csv", b"a,b\n1,2,3\n" + b"1,2\n" * 40, False, "invalid csv: "),
    ("x.csv", b"a,b\n" + b"1,2\n" * 6 + b"1,2,3\n" * 30, True, ""),
    ("notes.txt", b"n" * 150, True, ""),
])
def test_file_check(name, content, valid, detail_prefix):
    ok, detail = file_check(name, content)
    assert ok == valid
    assert detail.startswith(detail_prefix) and (detail_prefix or detail == "")
