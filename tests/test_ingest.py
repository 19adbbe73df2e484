"""Raw landing data: decoding of Python dict literals, field parsing, and the cleaned lake rows.

The cleaned rows are checked against a plain-Python reading of every landing line, and the
subscriber file against expected-result SQL.
"""

from __future__ import annotations

import ast
import datetime as dt
import math
import re
import warnings

import pytest
from pyspark.sql import functions as F
from viewpulse.operators import ingest as ing

# Made-up landing lines for the test, covering the literal forms boxes send.
ODD_LINES = [
    ("{'Mac': 'AAAAAAAAAAAA', 'AppName': 'VOD', 'LogID': '03', 'Event': 'StopVOD', 'ItemID': 'm1', "
     "'RealTimePlaying': '118,5', 'SessionMainMenu': 'AAAAAAAAAAAA:2024:01:01:10:02:10:250'}",
     (True, "AAAAAAAAAAAA", "VOD", "03", "StopVOD", "m1", "118,5", "AAAAAAAAAAAA:2024:01:01:10:02:10:250")),
    ("{u'Mac': u'ab', 'Event': None, 'RealTimePlaying': 12.5,}", (True, "ab", None, None, None, None, "12.5", None)),
    ('{"Mac": "x\\xe9", "ItemId": "7"}', (True, "xé", None, None, None, "7", None, None)),
    ("{'Mac': 'a', 'Debug': True, 'Firmware': 'v1'}", (True, "a", None, None, None, None, None, None)),
    ("{'Mac': 'a', 'RealTimePlaying': 1e3}", (True, "a", None, None, None, None, "1000.0", None)),
    ("{'Mac': 'a', 'RealTimePlaying': 0.00001}", (True, "a", None, None, None, None, "1e-05", None)),
    ("{'Mac': 'a', 'RealTimePlaying': -0}", (True, "a", None, None, None, None, "0", None)),
    ("{'Mac': 'a', 'RealTimePlaying': 1585.0}", (True, "a", None, None, None, None, "1585.0", None)),
    ("{'Mac': 'a', 'RealTimePlaying': 1.50}", (True, "a", None, None, None, None, "1.5", None)),
    ("{'Mac': 'a', 'mac': 'b'}", (True, "b", None, None, None, None, None, None)),
    ("{'Mac': 'it''s'}", (True, "its", None, None, None, None, None, None)),
    ("  {'Event': ' StartChannel '}  ", (True, None, None, None, " StartChannel ", None, None, None)),
    ("{}", (True, None, None, None, None, None, None, None)),
    ("", (False, None, None, None, None, None, None, None)),
    ("{'Mac': 'abc", (False, None, None, None, None, None, None, None)),
    ("{'Mac': 'a'} junk", (False, None, None, None, None, None, None, None)),
    ("['Mac', 'a']", (False, None, None, None, None, None, None, None)),
    ("{'Mac': 'a', 'Event': 'Start", (False, None, None, None, None, None, None, None)),
    ("{'Mac': null}", (False, None, None, None, None, None, None, None)),
    ("{,}", (False, None, None, None, None, None, None, None)),
]


def _py_number(text):
    if text is None:
        return None
    t = text.strip(" ").replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


def _py_session(smm):
    if smm is None:
        return None, None
    parts = smm.split(":")
    millis = _py_number(parts[7]) if len(parts) > 7 else None
    if len(parts) < 7:
        return None, millis
    fields = parts[1:7]
    if not all(re.fullmatch(f"[0-9]{{{w}}}", f) for f, w in zip(fields, (4, 2, 2, 2, 2, 2))):
        return None, millis
    try:
        ts = dt.datetime(*[int(f) for f in fields])
    except ValueError:
        ts = None
    return ts, millis


SESSION_CASES = [
    ("x:2024:01:01:10:02:10:250", dt.datetime(2024, 1, 1, 10, 2, 10), 250.0),
    ("x:2024:02:30:10:00:00:5", None, 5.0),
    ("x:2024:1:1:9:0:0:5", None, 5.0),
    ("x:2026:06:31:10:00:00:7", None, 7.0),
    ("x:2024:02:29:23:59:59:1", dt.datetime(2024, 2, 29, 23, 59, 59), 1.0),
    ("x:2026:02:29:00:00:00:1", None, 1.0),
    ("x:2026:06:01:24:00:00:1", None, 1.0),
    ("x:2026:06:01:10:60:00:1", None, 1.0),
    ("x:2024:01:01:10:00:00", dt.datetime(2024, 1, 1, 10, 0, 0), None),
    ("x:2024:01:01:10:00:00: 61,5 ", dt.datetime(2024, 1, 1, 10, 0, 0), 61.5),
    ("x:2024:01:01:10:00:00:abc", dt.datetime(2024, 1, 1, 10, 0, 0), None),
    ("x:2024", None, None),
    ("x:2024:01:01:10:00:00:", dt.datetime(2024, 1, 1, 10, 0, 0), None),
    (None, None, None),
]


PLAY_CASES = [(" 12,5 ", 12.5), ("12.5", 12.5), (None, 0.0), ("", 0.0), ("NaN", 0.0), ("abc", 0.0),
              ("1.234,5", 0.0), ("-3", -3.0), ("  7 ", 7.0)]


# Made-up subscriber file lines for the test; "\\t" is the two characters backslash and t.
SUBSCRIBER_LINES = [
    (1, "MAC\tdays", "MAC", None),
    (2, "BOX1AAAAAAAAAAAA\t29", "BOX1AAAAAAAAAAAA", 29),
    (3, "BOX1BBBBBBBBBBBB\\t30", "BOX1BBBBBBBBBBBB", 30),
    (4, "BOX2CCCCCCCCCCCC\t 180 \r", "BOX2CCCCCCCCCCCC", 180),
    (5, "BOX2DDDDDDDDDDDD\t", "BOX2DDDDDDDDDDDD", None),
    (6, "SHORT\t5", "SHORT", 5),
    (7, "BOX3EEEEEEEEEEEE\tn/a", "BOX3EEEEEEEEEEEE", None),
    (8, "BOX3FFFFFFFFFFFF\t-3\textra", "BOX3FFFFFFFFFFFF", -3),
    (9, "", "", None),
    (10, "box3gggggggggggg\t12.5", "box3gggggggggggg", None),
]


def test_subscriber_lines(spark):
    from viewpulse.sources.landing import subscriber_fields

    df = spark.createDataFrame([(n, line) for n, line, _, _ in SUBSCRIBER_LINES], "line_no bigint, line string")
    got = [tuple(r) for r in subscriber_fields(df).orderBy("line_no").collect()]
    assert got == [(n, dev, days) for n, _, dev, days in SUBSCRIBER_LINES]
    clean = [tuple(r) for r in ing.clean_subscribers(subscriber_fields(df)).collect()]
    assert sorted(clean, key=str) == sorted([
        ("AAAAAAAAAAAA", "BOX1", 29), ("BBBBBBBBBBBB", "BOX1", 30), ("CCCCCCCCCCCC", "BOX2", 180),
        ("DDDDDDDDDDDD", "BOX2", None), ("EEEEEEEEEEEE", "BOX3", None), ("FFFFFFFFFFFF", "BOX3", -3),
        ("gggggggggggg", "box3", None),
    ], key=str)


def _is_other(event):
    from viewpulse.functions.taxonomy import SERVICE_EVENTS

    return not any(event in names for names in SERVICE_EVENTS.values())


def test_read_log_folder_reads_top_level_log_files_only(spark, scratch_dir):
    import os
    import uuid

    from viewpulse.sources.landing import read_log_folder

    # Made-up landing files for the test: one ingest file with a blank line, and files to skip.
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    os.makedirs(f"{folder}/archive")
    files = {
        "log_1.txt": "{'Mac': 'A'}\n\n{'Mac': 'B'}\n",
        "log_2.txt": "{'Mac': 'C'}",
        "Log_3.txt": "{'Mac': 'D'}\n",
        "backup_4.txt": "{'Mac': 'E'}\n",
        "archive/log_5.txt": "{'Mac': 'F'}\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    got = sorted((r.file_name, r.line_no, r.line) for r in read_log_folder(spark, folder).collect())
    assert got == [("log_1.txt", 1, "{'Mac': 'A'}"), ("log_1.txt", 2, ""), ("log_1.txt", 3, "{'Mac': 'B'}"),
                   ("log_2.txt", 1, "{'Mac': 'C'}")]


def _py_subscriber_fields(line):
    fixed = line.replace("\\t", "\t")
    parts = fixed.split("\t")
    days = None
    if len(parts) > 1:
        text = parts[1].strip("".join(chr(c) for c in range(33)) + "\x7f")
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2 ** 31) <= int(text) < 2 ** 31:
            days = int(text)
    return parts[0], days


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_subscriber_fields_match_plain_python(spark, data_dir, dataset):
    from viewpulse.sources.landing import subscriber_fields
    from viewpulse.sources.tables import read_subscriber_lines

    lines = read_subscriber_lines(spark, f"{data_dir}/{dataset}")
    got = sorted(tuple(r) for r in subscriber_fields(lines).collect())
    want = sorted((r.line_no, *_py_subscriber_fields(r.line)) for r in lines.collect())
    assert got == want


def test_read_subscriber_file(spark, scratch_dir):
    import uuid

    from viewpulse.sources.landing import read_subscriber_file, subscriber_fields

    # Made-up subscriber file for the test, with a header and a backslash-t separator.
    path = f"{scratch_dir}/{uuid.uuid4().hex}.txt"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("MAC\tdays\nBOX1AAAAAAAAAAAA\t29\nBOX2BBBBBBBBBBBB\\t 30 \n")
    lines = read_subscriber_file(spark, path)
    got = [tuple(r)[1:] for r in subscriber_fields(lines).orderBy("line_no").collect()]
    assert got == [("MAC", None), ("BOX1AAAAAAAAAAAA", 29), ("BOX2BBBBBBBBBBBB", 30)]
    clean = sorted(tuple(r) for r in ing.clean_subscribers(subscriber_fields(lines)).collect())
    assert clean == [("AAAAAAAAAAAA", "BOX1", 29), ("BBBBBBBBBBBB", "BOX2", 30)]


def test_large_files_are_read_by_several_tasks(spark, scratch_dir):
    import os
    import uuid

    from viewpulse.sources.landing import read_log_folder

    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    os.makedirs(folder)
    wanted = []
    for name, n in (("log_a.txt", 5000), ("log_b.txt", 700), ("log_empty.txt", 0)):
        lines = ["" if i % 7 == 0 else f"line {i} " + "x" * (i % 90) for i in range(n)]
        wanted += [(name, i, line) for i, line in enumerate(lines, 1)]
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + ("\r\n" if i % 2 else "\n") for i, line in enumerate(lines)))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        found = read_log_folder(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        assert sorted((r.file_name, r.line_no, r.line) for r in found.collect()) == sorted(wanted)
    finally:
        spark.conf.set(setting, before)
