"""The secret scanner on held-out findings. All keys and texts are made up for the test."""

from __future__ import annotations

import hashlib

from viewpulse.llm import secret_scan


def _finding(i):
    value = hashlib.sha1(str(i).encode()).hexdigest()
    return [(value, "src", "token", "=", "end", 1), (value, "src", "commit", "id", "end", 0),
            (f"exampleplaceholder{i:06}", "src", "token", "=", "end", 0)][i % 3]


def test_forest_on_held_out_findings(spark):
    schema = "value string, path string, before2 string, before string, after string, label int"
    train = spark.createDataFrame([_finding(i) for i in range(600)], schema)
    test = spark.createDataFrame([_finding(i) for i in range(600, 900)], schema)
    forest = secret_scan.train(train, ["example", "place", "holder"])
    right = secret_scan.score(test, ["example", "place", "holder"], forest).filter("(probability >= 0.5) = (label = 1)").count()
    assert right >= 290


def test_candidates_of_odd_texts(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    docs = spark.createDataFrame([(1, f'a token = "{key}" b', "s"), (2, None, None), (3, "", "s"), (4, key, None)],
                                 "doc_id long, text string, source string")
    got = {(r.doc_id, r.place, r.value, r.before) for r in secret_scan.candidates(docs).collect()}
    assert got == {(1, 3, key, "="), (4, 0, key, None)}


def test_candidates_inside_code_and_json(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f'api_key="{key}"', f'{{"id":7,"token":"{key}","next":"{key[::-1]}"}}', "my password:hunter2", "db://user:pa55word@host/x",
             'Password = "p@ss!w0rd"', f"export KEY={key}; run", "password hunter2", "a: b = c, the key points", "mail a.b@mail5.example.com"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {(r.doc_id, r.value, r.before2, r.before) for r in secret_scan.candidates(docs).collect()}
    assert got == {(0, key, "api_key", "="), (1, key, "token", ":"), (1, key[::-1], "next", ":"), (2, "hunter2", "password", ":"),
                   (3, "pa55word", "//user", ":"), (4, "p@ss!w0rd", "password", "="), (5, key, "key", "="),
                   (6, "hunter2", None, "password")}
