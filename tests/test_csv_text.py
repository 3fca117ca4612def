"""Parsing CSV records held as text lines."""

from __future__ import annotations

from beatlens.sources.csv_text import parse_lines

COLUMNS = (("a", "bigint"), ("b", "string"), ("c", "double"))


def test_quotes_headers_and_quarantine(spark):
    # Lines made up for the test, including deliberately broken ones.
    lines = [
        ("f1", 1, "A,B,C"),
        ("f1", 2, '1,"x, y",2.5'),
        ("f1", 3, '2,"say ""hi""",'),
        ("f1", 4, "A,B,C"),
        ("f1", 5, ""),
        ("f1", 6, '3,"open,1.0'),
        ("f1", 7, "4,too,many,fields"),
        ("f1", 8, "x,plain,notanumber"),
        ("f2", 1, "A;B;C"),
        ("f2", 2, "A,B,C"),
        ("f2", 3, "5,,7"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = parse_lines(df, COLUMNS)
    recs = sorted((r.file_name, r.line_no, r.a, r.b, r.c) for r in parsed.records.collect())
    assert recs == [
        ("f1", 2, 1, "x, y", 2.5),
        ("f1", 3, 2, 'say "hi"', None),
        ("f1", 8, None, "plain", None),
        ("f2", 2, None, "B", None),
        ("f2", 3, 5, None, 7.0),
    ]
    bad = sorted((r.file_name, r.line_no) for r in parsed.quarantine.collect())
    assert bad == [("f1", 6), ("f1", 7)]
