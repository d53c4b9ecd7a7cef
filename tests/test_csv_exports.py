"""CSV ingestion on small files made up for the test."""

from __future__ import annotations

import base64

from slumpline.sources.csv_exports import read_csv_exports, unreadable_csv_exports


def _file(number: int, name: str, content: bytes | str) -> tuple:
    raw = content.encode() if isinstance(content, str) else content
    return number, "t1", name, base64.b64encode(raw).decode()


def test_each_file_keeps_its_header_order_and_texts(spark):
    files = spark.createDataFrame([
        _file(1, "a.CSV", '﻿Id,Name\r\n007, "x" \r\n\r\n"a,b","two\nlines ""q"""\r\n,\r\n1\r\n1,2,3\r\n'),
        _file(2, "b.csv", "Name,Id\nü,1"),
        _file(3, "only header.csv", "Id,Name\n"), _file(4, "empty.csv", ""), _file(5, "sheet.xlsx", "Id\n1"),
        _file(6, "latin.csv", b"Id\n\xff\xfe"), (7, "t1", "broken.csv", "no base64!"), (8, "t1", "null.csv", None),
    ], "file_id long, tenant string, file_name string, content string")
    rows = {(r.file_id, r.row_num): (r.header, r.cells) for r in read_csv_exports(files).collect()}
    assert rows == {
        (1, 1): (["Id", "Name"], ["007", ' "x" ']), (1, 2): (["Id", "Name"], ["a,b", 'two\nlines "q"']),
        (1, 3): (["Id", "Name"], [None, None]), (1, 4): (["Id", "Name"], ["1", None]), (1, 5): (["Id", "Name"], ["1", "2", "3"]),
        (2, 1): (["Name", "Id"], ["ü", "1"]),
    }
    assert {r.file_id for r in unreadable_csv_exports(files).collect()} == {6, 7}
