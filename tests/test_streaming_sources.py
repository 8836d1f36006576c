import json
import os
import tempfile
import uuid

import pytest
from tributary.sources import files


def _tmp():
    return tempfile.mkdtemp(prefix="tributary-test-")


def _post(text, followers=None):
    # Made-up feed posts for the test.
    body = {"id": 1, "text": text}
    if followers is not None:
        body["user"] = {"followers_count": followers}
    return json.dumps(body)


def test_access_log_parsing(spark):
    from tributary.functions.logs import parse_access_log
    df = spark.createDataFrame([('10.0.0.2 - - [29/Nov/2015:03:50:06 +0000] "GET /b HTTP/1.1" 304 -',), ("junk",),
                                ('h.x.y - - [01/Jan/2024:00:00:00 -0300] "GET /a" 200 99999999999',)], "value string")
    rows = parse_access_log(df).collect()
    assert (rows[0].status, rows[0].timestamp, rows[0].content_size, rows[0].host) == (304, "", None, "10.0.0.2")
    assert (rows[1].host, rows[1].status, rows[1].method) == ("", None, "")
    assert (rows[2].timestamp, rows[2].protocol, rows[2].content_size) == ("01/Jan/2024:00:00:00 -0300", "", None)


def test_file_sources(spark):
    base = _tmp()
    path = os.path.join(base, "items.txt")
    with open(path, "wb") as fh:
        fh.write("1|Café (1990)|x\n2|Noël|y\n".encode("latin-1"))
    got = {r.item_id: r.title for r in files.scan_encoded_lookup(spark, path).collect()}
    assert got == {1: "Café (1990)", 2: "Noël"}
    ascii_only = {r.item_id: r.title for r in files.scan_encoded_lookup(spark, path, ascii_only=True).collect()}
    assert ascii_only == {1: "Caf (1990)", 2: "Nol"}
    ws = os.path.join(base, "ws.txt")
    with open(ws, "w") as fh:
        fh.write("1   2\t3\n\n4 5 6\n")
    rows = files.scan_delimited(spark, ws, "a int, b int, c int", sep=None).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3), (4, 5, 6)]
    names = os.path.join(base, "names.txt")
    with open(names, "w") as fh:
        fh.write('1 "Alpha Beta"\n2 unquoted\n9999 "Too big"\n')
    assert [(r.vertex_id, r.name) for r in files.scan_vertex_names(spark, names, max_id=6486).collect()] == [(1, "Alpha Beta")]
    assert files.scan_vertex_names(spark, names).count() > 1
