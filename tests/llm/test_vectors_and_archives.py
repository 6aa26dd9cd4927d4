"""Exact search against brute force, and web archives by exact round trips."""

import hashlib
import random
import zipfile

import numpy as np
from pyarrow import fs

from carecast.llm import web_archive
from carecast.llm.topk import integer_vectors, search
from carecast.llm.web_archive import directory, read_archive, write_archive


def test_search_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=8).tolist() for _ in range(300)]
    vectors += [vectors[0]] * 200 + [[0.0] * 8, None, [], [1.0] * 7 + [float("nan")], [None] + [1.0] * 7, [1.0] * 3]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    ready = integer_vectors(table)
    usable = {i: np.floor(np.float32(v).astype(float) * 256) for i, v in enumerate(vectors[:501])}
    want = []
    for q in range(0, 501, 25):
        ranked = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(ranked, 1)]
    found = search(ready.where("vec_id % 25 = 0"), ready, k=5, pivots=7)
    assert sorted(map(tuple, found.collect())) == want
    twice = ready.where("vec_id % 25 = 0").unionByName(ready.where("vec_id = 50"))
    assert sorted(map(tuple, search(twice, ready, k=5, pivots=7).collect())) == want
    few = ready.where("vec_id < 3")
    assert search(few, few, k=5).count() == 6
    assert search(few.limit(0), few.limit(0)).count() == 0


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_give_back_every_page(spark, scratch_dir):
    rng = random.Random(2)
    long = "é" + "".join(rng.choice("abc <p>\r\n\r\n") for _ in range(3000))
    rows = [(1, "http://a/1", long), (2, None, None), (3, "http://a/3", "x"), (4, "http://a/\r\n4", long), (5, "", ""), (6, "u", "x")]
    packages = write_archive(pages(spark, rows), scratch_dir)
    got = {r.record_id: r for r in read_archive(packages).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        r, body = got[f"urn:page:{page}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        revisit = page == 1
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:4") if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == body
    assert read_archive(write_archive(pages(spark, []), scratch_dir)).count() == 0


def test_directory_reads_zip64_records(scratch_dir, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = f"{scratch_dir}/wide.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"made for the test"
        for name in ("one", "two", "three"):
            package.writestr(name, f"content of {name}, more than ten bytes")
    with fs.LocalFileSystem().open_input_file(path) as source:
        members = directory(source, source.size())
        for name, (start, length, method) in members.items():
            source.seek(start)
            assert method == 0 and source.read(length).decode() == f"content of {name}, more than ten bytes"
    assert list(members) == ["one", "two", "three"]


def test_spans_split_a_package(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(web_archive, "SPAN_BYTES", 500)
    rows = [{"page_id": i, "url": "u", "html": f"page {i} " * 40, "refers_to": None} for i in range(20)]
    package = web_archive.write_package(iter(rows), scratch_dir, "2025-04-01T00:00:00Z")
    ranges = list(web_archive.spans(package))
    assert len(ranges) > 3
    assert all(a[1] + a[2] == b[1] for a, b in zip(ranges, ranges[1:]))
