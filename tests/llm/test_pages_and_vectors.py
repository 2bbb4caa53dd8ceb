"""The page archive as an exact round trip, and neighbour search against brute force."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import numpy as np

from logwarden.llm import neighbours, warc


def test_archive_round_trip(spark, scratch_dir):
    page = "<p>Füße</p>" * 20
    rows = [(5, "http://a/ b\r\nX: y", page), (2, None, page), (9, "u", page), (3, "u", "short"), (4, "u", "short")]
    rows += [(6, "u", None), (7, "u", ""), (8, "u", "WARC/1.1\r\n\r\n" * 30)]
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/pages")
    got = {int(r["record_id"].split(":")[-1]): r for r in warc.read_archive(spark, scratch_dir + "/pages").collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        body, record = (html or "").encode(), got[page_id]
        assert (record["payload_bytes"], record["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        if page_id in (5, 9):
            assert (record["record_type"], record["refers_to"], record["payload"]) == ("revisit", "urn:page:2", None)
        else:
            assert (record["record_type"], bytes(record["payload"])) == ("response", body)


def test_filters_reach_the_reader_and_payloads_are_skipped(spark, scratch_dir):
    rows = [(i, f"http://host/{i}", "x" * 200) for i in range(5)]
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/pages")
    revisits = warc.read_archive(spark, scratch_dir + "/pages", payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 4
    assert {r["payload"] for r in revisits.collect()} == {None}
    assert revisits.where("target_uri = 'http://host/3'").count() == 1
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.archive_pages(none, scratch_dir + "/none")
    assert warc.read_archive(spark, scratch_dir + "/none").count() == 0


def test_neighbours_against_brute_force(spark, medium_dir):
    vectors = spark.read.parquet(f"{medium_dir}/embeddings.parquet").select("vec_id", "embedding")
    odd = [(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64), (-4, [1.0, None]), (-5, [])]
    everything = vectors.union(spark.createDataFrame(odd, vectors.schema))
    got = neighbours.nearest_neighbours(everything.where("vec_id % 10 = 0"), everything).collect()
    ids, values = zip(*vectors.collect())
    unit = np.array(values, dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    row = {v: i for i, v in enumerate(ids)}
    expected = set()
    for query in (v for v in ids if v % 10 == 0):
        cosine = unit @ unit[row[query]]
        cosine[row[query]] = -2
        expected |= {(query, ids[i]) for i in np.argsort(-cosine)[:5]}
    assert len({(r["query_id"], r["vec_id"]) for r in got} & expected) >= 0.9 * len(expected)
    assert all(abs(r["score"] - unit[row[r["query_id"]]] @ unit[row[r["vec_id"]]]) < 1e-12 for r in got)
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
    assert neighbours.nearest_neighbours(vectors.limit(2), vectors.limit(2)).count() == 2


def _record(kind: str, content_type: str, block: bytes, **headers: str) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in headers.items()]
    head = ["WARC/1.0", f"warc-type: {kind}", f"Content-Type: {content_type}", f"content-length: {len(block)}", *lines]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_tools(spark, scratch_dir):
    # records made up for the test
    page = b"first\n\nsecond paragraph"
    packed = gzip.compress(page)
    http, chunked = "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n"
    records = {
        "resource": _record("resource", "text/plain", page, WARC_Record_ID="<urn:uuid:1>"),
        "chunks": _record("response", http, chunked + b"\r\n5\r\nfirst\r\n12;x=y\r\n" + page[5:] + b"\r\n0\r\n\r\n"),
        "packed chunks": _record(
            "response", http, chunked + b"content-encoding: GZIP\r\n\r\n%x\r\n" % len(packed) + packed + b"\r\n0\r\n\r\n"
        ),
        "joined already": _record("response", http, chunked + b"\r\n" + page),
        "broken": _record("response", http, b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + page),
        "folded": _record("response", http, b"HTTP/1.1 200 OK\r\nA: b\r\n c\r\n\r\n" + page, WARC_Target_URI="http://a\r\n b"),
    }
    Path(scratch_dir, "one.warc").write_bytes(b"".join(records.values()))
    # each record an own gzip member, as crawlers write them
    Path(scratch_dir, "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records.values())))
    rows = warc.read_archive(spark, scratch_dir).collect()
    assert [bytes(r["payload"]) for r in rows] == [page] * 2 * len(records)
    assert sorted({r["record_id"] or "" for r in rows}) == ["", "urn:uuid:1"]
    assert {r["target_uri"] for r in rows} == {None, "http://a b"}
    assert warc.read_archive(spark, scratch_dir).where("record_type = 'resource'").count() == 2
