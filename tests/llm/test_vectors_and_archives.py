"""Near-duplicate vectors against brute force, and archives against the pages they were made from."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest

from lanewatch.llm import vectors, warc


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    x = [*base, *(base[:10] + 0.02 * rng.normal(size=(10, 16))), base[0], base[0] * 3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, []), (502, [0.0] * 16), (503, [float("nan")] * 16),
                                                         (504, [1.0, None] * 8), (505, [1.0])]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert got[70].component_id == got[71].component_id == 0 and not got[70].kept
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(500, 506))
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_no_vectors_pass_through_the_driver(spark):
    rows = [(i, [1.0, float(i % 3)]) for i in range(9)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_every_length_is_compared_with_itself(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(30, 16)))]
    rows += [(100 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(5)]
    rows += [(200, [1e-200, 2e-200, 3e-200]), (201, [1e200, 2e200, 3e200]), (202, [-1.0, -2.0, -3.0]), (300, [5.0]), (301, [7.0])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, x int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(docs).collect()}
    assert [got[100 + i] for i in range(5)] == [(4, 100)] * 5
    assert (got[200], got[201], got[202], got[300], got[301]) == ((1, 200), (1, 200), (0, 202), (1, 300), (1, 300))


def test_links_near_the_threshold_are_found(spark):
    rng = np.random.default_rng(7)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    base = unit(rng.normal(size=(1000, 64)))
    aside = rng.normal(size=base.shape)
    aside = unit(aside - (aside * base).sum(axis=1, keepdims=True) * base)
    cosine = rng.uniform(0.9501, 0.97, size=(1000, 1))
    x = np.vstack([base, cosine * base + np.sqrt(1 - cosine ** 2) * aside])
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(
        spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).collect()}
    brute = (x @ x.T >= 0.95).sum(axis=1) - 1
    assert all(got[i] <= brute[i] for i in got) and sum(got.values()) >= 0.95 * brute.sum()


def test_archives_give_back_the_pages(spark, tmp_path):
    long = "<p>" + "é text " * 50_000
    pages = [(3, "u3", "x" * 200), (1, "u1", "x" * 200), (2, None, "short"), (4, "u4", "short"), (5, "u5", None), (6, "u 6", long)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), **{i: ("response", None) for i in (2, 4, 5, 6)}}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[i].payload is None if i == 3 else bytes(got[i].payload) == data
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(empty, str(tmp_path / "none"))).count() == 0


def test_damaged_archives_are_refused():
    good = warc.record(1, "u", b"body", hashlib.sha256(b"body").hexdigest(), None)
    assert len(list(warc.read_archive(io.BytesIO(gzip.compress(good) * 2)))) == 2
    # Deliberately corrupted: another body, a cut file, a wrong length.
    for bad in (gzip.compress(good.replace(b"body", b"bode")), gzip.compress(good)[:-12], gzip.compress(good[:-3])):
        with pytest.raises(ValueError):
            list(warc.read_archive(io.BytesIO(bad)))


def test_archives_of_other_writers_are_read(spark, tmp_path):
    body = b"<p>text</p>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()

    def record(kind, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", *more, f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n")

    is_http = "Content-Type: application/http; msgtype=response"
    data = [record("warcinfo", b"software: made up\r\n", "Content-Type: application/warc-fields"), record("request", b"GET / HTTP/1.1\r\n\r\n"),
            record("response", http, is_http, "WARC-Target-URI: http://a/", f"WARC-Payload-Digest: sha1:{digest}"),
            record("revisit", http[:-len(body)], is_http, f"WARC-Payload-Digest: sha1:{digest}"), record("metadata", b"", "WARC-Block-Digest: other:x")]
    path = tmp_path / "other.warc.gz"
    path.write_bytes(b"".join(data))
    got = {r.record_type: r for r in warc.read_archives(spark.createDataFrame([(str(path),)], "path string")).collect()}
    assert set(got) == {"warcinfo", "request", "response", "revisit", "metadata"} and {r.page_id for r in got.values()} == {None}
    assert (bytes(got["response"].payload), got["response"].payload_digest) == (body, hashlib.sha256(body).hexdigest())
    assert (got["revisit"].payload, got["revisit"].payload_digest, got["metadata"].payload_bytes) == (None, None, 0)
    with pytest.raises(ValueError):
        wrong = record("response", http + b"!", is_http, f"WARC-Payload-Digest: sha1:{digest}")
        list(warc.read_archive(io.BytesIO(wrong)))
