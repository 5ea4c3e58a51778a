import base64
import gzip
import hashlib

import pytest

from tripscope.llm.archives import arc_records, convert_archives, warc_date

HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
V1 = b"1 0 crawl\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 crawl\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, records):
    """An invented archive in which header lines have the fields of the version."""
    extra = b"200 - - 0 a.arc " if version == V2 else b""
    out = b"filedesc://a.arc 0.0.0.0 20010101 text/plain %s%d\n%s\n" % (extra, len(version), version)
    for url, date, mime, data in records:
        out += b"%s 192.0.2.1 %s %s %s%d\n%s\n" % (url, date, mime, extra, len(data), data)
    return out


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_round_trip(spark, tmp_path):
    odd = b"line\n\nWARC/1.1\r\n\r\n\r\n\r\nfiledesc://no\n\xff\x00 end"
    one = [(b"http://a/1", b"20010203040506", b"text/html", HTTP + b"same"), (b"http://a/2", b"2001", b"text/html", HTTP + odd)]
    two = [(b"http://a/3", b"20020203040506", b"text/html", HTTP + b"same"), (b"dns:a", b"20020203040506", b"text/dns", b"a 1 IN A"),
           (b"http://a/4", b"20020203040506", b"text/html", HTTP)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/a.arc").write_bytes(arc(V1, one))
    # Compressed archives have one gzip member a record or more.
    packed = arc(V2, two)
    (tmp_path / "arc/b.arc.gz").write_bytes(gzip.compress(packed[:200]) + gzip.compress(packed[200:]))
    rows = {r["url"]: r for r in convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()}
    assert {u: r["type"] for u, r in rows.items()} == {
        "http://a/1": "response", "http://a/2": "response", "http://a/3": "revisit", "dns:a": "resource", "http://a/4": "response"}
    assert rows["http://a/3"]["refers_to"] == "http://a/1" and rows["http://a/3"]["payload_bytes"] == 4
    assert rows["http://a/2"]["payload"] == odd and rows["http://a/2"]["date"] == "2001-01-01T00:00:00Z"
    assert {r["digest"] for r in rows.values()} == {sha1(x) for x in (b"same", odd, b"a 1 IN A", b"")}
    assert len({r["record_id"] for r in rows.values()}) == 5


def test_broken_archives_are_errors():
    whole = arc(V1, [(b"http://a/1", b"20010203040506", b"text/html", b"some content")])
    assert [d for _, _, d in arc_records(whole)] == [b"some content"]
    for broken in (whole[:-6], whole.replace(b"1 0 crawl", b"7 0 crawl"), whole.replace(b"text/html", b"text html"), gzip.compress(whole)[:-20]):
        with pytest.raises((ValueError, EOFError)):
            list(arc_records(broken))


@pytest.mark.parametrize("version", [V1, V2])
def test_urls_may_hold_blanks(version):
    records = [(b"http://a/b c 7.html", b"20010203040506", b"text/html", b"one"), (b"http://a/2", b"2001020304", b"text/html", b"two")]
    assert [(h["url"], h["date"], d) for _, h, d in arc_records(arc(version, records))] == [
        ("http://a/b c 7.html", "20010203040506", b"one"), ("http://a/2", "2001020304", b"two")]


def test_dates():
    assert warc_date("20130105") == "2013-01-05T00:00:00Z"
    assert warc_date("20130105123456") == "2013-01-05T12:34:56Z"
