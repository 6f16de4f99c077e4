"""Archive files as other tools read them: one record at a time, by offset."""

from __future__ import annotations

import glob
import gzip
import zlib

from bookpulse.llm import warc


def _by_offset(data: bytes) -> dict[int, bytes]:
    """Offset and content of each gzip member."""
    found, at = {}, 0
    while at < len(data):
        member = zlib.decompressobj(wbits=31)
        found[at] = member.decompress(data[at:])
        assert member.eof
        at = len(data) - len(member.unused_data)
    return found


def test_records_are_read_alone_by_offset(spark, scratch):
    # Made-up pages: three share a payload, and the last two rows repeat an id.
    rows = [(1, "http://h/1", "same"), (2, "http://h/2", "é" * 70_000), (3, "http://h/3", "same"), (4, "http://h/4", "same")]
    rows += [(5, "http://h/5", "twice"), (6, "http://h/6", "twice"), (6, "http://h/6", "twice"), (None, None, "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_archive(pages, f"{scratch}/archive", "2024-01-01T00:00:00Z", captures_per_file=3)
    records = []
    for name in glob.glob(f"{scratch}/archive/part-*"):
        assert name.endswith(".warc.gz")
        with open(name, "rb") as file:
            data = file.read()
        members = _by_offset(data)
        assert len(members) % 3 == 0 and b"".join(members.values()) == gzip.decompress(data)
        ends = [*list(members)[1:], len(data)]
        for (offset, content), end in zip(members.items(), ends, strict=True):
            (record,) = warc.parse_records(data[offset:end])
            headers = dict(line.split(": ", 1) for line in content.split(b"\r\n\r\n")[0].decode().split("\r\n")[1:])
            assert content.endswith(b"\r\n\r\n") and record["record_id"] == headers["WARC-Record-ID"]
            records.append(headers)
    assert len(records) == 3 * len(rows) and len({r["WARC-Record-ID"] for r in records}) == len(records)
    ids = {r["WARC-Target-URI"]: r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"}
    referring = {r["WARC-Target-URI"]: r for r in records if r["WARC-Type"] == "revisit"}
    assert set(referring) == {"http://h/1", "http://h/3", "http://h/5"}
    assert {referring[f"http://h/{i}"]["WARC-Refers-To"] for i in (1, 3)} == {ids["http://h/4"]}
    assert "WARC-Refers-To" not in referring["http://h/5"]
    assert referring["http://h/5"]["WARC-Refers-To-Target-URI"] == "http://h/6"
