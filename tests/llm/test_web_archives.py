"""Web archives: exact round trips of pages made up for the tests."""

from __future__ import annotations

import base64
import hashlib
from pathlib import Path

import numpy as np
import pytest
import zstandard

from sparkgate.llm import web_archives
from sparkgate.session import new_location

SCHEMA = "page_id long, url string, html string, digest string, size string, refers_to string"


def frame(spark, pages):
    return spark.createDataFrame([(i, url, html, "mine", "mine", "mine") for i, url, html in pages], SCHEMA)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def pages():
    rng = np.random.default_rng(2)
    words = "<p> </p> amber <a href='/x'> birch </a> cedar delta\r\n\r\n é 漢字".split(" ")
    rows = [(i, f"https://example.test/{i}", " ".join(rng.choice(words, 300))) for i in range(300)]
    rows += [(1000 - i, "https://example.test/copy", rows[i % 7][2]) for i in range(50)]
    return rows + [(-5, None, None), (2**63 - 1, "a b\r\nc", ""), (-(2**63), "", "\r\n\r\n"), (2000, "x", "long " * 400_000)]


def test_round_trip_and_revisits(spark):
    rows, folder = pages(), new_location(spark, "archives-test")
    index = web_archives.write_archives(frame(spark, rows).repartition(3), folder)
    found = {r.page_id: r for r in web_archives.read_archives(index, folder).collect()}
    assert set(found) == {i for i, _, _ in rows}
    for i, _, html in rows:
        first = min(j for j, _, other in rows if (other or "") == (html or ""))
        r = found[i]
        assert (r.payload_digest, r.payload_bytes) == (digest(html), len((html or "").encode()))
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload == (None if first != i else (html or "").encode())
    assert found[2**63 - 1].url == "a%20b%0D%0Ac" and found[-5].url is None


def test_archives_are_plain_record_streams_behind_their_dictionary(spark):
    folder = new_location(spark, "archives-test")
    index = web_archives.write_archives(frame(spark, pages()).coalesce(1), folder)
    (archive,) = Path(folder.removeprefix("file:"), "archives").glob("*.warc.zst")
    data = archive.read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    size = int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    stream = reader.stream_reader(data[8 + size :], read_across_frames=True).read()
    assert stream.count(b"WARC/1.1\r\n") == index.count() == len(pages())


def test_small_payloads_can_be_kept_whole(spark):
    folder = new_location(spark, "archives-test")
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")]
    index = web_archives.write_archives(frame(spark, rows), folder, smallest=3)
    found = {r.page_id: r.refers_to for r in web_archives.read_archives(index, folder).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(7, "u", "same"), (7, "u", "same"), (None, "u", "same"), (None, "u", "alone"), (None, "u", "alone"), (8, "u", "same")]
    folder = new_location(spark, "archives-test")
    found = web_archives.read_archives(web_archives.write_archives(frame(spark, rows), folder), folder).collect()
    assert sorted((str(r.page_id), r.payload_bytes, str(r.refers_to)) for r in found) == [
        ("7", 4, "None"), ("7", 4, "None"), ("8", 4, "7"), ("None", 4, "7"), ("None", 5, "None"), ("None", 5, "None"),
    ]
    folder = new_location(spark, "archives-test")
    nothing = web_archives.write_archives(frame(spark, rows).limit(0), folder)
    assert web_archives.read_archives(nothing, folder).count() == 0


def test_damage_is_noticed():
    record = web_archives.warc_record({"WARC-Type": "response"}, b"block")
    assert web_archives.parsed_record(record)[1] == b"block"
    with pytest.raises(ValueError):
        web_archives.parsed_record(record[:-1])


def test_job_returns_one_row_a_page(spark, data_root):
    rows = web_archives.web_archives_job(spark, f"{data_root}/odd").collect()
    source = {r.page_id: r.html for r in web_archives.read_table(spark, f"{data_root}/odd", "pages").collect()}
    assert len(rows) == len(source)
    assert all(r.payload_digest == digest(source[r.page_id]) for r in rows)
