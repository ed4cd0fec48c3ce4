"""Tests for WARC archives, using synthetic pages and deliberately corrupted files."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm import corpora
from tests.support import assert_same_rows
from tieout.llm import warc_records
from tieout.llm.queries import archived_pages
from tieout.llm.warc import list_archives, read_archives, write_archives
from tieout.llm.warc_records import encode_record, recover_records

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [corpora.random_text(i, 30 * i).encode() for i in range(5)]
BLOCKS += [
    b"WARC/1.1\r\n\r\n\x1f\x8b\x08 looks like a start",
    random.Random(1).randbytes(30_000),
]


def make_record(block, level):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2025-01-01",
    }
    return encode_record(headers, block, level)


def recover_entries(data):
    """Return the entries recovered from ``data``, asserting that they cover every byte."""
    entries = list(
        recover_records(
            lambda start: (data[i : i + 999] for i in range(start, len(data), 999))
        )
    )
    byte_ranges = list(dict.fromkeys(entry[:2] for entry in entries))
    boundaries = [*(offset for offset, _ in byte_ranges), len(data)]
    assert boundaries == list(
        accumulate((length for _, length in byte_ranges), initial=0)
    )
    return entries


def payloads(entries):
    return [entry.payload for entry in entries if not entry.problem]


def expected_records(pages):
    sorted_pages = sorted(
        pages, key=lambda page: (page[0] is None, page[0], page[1] or "about:blank")
    )
    first_by_html = {page[2] or "": page for page in reversed(sorted_pages)}
    for page in pages:
        payload = (page[2] or "").encode()
        original = first_by_html[page[2] or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page == original else ("revisit", original[0])
        )
        yield page[0], len(payload), digest, *type_and_ref, None


@pytest.mark.parametrize("level", [None, 6])
@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, len(BLOCKS) - 1),
    st.floats(0, 1),
    st.integers(0, 40),
    st.binary(max_size=9),
)
def test_corrupt_record_does_not_affect_other_records(
    level, index, offset_fraction, n_deleted, junk
):
    records = [make_record(block, level) for block in BLOCKS]
    offset = int(offset_fraction * len(records[index]))
    records[index] = (
        records[index][:offset] + junk + records[index][offset + n_deleted :]
    )
    assert payloads(recover_entries(b"".join(records))) in (
        BLOCKS,
        BLOCKS[:index] + BLOCKS[index + 1 :],
    )


@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"WARC/1.1", b"WARC/9.9", "there is no version line"),
        (b"WARC-Date:", b"WARC-Date ", "a header line is not a field"),
        (b"WARC-Type", b"WARC-Kind", "a required field is missing or malformed"),
        (b"Length: 7", b"Length: 99999", "the block does not have the stated length"),
        (b"content\r", b"cOntent\r", "warc-block-digest does not match"),
    ],
)
def test_corrupt_record_reports_byte_range_and_failed_check(old, new, problem):
    valid = make_record(b"content", None)
    corrupt = valid.replace(old, new)
    assert [entry[:3] for entry in recover_entries(valid + corrupt + valid)] == [
        (0, len(valid), None),
        (len(valid), len(corrupt), problem),
        (len(valid + corrupt), len(valid), None),
    ]


@pytest.mark.parametrize("held_bytes", [100, 1 << 20])
def test_recovers_records_from_whole_file_gzip(monkeypatch, held_bytes):
    monkeypatch.setattr(warc_records, "_HELD_MEMBER_BYTES", held_bytes)
    monkeypatch.setattr(warc_records, "_LOOK_BACK_BYTES", held_bytes)
    uncompressed = b"junk" + b"".join(make_record(block, None) for block in BLOCKS)
    entries = recover_entries(
        gzip.compress(b"not a record") + gzip.compress(uncompressed)
    )
    assert payloads(entries) == BLOCKS
    assert entries[1].problem == "there is no version line (4 bytes from 0)"


@pytest.mark.parametrize("held_bytes", [100, 1 << 20])
@pytest.mark.parametrize("appended", [[], BLOCKS], ids=["alone", "with later members"])
def test_recovers_leading_records_from_truncated_gzip_member(
    monkeypatch, held_bytes, appended
):
    monkeypatch.setattr(warc_records, "_HELD_MEMBER_BYTES", held_bytes)
    blocks = [corpora.random_text(i, 400).encode() for i in range(100)]
    member = gzip.compress(b"".join(make_record(block, None) for block in blocks))
    entries = recover_entries(
        member[: len(member) // 2] + b"".join(make_record(b, 6) for b in appended)
    )

    n_recovered = len(payloads(entries)) - len(appended)
    assert n_recovered >= 48
    assert payloads(entries) == blocks[:n_recovered] + appended
    assert any(
        "gzip member" in (entry.problem or "") for entry in entries if entry.offset == 0
    )


def test_gzip_member_with_bad_checksum_yields_each_intact_record_once():
    blocks = [corpora.random_text(i, 3000).encode() for i in range(8)]
    member = gzip.compress(
        b"".join(make_record(block, None) for block in blocks), compresslevel=0
    )
    entries = recover_entries(member.replace(blocks[4][:40], blocks[4][:40].upper()))
    assert payloads(entries) == blocks[:4] + blocks[5:]


def test_archived_pages_lists_every_page(spark, sample_dir):
    pages = corpora.read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_same_rows(archived_pages(spark, sample_dir), expected_records(pages))


def test_edge_case_pages_round_trip(spark, frame, tmp_path):
    url = "http://example.com/"
    pages = [(i, f"{url}{i}", "<p>é</p>\r\n\r\n") for i in range(5, 40)]
    pages += [
        (1, None, None),
        (2, url + "a b\r\nWARC-Type: x", ""),
        (3, url, "語" * 3_000_000),
    ]
    pages += [
        (4, url, "twice"),
        (4, url, "twice"),
        (4, url + "z", "twice"),
        (None, url, "twice"),
    ]
    pages += [(None, url, "WARC/1.1\r\n")]
    extended_df = frame(PAGES_SCHEMA, *pages).selectExpr(
        "*", "1 AS page", "2 AS payload", "3 AS sha"
    )
    extended_df.write.parquet(str(tmp_path / "pages.parquet"))
    archive_dir = str(tmp_path / "archives é")
    assert_same_rows(
        archived_pages(spark, str(tmp_path), archive_dir), expected_records(pages)
    )

    responses = read_archives(list_archives(spark, archive_dir)).filter(
        "headers['warc-type'] = 'response'"
    )
    assert {row.payload.decode() for row in responses.collect()} == {
        page[2] or "" for page in pages
    }


def test_read_archives_recovers_records_from_corrupt_files(spark, frame, tmp_path):
    pages = frame(
        PAGES_SCHEMA,
        *[(i, "http://example.com/", corpora.random_text(i, 99)) for i in range(40)],
    )
    files = write_archives(pages.coalesce(1), str(tmp_path), max_file_bytes=9000)
    assert files.count() > 2 and sum(row.n_records for row in files.collect()) == 40
    target_record = read_archives(files).filter("headers['page-id'] = 17").first()
    path = tmp_path / Path(target_record.path).name
    data = bytearray(path.read_bytes())
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    data[target_record.offset + 100] ^= 0xFF
    path.write_bytes(data)

    entries = read_archives(list_archives(spark, str(tmp_path))).collect()
    assert [row[1:3] for row in entries if row.problem] == [
        (target_record.offset, target_record.length)
    ]
    assert {int(row.headers["page-id"]) for row in entries if row.headers} == set(
        range(40)
    ) - {17}


def test_small_payloads_are_stored_in_full_and_archives_are_not_overwritten(
    frame, tmp_path
):
    pages = frame(
        PAGES_SCHEMA, (1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")
    )
    files = write_archives(pages, str(tmp_path), min_revisit_bytes=3, level=None)
    revisits = read_archives(files).filter("headers['warc-type'] = 'revisit'")
    assert [row.headers["page-id"] for row in revisits.collect()] == ["4"]
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages, str(tmp_path))
