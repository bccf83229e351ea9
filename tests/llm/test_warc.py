"""Pages round-trip losslessly through WARC files, which are readable without this library."""

import base64
import hashlib
import struct
from types import SimpleNamespace

import pyarrow as pa
import pytest
import zstandard

from billsift.llm import warc
from billsift.llm.warc import ArchiveSettings, read_warc, write_warc
from billsift.llm.warc_format import parse_archive
from tests.compare import to_sorted_tuples
from tests.llm.corpora import make_df, random_text, with_conflicting_columns

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
WARC_DATE = "2026-01-31T12:00:00Z"


def make_pages():
    def make_html(seed):
        return f"<html><nav>{random_text('menu', 150)}</nav><p>{random_text(seed, 40)}</p></html>"

    pages = [
        (n, f"https://example.com/{n}", make_html(n) if n % 3 else make_html("common"))
        for n in range(120)
    ]
    # Synthetic payload that looks like a WARC record.
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né\U0001f600\x00"
    edge_cases = [
        (200, None, None),
        (201, "", ""),
        (202, "https://example.com/a b\r\nX: é", warc_like_payload),
    ]
    return [
        *pages,
        *edge_cases,
        (203, "u", "long" * 800_000),
        (204, "u", "x"),
        (204, "u", "x"),
        (None, "v", "x"),
    ]


def expected_records(pages, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if canonical_id == page_id or len(payload) < min_bytes:
            yield page_id, "response", None, len(payload), digest, payload
        else:
            yield page_id, "revisit", canonical_id, len(payload), digest, None


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_round_trip_preserves_pages(spark, tmp_path, small_batches, min_bytes):
    pages = make_pages()
    archive_dir = str(tmp_path / "an archive 100%")
    settings = ArchiveSettings(min_revisit_bytes=min_bytes, file_bytes=12_000)
    write_warc(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA)),
        archive_dir,
        WARC_DATE,
        settings,
    )
    records = read_warc(spark, archive_dir)
    assert sorted(to_sorted_tuples(records.drop("url")), key=repr) == sorted(
        expected_records(pages, min_bytes), key=repr
    )
    urls = dict(to_sorted_tuples(records, "page_id", "url"))
    assert (urls[1], urls[200]) == ("https://example.com/1", "about:blank")
    assert urls[202] == "https://example.com/a%20b%0D%0AX:%20%C3%A9"


def test_each_record_is_an_independent_zstd_frame_using_header_dictionary(
    spark, tmp_path
):
    index = write_warc(
        make_df(spark, make_pages()[:120], PAGES_SCHEMA), str(tmp_path), WARC_DATE
    ).collect()
    size_with_dict = size_without_dict = 0
    for entry in index:
        data = (tmp_path / entry.file).read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + dict_size])
        )
        record_frame = data[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(record_frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
            record_frame
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"\r\nPage-ID: {entry.page_id}\r\n".encode() in record
        )
        size_with_dict = size_with_dict + entry.length
        size_without_dict = size_without_dict + len(zstandard.compress(record))
    assert len(index) == 120 and size_with_dict < size_without_dict / 2


@pytest.mark.parametrize("pages", [[], [(1, None, None)]], ids=["none", "one"])
def test_round_trip_with_too_few_pages_to_train_dictionary(spark, tmp_path, pages):
    write_warc(make_df(spark, pages, PAGES_SCHEMA), str(tmp_path / "new"), WARC_DATE)
    assert to_sorted_tuples(
        read_warc(spark, str(tmp_path / "new")).drop("url")
    ) == list(expected_records(pages))


def test_rejects_non_empty_output_dir_and_truncated_file(spark, tmp_path):
    pages = make_df(spark, make_pages()[1:3], PAGES_SCHEMA)
    archive = tmp_path / write_warc(pages, str(tmp_path), WARC_DATE).first().file
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path), WARC_DATE)
    archive.write_bytes(archive.read_bytes()[:-9])
    with archive.open("rb") as file, pytest.raises(
        ValueError, match="ends within a record"
    ):
        list(parse_archive(file))


def test_converts_hadoop_paths_to_arrow_uris(monkeypatch):
    # These paths are placeholders, not real locations.
    monkeypatch.setattr(warc, "FileSystem", SimpleNamespace(from_uri=str))
    assert (
        warc._resolve_filesystem("s3a://example/my pages") == "s3://example/my%20pages"
    )
    assert (
        warc._resolve_filesystem("hdfs://example:8020/100%")
        == "hdfs://example:8020/100%25"
    )
