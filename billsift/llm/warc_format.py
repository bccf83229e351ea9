"""Serialize and parse WARC 1.1 records. A `.warc.zst` file contains a dictionary frame, then one frame per record."""

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Magic number and header layout (magic number, length) of the skippable frame that stores the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER_FORMAT = "<II"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def format_record(capture: dict, date: str) -> bytes:
    """Serialize a capture with `page_id`, `url`, `digest` (SHA-1), `payload_bytes`, `payload` and `original`.

    If `original` references another capture by `page_id` and `url`, the result is a revisit record with no payload.
    """
    original = capture["original"]
    digest = capture["digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else capture["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{_encode_base32(digest)}",
        "WARC-Block-Digest": f"sha1:{_encode_base32(hashlib.sha1(block).digest())}",
        "Page-ID": capture["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of a file."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed)) + compressed
    )


def parse_archive(file: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records from a seekable file. A corrupt record raises an error."""
    decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(file))
    for frame in _iter_frames(file, decompressor):
        stream = io.BytesIO(frame)
        while warc_headers := _parse_headers(stream):
            block = stream.read(int(warc_headers["content-length"]))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(
                    f"record {warc_headers['warc-record-id']} does not end within its frame"
                )
            if warc_headers["warc-type"] in ("response", "revisit"):
                yield _parse_record(warc_headers, io.BytesIO(block))


def _iter_frames(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Yield the decompressed content of each frame. Unlike a stream reader, this detects a truncated file."""
    buffer = b""
    while buffer := buffer or file.read(io.DEFAULT_BUFFER_SIZE):
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := file.read(io.DEFAULT_BUFFER_SIZE)):
                raise ValueError("the archive ends within a record")
            parts.append(frame_decoder.decompress(chunk))
        buffer = frame_decoder.unused_data
        yield b"".join(parts)


def _parse_record(warc_headers: dict[str, str], block: BinaryIO) -> dict:
    """Parse a record. Size and digest are computed from a response's payload, or read from a revisit's headers."""
    http_headers = _parse_headers(block)
    if warc_headers["warc-type"] == "response":
        payload = block.read()
        size = len(payload)
        digest = _encode_base32(hashlib.sha1(payload).digest())
    else:
        payload = None
        size = _get_int_header(http_headers, "content-length")
        digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
    return {
        "page_id": _get_int_header(warc_headers, "page-id"),
        "url": warc_headers["warc-target-uri"],
        "record_type": warc_headers["warc-type"],
        "refers_to": _get_int_header(warc_headers, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    magic, size = struct.unpack(
        FRAME_HEADER_FORMAT, file.read(struct.calcsize(FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return None
    content = file.read(size)
    is_compressed = content.startswith(zstandard.FRAME_HEADER)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(content) if is_compressed else content
    )


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Skip the start line and return the headers up to the next blank line, keyed by lower-case name."""
    stream.readline()
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers


def _get_int_header(headers: dict[str, str], name: str) -> int | None:
    return int(headers[name]) if name in headers else None


def _record_id(capture: dict, digest: bytes, date: str) -> str:
    name = f"{date} {capture['page_id']} {digest.hex()} {capture['url']!r}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
