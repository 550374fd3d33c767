"""Derive metadata records (WAT) and plain-text conversion records (WET) from a web crawl.

Each response is processed independently, so the job needs no shuffle. New record ids are deterministic
hashes of their source, so a retried task writes the same records.
"""

from __future__ import annotations

import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.batches import pieces
from holdfast.llm.markup import Page, parse_html
from holdfast.llm.warc import Message, digest, digest_matches, serialize_record

_DERIVED_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "record_id",
            "warc_type",
            "refers_to",
            "target_uri",
            "warc_date",
            "block_digest",
        ),
        pa.string(),
    )
    | dict.fromkeys(
        ("source_block_digest", "source_payload_digest", "problem"), pa.string()
    )
    | {"content_length": pa.int64(), "record": pa.binary()}
)

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]{1,40})""", re.IGNORECASE)

# A body that decompresses beyond this limit is treated as a decompression bomb.
_MAX_BODY_BYTES = 1 << 28


def derive_records(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for each response in ``record``, plus a ``conversion`` record if it is text.

    Both reference the response's id and copy its URI and date. The metadata record links to the
    conversion through ``WARC-Concurrent-To`` and contains JSON with all of the source's WARC and HTTP
    headers, its digests, and the page's title, meta tags and links. Source digests are passed through
    as declared, or computed if missing.

    ``problem`` is null for a valid source, and otherwise ``truncated``, ``wrong digest`` or
    ``undecodable``. An undecodable body gets no conversion. Null or non-WARC input produces one
    metadata record marked ``malformed``. Other record types are skipped. An empty page produces an
    empty conversion, duplicate rows produce duplicate records, and extra columns are ignored.
    """
    return records.select("record").mapInArrow(
        _derive_batches, from_arrow_schema(_DERIVED_SCHEMA)
    )


def _derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["record"], 1 << 20):
            rows = [
                row
                for source in batch["record"][chunk].to_pylist()
                for row in _build_derived_rows(source or b"")
            ]
            yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)


def _build_derived_rows(raw_record: bytes) -> list[dict]:
    source = Message.parse(raw_record)
    headers = source.headers()
    content_length = source.stated_length()
    is_warc = source.first_line.startswith("WARC/") and content_length is not None
    if is_warc and headers.get("warc-type") != "response":
        return []
    block = source.body[:content_length]
    response = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    page, problem = None, None
    try:
        page = _extract_page(response) if is_warc and response.first_line else None
    except (ValueError, zlib.error):
        problem = "undecodable"
    block_digest = headers.get("warc-block-digest")
    payload_digest = headers.get("warc-payload-digest")
    if not is_warc:
        problem = "malformed"
    elif len(block) < content_length:
        problem = "truncated"
    elif not (
        digest_matches(block_digest, block)
        and digest_matches(payload_digest, response.body)
    ):
        problem = "wrong digest"
    lineage = {
        "refers_to": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "warc_date": headers.get("warc-date"),
        "source_block_digest": block_digest or digest(block),
        "source_payload_digest": payload_digest or digest(response.body),
        "problem": problem,
    }
    conversion = page and _build_derived_record(
        lineage, "conversion", "text/plain; charset=utf-8", page.text
    )
    wat_json = json.dumps(
        {"Envelope": _build_wat_envelope(source, response, page, lineage)},
        ensure_ascii=False,
    )
    metadata = _build_derived_record(
        lineage,
        "metadata",
        "application/json",
        wat_json,
        conversion and conversion["record_id"],
    )
    return [metadata, conversion] if conversion else [metadata]


def _build_derived_record(
    lineage: dict,
    warc_type: str,
    media_type: str,
    content: str,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    block_digest = digest(block)
    record_key = f"{warc_type} {lineage['refers_to']} {lineage['target_uri']} {lineage['source_block_digest']}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": lineage["warc_date"],
        "WARC-Target-URI": lineage["target_uri"],
        "WARC-Refers-To": lineage["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": block_digest,
        "Content-Type": media_type,
    }
    row = {
        "record_id": record_id,
        "warc_type": warc_type,
        "block_digest": block_digest,
        "content_length": len(block),
    }
    return lineage | row | {"record": serialize_record(headers, block)}


def _build_wat_envelope(
    source: Message, response: Message, page: Page | None, lineage: dict
) -> dict:
    """Build a response's metadata envelope using the field names that WAT readers expect."""
    http_metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
        ),
        "Headers": _group_fields_by_name(response.fields),
        "Entity-Length": len(response.body),
        "Entity-Digest": lineage["source_payload_digest"],
    }
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload = {
        "Block-Digest": lineage["source_block_digest"],
        "HTTP-Response-Metadata": http_metadata,
    }
    return {
        "Format": "WARC",
        "WARC-Header-Metadata": _group_fields_by_name(source.fields),
        "Payload-Metadata": payload,
    }


def _group_fields_by_name(fields: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Map each field name to its value, or to a list of values if the field is repeated."""
    values_by_name = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }


def _extract_page(response: Message) -> Page | None:
    """Decode and parse an HTTP response body, or return None if it declares a non-text content type."""
    headers, body = response.headers(), response.body
    media_type = headers.get("content-type", "text/html").lower()
    if "html" not in media_type and not media_type.startswith("text/"):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    if headers.get("content-encoding", "").lower() not in ("", "identity"):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        body = decompressor.decompress(body, _MAX_BODY_BYTES)
        if decompressor.unconsumed_tail:
            raise ValueError("the body is too large")
    charset_match = _CHARSET.search(media_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except LookupError:
        text = body.decode(errors="replace")
    text = text.removeprefix("\ufeff")
    return parse_html(text) if "html" in media_type else Page(text, None, [], [])


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while (size := int(stream.readline().partition(b";")[0].strip() or b"0", 16)) > 0:
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)
