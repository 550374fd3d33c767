"""Read, write and parse WARC records (ISO 28500) stored in a binary ``record`` column, and verify digests."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_HEADER_END = re.compile(rb"\n\r?\n")

# Algorithms supported for digest verification.
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Maximum size of a record reassembled from fragments. A larger declared length is treated as invalid.
_MAX_CONTAINER_RECORD_BYTES = 1 << 28


class Message(NamedTuple):
    """A parsed WARC record or HTTP response: start line, header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse arbitrary bytes, unfolding continuation lines and preserving field order, case and duplicates."""
        head, *body = _HEADER_END.split(data, maxsplit=1)
        first_line, *lines = re.sub(
            r"\r?\n[ \t]+", " ", head.decode(errors="replace")
        ).split("\n")
        fields = (line.split(":", 1) for line in lines if ":" in line)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, value in fields],
            b"".join(body),
        )

    def headers(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def stated_length(self) -> int | None:
        """Return the Content-Length, or None if it is missing or invalid."""
        content_length = self.headers().get("content-length", "")
        return (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )


def serialize_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting None-valued fields and the trailing record separator."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest with a ``sha1:`` prefix."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected: str | None, data: bytes) -> bool:
    """Verify data against a Base32 or hex digest. Missing digests and unsupported algorithms pass."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as one row per record, without loading whole files into memory.

    A record containing nested WARC records is reassembled using its Content-Length. If an input split
    of a plain file ends inside such a record, its first part is returned as a truncated record.
    """
    fragments = spark.read.text(path, lineSep=(_BLANK_LINE + _VERSION_PREFIX).decode())
    split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
        "split"
    )
    return fragments.select(split_id, F.col("value").cast("binary")).mapInArrow(
        _reassemble_records, "record binary"
    )


def write_warc(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write one WARC file per partition to a new directory, skipping null records."""
    lines = records.select(F.col("record").cast("string")).dropna()
    lines.write.text(path, "gzip" if compress else "none", _BLANK_LINE.decode())


def _reassemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = bytearray()
    record_size = 0
    buffer_split_id = None
    for batch in batches:
        records = []
        for split_id, fragment in zip(
            batch["split"].to_pylist(), batch["value"].to_pylist()
        ):
            if (
                split_id == buffer_split_id
                and len(buffer) < record_size <= _MAX_CONTAINER_RECORD_BYTES
            ):
                buffer += _BLANK_LINE + _VERSION_PREFIX + fragment
                continue
            records += [bytes(buffer[:record_size])] * bool(buffer)
            buffer = bytearray(_VERSION_PREFIX + fragment.removeprefix(_VERSION_PREFIX))
            buffer_split_id = split_id
            message = Message.parse(buffer)
            content_length = message.stated_length()
            record_size = (
                len(buffer)
                if content_length is None
                else len(buffer) - len(message.body) + content_length
            )
        yield pa.record_batch({"record": pa.array(records, pa.binary())})
    yield pa.record_batch(
        {"record": pa.array([bytes(buffer[:record_size])] * bool(buffer), pa.binary())}
    )
