"""Read WARC archives in parallel blocks, although the format has no sync markers.

A payload may contain bytes that look like a record, so a task that starts mid-file cannot identify
record boundaries. Each task therefore only lists candidate records with their successor offsets.
The real records form the chain that starts at byte 0, which is resolved by pointer jumping: first
within each block and then, in a logarithmic number of joins, across the blocks of all files at once.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.llm.tasks import (
    list_file_blocks,
    open_file,
    ship_library,
    repartition_tasks,
)
from cohortflow.llm.warc_writer import PAGE_URN
from cohortflow.session import Scratch, materialize

BLOCK_BYTES = 8 << 20
BUFFER_BYTES = 256 << 10
RECORD_END = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
MAGIC_BYTES = len(b"WARC/1.1\r\n")
RECORD_SCHEMA = (
    "file string, offset long, length long, headers map<string,string>, block binary"
)


class WarcRecord(NamedTuple):
    """A record's headers keyed by lowercase name, its content block, and the next record's offset."""

    headers: dict[str, str]
    block: bytes
    successor: int


def _parse_headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    if not VERSION_LINE.fullmatch(stream.readline(MAGIC_BYTES)):
        return None
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon or not line.endswith("\r\n"):
            return None
        name = name.lower()
        headers[name] = value.strip(" \t\r\n")
    return headers


def _parse_record(
    stream: io.BufferedIOBase, size: int, with_block: bool
) -> WarcRecord | None:
    headers = _parse_headers(stream)
    length = (headers or {}).get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or stream.tell() + int(length) > size:
        return None
    block = stream.read(int(length) if with_block else 0)
    stream.seek(int(length) - len(block), io.SEEK_CUR)
    return (
        WarcRecord(headers, block, stream.tell())
        if stream.read(4) == RECORD_END
        else None
    )


class ArchiveReader:
    """Reads an archive that is uncompressed or, if named ``*.gz``, has one gzip member per record."""

    def __init__(self, path: str, size: int) -> None:
        self.stream = io.BufferedReader(open_file(path), BUFFER_BYTES)
        self.size = size
        self.compressed = path.endswith(".gz")

    def magic_offsets(self, start: int, length: int) -> list[int]:
        """Return the file offsets of all record magic bytes that begin within a byte range."""
        self.stream.seek(start)
        magic = GZIP_MAGIC if self.compressed else VERSION_LINE
        positions = (
            match.start()
            for match in magic.finditer(self.stream.read(length + MAGIC_BYTES))
        )
        return [start + position for position in positions if position < length]

    def record_at(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Return the record at ``offset``, or ``None`` if there is no complete, well-formed one."""
        self.stream.seek(offset)
        if not self.compressed:
            return _parse_record(self.stream, self.size, with_block)
        decompressor = zlib.decompressobj(wbits=31)
        member = bytearray()
        try:
            while not decompressor.eof and (chunk := self.stream.read(16 << 10)):
                member += decompressor.decompress(chunk)
        except zlib.error:
            return None
        record = _parse_record(io.BytesIO(member), len(member), with_block)
        if not decompressor.eof or record is None or record.successor != len(member):
            return None
        return record._replace(
            successor=self.stream.tell() - len(decompressor.unused_data)
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _find_block_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Follow each candidate's chain to the first offset that is not a candidate in this block."""
    jumps = successors.copy()
    while (is_candidate := np.isin(jumps, offsets)).any():
        jumps[is_candidate] = jumps[np.searchsorted(offsets, jumps[is_candidate])]
    return jumps


def find_candidate_records(blocks: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``(file, offset, successor, jump)`` for every offset that parses as a record."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, size, block in _iter_rows(batches):
            archive = ArchiveReader(path, size)
            with archive.stream:
                links = [
                    (offset, record.successor)
                    for offset in archive.magic_offsets(
                        block * block_bytes, block_bytes
                    )
                    if (record := archive.record_at(offset, with_block=False))
                ]
            offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
            jumps = _find_block_exits(offsets, successors)
            columns = [pa.repeat(path, len(links)), offsets, successors, jumps]
            yield pa.record_batch(
                columns, names=["file", "offset", "successor", "jump"]
            )

    schema = "file string, offset long, successor long, jump long"
    return repartition_tasks(blocks, "file", "block").mapInArrow(scan_blocks, schema)


def _find_block_entry_offsets(
    archives: DataFrame, candidates: DataFrame, max_hops: int, scratch: Scratch
) -> DataFrame:
    """Return each ``(file, offset)`` at which the record chain from byte 0 enters a block.

    Each iteration doubles both the resolved length of the chain and the jump distance.
    """

    def follow_jumps(df: DataFrame, jumps: DataFrame) -> DataFrame:
        next_jumps = jumps.selectExpr("file", "offset AS jump", "jump AS further")
        return df.join(next_jumps, ["file", "jump"]).selectExpr(
            "file", "offset", "further AS jump"
        )

    reached = archives.selectExpr("file", "0L AS offset", "0L AS jump")
    jumps = candidates.select(reached.columns)
    targets = jumps.union(reached).selectExpr("file", "jump AS offset").distinct()
    jumps = jumps.join(targets, ["file", "offset"], "left_semi")
    for iteration in range(max_hops.bit_length()):
        jumps = scratch.keep(follow_jumps(jumps, jumps) if iteration else jumps)
        reached = scratch.keep(reached.union(follow_jumps(reached, jumps)))
    return reached.selectExpr("file", "jump AS offset")


def read_archives(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES, strict: bool = True
) -> DataFrame:
    """Return ``(file, offset, length, headers, block)`` for each WARC record under ``path``.

    A record may span multiple blocks. Empty files yield no rows. A corrupt or truncated record
    fails the read with an error that gives its file and offset. If ``strict`` is false, the rest
    of that file is instead returned as one row with null ``headers`` and ``block``.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_block_records(
        archive: ArchiveReader, path: str, offset: int
    ) -> Iterator[tuple]:
        end = min(archive.size, (offset // block_bytes + 1) * block_bytes)
        while offset < end:
            record = archive.record_at(offset)
            if record is None and strict:
                raise ValueError(f"{path} has no whole WARC record at byte {offset}")
            headers, block, successor = record or (None, None, archive.size)
            yield path, offset, successor - offset, headers, block
            offset = successor

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, offset, size in _iter_rows(batches):
            archive = ArchiveReader(path, size)
            with archive.stream:
                columns = zip(*iter_block_records(archive, path, offset))
            yield pa.record_batch(list(map(list, columns)), schema=arrow_schema)

    ship_library(spark)
    with Scratch() as scratch:
        file_blocks = list_file_blocks(spark, path, block_bytes)
        blocks, metrics = scratch.keep_measured(file_blocks, hops=F.max("block"))
        archives = blocks.where("block = 0").drop("block")
        candidates = scratch.keep(find_candidate_records(blocks, block_bytes))
        entry_offsets = _find_block_entry_offsets(
            archives, candidates, metrics["hops"] or 0, scratch
        )
        start_offsets = materialize(
            entry_offsets.join(archives, "file").where("offset < file_bytes")
        )
    return repartition_tasks(start_offsets, "file", "offset").mapInArrow(
        read_blocks, schema
    )


def extract_captured_pages(records: DataFrame) -> DataFrame:
    """Select the response and revisit records and extract their HTTP payloads.

    A revisit's ``payload`` is null; ``payload_bytes`` and ``payload_digest`` come from the headers
    and describe the full payload. Page ids are null for archives written by other tools.
    """

    def get_header(name: str) -> Column:
        return F.try_element_at("headers", F.lit(name))

    def parse_page_id(name: str) -> Column:
        return F.regexp_extract(get_header(name), f"^<{PAGE_URN}(.*)>$", 1).try_cast(
            "long"
        )

    http_head = F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1)
    body = F.substr("block", F.octet_length("http_head") + len(RECORD_END) + 1)
    content_length = F.regexp_extract(
        "http_head", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    record_type = get_header("warc-type")
    return (
        records.where(record_type.isin("response", "revisit"))
        .withColumn("http_head", http_head)
        .select(
            parse_page_id("warc-record-id").alias("page_id"),
            content_length.alias("payload_bytes"),
            F.substring_index(get_header("warc-payload-digest"), ":", -1).alias(
                "payload_digest"
            ),
            record_type.alias("record_type"),
            parse_page_id("warc-refers-to").alias("refers_to"),
            get_header("warc-target-uri").alias("url"),
            F.when(record_type == "response", body).alias("payload"),
        )
    )
