"""Web archives in bundles of independent Zstandard frames with a seek table."""

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.files import open_existing, open_new, task_per_file
from adlens.sources.tables import new_work_dir

#: Bytes of records after which a frame ends.
FRAME_BYTES = 1 << 20
#: Shorter payloads are always written whole.
REVISIT_BYTES = 1000

# The seek table follows the public seekable format of Zstandard: a skippable frame at the
# end of the file with the sizes of all frames, and a footer with their number.
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_SIZES = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


def _record(page_id, url: str | None, payload: bytes, refers_to) -> bytes:
    """One archive record. A revisit has the HTTP header, with the payload's length, and no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Target-URI: " + " ".join((url or "about:blank").split()),
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Appends records to a bundle and returns where each one lies."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.sizes: list[tuple[int, int]] = []
        self.open = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its offset in the frame's content."""
        at = len(self.sizes), len(self.open)
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self._end_frame()
        return at

    def _end_frame(self) -> None:
        frame = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
        self.out.write(frame)
        self.sizes.append((len(frame), len(self.open)))
        self.open.clear()

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = b"".join(_SIZES.pack(*s) for s in self.sizes) + _FOOTER.pack(len(self.sizes), 0, _SEEKABLE)
        self.out.write(_SIZES.pack(_SKIPPABLE, len(table)) + table)
        self.out.close()


def frame_sizes(source) -> list[tuple[int, int]]:
    """The seek table of an open bundle: compressed and plain size of each frame."""
    end = source.seek(0, 2)
    source.seek(end - _FOOTER.size)
    frames, _, magic = _FOOTER.unpack(source.read(_FOOTER.size))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    source.seek(end - _FOOTER.size - frames * _SIZES.size)
    return list(_SIZES.iter_unpack(source.read(frames * _SIZES.size)))


def read_frame(source, sizes: list[tuple[int, int]], frame: int) -> bytes:
    """The content of one frame; no other frame is read."""
    source.seek(sum(s for s, _ in sizes[:frame]))
    return zstandard.ZstdDecompressor().decompress(source.read(sizes[frame][0]), max_output_size=sizes[frame][1])


def parse_record(content: bytes, offset: int) -> tuple[dict[str, str], bytes, bytes, int]:
    """The record at ``offset``: its header, HTTP header and payload, and where the next one begins."""
    body = content.index(b"\r\n\r\n", offset) + 4
    header = dict(line.split(": ", 1) for line in content[offset:body].decode().split("\r\n")[1:] if line)
    end = body + int(header["Content-Length"])
    http, _, payload = content[body:end].partition(b"\r\n\r\n")
    return header, http, payload, end + 4


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write one archive record per page into bundles and return the index of records.

    The index has ``page_id``, ``path``, ``frame`` and ``offset`` (in the frame's
    content). Of pages with equal payloads of at least ``revisit_bytes`` bytes,
    the one with the largest id is written whole, and the others as revisits
    that refer to it. Shorter payloads are always written whole.

    ``folder`` must be reachable by every executor; by default it is a new one in
    the shared work folder. A null payload is empty. Pages without an id are
    written whole. Repeated rows with the largest id are each written whole. An
    empty table gives an empty index.
    """
    folder = folder or new_work_dir(pages.sparkSession, "archives")
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    digest = F.unhex(F.sha1(payload))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        payload.cast("binary").alias("payload"), digest.alias("digest"))
    shared = stored(
        pages.where(F.octet_length(payload) >= revisit_bytes).groupBy(digest.alias("digest"))
        .agg(F.max(id_col).alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "shared-payloads",
    )
    resolved = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("owner") != F.col("page_id"), F.col("owner")).alias("refers_to"))
    id_type = pages.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = path = None
        for batch in batches:
            if bundle is None and batch.num_rows:
                path, out = open_new(folder, ".warc.zst")
                bundle = BundleWriter(out)
            places = [bundle.add(_record(*(x.as_py() for x in row))) for row in zip(*batch.columns)]
            frames, offsets = zip(*places) if places else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([path] * len(places), pa.string()), pa.array(frames, pa.int64()), pa.array(offsets, pa.int64())],
                ["page_id", "path", "frame", "offset"],
            )
        if bundle is not None:
            bundle.close()

    return stored(resolved.mapInArrow(write, f"page_id {id_type}, path string, frame long, offset long"), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read every record of the indexed bundles back from its frame.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (hexadecimal
    SHA-1), both of the full payload, ``record_type``, ``refers_to``, ``url`` and
    ``payload`` (null for revisits). Payloads are checked against their digest.
    """
    id_type = index.schema["page_id"].dataType
    integer = id_type.typeName() in ("long", "integer", "short", "byte")

    def page(uri: str | None):
        text = uri[len("<urn:page:"):-1] if uri else ""
        return None if not text else int(text) if integer else text

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_existing(path) as source:
                    sizes = frame_sizes(source)
                    for frame in range(len(sizes)):
                        content, at, rows = read_frame(source, sizes, frame), 0, []
                        while at < len(content):
                            header, http, payload, at = parse_record(content, at)
                            digest = base64.b32decode(header["WARC-Payload-Digest"].removeprefix("sha1:"))
                            whole = header["WARC-Type"] == "response"
                            if whole and hashlib.sha1(payload).digest() != digest:
                                raise ValueError(f"damaged record {header['WARC-Record-ID']} in {path}")
                            rows.append({
                                "page_id": page(header["WARC-Record-ID"]),
                                "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                                "payload_digest": digest.hex(), "record_type": header["WARC-Type"],
                                "refers_to": page(header.get("WARC-Refers-To")),
                                "url": header["WARC-Target-URI"], "payload": payload if whole else None,
                            })
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    kind = pa.int64() if integer else pa.string()
    arrow = pa.schema([("page_id", kind), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", kind), ("url", pa.string()), ("payload", pa.binary())])
    name = "long" if integer else "string"
    return task_per_file(stored(index.select("path").distinct(), "archive-paths")).mapInArrow(
        read, f"page_id {name}, payload_bytes long, payload_digest string, record_type string, refers_to {name}, url string, payload binary")
