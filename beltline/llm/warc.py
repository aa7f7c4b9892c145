"""Write web pages to compressed WARC archives and read archives in parallel splits.

Each record is a separate gzip member. A read task is assigned a byte range, finds the first
member in it, and reads the records that start in that range, so an archive of any size can be
read by many tasks. Tasks open files with PyArrow, which must support the path's file system.
"""

import posixpath
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import unquote, urlsplit
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beltline.llm import warc_format
from beltline.llm.texts import slice_by_bytes
from beltline.operators.joins import broadcast_if_small
from beltline.sources import storage

ARCHIVES_SCHEMA = "path string, length long, records long"
RECORDS_SCHEMA = (
    "path string, offset long, record_type string, record_id string, page_id long, url string, "
    "date string, refers_to_record string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary"
)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
BATCH_BYTES = 4 << 20
MAX_BROADCAST_ORIGINALS = 500_000


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``output_dir``.

    The directory must be new or empty. Each task writes one archive, which becomes visible only
    once complete. Returns the ``path``, ``length`` and ``records`` of each archive.

    The payload is the UTF-8 encoded HTML, with no size limit, or empty if the HTML is null.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    highest id gets a response record and the others get revisit records. Rows tied for the
    highest id are all responses, and null ids sort lowest. A null URL is written as
    ``about:blank``, and line breaks in URLs are percent-encoded. Empty input produces no
    archives, and other columns are ignored.
    """
    spark = pages.sparkSession
    storage.make_folder(spark, output_dir)
    if not storage.is_empty_folder(spark, output_dir):
        raise ValueError(f"{output_dir} is not empty")
    output_dir = storage.qualify_path(spark, output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = _iter_pages(batches)
        if not (first_page := next(page_iter, None)):
            return
        filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        fs, directory = _resolve_file_system(output_dir)
        temp_path = f"{directory}/.{filename}.{uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            for record_count, page in enumerate(chain([first_page], page_iter), 1):
                headers, block = _build_record(
                    page, output_dir, f"{filename}#{record_count}", date
                )
                out.write(
                    warc_format.build_gzip_member(headers, block, compression_level)
                )
            length = out.tell()
        fs.move(temp_path, f"{directory}/{filename}")
        archive = {
            "path": f"{output_dir}/{filename}",
            "length": length,
            "records": record_count,
        }
        yield pa.RecordBatch.from_pylist([archive])

    pages_with_originals = _with_original_ids(pages, min_revisit_bytes)
    return storage.materialize(
        pages_with_originals.mapInArrow(write_archive, ARCHIVES_SCHEMA)
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of each ``.warc.gz`` file at or below ``path``."""
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return reader.load(path, "binaryFile").select("path", "length")


def read_warc(
    archives: DataFrame,
    columns: Sequence[str] | None = None,
    split_bytes: int = 32 << 20,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read one row per record from ``archives``, a result of ``list_archives`` or ``write_warc``.

    The output follows ``RECORDS_SCHEMA``. Pass ``columns`` to select a subset and avoid sending
    the rest to Spark. Missing fields are null. The payload of an HTTP message is its body as
    stored. The size and unprefixed base32 SHA-1 digest are computed from the payload, except
    for revisit records, which have no payload and report the original's size and digest.

    The result does not depend on ``split_bytes``. A corrupt gzip member raises an error unless
    ``skip_damaged`` is set, in which case reading resumes at the next valid member. In rare
    cases, that member belongs to a nested archive stored as a payload.
    """
    start_offsets = explode(expr(f"sequence(0L, length - 1, {split_bytes}L)"))
    splits = archives.where("length > 0").select(
        "path", "length", start_offsets.alias("start")
    )
    full_schema = StructType.fromDDL(RECORDS_SCHEMA)
    output_schema = StructType(
        [full_schema[name] for name in columns or full_schema.names]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def read_split(path: str, length: int, start: int) -> Iterator[pa.RecordBatch]:
        fs, fs_path = _resolve_file_system(path)
        with fs.open_input_file(fs_path) as file:
            rows, buffered_bytes = [], 0
            reader = warc_format.RangeReader(file, length, skip_damaged)
            try:
                for record in reader.records(start, min(start + split_bytes, length)):
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += len(record.block) + 512
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            except warc_format.CorruptArchiveError as error:
                raise warc_format.CorruptArchiveError(f"{path}: {error}") from None
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from read_split(**split)

    totals = splits.selectExpr("count(*)", f"sum(least(length - start, {split_bytes}))")
    num_splits, total_bytes = totals.first()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_splits,
        max(parallelism, (total_bytes or 0) // max(split_bytes, BATCH_BYTES)),
    )
    return splits.repartition(max(1, num_partitions)).mapInArrow(
        read_splits, output_schema
    )


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path (an unescaped URI) to a PyArrow file system and a path within it."""
    uri = urlsplit(path)
    if uri.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    # Hadoop uses its connector name, s3a, as the URI scheme for S3.
    scheme = "s3" if uri.scheme == "s3a" else uri.scheme
    fs, base_path = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{uri.netloc}/")
    return fs, posixpath.join(unquote(base_path), path.split("/", 3)[3])


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload`` and, for duplicate payloads, the ``original`` page id."""
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce("html", lit("")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = storage.materialize(
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    originals = broadcast_if_small(originals, MAX_BROADCAST_ORIGINALS)
    return hashed_pages.join(originals, "content", "left").drop("content")


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, keeping the payload as raw UTF-8 bytes."""
    for batch in batches:
        payload = batch["payload"].cast(pa.binary())
        batch = batch.drop_columns(["payload"]).append_column("payload", payload)
        for row_slice in slice_by_bytes(payload):
            yield from batch[row_slice].to_pylist()


def _build_record(
    page: dict, output_dir: str, location: str, date: str
) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page, with page ids in two extension fields.

    A revisited response gets a record id derived from its page id and payload digest, so that
    its revisit records can compute the same id.
    """
    payload = page["payload"]
    original_id = page["original"]
    digest = warc_format.sha1_base32(payload)

    def make_record_id(name: str) -> str:
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{output_dir}/{date}/{name}')}>"

    is_original = original_id is not None and original_id == page["page_id"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(
            f"{original_id}/{digest}" if is_original else location
        ),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if original_id is None or is_original:
        return headers, http_header + payload
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(f"{original_id}/{digest}"),
            "Refers-To-Page-ID": original_id,
        },
        http_header,
    )


def _record_to_row(path: str, record: warc_format.Record) -> dict:
    def parse_long(text: str | None) -> int | None:
        is_valid = (
            text
            and text.removeprefix("-").isdecimal()
            and -(2**63) <= int(text) < 2**63
        )
        return int(text) if is_valid else None

    get_header = record.headers.get
    http_headers = {}
    payload = record.block
    if get_header("content-type", "").startswith("application/http"):
        http_headers, payload = warc_format.split_headers(record.block)
    if get_header("warc-type") == "revisit":
        digest = get_header("warc-payload-digest", "").removeprefix("sha1:") or None
        size = parse_long(http_headers.get("content-length"))
        payload = None
    else:
        digest = warc_format.sha1_base32(payload)
        size = len(payload)
    return {
        "path": path,
        "offset": record.start,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "page_id": parse_long(get_header("page-id")),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to_record": get_header("warc-refers-to"),
        "refers_to": parse_long(get_header("refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }
