"""Write pages as WARC 1.1 archives and recover valid records from a directory of archives."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusbook.llm.common import files
from bonusbook.llm.common.columns import text_digest
from bonusbook.llm.common.tasks import (
    Batches,
    Columns,
    to_column_batches,
    map_partitions,
    materialize,
    text_chunks,
)
from bonusbook.llm.formats.warc_salvage import BLANK_LINE, Gap, Record
from bonusbook.llm.formats.warc_splits import ArchiveSplitter, iter_splits
from bonusbook.plans.sizing import num_output_partitions
from bonusbook.sources.tables import store_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_ENTRY_COLUMN_TYPES = {
    "file": "string",
    "offset": "long",
    "length": "long",
    "problem": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "page_id": "long",
    "url": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _encode_target_uri(page: dict) -> str:
    """Return the page URL, percent-encoding characters that could break a header line."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, payload_digest: str) -> str:
    name = f"{page['page_id']} {payload_digest} {_encode_target_uri(page)}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    """Serialize a page as a response record, or as a revisit if it duplicates ``original``."""
    digest = _sha1(payload)
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + BLANK_LINE
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, so corruption cannot affect other records."""
    compressor = zlib.compressobj(level=5, wbits=31)
    return compressor.compress(record) + compressor.flush()


def _write_archive(batches: Batches, folder: str, date: str) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = files.task_file_name(".warc.gz")
    n_records = 0
    with files.published(folder, file_name) as stream:
        for batch in chain([first_batch], batches):
            for rows, payloads in text_chunks(batch["html"]):
                pages, originals = batch["page"][rows], batch["original"][rows]
                for record_args in zip(
                    pages.to_pylist(), payloads, originals.to_pylist()
                ):
                    stream.write(gzip_member(format_record(*record_args, date)))
            n_records += len(batch)
        n_bytes = stream.tell()
    yield {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest
    ``page_id`` is written as a response and the rest as revisits. Rows tied for that ID are all
    responses, and null IDs sort last. Null HTML is treated as empty, a null URL becomes
    ``about:blank``, and other columns are ignored. Returns a manifest with one row per file,
    which is empty if the input is empty.
    """
    folder = files.create_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = F.coalesce("html", F.lit(""))
    hashed_pages = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        html.alias("html"),
        text_digest(html).alias("digest"),
    )
    first_page = F.min_by(
        "page", F.when(F.col("page.page_id").isNotNull(), F.col("page"))
    )
    duplicate_digests = materialize(
        hashed_pages.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .coalesce(num_output_partitions(pages))
    )
    is_first = F.col("page.page_id").eqNullSafe(F.col("first.page_id"))
    # The right side is materialized, so AQE can split partitions skewed by a common payload.
    pages_to_write = hashed_pages.join(duplicate_digests, "digest", "left").select(
        "page", "html", F.when(~is_first, F.col("first")).alias("original")
    )
    write_partition = partial(_write_archive, folder=folder, date=date)
    return files.write_manifest(
        map_partitions(
            pages_to_write, write_partition, "file string, n_records long, n_bytes long"
        ),
        folder,
    )


def _parse_page_id(text: str | None) -> int | None:
    try:
        return int(text) if -(2**63) <= int(text) < 2**63 else None
    except (TypeError, ValueError):
        return None


def _build_entry(file: str, entry: Record | Gap) -> dict:
    base_row = dict.fromkeys(_ENTRY_COLUMN_TYPES) | {
        "file": file,
        "offset": entry.offset,
        "length": entry.length,
    }
    if isinstance(entry, Gap):
        return base_row | {"problem": entry.problem}
    return base_row | {
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to_record": entry.fields.get("warc-refers-to"),
        "page_id": _parse_page_id(entry.fields.get("page-id")),
        "url": entry.fields.get("warc-target-uri"),
        "payload_bytes": len(entry.payload),
        "payload_digest": _sha1(entry.payload),
        "payload": entry.payload,
    }


def _estimate_entry_bytes(entry: dict) -> int:
    """Estimate a row's in-memory size. Its ``length`` is unsuitable, as it may span an archive."""
    return sum(
        len(value) if isinstance(value, (str, bytes)) else 8 for value in entry.values()
    )


def _scan_splits(batches: Batches, splitting: ArchiveSplitter) -> Iterator[Columns]:
    for split in iter_splits(batches):
        entries = (
            _build_entry(split["file"], entry) for entry in splitting.scan(**split)
        )
        yield from to_column_batches(entries, _estimate_entry_bytes)


def scan_archives(
    spark: SparkSession,
    folder: str,
    max_member_bytes: int = 2**30,
    split_bytes: int = 2**31,
) -> DataFrame:
    """Return all records and gaps from the ``.warc`` and ``.warc.gz`` files in ``folder``.

    Gap rows populate only ``file``, ``offset``, ``length`` and ``problem``; record rows have a
    null ``problem``. Each task reads one file, or about ``split_bytes`` of a larger file, which
    then requires two passes. Splitting does not affect records, but a gap that crosses a split
    boundary is reported in parts.
    """
    splitter = ArchiveSplitter(split_bytes, max_member_bytes)
    listing = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return map_partitions(
        files.repartition_by_file(
            splitter.stretches(listing.withColumnRenamed("path", "file"))
        ),
        partial(_scan_splits, splitting=splitter),
        ", ".join(
            f"{name} {data_type}" for name, data_type in _ENTRY_COLUMN_TYPES.items()
        ),
    )


class SalvageResult(NamedTuple):
    """Recovered records and a log of the unreadable byte ranges."""

    records: DataFrame
    gaps: DataFrame


def salvage_records(entries: DataFrame, output_dir: str) -> SalvageResult:
    """Write the output of ``scan_archives`` to ``entries`` and its gaps to ``quarantine``."""
    stored_entries = store_table(entries, f"{output_dir}/entries")
    is_gap = F.col("problem").isNotNull()
    gaps = stored_entries.filter(is_gap).select("file", "offset", "length", "problem")
    return SalvageResult(
        stored_entries.filter(~is_gap).drop("problem"),
        store_table(gaps, f"{output_dir}/quarantine"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, adding that page ID as ``refers_to``.

    These columns are null if the response is missing. ``records`` is scanned more than once.
    """
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    responses = materialize(
        records.filter(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("response_id"))
        .agg(F.first(F.struct("page_id", *payload_columns)).alias("response"))
        .coalesce(num_output_partitions(records))
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = (
        records.filter(is_revisit)
        .join(responses, F.col("refers_to_record") == F.col("response_id"), "left")
        .withColumns({name: F.col("response")[name] for name in payload_columns})
        .select(*records.columns, F.col("response.page_id").alias("refers_to"))
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)
