"""Web archives: WARC files with a two-level capture index, written and read by the executors.

    records/*.warc.gz   one gzip member per record; duplicate payloads are replaced by revisit records
    index/*.cdx.gz      one line per capture, sorted by reversed-host URL key, in separately compressed blocks;
                        a file's last member is its part of the sparse directory, with one entry per block
    manifest/           a Parquet table of the index files and their key ranges, written last

A lookup binary-searches the directory, range-reads the blocks that may contain its key, and then range-reads the
records. Every task attempt writes to unique file names, and only files reachable from the manifest are part of the
archive, so task retries and aborted jobs cannot corrupt it.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    sha1,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradegrain.llm import warc
from tradegrain.llm.ranges import RangeSlices
from tradegrain.operators.grouping import task_count
from tradegrain.operators.joins import broadcast_if_small
from tradegrain.scratch import materialize, materialize_with_metrics
from tradegrain.sources import files

_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_WRITE_RESULT_SCHEMA = f"page_id long, url string, digest string, revisit boolean, revisited boolean, record {_LOCATION_TYPE}"
_MANIFEST_SCHEMA = f"first_key string, last_key string, directory {_LOCATION_TYPE}"
_CAPTURE_SCHEMA = f"page_id long, url string, digest string, record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
_RECORD_SCHEMA = f"url string, original {_LOCATION_TYPE}, revisitor long, page_id long, record_type string, payload binary"

_BATCH_ROWS = 256
_BATCH_BYTES = 2**22

# Target number of compressed bytes read per task.
_TASK_BYTES = 2**25


@dataclass(frozen=True)
class ArchiveSettings:
    min_revisit_bytes: int = 1000  # smaller payloads are not deduplicated
    compression_level: int = 3
    file_bytes: int = 10**9  # roll over to a new WARC file once this size is reached
    block_lines: int = 1000
    index_file_lines: int = 50_000


def url_key(url: Column | str) -> Column:
    """A sort key that keeps sites together: ``https://www.Example.org/a?z=1&b`` gives ``org,example)/a?b&z=1``.

    Case, scheme, credentials, a leading ``www``, default ports, the fragment and the order of parameters do not
    matter. White space and control characters become ``%20``. Null gives the key of the empty URL.
    """
    pattern = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
    normalized = regexp_replace(
        lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalized, pattern, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        regexp_replace(path, "^/?", ")/"),
        regexp_replace(
            array_join(sort_array(split(query, "&")), "&"), "(?s)^(?=.)", "?"
        ),
    )


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive at ``path``.

    Large payloads are deduplicated: the page with the highest id gets the response record and the others get revisit
    records. Null ids sort first, ties are broken by URL, and duplicate rows produce duplicate records.
    Null html becomes an empty payload, and a null URL is indexed as the empty URL. Payloads are never split across
    records, and a task holds several copies of each in memory. Other columns are ignored, and an empty DataFrame
    produces an empty archive.
    """
    spark = pages.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists; an archive is never overwritten")
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    uri = _resolve_uri(spark, path)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    written = _map_partitions(
        _with_originals(pages, settings),
        partial(_write_records, uri, date, settings),
        _WRITE_RESULT_SCHEMA,
    )
    written, metrics = materialize_with_metrics(
        written.withColumn("key", url_key("url")), rows=count("*")
    )

    responses = (
        written.where("revisited")
        .groupBy("digest")
        .agg(F.min("record").alias("response"))
    )
    resolved = written.join(broadcast_if_small(responses), "digest", "left")
    original = when(col("revisit"), col("response")).alias("original")
    capture = struct("page_id", "url", "digest", "record", original)
    # Salt the key with the record location to spread the captures of a hot URL across several index files.
    range_key = struct("key", xxhash64("record").alias("place"))
    slices = RangeSlices.of(
        written, range_key, lit(1), settings.index_file_lines, metrics["rows"]
    )
    lines = resolved.select(
        "key",
        to_json(capture).alias("capture"),
        slices.number(range_key).alias("slice"),
    )
    lines = lines.repartitionById(slices.count, "slice").sortWithinPartitions(
        "key", "capture"
    )
    _map_partitions(
        lines, partial(_write_index, uri, settings), _MANIFEST_SCHEMA
    ).write.parquet(f"{path}/manifest")


def find_captures(urls: DataFrame, path: str) -> DataFrame:
    """Return one index entry for each capture whose ``url_key`` matches that of any ``url`` in ``urls``.

    ``record`` is the location of the capture, and ``original`` the location of a revisit's payload. A null URL
    matches the empty URL. Other columns are ignored, and an empty DataFrame or archive returns no entries.
    """
    spark = urls.sparkSession
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    # Safe to collect: the manifest has one row per slice, and the number of slices is bounded.
    directories = [row.directory.asDict() for row in sorted(manifest.collect())]
    first = RangeSlices.at(manifest.select("last_key")).number(col("key"))
    last = (
        RangeSlices.at(manifest.select("first_key")).number(col("key"), past_equal=True)
        - 1
    )
    keys = (
        urls.select(url_key("url").alias("key"))
        .distinct()
        .select("key", first.alias("first"), last.alias("last"))
    )
    candidate_files = when(col("first") <= col("last"), sequence("first", "last"))
    requests = keys.select("key", explode(candidate_files).alias("file"))
    requests = requests.repartitionById(
        max(len(directories), 1), "file"
    ).sortWithinPartitions("key")
    matches = _map_partitions(
        requests,
        partial(_search_index, _resolve_uri(spark, path), directories),
        "capture string",
    )
    return matches.select(inline(array(from_json("capture", _CAPTURE_SCHEMA))))


def read_captures(captures: DataFrame, path: str) -> DataFrame:
    """Read the given captures, returning ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``.

    Records are read in storage order, and a second pass reads the originals of the revisits in the same way.
    Duplicate captures are preserved, and empty input returns no rows.
    """
    uri = _resolve_uri(captures.sparkSession, path)
    captures = materialize(captures.select("url", "original", "record"))
    captures = captures.withColumn("revisitor", lit(None).cast("long"))
    responses = _read_in_storage_order(captures.where(isnull("original")), uri)
    responses = responses.select(
        "page_id", "url", "record_type", col("revisitor").alias("refers_to"), "payload"
    )
    revisits = captures.where(isnotnull("original"))
    if revisits.isEmpty():
        return responses
    references = _read_in_storage_order(revisits, uri).select(
        "url", "original", col("page_id").alias("revisitor")
    )
    originals = _read_in_storage_order(
        materialize(references).withColumn("record", col("original")), uri
    )
    return responses.union(
        originals.select("revisitor", "url", lit("revisit"), "page_id", "payload")
    )


def _read_in_storage_order(wanted: DataFrame, uri: str) -> DataFrame:
    """Read records range-partitioned by location, salting by URL and revisit id to spread hot records across tasks."""
    num_tasks = task_count(
        wanted.sparkSession,
        wanted.agg(F.sum("record.length")).first()[0] or 0,
        _TASK_BYTES,
    )
    ordered = wanted.repartitionByRange(
        num_tasks, "record", xxhash64("url", "revisitor")
    ).sortWithinPartitions("record")
    return _map_partitions(ordered, partial(_read_records, uri), _RECORD_SCHEMA)


def _with_originals(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Add the canonical ``response`` to pages with a duplicate payload. Groups by digest rather than by payload."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha1("payload"))
    large_pages = pages.where(F.length("payload") >= settings.min_revisit_bytes)
    response = F.max(struct("page_id", "url")).alias("response")
    digest_groups = large_pages.groupBy("digest").agg(
        response, count("*").alias("pages")
    )
    return pages.join(
        broadcast_if_small(digest_groups.where("pages > 1").drop("pages")),
        "digest",
        "left",
    )


def _write_records(
    uri: str, date: str, settings: ArchiveSettings, pages: Iterator[dict]
) -> Iterator[tuple]:
    store = warc.GzipMemberStore(uri)
    for first_page in pages:
        name = f"records/{uuid.uuid4()}.warc.gz"
        with store.create(name, settings.compression_level) as file:
            file.append(warc.build_warcinfo_record(uri, date, name))
            for page in chain([first_page], pages):
                page_id, url, digest, response = (
                    page["page_id"],
                    page["url"],
                    page["digest"],
                    page["response"],
                )
                is_original = response == {"page_id": page_id, "url": url}
                original = None if is_original else response
                byte_range = file.append(
                    warc.build_page_record(
                        uri, date, page_id, url, digest, page["payload"], original
                    )
                )
                yield page_id, url, digest, original is not None, is_original, (
                    name,
                    *byte_range,
                )
                if file.size >= settings.file_bytes:
                    break


def _write_index(
    uri: str, settings: ArchiveSettings, lines: Iterator[dict]
) -> Iterator[tuple]:
    block = list(islice(lines, settings.block_lines))
    if not block:
        return
    name = f"index/{uuid.uuid4()}.cdx.gz"
    directory = []
    with warc.GzipMemberStore(uri).create(name, settings.compression_level) as file:
        while block:
            byte_range = file.append(
                "".join(f"{line['key']} {line['capture']}\n" for line in block).encode()
            )
            directory.append((block[0]["key"], *byte_range))
            last_key, block = block[-1]["key"], list(
                islice(lines, settings.block_lines)
            )
        byte_range = file.append(json.dumps(directory).encode())
    yield directory[0][0], last_key, (name, *byte_range)


def _search_index(
    uri: str, directories: list[dict], requests: Iterator[dict]
) -> Iterator[tuple]:
    """Yield the captures for each requested key. Requests are sorted, so each directory and block is read once."""
    store = warc.GzipMemberStore(uri)

    @lru_cache(1)
    def read_directory(file_id: int) -> tuple[tuple, ...]:
        return tuple(zip(*json.loads(store.read(**directories[file_id]))))

    @lru_cache(2)
    def read_block(file_id: int, offset: int, length: int) -> tuple[tuple, ...]:
        lines = (
            store.read(directories[file_id]["file"], offset, length)
            .decode()
            .split("\n")[:-1]
        )
        return tuple(zip(*(line.split(" ", 1) for line in lines)))

    for request in requests:
        key, file_id = request["key"], request["file"]
        first_keys, offsets, lengths = read_directory(file_id)
        for block_id in range(
            max(bisect_left(first_keys, key) - 1, 0), bisect_right(first_keys, key)
        ):
            keys, captures = read_block(file_id, offsets[block_id], lengths[block_id])
            yield from zip(captures[bisect_left(keys, key) : bisect_right(keys, key)])


def _read_records(uri: str, wanted: Iterator[dict]) -> Iterator[tuple]:
    store = warc.GzipMemberStore(uri)
    while batch := list(islice(wanted, 16 * _BATCH_ROWS)):
        for row, data in zip(
            batch, store.read_all([tuple(row["record"].values()) for row in batch])
        ):
            headers, payload = warc.parse_record(data)
            page_id = int(headers["Page-ID"]) if "Page-ID" in headers else None
            yield row["url"], row["original"], row["revisitor"], page_id, headers[
                "WARC-Type"
            ], payload


def _map_partitions(df: DataFrame, func: partial, schema: str) -> DataFrame:
    """Stream each partition through ``func``, which takes rows as dictionaries and yields tuples."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + _BATCH_ROWS]
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        buffer, buffer_bytes = [], 0
        for row in func(chain.from_iterable(chunk.to_pylist() for chunk in chunks)):
            buffer.append(row)
            buffer_bytes += _BATCH_BYTES // 2048 + (
                len(row[-1]) if isinstance(row[-1], bytes) else 0
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(map_batches, schema)


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its physical URI, since Python workers cannot use Hadoop's mount tables."""
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()
