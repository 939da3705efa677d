"""Web archives: writing and reading WARC files, and one ordered index of their captures."""

from __future__ import annotations

import bisect
import hashlib
import itertools
import math
import sys
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentspark.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_OF_LINE = "\r\n"
#: Payloads shorter than this are stored again each time: a reference would save nothing.
LEAST_SHARED_BYTES = 100
#: Payload bytes and records that an archive holds at most; a larger page has an archive of its own.
ARCHIVE_BYTES, RECORDS_PER_FILE = 32 << 20, 5000
#: Captures that one task merges into the index.
CAPTURES_PER_RANGE = 200_000
CAPTURES = ("url_key string, captured_at string, page_id bigint, url string, record_type string, refers_to bigint, "
            "payload_bytes bigint, payload_digest string, file string, member bigint, offset bigint")
_CAPTURES = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("file", pa.string()), ("member", pa.int64()), ("offset", pa.int64())])


def url_key(url: str) -> str:
    """The sort key of a URL: host names from the top level down, then path and query."""
    rest = url.split("://", 1)[-1].split("#", 1)[0]
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
               captured_at: Column | None = None, records_per_file: int = RECORDS_PER_FILE, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per page into gzip-compressed archives in the folder ``path``.

    Of pages with equal payloads of at least 100 bytes, that with the smallest id is a response and
    the others are revisits that refer to it, without a payload of their own (pages that share the
    smallest id are all responses). A null html is an empty payload, a null url an empty one; a
    null id is left out, and such a page is never referred to. ``captured_at`` is a timestamp;
    by default pages were captured a second apart in the order of their ids.

    Pages of similar size share archives, in a folder for each size and stretch of rows, so that none
    holds more than ``archive_bytes`` of payload unless a single page does.
    """
    if captured_at is None:
        captured_at = F.timestamp_seconds(F.lit(1_600_000_000) + F.coalesce(F.pmod(F.col(page_id), F.lit(1 << 32)), F.lit(0)))
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("bigint").alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"), body.alias("html"),
                        F.octet_length(body).alias("bytes"), F.sha2(F.encode(body, "UTF-8"), 256).alias("digest"),
                        utc(captured_at).alias("date"))
    repeated = stored(rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
                      .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"),
                      "repeated-payloads")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))

    def line(name: str, value: Column | str) -> Column:
        """A header line; nothing for a null value."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(END_OF_LINE)), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK" + END_OF_LINE), line("Content-Type", "text/html; charset=utf-8"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit(END_OF_LINE))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    name = F.md5(F.concat_ws(" ", "id", "digest", "url"))
    uuid = F.concat_ws("-", *[F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    record = F.concat(
        F.lit("WARC/1.1" + END_OF_LINE), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("X-Page-ID", F.col("id").cast("string")), line("X-Refers-To-Page", F.when(revisit, F.col("first").cast("string"))),
        line("Content-Type", "application/http;msgtype=response"), line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END_OF_LINE), block)
    # Two line ends close a record, so the text writer makes whole archives.
    (rows.select(record.alias("value"), archive(F.col("bytes"), records_per_file, archive_bytes).alias("pages")).write.partitionBy("pages").option("lineSep", END_OF_LINE * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def utc(time: Column) -> Column:
    """A timestamp as the date and time in UTC, whatever the session's time zone."""
    seconds = F.unix_seconds(time)
    day, rest = F.floor(seconds / 86400).cast("int"), F.pmod(seconds, F.lit(86400))
    clock = F.format_string("T%02d:%02d:%02dZ", F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60)
    return F.concat(F.date_from_unix_date(day).cast("string"), clock)


def archive(size: Column, records: int, most_bytes: int) -> Column:
    """Which pages share an archive: those of one size class within a stretch of a task's rows. The
    stretch is as long as the class allows, so no row has to move or be counted."""
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    largest, name = max(1, most_bytes // records), F.lit("larger")
    bounds = [largest]
    while bounds[-1] < most_bytes:
        bounds.append(min(16 * bounds[-1], most_bytes))
    stretch = row
    for bound in reversed(bounds):
        fits = size <= bound
        name = F.when(fits, F.lit(str(bound))).otherwise(name)
        stretch = F.when(fits, F.floor(row / max(1, most_bytes // bound))).otherwise(stretch)
    return F.concat_ws("-", name, stretch.cast("string"))


def unpack(packed: bytes, members: list[int], starts: list[int]) -> Iterator[bytes]:
    """The content of all gzip members of an archive in pieces. Where each member starts in the archive
    and in the content is added to ``members`` and ``starts`` as it is reached."""
    view, at, size = memoryview(packed), 0, 0
    while at < len(view):
        if not view[at]:  # Archives may be padded with zeros.
            at += 1
            continue
        members.append(at)
        starts.append(size)
        reader = zlib.decompressobj(31)
        while not reader.eof:
            if at >= len(view):
                raise EOFError(f"the archive ends within the member at {members[-1]}")
            piece = reader.decompress(view[at:at + (1 << 16)])
            size += len(piece)
            at = min(at + (1 << 16), len(view)) - len(reader.unused_data)
            yield piece


def parse_records(pieces: Iterable[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields (names in lower case) and block of each record of an archive whose content
    comes in ``pieces``; one record is held at a time."""
    held, at, pieces = bytearray(), 0, iter(pieces)

    def more() -> None:
        piece = next(pieces, None)
        if piece is None:
            raise EOFError(f"the archive ends within the record at offset {at}")
        held.extend(piece)

    while True:
        while not held:
            piece = next(pieces, None)
            if piece is None:
                return
            held.extend(piece)
        searched = 0
        while (end := held.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(held) - 3)
            more()
        version, *lines = held[:end].decode().split(END_OF_LINE)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at offset {at}")
        fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}
        start, size = end + 4, int(fields["content-length"])
        while len(held) < start + size + 4:
            more()
        yield at, fields, bytes(memoryview(held)[start:start + size])
        del held[:start + size + 4]
        at += start + size + 4


def _capture(file: str, member: int, offset: int, fields: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    number = {k: int(fields[k]) if k in fields else None for k in ("x-page-id", "x-refers-to-page")}
    revisit = fields["warc-type"] == "revisit"
    http = {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode().split(END_OF_LINE)[1:])}
    url = fields.get("warc-target-uri", "")
    return {"url_key": url_key(url), "captured_at": fields["warc-date"], "page_id": number["x-page-id"], "url": url,
            "record_type": fields["warc-type"], "refers_to": number["x-refers-to-page"],
            "payload_bytes": int(http["content-length"]) if revisit else len(payload),
            "payload_digest": fields["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
            "file": file, "member": member, "offset": offset}


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], -1 if row["page_id"] is None else row["page_id"]


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every archive in a folder, each archive's sorted by URL key and time.

    Lengths and digests come from the payloads read; a revisit's are those of the payload that it
    refers to, as its header has them. A capture's place is the gzip member of its archive (the byte at
    which it starts) and the offset in the member's content. A task holds one packed archive and one
    record of it at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                members, starts, rows = [], [], []
                for at, fields, block in parse_records(unpack(content.as_py(), members, starts)):
                    i = bisect.bisect_right(starts, at) - 1
                    rows.append(_capture(file.as_py(), members[i], at - starts[i], fields, block))
                rows.sort(key=_order)
                yield pa.RecordBatch.from_pylist(rows, _CAPTURES)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(read, CAPTURES)


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs through a tree of losers: each step replays the winner's path only."""
    if not runs:
        return
    last = (1,)
    heads = [iter(r) for r in runs]
    rows = [next(h, None) for h in heads]
    keys = [last if r is None else (0, *_order(r), i) for i, r in enumerate(rows)]
    count = len(runs)
    losers, winners = [0] * count, [0] * count + [*range(count)]
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    best = winners[1] if count > 1 else 0
    while keys[best] != last:
        yield rows[best]
        rows[best] = next(heads[best], None)
        keys[best] = last if rows[best] is None else (0, *_order(rows[best]), best)
        node = (best + count) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                losers[node], best = best, losers[node]
            node //= 2


def capture_history(runs: DataFrame) -> DataFrame:
    """One index over the captures of all archives, ordered by URL key, time and page id.

    The sorted runs are cut into ranges of that order and each range merges its pieces. Ranges end
    between captures, not between URLs, so one URL's captures may spread over many tasks, and there
    are more of them the more captures there are.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[list[dict]] = []
        for row in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            if not pieces or _order(row) < _order(pieces[-1][-1]):
                pieces.append([])
            pieces[-1].append(row)
        merged = merge_runs(pieces)
        while some := [*itertools.islice(merged, 10_000)]:
            yield pa.RecordBatch.from_pylist(some, _CAPTURES)

    runs = stored(runs, "capture-runs")
    ranges = max(runs.sparkSession.sparkContext.defaultParallelism, math.ceil(runs.count() / CAPTURES_PER_RANGE))
    # The place tells equal captures apart, so that any number of them can be cut.
    return (runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id", "file", "member", "offset").mapInArrow(merge, CAPTURES))
