"""Web pages as WARC archives, and the ordered index of their captures."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.workspace import materialize

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000
ROWS_PER_MERGE = 100_000

INDEX_SCHEMA = (
    "url_key string, captured_at string, page_id long, record_type string, payload_bytes long,"
    " payload_digest string, refers_to long, archive string, record_offset long, record_length long"
)
_FIELDS = [f.split()[0] for f in INDEX_SCHEMA.split(", ")]
_TYPES = [pa.int64() if f.endswith(" long") else pa.string() for f in INDEX_SCHEMA.split(",")]


def _header(name: str, value: Column) -> Column:
    """A header line; none for a null value. Line ends in values are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes one WARC record for each row of ``pages`` to compressed archives in folder ``path``.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``captured_at``; other
    columns are ignored. Of pages with equal payloads of at least 1,000 bytes
    the one with the largest ``page_id`` is stored in full, and the others are
    revisit records that refer to it. Smaller pages are all stored in full. A
    null ``html`` is an empty payload. Each task writes an archive of its own
    and Spark commits only finished ones.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.select(
        "page_id", "url", "captured_at", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")
    )
    originals = (
        known.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "original")
    )
    linked = known.join(originals, "digest", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "original", F.lit(">")))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    linked.select(record).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def url_key(url: str | None) -> str:
    """Sorts addresses by site: ``https://a.example.com/x`` becomes ``com,example,a)/x``."""
    host, rest = re.match(r"(?:[^:/?#]*://)?([^/?#]*)(.*)", url or "", re.DOTALL).groups()
    return f"{','.join(reversed(host.lower().split('.')))}){rest}"


def _read_head(stream: io.BufferedIOBase) -> dict[str, str]:
    head = {}
    while (line := stream.readline().rstrip(b"\r\n")) != b"":
        name, _, value = line.decode().partition(": ")
        head[name] = value
    return head


def _page(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_records(archive: str, content: bytes) -> Iterator[tuple]:
    """Index entries of all records of an archive; payloads are checked against their digests."""
    with gzip.open(io.BytesIO(content)) as stream:
        while True:
            start = stream.tell()
            if not stream.readline():
                return
            head = _read_head(stream)
            block = io.BytesIO(stream.read(int(head["Content-Length"])))
            size = int(_read_head_after_status(block)["Content-Length"])
            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
            if head["WARC-Type"] == "response":
                payload = block.read()
                if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record at {start} of {archive}")
            stream.read(len(RECORD_END))
            yield (
                url_key(head.get("WARC-Target-URI")),
                head.get("WARC-Date"),
                _page(head["WARC-Record-ID"]),
                head["WARC-Type"],
                size,
                digest,
                _page(head.get("WARC-Refers-To")),
                archive,
                start,
                stream.tell() - start,
            )


def _read_head_after_status(block: io.BytesIO) -> dict[str, str]:
    block.readline()
    return _read_head(block)


def _order(entry: tuple) -> tuple:
    """By address, time and page; missing values come first."""
    return entry[0], entry[1] or "", -1 if entry[2] is None else entry[2], entry[7], entry[8]


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a tree of losers.

    Each inner node keeps the loser of its match, so after an entry is taken
    only the matches on its run's way to the root are played again.
    """
    iterators = [iter(run) for run in runs]
    k = len(iterators)
    # (0, order, entry) of a run's next entry; (1,) comes last and marks an ended run.
    ended = (1,)

    def following(i: int) -> tuple:
        entry = next(iterators[i], None)
        return ended if entry is None else (0, _order(entry), entry)

    heads = [following(i) for i in range(k)]
    losers = [0] * k

    def play(node: int) -> int:
        """The winner below a node; leaves are numbered from ``k``."""
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
        return winner

    winner = play(1) if k else 0
    while k and heads[winner] is not ended:
        yield heads[winner][2]
        heads[winner] = following(winner)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _batches(entries: Iterable[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for entry in entries:
        rows.append(entry)
        if len(rows) == size:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _FIELDS)


def _index_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sorted run of index entries for each archive."""
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            yield from _batches(sorted(read_records(path.as_py(), content.as_buffer().to_pybytes()), key=_order))


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for entry in zip(*(c.to_pylist() for c in batch.columns)):
            runs.setdefault(entry[7], []).append(entry)
    for run in runs.values():
        run.sort(key=_order)  # still in order, unless the shuffle fetched blocks of a run out of turn
    yield from _batches(merge_runs(list(runs.values())))


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of all records in a folder of archives, as one ordered capture history.

    Entries are ordered by address (site first), capture time and page over
    all partitions. Every archive yields a sorted run; the runs are cut at
    common boundaries, and each stretch is merged on its own. Boundaries may
    fall between captures of one address, so a much-captured address spreads
    over several tasks. A folder without records gives no entries.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = materialize(archives.mapInArrow(_index_archives, INDEX_SCHEMA), "capture-runs")
    stretches = max(1, -(-runs.count() // ROWS_PER_MERGE), int(spark.conf.get("spark.sql.shuffle.partitions")))
    cut = runs.repartitionByRange(stretches, "url_key", "captured_at", "page_id", "archive", "record_offset")
    return cut.mapInArrow(_merge_partition, INDEX_SCHEMA)
