"""Web archives: WARC records of pages, and one capture index over all archive files.

Archives are written by Spark as text, so they reach any file system that Spark writes to. A page
whose payload equals an earlier one's is a revisit record that names it. Reading a file gives its
captures in order of URL key and time, a sorted run; runs are dealt out by ranges of that order, and
each range is merged from its runs with a loser tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.storage import stored

MIN_REVISIT_BYTES = 100
#: Bounds the size of an archive file, which is parsed in one piece.
RECORDS_PER_FILE = 5_000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
END = "\r\n\r\n"
ORDER = ["url_key", "captured", "page_id"]
CAPTURES = ("url_key string, captured string, page_id long, record_type string, refers_to long, "
            "payload_digest string, payload_bytes long, file string, offset long")


def write_archives(pages: DataFrame, captured: Column, folder: str) -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) to WARC files in a new ``folder``.

    Null html is an empty payload. Of equal payloads of MIN_REVISIT_BYTES or more, the one with the
    smallest page_id is a response and the others revisit it; repeated rows of that page are
    responses too.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"),
                        F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"))
    first = rows.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("_digest")).agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(stored(first, "repeated-payloads"), F.col("digest") == F.col("_digest"), "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.coalesce("captured", F.lit(""))), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">"))),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                                 line("X-Payload-Length", F.col("bytes")))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")) + len(HTTP)),
        F.lit("\r\n" + HTTP), F.when(revisit, "").otherwise(F.col("html")))
    # Each record ends with two line breaks, which the text writer puts after each row.
    rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def url_key(url: str) -> str:
    """The host's parts from the last to the first, then path and query: pages of a site lie together."""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def read_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, payload) of each record in a WARC file; payloads come without HTTP headers."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
        end = head + 4 + int(headers["Content-Length"])
        yield at, headers, data[data.index(b"\r\n\r\n", head + 4) + 4:end]
        if data[end:end + 4] != END.encode():
            raise ValueError(f"record at {at} doesn't end where its length says")
        at = end + 4


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: each match's loser stays, so the next row takes one path up."""
    k = len(runs)
    heads, places = [run[0] if run else None for run in runs], [0] * k
    before = lambda a, b: heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        places[winner] += 1
        heads[winner] = runs[winner][places[winner]] if places[winner] < len(runs[winner]) else None
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, in global order of url_key, captured and page_id.

    Digests and sizes of responses are taken from the payloads read; a digest that differs from the
    record's own raises an error. Revisits have those of the page they refer to.
    """
    names = [c.split()[0] for c in CAPTURES.split(", ")]
    number = lambda urn: int(urn[len("<urn:page:"):-1]) if len(urn) > len("<urn:page:>") else None

    def sorted_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                run = []
                for offset, head, payload in read_records(bytes(content)):
                    digest, size = head["WARC-Payload-Digest"].removeprefix("sha256:"), len(payload)
                    if head["WARC-Type"] == "revisit":
                        size = int(head["X-Payload-Length"])
                    elif hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{path}, record at {offset}: its payload has another digest")
                    run.append((url_key(head["WARC-Target-URI"]), head["WARC-Date"], number(head["WARC-Record-ID"]), head["WARC-Type"],
                                number(head.get("WARC-Refers-To", "")), digest, size, path.rsplit("/", 1)[-1], offset))
                run.sort(key=lambda c: (*c[:2], c[2] is not None, c[2] or 0))
                yield _frame(run, names)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                page = None if pd.isna(row[2]) else int(row[2])
                runs.setdefault(row[7], []).append(((*row[:2], page is not None, page or 0), row[7], row[8], row))
        rows = []
        for *_, row in merged(list(runs.values())):
            rows.append(row)
            if len(rows) == 10_000:
                yield _frame(rows, names)
                rows = []
        yield _frame(rows, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    runs = stored(files.mapInPandas(sorted_runs, CAPTURES), "capture-runs")
    return runs.repartitionByRange(*ORDER).sortWithinPartitions("file", *ORDER, "offset").mapInPandas(merge, CAPTURES)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
