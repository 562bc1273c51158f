"""WARC archives of captured pages, and a merged index of their capture histories.

Writing: every row becomes one record. Of the records with equal payloads of at least a given
size, the one with the largest id holds the payload; the others are revisit records that
refer to it. Archives are gzip-compressed text written by Spark, so they can lie in any store
that Spark writes to.

Reading: each archive gives a run of index entries, sorted by URL key and capture time. The
entries are dealt out by ranges of URL keys, and in each range the runs of all archives are
merged with a loser tree, which yields the capture history of every URL in global order.

A null URL is written as an empty one and a null payload as an empty one. Payloads may hold
any text, also lines that look like record headers: records are read by their stated length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CONV32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers have it: 5 hexadecimal digits make 4 in base 32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), CONV32, BASE32)


def records(pages: DataFrame, key: str, url: str, payload: str, captured_at: str, least_bytes: int = 0) -> DataFrame:
    """One WARC record per row, as text without its last line feed."""
    page = pages.select(F.col(key).alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    digest = payload_digest(F.encode("payload", "utf-8"))
    page = page.withColumn("bytes", F.octet_length("payload")).withColumn("digest", digest)
    # A digest in many rows makes one row here, summed up before the shuffle.
    shared = (page.select("id", "digest", "bytes").where(F.col("bytes") >= least_bytes)
              .groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1"))
    page = page.join(shared.select("digest", "original"), "digest", "left")
    revisit = F.col("id") < F.col("original")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit(END))
    length = (F.octet_length(http) + F.octet_length(body)).cast("string")
    name = lambda x: F.concat(F.lit("<urn:page:"), F.coalesce(x.cast("string"), F.lit("")), F.lit(">"))
    target = F.regexp_replace("url", r"[\r\n]", "")
    return page.select(F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("id"))), line("WARC-Date", F.lit(captured_at)), line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT)), line("WARC-Refers-To", name(F.col("original"))))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"), line("Content-Length", length), F.lit(END),
        http, body, F.lit("\r\n\r")).alias("value"))


def write(pages: DataFrame, path: str, key: str, url: str, payload: str, captured_at: str, least_bytes: int = 0) -> None:
    """Writes the archives below ``path``, which must not exist yet."""
    found = records(pages, key, url, payload, captured_at, least_bytes)
    # A file is read by one task: a bounded number of records keeps it small.
    found.write.option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", 10_000).text(path)


def url_key(url: str) -> str:
    """The URL with its host reversed, so that captures of one site sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL, as in broken brackets
        return url
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def parse(data: bytes) -> Iterator[dict]:
    """The records of one archive, with their place and payload."""
    at = 0
    while at < len(data):
        ends = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:ends].decode().split(END)[1:])
        start, size = ends + 4, int(head["Content-Length"])
        block = data[start : start + size]
        http_ends = block.index(b"\r\n\r\n")
        http = dict(line.split(": ", 1) for line in block[:http_ends].decode().split(END)[1:])
        yield {"head": head, "offset": at, "payload": block[http_ends + 4 :], "stated": int(http["Content-Length"])}
        at = start + size + 4


ENTRY = ("url_key string, captured_at string, id string, url string, record_type string, refers_to string, "
         "payload_digest string, payload_bytes long, archive string, offset long, intact boolean")


def entries(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives below ``path``; each archive's are a sorted run.

    ``offset`` is the record's place in the uncompressed archive, and ``intact`` tells whether
    a payload that is there has the length and digest that its headers state.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                run = []
                for r in parse(gzip.decompress(content)):
                    head, revisit = r["head"], r["head"]["WARC-Type"] == "revisit"
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    intact = revisit or (len(r["payload"]) == r["stated"] and
                                         base64.b32encode(hashlib.sha1(r["payload"]).digest()).decode() == digest)
                    name = lambda x: x.removeprefix("<urn:page:").removesuffix(">") if x else None
                    url = head.get("WARC-Target-URI", "")
                    run.append((url_key(url), head["WARC-Date"], name(head["WARC-Record-ID"]), url, head["WARC-Type"],
                                name(head.get("WARC-Refers-To")), digest, r["stated"], path, r["offset"], intact))
                run.sort(key=lambda e: (e[0], e[1], e[9]))
                yield pd.DataFrame(run, columns=[c.split()[0] for c in ENTRY.split(", ")])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, ENTRY)


class LoserTree:
    """Merges sorted runs. Each inner node keeps the loser of its match; the winner moves up.

    The next entry costs one match for each level above the run it came from.
    """

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self.replay(run)

    def beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (self.heads[a], a) < (self.heads[b], b)

    def replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # while the tree fills, the first to come waits for its opponent
                self.losers[node] = winner
                return
            if self.beats(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.losers[0]] is not None:
            winner = self.losers[0]
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self.replay(winner)


def capture_histories(index: DataFrame) -> DataFrame:
    """All entries in global order of URL key, capture time, archive and offset, partition after partition."""
    order = ["url_key", "captured_at", "archive", "offset"]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([b for b in batches] or [pd.DataFrame()])
        if rows.empty:
            return
        rows = rows.reset_index(drop=True)
        runs = [zip(*[run[c] for c in order], run.index) for _, run in rows.groupby("archive", sort=True)]
        yield rows.iloc[[entry[-1] for entry in LoserTree(runs)]]

    # Rows reach a task run by run and sorted, so merging never sorts them again.
    dealt = index.repartitionByRange(*order).sortWithinPartitions("archive", "url_key", "captured_at", "offset")
    return dealt.mapInPandas(merge, index.schema)
