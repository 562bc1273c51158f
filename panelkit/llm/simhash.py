"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits: a bit is set if it is set in over half the hashes of
the document's word shingles. Fingerprints that differ in few bits are linked.

To find the links without comparing all pairs, a fingerprint is embedded as its number of
set bits in each of four 16-bit segments. The Manhattan distance of two such points is never
more than the number of differing bits, so linked fingerprints lie in grid cells at most
that far apart. Blocks of fingerprints are joined with the blocks of the cells in reach, and
every pair of fingerprints in them is checked exactly. Equal fingerprints are one point, so
thousands of copies cost as much as one document.

A text without words (or null) has fingerprint 0 and is linked like any other. With fewer
words than a shingle has, the whole sequence of words is the only shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.graph import connected_components
from panelkit.session import checkpoint_root

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
# A cell with more fingerprints than this is split into blocks of about this size.
BLOCK = 2048
SEED = 42


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The fingerprint of one text; words are what ASCII white space separates, A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.append(0, ends[:-1] + 1)[: len(words) - width + 1]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())], "<u8")
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        part = hashes[k : k + 4096]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a long: the same 64 bits, read as a signed number."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [fingerprint_of(t, shingle) for t in batch.where(batch.notna(), None)]
            yield pd.Series(np.array(found, np.uint64).astype(np.int64))

    return fingerprints(text)


def reach(distance: int) -> list[list[int]]:
    """Steps from a cell to the cells in reach, each pair of cells from one side only."""
    steps = product(range(-distance, distance + 1), repeat=SEGMENTS)
    return [list(s) for s in steps if sum(map(abs, s)) <= distance and s >= (0,) * SEGMENTS]


def tied(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Ties (fingerprint, smallest fingerprint of its group) for the groups that links form between two blocks."""
    found = []
    for k in range(0, len(left), 256):
        i, j = np.nonzero(np.bitwise_count(left[k : k + 256, None] ^ right) <= distance)
        found.append(np.stack([left[i + k], right[j]]))
    a, b = np.concatenate(found, axis=1)
    a, b = a[a != b], b[a != b]
    if not len(a):
        return a, b
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    group = np.arange(len(nodes))
    while True:
        low = np.minimum(group[a], group[b])
        new = group.copy()
        for ends in (a, b, group[a], group[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == group).all():
            break
        group = new
    loose = group != np.arange(len(nodes))
    return nodes[loose], nodes[group[loose]]


def ties(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """(src, dst) that connect exactly the fingerprints which links of at most ``distance`` bits connect.

    ``fingerprints`` has one column ``fingerprint`` without repeats.
    """
    bits = [F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(((1 << SEGMENT_BITS) - 1) << (k * SEGMENT_BITS)
                                                              if k < SEGMENTS - 1 else -1 << (k * SEGMENT_BITS))))
            for k in range(SEGMENTS)]
    base = SEGMENT_BITS + 1
    places = [base**k for k in range(SEGMENTS)]
    points = fingerprints.select("fingerprint", F.array(*bits).alias("point"))
    cell = sum(F.col("point")[k] * p for k, p in enumerate(places))
    points = points.select("fingerprint", "point", cell.alias("cell"))
    # There are at most 17^4 cells, however many fingerprints.
    sizes = points.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = (points.join(F.broadcast(sizes), "cell")
              .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block"))
              .agg(F.first("point").alias("point"), F.collect_list("fingerprint").alias("members")))
    step = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in reach(distance)]))
    sides = blocks.select("cell", "block", "point", F.col("members").alias("left"), step.alias("step"))
    inside = [(F.col("point")[k] + F.col("step")[k]).between(0, SEGMENT_BITS) for k in range(SEGMENTS)]
    for test in inside:
        sides = sides.where(test)
    shift = sum(F.col("step")[k] * p for k, p in enumerate(places))
    sides = sides.select((F.col("cell") + shift).alias("cell"), (shift == 0).alias("own"), F.col("block").alias("from"), "left")
    pairs = (sides.join(blocks.select("cell", "block", F.col("members").alias("right")), "cell")
             .where("not own or from <= block").select("left", "right"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((2, 0), np.uint64)]
            found += [tied(np.asarray(a).view(np.uint64), np.asarray(b).view(np.uint64), distance)
                     for a, b in zip(batch["left"], batch["right"])]
            src, dst = np.concatenate(found, axis=1)
            yield pd.DataFrame({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return pairs.mapInPandas(verify, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """(key, fingerprint, component): the smallest key that links of fingerprints reach from each document.

    Rows are kept one by one, repeated and null keys too. A component of null keys only has
    component null.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("fingerprint")).checkpoint()
    smallest = marked.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    links = ties(smallest.select("fingerprint"), distance).checkpoint()
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(linked, links).withColumnRenamed("node", "fingerprint")
    # Most fingerprints are alone: only the others have a row in groups.
    members = smallest.join(groups, "fingerprint")
    lowest = members.groupBy("component").agg(F.min("first").alias("lowest"))
    lowest = members.join(lowest, "component").select("fingerprint", "lowest")
    reached = smallest.join(lowest, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "first").alias("component"))
    return marked.join(reached, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")
