"""Removes long passages that occur more than once, by suffix arrays.

Every string of ``length`` bytes that starts in two places is repeated, in one document or in
several; all bytes that repeated strings cover go. Matches never cross documents.

1. Anchors. Each window of ``length`` bytes is assigned to the smallest hash of a short string
   inside it. Equal windows have equal anchors, so a window whose anchor occurs once in the
   corpus is not repeated. Neighbouring windows with one anchor form a context.
2. Shards. Different contexts whose anchor recurs are dealt to shards of a bounded size, equal
   anchors to the same shard. Copies of a context travel once, with their number. A shard's
   suffix array is built by Larsson-Sadakane refinement, and common prefixes by Kasai's
   method show the windows that occur twice in the shard.
3. Merging. An anchor with very many contexts is split over shards. Such shards hand on their
   different windows as sorted 64-bit keys, and binary search finds those of other shards.
4. The repeated windows go back to all places of their context, and documents are cut.

A null or empty text, or one shorter than ``length``, loses nothing. Repeated rows are separate
documents, so texts of ``length`` bytes or more in them go as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import mixed, range_keys
from panelkit.session import checkpoint_root

ANCHOR_BYTES = 32
SHARD_BYTES = 500_000
SLICE_BYTES = 500_000
BETWEEN = 0xFF  # never part of UTF-8


def byte_slices(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as one array: the first one's index, all bytes, and where each text begins and ends."""
    first = size = 0
    for k, text in enumerate([*texts, None]):
        if k > first and (text is None or size + len(text) > SLICE_BYTES):
            part = texts[first:k]
            yield first, np.frombuffer(b"".join(part), np.uint8), np.cumsum([0, *map(len, part)])
            first, size = k, 0
        size += len(text or b"")


def contexts_of(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor of every context of some texts."""
    short = min(ANCHOR_BYTES, length)
    n = len(data) - short + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    # Keys of short strings, by doubling: the key of 2m bytes from those of its halves.
    key, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < short:
        step = min(width, short - width)
        key = mixed(key[: len(key) - step] * np.uint64(0x9E3779B97F4A7C15) + key[step:])
        width += step
    # The smallest key of the strings inside each window and its first place, by doubling too.
    low, place, width, inside = key, np.arange(n), 1, length - short + 1
    while width < inside:
        step = min(width, inside - width)
        later = low[step:] < low[:-step]
        place = np.where(later, place[step:], place[:-step])
        low = np.minimum(low[step:], low[:-step])
        width += step
    fits = np.zeros(len(place) + 1, np.int64)
    whole = np.diff(bounds) >= length
    np.add.at(fits, bounds[:-1][whole], 1)
    np.add.at(fits, bounds[1:][whole] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(fits)[:-1])
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3
    place = place[windows]
    new = (np.diff(place, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1)
    first = np.flatnonzero(new)
    return windows[first], np.diff(first, append=len(windows)), key[place[first]].view(np.int64)


PLACES = "doc {kind}, content long, start long, windows long, anchor long, digest long"


def places(docs: DataFrame, length: int) -> DataFrame:
    """All contexts of (doc, content, text), where ``content`` tells texts of one doc apart."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [bytes(t) for t in batch["text"]]
            for first, data, bounds in byte_slices(texts):
                start, windows, anchor = contexts_of(data, bounds, length)
                raw = data.tobytes()
                digest = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in
                                   zip(start.tolist(), (start + windows + length - 1).tolist())], np.uint64)
                text = np.searchsorted(bounds, start, "right") - 1
                rows = batch.iloc[first + text]
                yield pd.DataFrame({"doc": rows["doc"].array, "content": rows["content"].array,
                                    "start": start - bounds[text], "windows": windows, "anchor": anchor,
                                    "digest": digest.view(np.int64)})

    kind = docs.schema["doc"].dataType.simpleString()
    long_enough = docs.where(F.length("text") >= length)
    return long_enough.mapInPandas(find, PLACES.format(kind=kind))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by Larsson-Sadakane refinement."""
    n = len(text)
    padded = np.zeros(n + 8, np.uint64)
    padded[:n] = text
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : k + n]
    order = np.argsort(key)
    rank = np.full(n + 1, -1)  # of the group that a suffix is in: the place of the group's first
    slots, values = np.arange(n), key[order]
    known = 8
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = values[1:] != values[:-1]
        firsts = np.flatnonzero(new)
        rank[order[slots]] = slots[np.repeat(firsts, np.diff(firsts, append=len(slots)))]
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        # Suffixes of a group agree in the first ``known`` bytes: the ranks of what follows order them.
        suffixes = order[slots]
        values = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + known, n)] + 1
        by = np.argsort(values)
        order[slots], values = suffixes[by], values[by]
        known *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length, up to ``most``, of what each suffix shares with the one before it in ``order``, by start.

    Kasai's method: a suffix shares at least one byte less than the suffix a byte earlier did.
    Many stretches of the text are walked side by side.
    """
    n = len(text)
    one, two = np.append(text.astype(np.int16), -1), np.append(text.astype(np.int16), -2)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    shared = np.zeros(n, np.int64)
    stretch = max(64, int(np.sqrt(n)) // 4)
    at = np.arange(0, n, stretch)
    ends = np.minimum(at + stretch, n)
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        same = (length < most) & (other >= 0)
        same &= one[np.minimum(at + length, n)] == two[np.minimum(np.maximum(other, 0) + length, n)]
        length += same
        done = ~same
        shared[at[done]] = length[done]
        at = at + done
        length = np.maximum(length - done, 0)
        going = at < ends
        if not going.all():
            at, ends, length = at[going], ends[going], length[going]
    return shared


RUNS = "anchor long, digest long, first long, last long"


def runs(rows: pd.DataFrame, starts: np.ndarray, repeated: np.ndarray) -> pd.DataFrame:
    """First and last window of each run of repeated windows, by context; ``repeated`` is by byte of the shard."""
    windows = rows["windows"].to_numpy()
    mask = np.zeros(len(repeated) + 1, bool)
    for start, n, copies in zip(starts, windows, rows["copies"]):
        mask[start : start + n] = True if copies > 1 else repeated[start : start + n]
    edge = np.flatnonzero(np.diff(mask, prepend=False))
    first, last = edge[::2], edge[1::2] - 1
    of = np.searchsorted(starts, first, "right") - 1
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[of], "digest": rows["digest"].to_numpy()[of],
                         "first": first - starts[of], "last": last - starts[of]})


def laid_out(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """A shard's different contexts, their bytes in a row, and where each begins."""
    rows = rows.drop_duplicates(["anchor", "digest"])
    text = np.frombuffer(bytes([BETWEEN]).join(map(bytes, rows["bytes"])) + bytes([BETWEEN]), np.uint8)
    lengths = rows["bytes"].map(len).to_numpy() + 1
    return rows, text, np.cumsum(lengths) - lengths


def window_keys(text: np.ndarray, rows: pd.DataFrame, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and keys of the windows of those contexts whose anchor is split over shards."""
    split = rows["parts"].to_numpy() > 1
    at = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[split], rows["windows"][split])] or [np.zeros(0, int)])
    return at, range_keys(text.astype(np.uint64), at, np.full(len(at), length))


def repeated_windows(contexts: DataFrame, length: int, ranges: int) -> DataFrame:
    """Runs of repeated windows of contexts (anchor, digest, windows, copies, parts, shard, bytes)."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        shard = rows["shard"].iloc[0]
        rows, text, starts = laid_out(rows)
        order = suffix_array(text)
        shared = common_prefixes(text, order, length) >= length
        twice = shared.copy()
        twice[order[:-1]] |= shared[order[1:]]
        found = [runs(rows, starts, twice)]
        at, keys = window_keys(text, rows, starts, length)
        if len(at):
            keys = np.unique(keys)
            edges = np.searchsorted(keys, np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64))
            found.append(pd.DataFrame({"shard": shard, "range": range(ranges), "keys": [
                x.tobytes() for x in np.split(keys, edges)]}))
        numbers = ["anchor", "digest", "first", "last", "shard", "range"]
        # Nullable integers before the rows meet: floats would round the 64-bit keys.
        return pd.concat([f.reindex(columns=[*numbers, "keys"]).astype(dict.fromkeys(numbers, "Int64")) for f in found])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [np.frombuffer(x, np.uint64) for x in rows["keys"]]
        together = np.sort(np.concatenate(lists))
        elsewhere = [x[np.searchsorted(together, x, "right") - np.searchsorted(together, x) > 1] for x in lists]
        return pd.DataFrame({"shard": rows["shard"], "keys": [x.tobytes() for x in elsewhere]})

    def mark(rows: pd.DataFrame, merged: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or merged.empty:
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("anchor", "digest", "first", "last")})
        rows, text, starts = laid_out(rows)
        at, keys = window_keys(text, rows, starts, length)
        known = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in merged["keys"]]))
        repeated = np.zeros(len(text), bool)
        repeated[at] = np.searchsorted(known, keys, "right") > np.searchsorted(known, keys)
        return runs(rows, starts, repeated)

    searched = contexts.groupBy("shard").applyInPandas(search, RUNS + ", shard long, range long, keys binary").checkpoint()
    merged = searched.where("keys is not null").groupBy("range").applyInPandas(merge, "shard long, keys binary")
    across = (contexts.where("parts > 1").groupBy("shard").cogroup(merged.groupBy("shard")).applyInPandas(mark, RUNS))
    return searched.where("keys is null").select("anchor", "digest", "first", "last").union(across)


def repeated_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """(doc, content, spans): for each text with repeats, the byte ranges [from, to) of its runs of repeated windows."""
    found = places(docs, length)
    # Stored, so that the join below can split an anchor that a third of the documents share.
    recurring = found.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    found = found.join(recurring, "anchor", "left_semi").checkpoint()
    different = found.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "content", "start", "windows")).alias("at")).checkpoint()
    n_bytes = different.agg(F.sum(F.col("at.windows") + length)).first()[0] or 0
    n_shards = int(n_bytes // shard_bytes) + 1
    # A quarter of a shard is the most that one anchor puts into it.
    crowded = (different.groupBy("anchor").agg(F.sum(F.col("at.windows") + length).alias("size"))
               .select("anchor", F.ceil(F.col("size") / (shard_bytes / 4)).alias("parts")))
    shard = F.pmod(F.xxhash64("anchor", F.pmod("digest", "parts")), F.lit(n_shards))
    wanted = (different.join(crowded, "anchor").withColumn("shard", shard)
              .groupBy(F.col("at.doc").alias("doc"), F.col("at.content").alias("content"))
              .agg(F.collect_list(F.struct("anchor", "digest", "copies", "parts", "shard", "at.start", "at.windows")).alias("wanted")))
    cut = F.transform("wanted", lambda w: F.struct(
        w.anchor.alias("anchor"), w.digest.alias("digest"), w.copies.alias("copies"), w.parts.alias("parts"),
        w.shard.alias("shard"), w.windows.alias("windows"),
        F.substring(F.col("text"), (w.start + 1).cast("int"), (w.windows + length - 1).cast("int")).alias("bytes")))
    contexts = (docs.alias("d").join(wanted.alias("w"), F.col("d.doc").eqNullSafe(F.col("w.doc")) & (F.col("d.content") == F.col("w.content")))
                .select(F.explode(cut).alias("c")).select("c.*").checkpoint())
    repeats = repeated_windows(contexts, length, ranges=max(1, n_shards // 8)).distinct()
    return (found.join(repeats, ["anchor", "digest"])
            .groupBy("doc", "content").agg(F.collect_list(F.struct(
                (F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("last") + length).alias("to"))).alias("spans")))


CUT = "kept {kind}, removed array<struct<from: long, to: long>>"


def cut_out(text: Column, spans: Column, as_text: bool) -> Column:
    """Struct of the bytes outside the spans and the spans themselves, merged and in order.

    As text, ``kept`` lacks the parts of characters that a cut went through.
    """

    @F.pandas_udf(CUT.format(kind="string" if as_text else "binary"))
    def kept(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, lists):
            text, removed, parts, end = bytes(text), [], [], 0
            for a, b in sorted((s["from"], s["to"]) for s in (spans if spans is not None else ())):
                if removed and a <= removed[-1]["to"]:
                    removed[-1]["to"] = max(b, removed[-1]["to"])
                else:
                    removed.append({"from": a, "to": b})
            for span in removed:
                parts.append(text[end : span["from"]])
                end = span["to"]
            parts.append(text[end:])
            out.append(("".join(p.decode("utf-8", "ignore") for p in parts) if as_text else b"".join(parts), removed))
        return pd.DataFrame(out, columns=["kept", "removed"])

    # Else a filter on what is left would cut every text a second time, before the filter.
    return kept.asNondeterministic()(text, spans)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 400,
                   as_text: bool = False, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, and a struct ``dedup`` of what is left and what went.

    ``kept`` has the UTF-8 bytes that are left, or the text if ``as_text`` is set, and
    ``removed`` the byte ranges that went.
    """
    checkpoint_root(docs.sparkSession)
    data = F.coalesce(F.encode(F.col(text), "utf-8"), F.lit(b""))
    plain = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("content"), data.alias("text"))
    spans = repeated_spans(plain, length, shard_bytes)
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("doc"), F.xxhash64(text).alias("content"))
    joined = rows.alias("r").join(spans.alias("s"), F.col("r.doc").eqNullSafe(F.col("s.doc")) & (F.col("r.content") == F.col("s.content")), "left")
    own = F.coalesce(F.encode(F.col("row")[text], "utf-8"), F.lit(b""))
    return joined.select("row", cut_out(own, F.col("spans"), as_text).alias("dedup"))
