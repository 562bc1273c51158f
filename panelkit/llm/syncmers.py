"""Document fingerprints from closed syncmers, with DataFrame functions only.

The anchors of a text are its closed syncmers: runs of K characters in which the smallest hash
of S neighbouring characters lies at the start or the end of the run. Whether a run is an
anchor depends on its own characters alone, so a passage has the same anchors, in the same
order and at the same distances, wherever it stands. Any 2 * K - S - 1 characters hold at least one.

A fingerprint is all anchors of a text with their positions. Two texts are alike as far as
their anchors match at a common offset: a passage counts wherever it stands, but passages in
another order don't count together.

A text without closed syncmers, such as one of fewer than K characters or a null, which counts
as empty, has one anchor, its own hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import checkpoint_root

K = 19
S = 4
INNER = K - S + 1
LOW = (1 << 31) - 1  # the bits of a position
# Bytes of text in a range of keys, about.
RANGE_BYTES = 8_000_000


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for a value that is built, and read from its row, once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def with_syncmers(docs: DataFrame, text: str, out: str) -> DataFrame:
    """``docs`` and a column of closed syncmers: structs of the position (in characters, from 0) and a 32-bit hash."""
    short = f"""CASE WHEN octet_length(codes) >= {4 * K}
        THEN transform(sequence(1, octet_length(codes) - {4 * S - 1}, 4), i -> xxhash64(substring(codes, i, {4 * S})))
        ELSE CAST(array() AS array<bigint>) END"""
    # Only the smaller end of a run can be its smallest hash. Beyond the text's end all is null, which is never smallest.
    inner = [f"get(short, i + {k})" for k in range(1, INNER)]
    first = " AND ".join(f"h <= {x}" for x in inner[:-1])
    last = " AND ".join(f"{inner[-1]} <= {x}" for x in reversed(inner[:-1]))
    closed = f"transform(short, (h, i) -> CASE WHEN CASE WHEN h <= {inner[-1]} THEN {first} ELSE {last} END THEN i END)"
    placed = f"""transform(filter({let("short", short, closed)}, i -> i IS NOT NULL), i -> struct(
        i AS position, shiftrightunsigned(xxhash64(substring(codes, 4 * i + 1, {4 * K})), 32) AS hash))"""
    # Four bytes for each character, so that a run is found without reading the text before it.
    return docs.withColumn(out, F.expr(let("codes", f"encode(coalesce(`{text}`, ''), 'UTF-32')", placed)))


def or_own_hash(syncmers: Column, text: Column) -> Column:
    own = F.struct(F.lit(0).alias("position"), F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 32).alias("hash"))
    return F.when(F.size(syncmers) > 0, syncmers).otherwise(F.array(own))


def with_anchors(docs: DataFrame, text: str, out: str = "anchors") -> DataFrame:
    """``docs`` and a column of anchors, in the form of :func:`with_syncmers`."""
    return with_syncmers(docs, text, "_found").withColumn(out, or_own_hash(F.col("_found"), F.col(text))).drop("_found")


def fingerprint(anchors: Column) -> Column:
    """Every anchor as one number: the hash in the upper 32 bits, the position in the lower."""
    return F.transform(anchors, lambda a: F.shiftleft(a.hash, 32).bitwiseOR(a.position.cast("long")))


def as_string(fingerprint: Column) -> Column:
    """For each anchor eight hexadecimal digits of the hash and eight of the position."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_likeness(pairs: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """``pairs`` and the share, from 0 to 1, of the anchors of two fingerprints that match at a common offset.

    Each hash that both have votes for the offset between its first places; the offset with
    most votes is taken, the smallest of several. All anchors are then compared at that offset.
    """
    # Sorted together, the first place of a hash in ``a`` comes right before its first place in ``b``.
    found = pairs.withColumn("_both", F.expr(f"sort_array(concat(transform({a}, x -> x ^ {LOW}L), transform({b}, x -> x | {LOW + 1}L)))"))
    found = found.withColumn("_offset", F.expr(f"""
        aggregate(
            sort_array(filter(
                zip_with(slice(_both, 1, size(_both) - 1), slice(_both, 2, size(_both) - 1), (x, y) ->
                    CASE WHEN shiftrightunsigned(x ^ y, 31) = 1 THEN (y & {LOW}L) - ((x & {LOW}L) ^ {LOW}L) END),
                v -> v IS NOT NULL)),
            struct(CAST(NULL AS bigint) AS last, 0 AS run, 0 AS most, CAST(NULL AS bigint) AS best),
            (s, v) -> CASE
                WHEN v <=> s.last AND s.run < s.most THEN struct(v AS last, s.run + 1 AS run, s.most AS most, s.best AS best)
                WHEN v <=> s.last OR s.most = 0 THEN struct(v AS last, s.run + 1 AS run, s.run + 1 AS most, v AS best)
                ELSE struct(v AS last, 1 AS run, s.most AS most, s.best AS best) END,
            s -> s.best)"""))
    common = F.expr(f"CASE WHEN _offset IS NULL THEN 0 ELSE size(array_intersect({a}, transform({b}, x -> x - _offset))) END")
    return found.withColumn(out, 2 * common / (F.size(a) + F.size(b))).drop("_both", "_offset")


def key_ranges(keys: DataFrame, n: int) -> DataFrame:
    """``keys`` (one column ``key``, no repeats) dealt to about ``n`` ranges: the range ``part`` of each key.

    The first key of a range also has the range before it, in ``before``; the first of all has the last one.
    """
    checkpoint_root(keys.sparkSession)
    parts = keys.repartitionByRange(n, "key").withColumn("part", F.spark_partition_id()).checkpoint()
    # One row for each range.
    firsts, order = parts.groupBy("part").agg(F.min("key").alias("key")), Window.orderBy("part")
    last = F.last("part").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("key", F.coalesce(F.lag("part").over(order), last).alias("before"))
    return parts.join(firsts, "key", "left")


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike the two and the next text are.

    The edited text has its last quarter of characters replaced by the first as many of the
    next document by key. Rows with the same key and text have the same next document, the one
    after them; null keys come first. Texts may be of any length, and an empty table gives no rows.
    Other columns are left out.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.struct(F.col(key).alias("id"), F.xxhash64(own).alias("content")).alias("key"), own.alias("text"))
    sizes = docs.groupBy("key").agg(F.max(F.octet_length("text")).alias("bytes"), F.count("*").alias("copies")).checkpoint()
    n = (sizes.agg(F.sum("bytes")).first()[0] or 0) // RANGE_BYTES + 1
    ranges = key_ranges(sizes.select("key"), n).join(sizes.select("key", "copies"), "key")
    # Each range also has the first document of the next one, after its own: nothing else has to travel.
    places = F.array_compact(F.array(F.struct(F.col("part"), F.lit(False).alias("guest")),
                                     F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("guest")))))
    dealt = (docs.dropDuplicates(["key"]).join(ranges, "key").select("key", "text", "copies", F.explode(places).alias("place"))
             .select("key", "text", "copies", "place.*").repartition("part"))
    # Anchors are found once for each text, before it meets its neighbour.
    marked = with_syncmers(dealt, "text", "found").withColumns(
        {"mark": fingerprint(or_own_hash(F.col("found"), F.col("text"))), "anchored": F.size("found") > 0}).drop("found")
    order = Window.partitionBy("part").orderBy("guest", "key")
    both = marked.withColumns({"next_text": F.lead("text").over(order), "next_mark": F.lead("mark").over(order)}).where("not guest")
    both = both.withColumn("cut", F.expr("length(text) div 4")).withColumn("kept", F.expr("left(text, int(length(text) - cut))"))
    both = both.withColumns({"edited": F.expr("concat(kept, left(next_text, int(cut)))"), "n_kept": F.length("kept"),
                             "rest": F.expr(f"concat(right(kept, {K - 1}), left(next_text, int(cut)))")}).drop("kept", "cut", "next_text")
    both = with_syncmers(both, "rest", "late")
    # The kept part has the anchors it had; only runs that reach beyond it are new. A text without anchors has its own hash at 0.
    changed = F.expr(f"""concat(
        CASE WHEN anchored THEN filter(mark, m -> (m & {LOW}L) + {K} <= n_kept) ELSE CAST(array() AS array<bigint>) END,
        transform(late, a -> shiftleft(CAST(a.hash AS bigint), 32) | CAST(a.position + greatest(n_kept - {K - 1}, 0) AS bigint)))""")
    both = both.withColumn("changed", changed)
    alone = fingerprint(or_own_hash(F.array().cast("array<struct<position:int,hash:bigint>>"), F.col("edited")))
    both = both.withColumn("edited_mark", F.when(F.size("changed") > 0, F.col("changed")).otherwise(alone))
    both = with_likeness(both, "mark", "edited_mark", "near_edited")
    both = with_likeness(both, "mark", "next_mark", "near_next")
    return (both.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(F.col("key.id").alias(key), "text", "edited", "mark", "edited_mark", "near_edited", "near_next"))
