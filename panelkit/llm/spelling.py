"""Groups rare spellings with the common word that they are one edit away from.

Two words are near if inserting, deleting or replacing one character turns one into the other.
That is so exactly if their common beginning and their common end together reach the length of
the longer word less one. A word's form is its commonest near word, if that is many times as
common as the word itself; following forms leads to the word's root.

Only words that share all but a third of their characters are compared. With L the length of
the longer word, the edit lies in one third of it, and both words have the same characters
before and after that third. Words that agree there are dealt to tiles of a bounded size,
and the blocks of each tile are compared as matrices of code points. A group of any size is
thus spread over many tasks. Tiles return one row for each word, never pairs.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import checkpoint_root

ZONES = 3
# Characters of the words that one side of a tile holds at most, about.
TILE_CHARS = 1 << 15
# Characters compared at once.
STEP_CHARS = 1 << 22


def letter_runs(text: Column, least: int) -> Column:
    """An array of the maximal runs of Latin letters that have at least ``least`` characters. Null has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{least},}})"), F.lit(1)),
                      F.array().cast("array<string>"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tiles(words: DataFrame) -> DataFrame:
    """Groups of words (word, n) such that each near pair is looked for in exactly one of them.

    ``members`` are structs of word, n and block. Of their pairs those count whose longer word has
    ``longer`` characters and whose common beginning ends from ``start`` to before ``end``; where
    ``cross`` is true only pairs of different blocks count.
    """
    size = F.length("word")
    keyed = (words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(ZONES - 1))).alias("zone"))
             .withColumns({"start": F.floor(F.col("longer") * F.col("zone") / ZONES).cast("int"),
                           "end": F.floor(F.col("longer") * (F.col("zone") + 1) / ZONES).cast("int")}))
    around = F.xxhash64("longer", "zone", F.left("word", "start"), F.right("word", F.col("longer") - F.col("end")))
    keyed = keyed.select("word", "n", "longer", "start", "end", around.alias("around"))
    sizes = keyed.groupBy("around").agg(F.count("*").alias("_n"), F.max("longer").cast("long").alias("_l")).where("_n > 1")
    blocks = F.ceil(F.col("_n") * F.col("_l") / TILE_CHARS)
    dealt = (keyed.join(sizes.select("around", blocks.alias("blocks")), "around")
             .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))))
    return (dealt.groupBy("around", "longer", "start", "end", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
            .agg(F.collect_list(F.struct("word", "n", "block")).alias("members")).where(F.size("members") > 1)
            .select("longer", "start", "end", (F.col("a") != F.col("b")).alias("cross"), "members"))


def aligned(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, back: bool) -> np.ndarray:
    """Words as rows of ``width`` code points, read forwards or backwards, with zeros after their end."""
    place = np.arange(width)
    inside = place < lengths[:, None]
    at = starts[:, None] + (lengths[:, None] - 1 - place if back else place)
    return np.where(inside, chars[np.where(inside, at, 0)], 0)


def partners(row: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of all pairs within the same row (rows are in order), about ``most`` pairs at a time."""
    after = np.searchsorted(row, row, "right") - np.arange(len(row)) - 1
    done = np.append(0, np.cumsum(after))
    first = 0
    while first < len(row):
        stop = max(first + 1, int(np.searchsorted(done, done[first] + most, "right")) - 1)
        i = np.repeat(np.arange(first, stop), after[first:stop])
        yield i, np.arange(len(i)) - np.repeat(done[first:stop] - done[first], after[first:stop]) + i + 1
        first = stop


def nearest_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a tile with near words there: how many, and the commonest of them."""
    for batch in batches:
        of = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["members"]))
        words, n, block = batch["members"].flatten().flatten()
        n, block = n.to_numpy(), block.to_numpy()
        chars = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        longer, start, end, cross = (batch[c].to_numpy(zero_copy_only=False)[of] for c in ("longer", "start", "end", "cross"))
        found = [np.zeros((2, 0), np.int64)]
        # Words of similar lengths share a matrix, so that it has few empty columns.
        widths = 1 << np.ceil(np.log2(longer)).astype(np.int64)
        for width in np.unique(widths).tolist():
            at = np.flatnonzero(widths == width)
            ahead, behind = (aligned(chars, begins[at], lengths[at], width, back) for back in (False, True))
            for i, j in partners(of[at], STEP_CHARS // width):
                a, b = at[i], at[j]
                wanted = (np.maximum(lengths[a], lengths[b]) == longer[a]) & (~cross[a] | (block[a] != block[b]))
                i, j, a, b = i[wanted], j[wanted], a[wanted], b[wanted]
                # Different words differ in some column; the first such column ends what they share.
                same = (ahead[i] != ahead[j]).argmax(1)
                near = (same >= start[a]) & (same < end[a]) & (same + (behind[i] != behind[j]).argmax(1) >= longer[a] - 1)
                found.append(np.stack([a[near], b[near]]))
        a, b = np.concatenate(found, axis=1)
        a, b = np.append(a, b), np.append(b, a)
        order = np.lexsort((pc.rank(words, tiebreaker="dense").to_numpy()[b], -n[b], a))
        a, b = a[order], b[order]
        word, first, count = np.unique(a, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([words.take(pa.array(word)), pa.array(count, pa.int64()), words.take(pa.array(b[first])),
                                          pa.array(n[b[first]], pa.int64())], ["word", "n_near", "near", "near_n"])


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form) without circles: where following the forms ends."""
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        jumped = found.join(ahead, "root", "left").checkpoint()
        found = jumped.select("word", F.coalesce("_next", "root").alias("root"))
        if jumped.where("_next is not null").isEmpty():
            return found


def variants(words: DataFrame, word: str = "word", least_chars: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for a table with a row for each occurrence of a word.

    Words of fewer than ``least_chars`` characters or ``least_count`` occurrences take no part, nor
    do nulls. ``n_near`` counts a word's near words. ``form`` is the commonest of them, the smallest
    in code-point order of several, if it occurs at least ``factor`` (over 1) times as often as the
    word; else it and its count ``form_n`` are null. ``root`` is the word itself if it has no form.
    Repeated rows count as often as they are there; other columns are left out. An empty table
    gives no rows. Words may be of any length.
    """
    checkpoint_root(words.sparkSession)
    counted = (words.select(F.col(word).alias("word")).where(F.length("word") >= max(least_chars, 1))
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint())
    near = tiles(counted).mapInArrow(nearest_in_tiles, "word string, n_near long, near string, near_n long")
    first = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("best"))
    is_form = -F.col("best.n") >= factor * F.col("n")
    found = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")).checkpoint()
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
