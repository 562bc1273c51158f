"""Ranked lexical search: the documents that match each of a set of query texts best.

A term is a run of letters, digits and all characters beyond ASCII; only A-Z are lower-cased. A
document's score is the sum over the query's terms, repeats included, of the term's weight times
its impact in the document, which rises with its count there and falls with the document's length.
All scores are whole numbers.

Documents are dealt to shards of a bounded size. In a shard each term has a list of its documents by
falling impact. A search reads the lists of the query's terms from their tops, and looks up every
document that it meets in the other lists too. So it knows how far down each list it has seen every
entry, often further than it has read. No document that it hasn't met can score more than the
entries at those positions do together, and the search stops once that is below the last result.
Equal scores go to the smaller document id, so it goes on while they are equal.

Queries are worked on in blocks of bounded size: the terms of a block go to all tasks, and each
block reads the documents once. Weights, lengths and counts come from all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelkit.llm.words import pieces, ragged
from panelkit.session import checkpoint_root

# Bytes of the terms of a block of queries.
BLOCK_BYTES = 4_000_000
# Pairs of document and term in a shard, about.
SHARD_ENTRIES = 2_000_000
# Entries of each list that a search reads first; every step reads twice as many.
FIRST_READ = 64
# What ends a term becomes a space, A-Z lower case.
BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def term_counts(text: str | None) -> Counter[bytes]:
    """How often a text has each term."""
    found: Counter[bytes] = Counter()
    for piece in pieces((text or "").encode("utf-8", "surrogatepass").translate(BYTES)):
        found.update(piece.split())
    return found


@dataclass
class Query:
    key: object
    terms: np.ndarray  # places in the block's vocabulary
    times: np.ndarray


def query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """Blocks of queries with their vocabulary."""
    vocabulary: dict[bytes, int] = {}
    block: list[Query] = []
    size = 0
    for row in queries.select(F.col(key).alias("key"), F.col(text).alias("text")).toLocalIterator():
        counts = term_counts(row.text)
        n = sum(map(len, counts))
        if block and size + n > BLOCK_BYTES:
            yield vocabulary, block
            vocabulary, block, size = {}, [], 0
        terms = [vocabulary.setdefault(t, len(vocabulary)) for t in counts]
        block.append(Query(row.key, np.array(terms, np.int64), np.array(list(counts.values()), np.int64)))
        size += n
    if block:
        yield vocabulary, block


def matches(text: Column, vocabulary: dict[bytes, int]) -> Column:
    """Struct of the number of terms in a text, and the place and count of each that the vocabulary has."""

    @F.pandas_udf("n long, terms array<int>, times array<int>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.where(batch.notna(), None):
                counts = term_counts(text)
                known = counts.keys() & vocabulary.keys()
                rows.append((counts.total(), np.array([vocabulary[t] for t in known], np.int32),
                             np.array([counts[t] for t in known], np.int32)))
            yield pd.DataFrame(rows, columns=["n", "terms", "times"])

    return found(text)


@dataclass
class ImpactLists:
    """For each term the documents that have it, by falling impact."""

    begins: np.ndarray  # of each term's list
    ends: np.ndarray
    document: np.ndarray
    impact: np.ndarray
    entries: np.ndarray  # sorted keys of term and document, for direct access
    places: np.ndarray  # where in the lists each of them is
    n_documents: int

    def look_up(self, terms: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each document is in each term's list, and whether it is there."""
        wanted = terms[:, None] * self.n_documents + documents
        at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
        return self.places[at], self.entries[at] == wanted


def impact_lists(document: np.ndarray, term: np.ndarray, impact: np.ndarray, n_documents: int, n_terms: int) -> ImpactLists:
    order = np.lexsort((-impact, term))
    document, term, impact = document[order], term[order], impact[order]
    entries = term * n_documents + document
    places = np.argsort(entries)
    every = np.arange(n_terms)
    return ImpactLists(np.searchsorted(term, every), np.searchsorted(term, every, "right"), document, impact,
                       entries[places], places, n_documents)


def best(lists: ImpactLists, terms: np.ndarray, times: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and their scores, the ``top`` best and all that equal the last of them among these."""
    some = lists.ends[terms] > lists.begins[terms]
    terms, times = terms[some], times[some]
    begins, sizes = lists.begins[terms], lists.ends[terms] - lists.begins[terms]
    flags = np.cumsum(sizes) - sizes
    seen = np.zeros(sizes.sum(), bool)
    met = np.zeros(lists.n_documents, bool)
    position = np.zeros(len(terms), np.int64)  # all entries before it are seen
    documents, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    read, step = 0, FIRST_READ
    while (position < sizes).any():
        new = np.unique(lists.document[ragged(begins + read, np.clip(sizes - read, 0, step))])
        new = new[~met[new]]
        met[new] = True
        places, there = lists.look_up(terms, new)
        seen[(places + (flags - begins)[:, None])[there]] = True
        documents = np.append(documents, new)
        scores = np.append(scores, times @ np.where(there, lists.impact[places], 0))
        for k in range(len(terms)):
            ahead = seen[flags[k] + position[k] : flags[k] + sizes[k]]
            position[k] += len(ahead) if ahead.all() else ahead.argmin()
        read, step = read + step, step * 2
        limit = times @ np.where(position < sizes, lists.impact[begins + np.maximum(position, 1) - 1], 0)
        if len(scores) >= top and np.partition(scores, -top)[-top] > limit:
            break
    return documents, scores


def weight(n_documents: int, having: int) -> int:
    """A term's weight, by the number of documents and of those that have the term."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * having + 1)))


def search_block(docs: DataFrame, vocabulary: dict[bytes, int], queries: list[Query], key_type: pa.DataType, schema: str, top: int) -> DataFrame:
    """The best documents of each shard for each query of a block."""
    found = docs.select("doc", matches(F.col("text"), vocabulary).alias("m")).select("doc", "m.*").checkpoint()
    sizes = found.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    weights, entries = np.zeros(len(vocabulary), np.int64), 0
    # One row for each term of the block.
    for term, having in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = weight(sizes.documents, having)
        entries += having

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        terms, times = (pc.list_flatten(shard[c]).to_numpy().astype(np.int64) for c in ("terms", "times"))
        document = pc.list_parent_indices(shard["terms"]).to_numpy().astype(np.int64)
        length = 100 - 75 + 75 * shard["n"].to_numpy() * sizes.documents // sizes.terms
        impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[document]))
        lists = impact_lists(document, terms, impact, len(shard), len(weights))
        ids = pc.rank(shard["doc"], null_placement="at_end", tiebreaker="dense").to_numpy()
        rows: list[tuple[int, np.ndarray, np.ndarray]] = []
        for k, query in enumerate(queries):
            documents, scores = best(lists, query.terms, query.times, top)
            first = np.lexsort((ids[documents], -scores))[:top]
            first = first[scores[first] > 0]
            rows.append((k, documents[first], scores[first]))
        of = np.repeat([k for k, _, _ in rows], [len(d) for _, d, _ in rows])
        return pa.table({"query": pa.array(of, pa.int32()), "key": pa.array([queries[k].key for k in of], key_type),
                         "doc": shard["doc"].take(pa.array(np.concatenate([d for _, d, _ in rows]))),
                         "score": np.concatenate([s for _, _, s in rows])})

    n_shards = entries // SHARD_ENTRIES + 1
    # The rows of a checkpoint keep their order, so that a task that runs again deals them alike.
    dealt = found.withColumn("shard", F.monotonically_increasing_id() % n_shards).where(F.size("terms") > 0)
    hits = dealt.groupBy("shard").applyInArrow(search, schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = 10, key: str = "doc_id", text: str = "text",
                  query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query key, rank, document key, score): the ``top`` best documents of each query, those with score 0 left out.

    Every row of either table counts for itself, with repeated or null keys too; of equal scores
    null keys come last. Null and empty texts have no terms: as documents they are never found and
    don't count, as queries they find nothing. Texts may be of any length. Other columns are left
    out. An empty table on either side gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    types = {"key": queries.schema[query_key].dataType, "doc": docs.schema[key].dataType}
    schema = f"query int, key {types['key'].simpleString()}, doc {types['doc'].simpleString()}, score long"
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    parts = [search_block(docs, vocabulary, block, to_arrow_type(types["key"]), schema, top)
             for vocabulary, block in query_blocks(queries, query_key, query_text)]
    if not parts:
        parts = [docs.sparkSession.createDataFrame([], f"{schema}, rank int")]
    return reduce(DataFrame.unionByName, parts).select(F.col("key").alias(query_key), "rank", F.col("doc").alias(key), "score")
