"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut between characters that no piece holds side by side, so no merge can cross a
cut. Each different chunk of a batch is then encoded with a score-ordered agenda of its
adjacent symbol pairs: the best-scored pair merges first, the leftmost among equals. The
short chunks of a batch advance together, one merge each a step, in numpy; a long chunk has
a heap of its own. Every text of an Arrow batch is also encoded by the sentencepiece library,
and the job fails if the two differ.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, four
bytes a token. A null or empty text has only the begin and end ids, and decodes to "".
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

# Encoded chunks that a worker keeps for later texts; it starts afresh when there are more.
KEPT_CHUNKS = 400_000
# Characters of text worked on at once, and the longest chunk that advances with others.
SLICE_CHARS = 500_000
SHORT = 24
NEVER = np.iinfo(np.int32).max
ODD = 0x9E3779B97F4A7C15
ODD_INVERSE = pow(ODD, -1, 1 << 64)

_codecs: dict[bytes, "Codec"] = {}


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start .. start + length - 1 of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Codec:
    """Encoder over one merge-type vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        known = [i for i in range(n) if not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)
                                             or library.is_byte(i))]
        pieces = {library.id_to_piece(i): i for i in known}
        letters = sorted(set("".join(pieces)))
        # A symbol is a piece or a letter that is no piece by itself; its number is the piece's id or lies above them.
        self.symbol = pieces | {c: n + k for k, c in enumerate(letters) if c not in pieces}
        self.n_pieces = n
        order = np.unique([-library.get_score(i) for i in known], return_inverse=True)[1]
        self.rank = np.full(n, NEVER, np.int32)
        self.rank[known] = order
        pairs = {(self.symbol[p[:k]], self.symbol[p[k:]]): i for p, i in pieces.items() for k in range(1, len(p))
                 if p[:k] in self.symbol and p[k:] in self.symbol}
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        self.pair_keys, self.pair_piece = np.sort(keys), np.array(list(pairs.values()), np.int32)[np.argsort(keys)]
        self.letter = np.zeros(0x110000, np.uint16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.adjacent = np.zeros((len(letters) + 1,) * 2, bool)
        for p in pieces:
            at = self.letter[[ord(c) for c in p]]
            self.adjacent[at[:-1], at[1:]] = True
        self.letter_symbol = np.array([NEVER] + [self.symbol[c] for c in letters], np.int32)
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.has_bytes = any(map(library.is_byte, range(n)))
        powers = np.full(SLICE_CHARS, ODD, np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers)
        powers[1:] = ODD_INVERSE
        self.inverses = np.cumprod(powers)
        self.forget()

    def forget(self) -> None:
        self.keys, self.at, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def recall(self, keys: np.ndarray, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Where the kept chunks have these sorted keys; encodes those that are new."""
        if len(self.keys) + len(keys) > KEPT_CHUNKS:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != keys[inside]
        if new.any():
            ids, counts = self.encode_chunks(chars, starts[new], lengths[new])
            self.at = np.insert(self.at, place[new], len(self.pool) + np.cumsum(counts) - counts)
            self.counts = np.insert(self.counts, place[new], counts)
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.pool = np.concatenate([self.pool, ids])
        return np.searchsorted(self.keys, keys)

    def merged(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that two symbols form, and its place in the agenda (NEVER if they form none)."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        piece = self.pair_piece[at]
        return piece, np.where(self.pair_keys[at] == keys, self.rank[piece], NEVER)

    def merge_short(self, symbols: np.ndarray) -> np.ndarray:
        """Merges each row's symbols in agenda order; NEVER fills what has been merged away or was padding."""
        n, width = symbols.shape
        if width == 1:
            return symbols
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = after - 2
        # One more column than needed, so that a pair with the end of the row never merges.
        symbols = np.hstack([symbols, np.full((n, 1), NEVER, np.int32)])
        after, before = (np.hstack([x, np.full((n, 1), width)]) for x in (after, before))
        piece, agenda = self.merged(symbols[:, :-1].ravel(), symbols[:, 1:].ravel())
        piece, agenda = piece.reshape(n, width), agenda.reshape(n, width)
        rows = np.arange(n)
        while len(rows):
            left = agenda[rows].argmin(1)
            going = agenda[rows, left] < NEVER
            rows, left = rows[going], left[going]
            right = after[rows, left]
            follower = after[rows, right]
            symbols[rows, left] = piece[rows, left]
            symbols[rows, right] = NEVER
            agenda[rows, right] = NEVER
            after[rows, left] = follower
            before[rows, follower] = left
            piece[rows, left], agenda[rows, left] = self.merged(symbols[rows, left], symbols[rows, follower])
            has = before[rows, left] >= 0
            r, b, a = rows[has], before[rows, left][has], left[has]
            piece[r, b], agenda[r, b] = self.merged(symbols[r, b], symbols[r, a])
        return symbols[:, :-1]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merges one chunk's symbols with a heap of pairs."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        values = np.array(symbols, np.int32)
        piece, rank = self.merged(values[:-1], values[1:])
        agenda = [(r, i, i + 1, a, b, p) for i, (r, p, a, b) in
                  enumerate(zip(rank.tolist(), piece.tolist(), symbols, symbols[1:])) if r < NEVER]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, a, b, merged = heapq.heappop(agenda)
            if after[left] != right or symbols[left] != a or symbols[right] != b:
                continue
            symbols[left], symbols[right] = merged, NEVER
            after[left] = follower = after[right]
            after[right] = -1
            if follower < n:
                before[follower] = left
            for i, j in ((before[left], left), (left, follower)):
                if i >= 0 and j < n:
                    p, r = self.merged(np.array([symbols[i]]), np.array([symbols[j]]))
                    if r[0] < NEVER:
                        heapq.heappush(agenda, (int(r[0]), i, j, symbols[i], symbols[j], int(p[0])))
        return symbols

    def spell(self, symbols: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Ids of symbols (NEVER: none): pieces as they are, others as the bytes of their character."""
        own = symbols < self.n_pieces
        if own.all():
            return symbols
        if not self.has_bytes:
            return np.where(own, symbols, self.library.unk_id())
        parts = [[s] if k else self.byte_ids[list(chr(c).encode())].tolist()
                 for s, k, c in zip(symbols.tolist(), own.tolist(), chars.tolist())]
        return np.array([i for p in parts for i in p], np.int32)

    def encode_chunks(self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each chunk, one chunk after another, and how many each has."""
        found: list[np.ndarray] = []
        order: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        letters = self.letter_symbol[self.letter[chars]]
        # Characters outside the vocabulary never merge and are chunks of their own.
        strange = letters[starts] == NEVER
        for length in np.unique(lengths[~strange]):
            of = np.flatnonzero((lengths == length) & ~strange)
            at = starts[of][:, None] + np.arange(length)
            symbols = self.merge_short(letters[at]) if length <= SHORT else np.array(
                [self.merge_long(letters[x].tolist()) for x in at], np.int32)
            left = symbols < NEVER
            if (symbols[left] < self.n_pieces).all():
                found.append(symbols[left])
                counts.append(left.sum(1))
                order.append(of)
            else:
                for k, row in enumerate(symbols):
                    ids = self.spell(row[left[k]], chars[at[k]][left[k]])
                    found.append(ids)
                    counts.append(np.array([len(ids)]))
                    order.append(of[k : k + 1])
        for k in np.flatnonzero(strange):
            ids = self.spell(np.array([NEVER]), chars[starts[k] : starts[k] + 1])
            found.append(ids)
            counts.append(np.array([len(ids)]))
            order.append(np.array([k]))
        n = np.concatenate(counts)
        first = np.cumsum(n) - n
        back = np.argsort(np.concatenate(order))
        return np.concatenate(found)[ragged(first[back], n[back])], n[back]

    def encode_slice(self, texts: list[str]) -> list[bytes]:
        """Token ids of some texts, none of them empty."""
        ends = np.cumsum([len(t) for t in texts])
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = self.letter[chars]
        cut = np.ones(len(chars), bool)
        cut[1:] = ~self.adjacent[kind[:-1], kind[1:]]
        cut[ends[:-1]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=len(chars))
        if len(chars) <= SLICE_CHARS:
            sums = np.zeros(len(chars) + 1, np.uint64)
            np.cumsum((chars + np.uint64(ODD >> 7)) * self.powers[: len(chars)], out=sums[1:])
            keys = (sums[starts + lengths] - sums[starts]) * self.inverses[starts] + lengths.astype(np.uint64)
            keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
            kept = self.recall(keys, chars, starts[first], lengths[first])[which]
            counts, ids = self.counts[kept], self.pool[ragged(self.at[kept], self.counts[kept])]
        else:
            ids, counts = self.encode_chunks(chars, starts, lengths)
        ids = ids.astype("<u4")
        bounds = np.append(0, np.cumsum(counts))[np.append(np.searchsorted(starts, ends[:-1]), len(starts))]
        return [x.tobytes() for x in np.split(ids, bounds[:-1])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        out = [b""] * len(texts)
        waiting: list[int] = []
        plain: list[str] = []
        size = 0

        def flush() -> None:
            if waiting:
                for k, ids in zip(waiting, self.encode_slice(plain)):
                    out[k] = ids
            waiting.clear()
            plain.clear()

        for k, text in enumerate(texts):
            if text:
                text = self.library.normalize(text)
                if size + len(text) > SLICE_CHARS:
                    flush()
                    size = 0
                waiting.append(k)
                plain.append(text)
                size += len(text)
        flush()
        for text, ids in zip(texts, out):
            if text and self.library.encode(text) != np.frombuffer(ids, "<u4").tolist():
                raise ValueError(f"ids differ from the sentencepiece library's for the text {text[:200]!r}")
        return [begin + ids + end for ids in out]

    def decode(self, ids: list[bytes | None]) -> list[str]:
        return [self.library.decode(np.frombuffer(x, "<u4").tolist()) if x else "" for x in ids]


def codec(model: bytes) -> Codec:
    """This worker's codec of a model, built once."""
    if model not in _codecs:
        _codecs[model] = Codec(model)
    return _codecs[model]


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(text: Column, model: bytes) -> Column:
    """Token ids of ``text`` with begin and end ids, as a binary column."""

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(codec(model).encode(batch.where(batch.notna(), None).tolist()), dtype=object)

    return encoded(text)


def decode(ids: Column, model: bytes) -> Column:
    """Text of a binary column of token ids."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(codec(model).decode(batch.tolist()), dtype=object)

    return decoded(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """Struct of a text's token ids and the text that they decode to, from one pass of one worker."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = codec(model).encode(batch.where(batch.notna(), None).tolist())
            yield pd.DataFrame({"ids": ids, "decoded": codec(model).decode(ids)}, dtype=object)

    return both(text)
