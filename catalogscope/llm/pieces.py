"""SentencePiece encoding and decoding of whole text columns.

A text is cut before each run of spaces, where no piece of the model reaches
across. Each distinct word is encoded once, together with all words of equal
length: one dynamic programme over positions finds for each prefix its last
piece and stores a backpointer.

The models are byte-pair models, whose encoding isn't the segmentation of the
highest total score. What the programme maximises over is therefore restricted:
a piece may follow another only if merging the two alone would leave them apart.
Exactly one segmentation of a word has this property throughout, and it is the
one that merging yields, so the ids equal the library's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogscope.llm.words import Substrings, mix, slices, span_hashes, text_bytes

SPACE = "▁"
#: Distinct words whose pieces a worker keeps; beyond it starts afresh.
KEPT_WORDS = 3_000_000
_NEVER = np.int64(1) << 40
_PAIR = np.int64(1) << 20


@dataclass
class PieceTables:
    """A byte-pair SentencePiece model as arrays; symbols after the last id are characters without a piece."""

    keys: np.ndarray  # sorted hashes of the symbols that encode alone as themselves
    symbols: np.ndarray  # the symbol of each key
    lengths: np.ndarray  # distinct byte lengths of these symbols
    rank: np.ndarray  # of the merge that makes the symbol; -1 for a character
    left: np.ndarray
    right: np.ndarray
    run: np.ndarray  # number of spaces, for a symbol of spaces only
    pairs: np.ndarray  # sorted left * 2**20 + right of each mergeable pair
    pair_rank: np.ndarray
    byte_ids: np.ndarray  # the id of each byte's fallback piece
    text: np.ndarray  # bytes of all pieces, one after another
    text_at: np.ndarray
    size: int  # number of pieces with an id


def _hash_all(strings: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(s) for s in strings], dtype=np.int64)
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    return span_hashes(data, np.concatenate([[0], ends[:-1]]), ends)


def read_pieces(model_path: str) -> PieceTables:
    """Tables of a ``.model`` file: byte-pair pieces, byte fallback, no normalisation."""
    import sentencepiece

    with open(model_path, "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = library.get_piece_size()
    if library.decode(library.encode("ﬁ  \x01 ")) != "ﬁ  \x01 " or library.encode("x") != library.encode(f"{SPACE}x")[-1:]:
        raise ValueError("the model must keep texts unchanged, start them with a space and fall back to bytes")
    special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(n)]
    names = ["" if special[i] else library.id_to_piece(i).replace(SPACE, " ") for i in range(n)]
    if any(" " in name.lstrip(" ") for name in names):
        raise ValueError("a piece of the model reaches across a space")
    names += sorted({c for name in names for c in name} - set(names))
    symbol_of = {name: i for i, name in enumerate(names) if name}
    order = {score: k for k, score in enumerate(sorted({-library.get_score(i) for i in range(n) if not special[i]}))}
    merged = {name: order[-library.get_score(i)] for name, i in symbol_of.items() if len(name) > 1}
    pairs = {
        (symbol_of[name[:k]], symbol_of[name[k:]]): (rank, symbol_of[name])
        for name, rank in merged.items()
        for k in range(1, len(name))
        if name[:k] in symbol_of and name[k:] in symbol_of
    }
    rank, left, right = (np.full(len(names), -1, dtype=np.int64) for _ in range(3))
    alone = []
    for name, symbol in symbol_of.items():
        parts, last = [symbol_of[c] for c in name], (-1, -1, -1)
        while len(parts) > 1:
            best = min(((*pairs[p], k) for k, p in enumerate(zip(parts, parts[1:], strict=False)) if p in pairs), key=lambda x: (x[0], x[2]), default=None)
            if best is None:
                break
            last = (best[0], parts[best[2]], parts[best[2] + 1])
            parts[best[2] : best[2] + 2] = [best[1]]
        if parts == [symbol]:
            alone.append(symbol)
            rank[symbol], left[symbol], right[symbol] = last
    hashes = _hash_all([names[s].encode() for s in alone])
    by_hash = np.argsort(hashes)
    pair_keys = np.array([a * int(_PAIR) + b for a, b in pairs], dtype=np.int64)
    by_pair = np.argsort(pair_keys)
    byte_ids = np.full(256, library.unk_id(), dtype=np.int64)
    texts = [name.encode() for name in names]
    for i in range(n):
        if library.is_byte(i):
            value = int(library.id_to_piece(i)[3:-1], 16)
            byte_ids[value], texts[i] = i, bytes([value])
        elif library.is_unknown(i):
            texts[i] = " ⁇ ".encode()
    return PieceTables(
        keys=hashes[by_hash],
        symbols=np.array(alone, dtype=np.int64)[by_hash],
        lengths=np.unique([len(names[s].encode()) for s in alone]),
        rank=rank,
        left=left,
        right=right,
        run=np.array([len(name) if name.strip(" ") == "" else 0 for name in names]),
        pairs=pair_keys[by_pair],
        pair_rank=np.array([r for r, _ in pairs.values()], dtype=np.int64)[by_pair],
        byte_ids=byte_ids,
        text=np.frombuffer(b"".join(texts), dtype=np.uint8),
        text_at=np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64),
        size=n,
    )


class WordEncoder:
    """Encodes words and keeps their pieces for the next batch of the same worker."""

    def __init__(self, tables: PieceTables) -> None:
        self.t = tables
        self.unknown = len(tables.rank)  # stands for a character that no piece contains
        self.start = self.unknown + 1
        self.longest_run = tables.run.max()
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[tables.keys >> np.uint64(44)] = True
        self.seen = np.full(1 << 21, -1, dtype=np.int64)  # judged pairs, and beside them the verdicts
        self.apart = np.zeros(1 << 21, dtype=bool)
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of two neighbouring pieces alone would give these two again."""
        key = a * _PAIR + b
        slot = (mix(key.astype(np.uint64)) >> np.uint64(43)).astype(np.int64)
        new = np.flatnonzero(self.seen[slot] != key)
        if len(new):
            fresh, back = np.unique(key[new], return_inverse=True)
            verdict = self._judge(fresh // _PAIR, fresh % _PAIR)
            out = self.apart[slot]
            out[new] = verdict[back]
            self.seen[slot[new]], self.apart[slot[new]] = key[new], out[new]
            # two new pairs may share a slot: the last key written must have its own verdict there
            self.apart[slot[new]] = verdict[np.searchsorted(fresh, self.seen[slot[new]])]
            return out
        return self.apart[slot]

    def _judge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges inside both pieces, latest first; a merge across their border that was due earlier parts the pair's claim."""
        t, ok = self.t, np.ones(len(a), dtype=bool)
        free = (a >= self.unknown) | (b >= self.unknown)
        runs = ~free
        runs[runs] = (t.run[a[runs]] > 0) & (t.run[b[runs]] > 0)
        ok[runs] = t.run[a[runs]] == self.longest_run
        left = np.flatnonzero(~free & ~runs)
        a, b, due = a[left], b[left], np.full(len(left), _NEVER)
        while len(left):
            key = a * _PAIR + b
            at = np.minimum(np.searchsorted(t.pairs, key), len(t.pairs) - 1)
            crossing = np.where(t.pairs[at] == key, 2 * t.pair_rank[at], _NEVER)
            ok[left[crossing < due]] = False
            ra, rb = t.rank[a], t.rank[b]
            go = np.flatnonzero((crossing >= due) & ((ra >= 0) | (rb >= 0)))
            left, a, b, ra, rb = left[go], a[go], b[go], ra[go], rb[go]
            undo_a = ra > rb
            due = np.where(undo_a, 2 * ra, 2 * rb + 1)
            a, b = np.where(undo_a, t.right[a], a), np.where(undo_a, b, t.left[b])
        return ok

    def encode(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each word."""
        hashes, first, back = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.words, hashes)
        new = at == len(self.words)
        new[~new] = self.words[at[~new]] != hashes[~new]
        if new.any():
            if len(self.words) > KEPT_WORDS:
                self.forget()
                new[:] = True
            self._learn(hashes[new], data, begin[first[new]], end[first[new]])
            at = np.searchsorted(self.words, hashes)
        count, start = self.count[at][back], self.at[at][back]
        offset = np.cumsum(count) - count
        return self.ids[np.repeat(start - offset, count) + np.arange(count.sum())], count

    def _learn(self, hashes: np.ndarray, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        order = np.argsort(end - begin, kind="stable")
        sizes = (end - begin)[order]
        ids, counts = [], np.empty(len(sizes), dtype=np.int64)
        at = 0
        while at < len(order):
            length = int(sizes[at])
            stop = min(int(np.searchsorted(sizes, length, side="right")), at + max(1, 4_000_000 // (length * len(self.t.lengths))))
            group = order[at:stop]
            found, counts[at:stop] = self._equal_length(data[begin[group][:, None] + np.arange(length)])
            ids.append(found)
            at = stop
        starts = np.cumsum(counts) - counts + len(self.ids)
        self.ids = np.concatenate([self.ids, *ids])
        by_hash = np.argsort(hashes[order])
        place = np.searchsorted(self.words, hashes[order][by_hash])
        self.words = np.insert(self.words, place, hashes[order][by_hash])
        self.at = np.insert(self.at, place, starts[by_hash])
        self.count = np.insert(self.count, place, counts[by_hash])

    def _pieces_in(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word, end, byte length and symbol of each substring that is a symbol, in order of their ends."""
        n, length = chars.shape
        flat, row = chars.ravel(), np.arange(n)[:, None] * length
        substrings = Substrings(flat)
        found = []
        for k in self.t.lengths[self.t.lengths <= length].tolist():
            begin = (row + np.arange(length - k + 1)).ravel()
            hashes = substrings.hashes(begin, begin + k)
            hit = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.t.keys, hashes[hit]), len(self.t.keys) - 1)
            real = self.t.keys[at] == hashes[hit]
            begin = begin[hit[real]]
            found.append((begin // length, begin % length + k, np.full(len(begin), k), self.t.symbols[at[real]]))
        is_start = (chars & 0xC0) != 0x80
        width = np.select([chars < 0x80, chars < 0xE0, chars < 0xF0], [1, 2, 3], 4)
        covered = np.zeros(n * length, dtype=bool)
        for word, stop, k, _ in found:
            single = k == width[word, stop - k]
            covered[(word * length + stop - k)[single]] = True
        begin = np.flatnonzero(is_start.ravel() & ~covered)
        k = width.ravel()[begin]
        found.append((begin // length, begin % length + k, k, np.full(len(begin), self.unknown)))
        word, stop, k, symbol = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(stop.astype(np.uint16) if length < 1 << 16 else stop, kind="stable")
        return word[order], stop[order], k[order], symbol[order]

    def _equal_length(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, length = chars.shape
        word, stop, k, symbol = self._pieces_in(chars)
        last = np.full((length + 1, n), -1, dtype=np.int64)
        back = np.zeros((length + 1, n), dtype=np.int64)
        last[0] = self.start
        edges = np.searchsorted(stop, np.arange(1, length + 2))
        for end in range(1, length + 1):
            part = slice(edges[end - 1], edges[end])
            w, size, piece = word[part], k[part], symbol[part]
            before = last[end - size, w]
            reached = before >= 0
            w, size, piece, before = w[reached], size[reached], piece[reached], before[reached]
            fits = self.stay_apart(before, piece)
            np.maximum.at(back[end], w[fits], size[fits])
            best = fits & (size == back[end][w])
            last[end, w[best]] = piece[best]
        at, everyone = np.full(n, length), np.arange(n)
        steps = []
        while (at > 0).any():
            steps.append((np.where(at > 0, last[at, everyone], -1), at.copy()))
            at = at - back[at, everyone]
        pieces = np.stack([s for s, _ in steps[::-1]], axis=1)
        ends = np.stack([e for _, e in steps[::-1]], axis=1)
        real = pieces >= 0
        pieces, ends, owner = pieces[real], ends[real], np.nonzero(real)[0]
        spelled = pieces >= self.t.size  # characters written as bytes
        size = np.ones(len(pieces), dtype=np.int64)
        size[spelled] = back[ends[spelled], owner[spelled]]
        out = np.repeat(pieces, size)
        fill = np.repeat(spelled, size)
        step = np.arange(len(out)) - np.repeat(np.cumsum(size) - size, size)
        where = np.repeat(owner * length + ends - size, size) + step
        out[fill] = self.t.byte_ids[chars.ravel()[where[fill]]]
        return out.astype(np.int32), np.bincount(owner, weights=size, minlength=n).astype(np.int64)


def piece_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts as the model sees them, begin and end of each word, and each row's first word.

    Spaces stand for the model's space symbol. A word is a run of spaces with
    what follows it; every text that isn't empty starts with one added space.
    """
    column = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), SPACE, " ")
    wide = pa.large_string()
    led = pc.binary_join_element_wise(pa.scalar(" ", wide), column, pa.scalar("", wide))
    column = pc.if_else(pc.equal(column, ""), column, led)
    data, starts = text_bytes(column)
    space = data == 0x20
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[starts[:-1][starts[:-1] < len(data)]] = True
    begin = np.flatnonzero(first)
    return data, begin, np.append(begin[1:], len(data)), np.searchsorted(begin, starts)


_encoders: dict[int, WordEncoder] = {}


def _encoder(shared) -> WordEncoder:
    """The worker's encoder for these tables, with the words it knows from earlier tasks."""
    if id(shared.value) not in _encoders:
        _encoders.clear()
        _encoders[id(shared.value)] = WordEncoder(shared.value)
    return _encoders[id(shared.value)]


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", out: str = "piece_ids") -> DataFrame:
    """Add column ``out``: the ids of each whole text, without begin or end symbols.

    A null or empty text gives an empty list. Other columns pass through; one
    that is named like ``out`` is replaced.
    """
    docs = docs.drop(out) if out != text else docs
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path))
    schema = docs.withColumn(out, F.lit(None).cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for part in slices(batch, text):
                data, begin, end, rows = piece_words(part.column(text))
                ids, count = encoder.encode(data, begin, end)
                offsets = np.concatenate([[0], np.cumsum(count)])[rows]
                yield _with(part, out, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())))

    return docs.mapInArrow(encode, schema)


def decode_pieces(docs: DataFrame, model_path: str, ids: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """Add column ``out``: the text that each list of ids stands for.

    Null and empty lists give an empty text. Bytes that aren't valid UTF-8 become
    the replacement character, and ids outside the model raise an error.
    """
    docs = docs.drop(out) if out != ids else docs
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path))
    schema = docs.withColumn(out, F.lit(None).cast("string")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = shared.value
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                lists = part.column(ids)
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                pieces = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)
                if len(pieces) and not (0 <= pieces.min() and pieces.max() < t.size):
                    raise ValueError("an id lies outside the model")
                width = t.text_at[pieces + 1] - t.text_at[pieces]
                at = np.cumsum(width) - width
                data = t.text[np.repeat(t.text_at[pieces] - at, width) + np.arange(width.sum())]
                ends = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(sizes)])]
                begin, end = ends[:-1], ends[1:]
                keep = np.ones(len(data), dtype=bool)
                led = begin[(end > begin)]
                keep[led[data[led] == 0x20]] = False  # the space that encoding adds
                starts = np.concatenate([[0], np.cumsum(keep)])[ends]
                data = data[keep].tobytes()
                try:
                    data.decode()
                    texts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
                except UnicodeDecodeError:
                    texts = pa.array([data[a:b].decode(errors="replace") for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.string())
                yield _with(part, out, texts)

    return docs.mapInArrow(decode, schema)


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    keep = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), values], [*keep, name])
