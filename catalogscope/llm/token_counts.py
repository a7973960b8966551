"""Token counts of whole texts, without tokenizing most of them.

Most words of a text are single pieces of the vocabulary. Which vocabulary
strings the model really encodes as one token is proved once, by encoding each of
them alone. A text's words are then looked up by hash: a proven word counts as
one token, and only the distinct remaining words are merged by the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from catalogscope.llm.pieces import SPACE, piece_words
from catalogscope.llm.words import slices, span_hashes

#: Remaining words whose counts a worker keeps; beyond it starts afresh.
KEPT_WORDS = 4_000_000
TOKEN_LIMIT = 4096


def single_token_words(model: bytes) -> np.ndarray:
    """Sorted hashes of the words (a space and what follows it) that the model encodes as exactly one token."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    names = [n for n in names if n.startswith(SPACE) and SPACE not in n[1:]]
    proven = [n.replace(SPACE, " ").encode() for n, ids in zip(names, library.encode([n[1:] for n in names]), strict=True) if len(ids) == 1]
    ends = np.cumsum([len(n) for n in proven], dtype=np.int64)
    return np.sort(span_hashes(np.frombuffer(b"".join(proven), dtype=np.uint8), np.append(0, ends[:-1]), ends))


class TokenCounter:
    """Counts the tokens of words; keeps the counts of merged words for later batches."""

    def __init__(self, model: bytes, proven: np.ndarray) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.proven = proven
        self.forget()

    def forget(self) -> None:
        self.known, self.count = self.proven, np.ones(len(self.proven), dtype=np.int64)

    def of_words(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of tokens of each word."""
        hashes = span_hashes(data, begin, end)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        rest = np.flatnonzero(self.known[at] != hashes)
        if len(rest):
            if len(self.known) > KEPT_WORDS:
                self.forget()
                return self.of_words(data, begin, end)
            new, first = np.unique(hashes[rest], return_index=True)
            buffer, spans = data.tobytes(), rest[first]
            # the model puts back the word's first space
            merged = self.library.encode([buffer[a + 1 : b].decode() for a, b in zip(begin[spans].tolist(), end[spans].tolist(), strict=True)], num_threads=1)
            counts = np.fromiter(map(len, merged), dtype=np.int64, count=len(merged))
            # a word that is only the added space has no text of its own
            counts[end[spans] - begin[spans] == 1] = 1
            place = np.searchsorted(self.known, new)
            self.known, self.count = np.insert(self.known, place, new), np.insert(self.count, place, counts)
            at = np.searchsorted(self.known, hashes)
        return self.count[at]


_counters: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", key: str = "doc_id", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row: ``key``, ``n_bytes`` of UTF-8, ``n_tokens`` and whether these exceed ``limit`` (``over_limit``).

    The counts are those of the model's library for the whole text, without begin
    or end symbols. A null or empty text has none. Every row gives one row,
    repeated or not; other columns are left out.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, single_token_words(model)))
    schema = docs.select(key).schema.add("n_bytes", "long").add("n_tokens", "long").add("over_limit", "boolean")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if id(shared.value) not in _counters:
            _counters.clear()
            _counters[id(shared.value)] = TokenCounter(*shared.value)
        counter = _counters[id(shared.value)]
        for batch in batches:
            for part in slices(batch, text):
                data, begin, end, rows = piece_words(part.column(text))
                sums = np.append(0, np.cumsum(counter.of_words(data, begin, end)))
                tokens = sums[rows[1:]] - sums[rows[:-1]]
                size = pc.fill_null(pc.binary_length(part.column(text)), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(key), size, pa.array(tokens), pa.array(tokens > limit)], [key, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(key, text).mapInArrow(count, schema)
