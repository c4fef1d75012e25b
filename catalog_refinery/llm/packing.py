"""Packing tokenised documents into training sequences of several lengths.

Documents are cut into windows of the longest size; what remains of each goes to the
tier of the smallest window that holds it.  Tiers are packed from the longest down: a
remainder opens a window, the gap behind it is filled with the largest pieces of shorter
tiers that fit, and the last tokens with the beginning of another piece.  Sequences so
leave full, at one of the window sizes.  They are dealt into step groups of equal token
counts.

Each task packs the documents it reads, a bounded number of tokens at a time, so nothing
is shuffled; only the last sequence of a task may need padding.
"""

from __future__ import annotations

import os
import string
import sys
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import itemgetter
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_refinery.llm.words import Words, find_words, spans, text_slices, word_hashes

ID_BYTES = 4
SLICE_BYTES = 256 << 10
#: Tokens held before packing, and words whose ids a task remembers.
BUFFER_TOKENS, KNOWN_WORDS = 2_000_000, 800_000
_BREAKS, _IS_MARK, _IS_LETTER = np.zeros((3, 256), bool)
_BREAKS[[0x20, 0x0A]] = True
#: ASCII punctuation that never joins the letters before it.
_IS_MARK[list(string.punctuation.replace("'", "").encode())] = True
_IS_LETTER[list(string.ascii_letters.encode())] = True
_PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window long, step_group long"
#: A piece: token count, order of arrival, first token, document id, the document's token count, ids.
Piece = tuple[int, int, int, int, int, bytes]


class WordTokens:
    """Token ids of texts, found word by word.

    Right for vocabularies that ignore case and never join characters across a space or line
    break, nor letters with the punctuation behind them.  Words are told apart by 64-bit
    hashes, and each is tokenised once as long as it is remembered.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Most vocabularies only lower-case plain letters before their model takes over; then that is done here.
        self.lower_only = self._prepared(string.ascii_letters) == [string.ascii_lowercase * 2]
        self._forget()

    def _forget(self) -> None:
        # Words by rising hash; arrays take a tenth of the room of a dictionary.
        self.known = np.zeros(0, np.uint64)
        self.ids, self.begin, self.size = np.zeros(0, np.uint32), np.zeros(0, np.uint32), np.zeros(0, np.uint32)

    def _prepared(self, text: str) -> list[str]:
        """What the model gets of a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _tokenized(self, words: list[str]) -> list[list[int]]:
        """Ids of single words; the model takes those of letters at once, the library any others."""
        letters = [i for i, w in enumerate(words) if w.isalpha() and not (self.lower_only and w.isascii())]
        pieces: dict[int, str] = {i: w.lower() for i, w in enumerate(words) if w.isascii() and w.isalpha()} if self.lower_only else {}
        prepared = self._prepared(" ".join(words[i] for i in letters))
        if len(prepared) == len(letters):  # else one has a letter that the vocabulary counts as a mark
            pieces |= zip(letters, prepared)
        tokenize = self.tokenizer.model.tokenize
        found = {i: [t.id for t in tokenize(piece)] for i, piece in pieces.items()}
        other = [i for i in range(len(words)) if i not in pieces]
        encoded = self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)
        found |= {i: e.ids for i, e in zip(other, encoded)}
        return [found[i] for i in range(len(words))]

    def _learn(self, words: Words, new: np.ndarray, hashes: np.ndarray) -> None:
        """Remember the ids of the words ``new``, whose hashes rise and are not known."""
        spelled = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[new].tolist(), words.ends[new].tolist())]
        ids = self._tokenized(spelled)
        size = np.fromiter(map(len, ids), np.uint32, len(ids))
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.begin = np.insert(self.begin, place, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, size.sum())))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = _without_marks(find_words(texts, _BREAKS))
        hashes, one, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        new = np.flatnonzero(np.searchsorted(self.known, hashes) == np.searchsorted(self.known, hashes, "right"))
        if len(new):
            self._learn(words, one[new], hashes[new])
        place = np.searchsorted(self.known, hashes)[which]
        size = self.size[place].astype(np.int64)
        ids = self.ids[spans(self.begin[place].astype(np.int64), size)].astype("<u4").tobytes()
        ends = (ID_BYTES * np.concatenate(([0], np.cumsum(size)))[words.first]).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


def word_tokens(path: str) -> WordTokens:
    """The words of a vocabulary file, remembered by this Python process for its later tasks."""
    # Functions of this package reach a process anew with every task; what is to stay needs a module of its own.
    kept = vars(sys.modules.setdefault("remembered_word_tokens", ModuleType("remembered_word_tokens")))
    return kept.get(path) or kept.setdefault(path, WordTokens(path))


def _without_marks(words: Words) -> Words:
    """Cut the punctuation at the end of words of plain letters off as words of its own."""
    letters_end = np.maximum.accumulate(np.where(_IS_MARK[words.data], 0, np.arange(1, len(words.data) + 1)))
    end = letters_end[words.ends - 1] if len(words.ends) else words.ends
    others = np.concatenate(([0], np.cumsum(~_IS_LETTER[words.data])))
    cut = (end > words.starts) & (end < words.ends)
    cut[cut] = others[end[cut]] == others[words.starts[cut]]
    place = np.concatenate(([0], np.cumsum(1 + cut)))
    starts, ends = np.repeat(words.starts, 1 + cut), np.repeat(words.ends, 1 + cut)
    starts[place[1:][cut] - 1] = ends[place[1:][cut] - 2] = end[cut]
    return Words(words.data, starts, ends, place[words.first], words.offsets)


def _part(piece: Piece, a: int, b: int) -> Piece:
    return b - a, piece[1], piece[2] + a, piece[3], piece[4], piece[5][a * ID_BYTES : b * ID_BYTES]


def pack(pieces: list[Piece], windows: tuple[int, ...]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences, longest windows first, and the pieces that fill none."""
    full, short = [], []
    for piece in pieces:
        whole = piece[0] - piece[0] % windows[0]
        full += [[_part(piece, a, a + windows[0])] for a in range(0, whole, windows[0])]
        if piece[0] > whole:
            short.append(_part(piece, whole, piece[0]))
    short.sort()
    for window, below in zip(windows, (*windows[1:], 0)):
        while short and short[-1][0] > below:
            sequence = [short.pop()]
            gap = window - sequence[0][0]
            while gap and short:
                fits = bisect_right(short, gap, key=itemgetter(0))
                piece = short.pop(max(fits - 1, 0))
                if piece[0] > gap:
                    insort(short, _part(piece, gap, piece[0]))
                    piece = _part(piece, 0, gap)
                sequence.append(piece)
                gap -= piece[0]
            if gap:
                return full, sequence
            full.append(sequence)
    return full, short


def pack_rest(pieces: list[Piece], windows: tuple[int, ...]) -> list[list[Piece]]:
    """Lay the last pieces end to end and cut them at the largest windows they fill; the end stays short."""
    out = []
    while pieces:
        room = next((w for w in windows if w <= sum(p[0] for p in pieces)), windows[0])
        sequence = []
        while room and pieces:
            piece = pieces.pop(0)
            if piece[0] > room:
                pieces.insert(0, _part(piece, room, piece[0]))
                piece = _part(piece, 0, room)
            sequence.append(piece)
            room -= piece[0]
        out.append(sequence)
    return out


def pack_documents(
    docs: DataFrame, tokenizer: str, windows: tuple[int, ...] = (2048, 1024, 512, 256), end_id: int = 1,
    step_tokens: int = 65_536, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token pieces of all documents, each with its place in a sequence.

    ``tokenizer`` is a file of the tokenizers library that every task can open; ``end_id``
    closes each document.  Returns one row per piece: doc_id, start (tokens of the document
    before it), length, ids (little-endian 32-bit), doc_tokens, sequence_id, offset, window
    (the sequence's size; the longest one where it needs padding) and step_group (sequences
    of ``step_tokens`` tokens together).  Null and empty texts consist of ``end_id``.  Repeated
    rows are packed one by one, also without an id.
    """
    if sorted(windows, reverse=True) != list(windows) or windows[-1] < 1:
        raise ValueError("windows must be positive and sorted from the longest")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, first = word_tokens(tokenizer), TaskContext.get().partitionId() << 40
        end, held, waiting, n, made, filled = end_id.to_bytes(ID_BYTES, "little"), 0, [], 0, 0, 0
        names = [c.split()[0] for c in _PIECE.split(", ")]

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal made, filled
            out = []
            for sequence in sequences:
                size, offset = sum(p[0] for p in sequence), 0
                window = size if size in windows else windows[0]
                for length, _, start, doc, total, ids in sequence:
                    out.append((doc, start, length, ids, total, first + made, offset, window, first + filled // step_tokens))
                    offset += length
                made, filled = made + 1, filled + window
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                for doc, ids in zip(part.column("doc_id").to_pylist(), tokens.encode(part.column("text"))):
                    size = len(ids) // ID_BYTES + 1
                    waiting.append((size, n, 0, doc, size, ids + end))
                    held, n = held + size, n + 1
                if held >= BUFFER_TOKENS:
                    sequences, waiting = pack(waiting, windows)
                    held = sum(p[0] for p in waiting)
                    if sequences:
                        yield rows(sequences)
        sequences, waiting = pack(waiting, windows)
        if sequences or waiting:
            yield rows(sequences + pack_rest(waiting, windows))

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, _PIECE)
