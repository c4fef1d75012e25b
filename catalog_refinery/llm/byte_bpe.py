"""Byte-level BPE with a lexicon of frequent words as a minimal acyclic transducer.

The words of the whole corpus are counted and the frequent ones compiled into one
automaton whose equal endings are shared.  The numbers on the arcs of a word's path add up
to the word's place in the table of token ids.  The lexicon is a file that Spark hands to
every executor, where all Python workers map the same memory.  Words that it lacks are
merged by the vocabulary's own rules, so the ids never depend on what the lexicon holds.

Texts are cut into words, and words looked up, with array passes over the bytes of many
texts at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_refinery.llm.words import BYTE_VALUES, Words, byte_column, span_hashes, spans, text_slices
from catalog_refinery.plans.storage import job_folder, new_token, shared_root

SLICE_BYTES = 1 << 20
_SPACE, _APOSTROPHE = 0x20, 0x27
_BLANK, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(5)
#: Below each bit of a 64-bit word, all lower bits.
_LOWER = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def byte_symbols() -> dict[str, int]:
    """The characters by which vocabularies write bytes: visible Latin-1 ones stand for themselves, the rest follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteVocabulary:
    """A vocabulary file of the tokenizers library: how it cuts, merges and spells words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.words = Tokenizer.from_file(path)
        self.words.no_truncation()
        self.words.no_padding()
        self.cut = self.words.pre_tokenizer
        added = self.words.get_added_tokens_decoder().values()
        if self.words.normalizer is not None or not isinstance(self.cut, ByteLevel) or self.cut.add_prefix_space:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError(f"{path} has added tokens that depend on what stands beside them")
        longest_first = sorted((t.content.encode() for t in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, longest_first))) if longest_first else None
        self.words.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._learn_kinds(np.arange(128))

    def _learn_kinds(self, points: np.ndarray) -> None:
        """Ask the vocabulary itself which characters it takes for letters, numbers and blanks."""
        for c in points.tolist():
            joins = (k for k, before in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")) if len(self.cut.pre_tokenize_str(before + chr(c))) == 1)
            self.kinds[c] = next(joins, _BLANK)

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """The kind of the character that each byte belongs to."""
        kinds = self.kinds[data]
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
            point = data[lead].astype(np.int64) & (0x7F >> size)
            for k in (1, 2, 3):
                more = size > k
                point[more] = point[more] << 6 | data[lead[more] + k] & 0x3F
            found = self.kinds[point]
            if (found == _UNKNOWN).any():
                self._learn_kinds(np.unique(point[found == _UNKNOWN]))
                found = self.kinds[point]
            for k in (0, 1, 2, 3):
                kinds[lead[size > k] + k] = found[size > k]
        return kinds

    def split(self, texts: pa.Array) -> Words:
        """The words of every text as the vocabulary cuts them; together they hold every byte."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        n = len(data)
        special = [m.span() for m in self.added.finditer(data)] if self.added and n else []
        border = np.zeros(n + 1, bool)  # no word goes on from before it
        border[offsets] = True
        special = [(a, b) for a, b in special if not border[a + 1 : b].any()]
        border[[x for span in special for x in span]] = True

        kinds = self._byte_kinds(data)
        begins = border.copy()
        begins[1:-1] |= kinds[1:] != kinds[:-1]
        # The last blank before a word stands apart from earlier ones, and a space joins the word.
        after = np.flatnonzero((kinds[1:] != _BLANK) & (kinds[:-1] == _BLANK) & ~border[1:-1]) + 1
        last = after - 1
        for _ in range(3):
            last = last - ((data[last] & 0xC0) == 0x80)
        begins[last] = True
        begins[after[data[after - 1] == _SPACE]] = False
        # Short endings behind an apostrophe that begins a word.
        mark = np.flatnonzero((data == _APOSTROPHE) & begins[:-1])
        ahead = np.append(data, np.zeros(2, np.uint8))
        one, two = ahead[mark + 1], ahead[mark + 2]
        short = np.isin(one, list(b"stmd"))
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        short &= ~border[mark + 1]
        long &= ~border[mark + 1] & ~border[np.minimum(mark + 2, n)]
        begins[mark[short | long] + 1] = False
        begins[mark[short] + 2] = True
        begins[mark[long] + 3] = True
        for a, b in special:
            begins[a + 1 : b] = False
        edges = np.flatnonzero(begins)
        return Words(data, edges[:-1], edges[1:], np.searchsorted(edges, offsets), offsets)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of single words, by the merge rules."""
        return [e.ids for e in self.words.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where each id's begin; unused ids have none."""
        symbols, tokens = byte_symbols(), self.words.get_vocab(with_added_tokens=True)
        spelled = [b""] * (max(tokens.values(), default=-1) + 1)
        for token, i in tokens.items():
            plain = all(c in symbols for c in token)
            spelled[i] = bytes(symbols[c] for c in token) if plain else token.encode()
        return np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])


def compile_lexicon(words: list[bytes], ids: list[list[int]]) -> pa.RecordBatch:
    """The minimal automaton of distinct sorted ``words``, with their token ids, as one row of arrays.

    A state has four 64-bit words, a bit for each byte that leads on; ``first`` counts the
    arcs before each of these words.  An arc's number is how many words precede those
    that take it, so the numbers along a path give the word's place.
    """
    known: dict[tuple, int] = {}
    path: list[list] = [[]]
    before = b""
    for word in [*words, b""]:
        shared = len(commonprefix((before, word)))
        while len(path) > shared + 1:  # nothing more can follow here: reuse an equal state or add one
            state = known.setdefault(tuple(path.pop()), len(known))
            path[-1].append((before[len(path) - 1], state))
        path += [[] for _ in word[shared:]]
        if word:
            path[-1].append(None)  # a word ends here
        before = word
    known.setdefault(tuple(path[0]) + ("root",), len(known))

    bits, first, final, target, number, reached = [], [], [], [], [], []
    for state in known:
        arcs = [a for a in state if a not in (None, "root")]
        final.append(None in state)
        seen, row = int(None in state), [0] * 4
        for quarter in range(4):
            first.append(len(target))
            for byte, to in arcs:
                if byte >> 6 == quarter:
                    row[quarter] |= 1 << (byte & 63)
                    target.append(to)
                    number.append(seen)
                    seen += reached[to]
        bits += row
        reached.append(seen)
    flat = [i for own in ids for i in own]
    parts = {
        "bits": np.array(bits, np.uint64), "first": np.array(first, np.int32), "final": np.array(final, np.uint8),
        "target": np.array(target, np.int32), "number": np.array(number, np.int32),
        "ids": np.array(flat, np.uint32), "ids_from": np.cumsum([0, *map(len, ids)], dtype=np.int64),
    }
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], pa.array(x)) for x in parts.values()], list(parts))


class Lexicon:
    """A compiled lexicon, read in place from a memory-mapped file."""

    def __init__(self, path: str):
        row = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        part = lambda name: row.column(name).values.to_numpy()
        self.bits, self.first, self.final, self.target = map(part, ("bits", "first", "final", "target"))
        self.number, self.ids, self.ids_from = map(part, ("number", "ids", "ids_from"))

    def find(self, words: Words) -> np.ndarray:
        """Each word's place in the lexicon, or -1; all words go on byte by byte together."""
        found = np.full(len(words.starts), -1)
        at, place, ends = np.arange(len(found)), words.starts, words.ends
        state, passed = np.full(len(found), len(self.final) - 1), np.zeros(len(found), np.int64)
        while len(at):
            over = place == ends
            if over.any():
                here = over & (self.final[state] > 0)
                found[at[here]] = passed[here]
                at, place, ends, state, passed = (x[~over] for x in (at, place, ends, state, passed))
            byte = words.data[place]
            cell, bit = 4 * state + (byte >> 6), byte & 63
            leads = self.bits[cell]
            on = (leads >> bit & np.uint64(1)).astype(bool)
            if not on.all():
                at, place, ends, passed, cell, bit, leads = (x[on] for x in (at, place, ends, passed, cell, bit, leads))
            arc = self.first[cell] + np.bitwise_count(leads & _LOWER[bit])
            state, passed, place = self.target[arc], passed + self.number[arc], place + 1
        return found


def word_counts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """How often each word, as the vocabulary cuts them, occurs in all texts: ``word`` (binary) and ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = ByteVocabulary(vocabulary)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words = rules.split(part.column("text"))
                hashes = span_hashes(BYTE_VALUES[words.data], words.starts, words.ends)
                _, one, n = np.unique(hashes, return_index=True, return_counts=True)
                sizes = words.ends[one] - words.starts[one]
                spelled = byte_column(words.data[spans(words.starts[one], sizes)], sizes, pa.binary())
                yield pa.RecordBatch.from_arrays([spelled, pa.array(n)], ["word", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text != ''")
    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_lexicon(docs: DataFrame, vocabulary: str, max_words: int = 150_000, text_col: str = "text") -> str:
    """Compile the most frequent words of all texts; returns the name under which every task finds the lexicon.

    It takes in the words that occur at least 2**k times, for the smallest k that keeps it to
    ``max_words``: this bounds memory and changes no result.  Without a word it is empty.
    """
    spark = docs.sparkSession
    shared_root(spark)
    counts = word_counts(docs, vocabulary, text_col).checkpoint()
    level = F.floor(F.log2("n")).cast("int")
    levels = dict(counts.groupBy(level.alias("k")).count().collect())  # one row per power of two
    lowest, held = 64, 0
    while lowest and held + levels.get(lowest - 1, 0) <= max_words:
        lowest -= 1
        held += levels.get(lowest, 0)
    words = sorted(bytes(r.word) for r in counts.where(level >= lowest).select("word").collect())
    row = compile_lexicon(words, ByteVocabulary(vocabulary).merge(words))

    name = f"lexicon-{new_token()}.arrow"
    folder = job_folder(spark, "lexicons")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{name}", compression=None) as out, pa.ipc.new_file(out, row.schema) as file:
        file.write_batch(row)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def encode_texts(docs: DataFrame, vocabulary: str, lexicon: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian, 32 bits each).

    ``vocabulary`` is a byte-level file of the tokenizers library that every task can open,
    ``lexicon`` a name from ``learn_lexicon``, of these or of other texts.  The ids are the
    library's own, with no tokens added at either end; the text of a special token is that
    token.  Null and empty texts have no ids.  Repeated rows are returned as often as they
    come, also without an id; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, known = ByteVocabulary(vocabulary), Lexicon(SparkFiles.get(lexicon))
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words = rules.split(part.column("text"))
                place = known.find(words)
                new = np.flatnonzero(place < 0)
                spelled = [words.data[a:b].tobytes() for a, b in zip(words.starts[new].tolist(), words.ends[new].tolist())]
                number = {w: i for i, w in enumerate(dict.fromkeys(spelled))}
                merged = rules.merge(list(number))
                place[new] = [len(known.ids_from) - 1 + number[w] for w in spelled]
                sizes = np.concatenate((np.diff(known.ids_from), np.array([len(m) for m in merged], np.int64)))
                begin = np.concatenate((known.ids_from[:-1], len(known.ids) + np.cumsum([0, *map(len, merged)])[:-1]))
                table = np.concatenate((known.ids, np.array([i for m in merged for i in m], np.uint32)))
                ids = table[spans(begin[place], sizes[place])]
                n_tokens = np.diff(np.concatenate(([0], np.cumsum(sizes[place])))[words.first])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_tokens), byte_column(ids.astype("<u4"), 4 * n_tokens, pa.binary())],
                    ["doc_id", "n_tokens", "ids"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """The text behind each row's token ids, in place of the ids; all other columns stay.

    Special tokens are spelled out.  Ids that the vocabulary lacks are left out, bytes that are no UTF-8 become
    U+FFFD, and null gives an empty text.  A column named ``text`` is replaced.
    """
    others = [c for c in encoded.columns if c not in (ids_col, "text")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, begin = ByteVocabulary(vocabulary).spellings()
        for batch in batches:
            texts = []
            for own in batch.column("ids"):
                ids = np.frombuffer(own.as_buffer() or b"", "<u4")
                ids = ids[ids < len(begin) - 1]
                spelled = letters[spans(begin[ids], begin[ids + 1] - begin[ids])]
                texts.append(spelled.tobytes().decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = encoded.select(F.struct(*others).alias("row"), F.col(ids_col).alias("ids"))
    schema = rows.select("row").schema.add("text", "string")
    return rows.mapInArrow(run, schema).select("row.*", "text")
