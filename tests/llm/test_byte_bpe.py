"""Byte-level encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from tokenizers import Tokenizer

from catalog_refinery.llm.byte_bpe import Lexicon, compile_lexicon, decode_ids, encode_texts, learn_lexicon
from catalog_refinery.llm.words import find_words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    """Odd mixtures of blanks, endings behind apostrophes, marks, scripts and special tokens."""
    rng = random.Random(1)
    parts = [*"ab'strevlmd 12!\n\t ", " ", "　", "é", "ß", "́", "中", "😀", "٣", "\x85", "\x00", "'re", "'ll", "'s", " the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    return [*texts, None, "", "<|endof", "text|>", "a" * 30_000, " word's" * 50_000]


def test_ids_and_texts_equal_the_library(spark):
    texts = made_up_texts()
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(0, texts[0], -1), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    plain = Tokenizer.from_file(VOCABULARY)
    ids = [e.ids for e in plain.encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False)]
    expected = sorted((-1 if r[0] is None else r[0], struct.pack(f"<{len(i)}I", *i), plain.decode(i, skip_special_tokens=False)) for r, i in zip(rows, ids))
    for lexicon in (learn_lexicon(docs, VOCABULARY), learn_lexicon(docs, VOCABULARY, max_words=20), learn_lexicon(docs.limit(0), VOCABULARY)):
        encoded = encode_texts(docs, VOCABULARY, lexicon)
        got = decode_ids(encoded.selectExpr("*", "ids as kept"), VOCABULARY).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.kept), r.text) for r in got) == expected
        assert all(r.n_tokens == len(r.kept) // 4 for r in got)
    assert encode_texts(docs.limit(0), VOCABULARY, lexicon).collect() == []


def test_lexicon_keeps_to_its_size(spark):
    docs = spark.createDataFrame([(i, " common" * 9 + f" rare{i}") for i in range(50)], "doc_id long, text string")
    size = lambda n: len(Lexicon(SparkFiles.get(learn_lexicon(docs, VOCABULARY, max_words=n))).ids_from) - 1
    assert size(2) == 2 and size(1000) == 52  # " common" and " rare"; then also the first word and the numbers


def test_automaton_shares_endings(tmp_path):
    words = sorted(f"{a}{b}{c}".encode() for a in "abc" for b in ("", "long", "longer") for c in ("ing", "ings", "é"))
    row = compile_lexicon(words, [[i] for i in range(len(words))])
    with pa.OSFile(str(tmp_path / "lexicon"), "wb") as out, pa.ipc.new_file(out, row.schema) as file:
        file.write_batch(row)
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    assert len(lexicon.final) < 20 < sum(map(len, words))
    asked = [*words, b"a", b"aing s", b"along", b"alonginx", b"d"]
    found = lexicon.find(find_words(pa.array([w.decode().replace(" ", "_") for w in asked])))
    assert found.tolist() == [*range(len(words)), *[-1] * 5]


def test_decoding_odd_ids(spark):
    ids = [("x", struct.pack("<3I", 50256, 4_000_000_000, 64)), ("y", None), ("z", struct.pack("<1I", 187))]
    got = decode_ids(spark.createDataFrame(ids, "text string, ids binary").withColumnRenamed("text", "name"), VOCABULARY).collect()
    plain = Tokenizer.from_file(VOCABULARY)
    assert [tuple(r) for r in got] == [("x", "<|endoftext|>a"), ("y", ""), ("z", plain.decode([187], skip_special_tokens=False))]
