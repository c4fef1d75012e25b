"""Archives, embeddings, text counts, mixing, packing and the learned operators on small rows made for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from catalog_refinery.llm import warc
from catalog_refinery.llm.cotraining import classify_quality
from catalog_refinery.llm.languages import automata, identify_languages, parse_costs, sample_texts
from catalog_refinery.llm.mixing import mix_sources
from catalog_refinery.llm.packing import WordTokens, pack_documents
from catalog_refinery.llm.quality_rules import judge_quality
from catalog_refinery.llm.text_stats import text_stats
from catalog_refinery.llm.toxicity import learn_grammar, score_toxicity, without_copies
from catalog_refinery.llm.vectors import near_duplicate_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score int"


def some_docs(n: int = 60) -> list[tuple]:
    """Made-up documents in two invented languages, with nulls, an empty text and a repeated row."""
    rng, out = random.Random(4), []
    for i in range(n):
        stems = ("ka", "to", "mi", "ru") if i % 2 else ("sch", "ung", "ber", "ein")
        words = ["".join(rng.choices(stems, k=rng.choice([1, 2, 3]))) for _ in range(rng.choice([60, 300, 3000]))]
        out.append((i, " ".join(words).capitalize() + ".", "ab"[i % 3 > 0], i))
    return [*out, out[0], (900, None, None, 1), (901, "", "c", None), (None, "x y", "a", 2)]


def test_archives_return_every_page(spark, tmp_path):
    noise = random.Random(1)
    big = "".join(chr(noise.randrange(32, 900)) for _ in range(3000))
    pages = [(i, f"http://e.x/{i}\n", big if i % 3 == 0 else f"<p>{i} é</p>" * i) for i in range(1, 60)]
    pages += [(100, None, None), (101, "u", ""), (102, "u", "<p>1 é</p>")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/w")
    for split in (700, 1 << 20):
        got = {r.record_id: r for r in warc.read_archives(spark, archives, split).collect()}
        assert len(got) == len(pages)
        for page, _, html in pages:
            data, row = (html or "").encode(), got[page]
            assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
            again = html == big and page != 57
            assert (row.record_type, row.refers_to) == (("revisit", 57) if again else ("response", None))
            assert row.payload is None if again else bytes(row.payload) == data
    assert warc.read_archives(spark, []).count() == 0


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:25] + rng.normal(size=(25, 16)) * 0.4, base[:5] * 3]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [1.0, None]), (204, [])]
    monkeypatch.setattr("catalog_refinery.llm.vectors.TILE_ROWS", 20)
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(vectors))
    for _ in group:
        group = np.array([group[row].min() for row in linked])
    expected = {(i, int(linked[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(vectors))}
    assert {tuple(r) for r in found} == expected | {(i, 0, i, True) for i, _ in odd}


def test_text_counts_equal_plain_python():
    texts = ["a b c a b c", "x\nx\n\nx y\n", None, "", "É#$ a b\n É#$ a b", "a a a a", "q\r\nq\r\n q", "l\nl"]
    for text, row in zip(texts, text_stats(pa.array(texts)).tolist()):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert row[:5] == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]
        assert row[-1] == len(set(words))


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame(some_docs(400), SCHEMA)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    total, taken = sum(r["size"] for r in rows), defaultdict(int)
    for r in rows:
        taken[r.source] += r["size"] * r.copies
        assert r.copies <= 2 and r["size"] == len(WORD.findall(r.text or ""))
    target = {r.source: r.target for r in rows}
    assert abs(sum(target.values()) - 1.5 * total) < 1e-6 * total
    for r in rows:
        assert r.target <= 2 * r.source_size and abs(taken[r.source] - r.target) <= 3000
    assert mix_sources(docs.limit(0)).count() == 0


def test_packing_holds_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, t) for i, t, *_ in some_docs()[:50]] + [(70, None), (71, "It's  éa, b\x0b\tC'Re <|endoftext|>'s\n\n"), (72, "\u0f57, \u0130! ABC.")]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), path).collect()
    by_doc, by_sequence, tokenizer = defaultdict(list), defaultdict(list), Tokenizer.from_file(path)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc, text in rows:
        found = sorted(by_doc[doc], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in found), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in found] == np.cumsum([0, *[p.length for p in found]])[:-1].tolist()
    sizes = []
    for found in by_sequence.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == np.cumsum([0, *[p.length for p in found]])[:-1].tolist()
        sizes.append(sum(p.length for p in found))
    assert max(sizes) <= 2048 and sum(s not in (256, 512, 1024, 2048) for s in sizes) <= 2


def test_remembered_words_take_little_memory():
    """Many different words, made up for the test: their ids stay right, and little is kept for each."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens, tokenizer = WordTokens(path), Tokenizer.from_file(path)
    texts = [" ".join(f"{'abcdefghij'[j % 10]}{i * 5000 + j}" for j in range(5000)) for i in range(16)]
    tracemalloc.start()
    for text in texts:
        tokens.encode(pa.array([text]))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 150 * 80_000
    for text in texts[::5]:
        assert np.frombuffer(tokens.encode(pa.array([text]))[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_learned_operators(spark):
    rows = some_docs(200)
    docs = spark.createDataFrame(rows, SCHEMA)
    labelled = docs.selectExpr("doc_id", "text", "if(doc_id % 2 = 1, 'one', 'two') as lang")
    found = identify_languages(docs, sample_texts(labelled.where("doc_id < 100"))).collect()
    known = [r for r in found if r.doc_id is not None and r.doc_id < 200]
    assert all(r.lang_pred == ("one" if r.doc_id % 2 else "two") and 0 <= r.score <= 1 for r in known)
    assert {r.lang_pred for r in found if r.doc_id in (900, 901)} == {"und"}

    # invented insults, inflected at random, in a quarter of the texts
    rude = [(i, t + " du grompf%s ding." % "aeiou"[i % 5] if t and i and i % 4 == 0 else t) for i, t, *_ in rows]
    toxic = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 200)], "doc_id long, toxic int")
    texts = spark.createDataFrame(rude, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(texts, learn_grammar(texts, toxic.where("doc_id < 150"))).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(1, 200)) and scores[900] < 0.5
    assert score_toxicity(texts, learn_grammar(texts, toxic.limit(0))).where("score >= 0.5").count() == 0

    # every fifth text is made junk by symbols
    junk = [(i, re.sub(r"(\w) ", r"\1*** ", t) if t and i and i % 5 == 0 else t, s, x) for i, t, s, x in rows]
    docs = spark.createDataFrame(junk, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1, 150)], "doc_id long, quality int")
    kept = classify_quality(docs, labels)
    assert kept.columns == ["doc_id", "text", "source", "score", "kept"] and kept.count() == len(rows)
    assert all(r.kept == (r.doc_id % 5 > 0) for r in kept.where("doc_id between 1 and 199").collect())
    assert classify_quality(docs, labels.limit(0)).where("not kept").count() == 0
    judged = judge_quality(docs).collect()
    assert all(r.kept == (r.doc_id % 5 > 0 and not r.base_failed) for r in judged if r.doc_id and r.doc_id < 200)
    assert judge_quality(docs.limit(0)).count() == 0


def test_short_toxic_posts_are_learned_one_by_one(spark):
    # made-up posts of three words, every third one with an invented insult
    names = ["".join(p) for p in itertools.product("bdk", "aeo", "lmn", "iu", "rst")]
    posts = [(i, f"du grompf{'aeiou'[i % 5]} {n}" if i % 3 == 0 else f"wir sehen {n}") for i, n in enumerate(names)]
    texts = spark.createDataFrame(posts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(texts, learn_grammar(texts, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(len(posts)))


def test_only_near_copies_with_one_label_are_merged(spark):
    rng = random.Random(8)
    passage, *own = [[f"w{rng.randrange(10**6)}" for _ in range(n)] for n in [40, *[80] * 30]]
    rows = [(" ".join(passage + o), i % 2) for i, o in enumerate(own)]  # a third of each text is shared
    copies = [(t + " end", y) for t, y in rows]
    clean = [(t, 0) for t, y in rows if y]
    found = without_copies(spark.createDataFrame(rows + copies + rows + clean, "text string, toxic int")).collect()
    assert sorted((r.text.removesuffix(" end"), r.toxic) for r in found) == sorted(rows + clean)


def test_headers_in_another_language_are_not_taken_for_the_language(spark):
    # made-up texts; all of the second language open with a long header in the first
    rng = random.Random(5)

    def prose(stems: tuple, n: int) -> str:
        return " ".join("".join(rng.choices(stems, k=rng.choice([1, 2, 3]))) for _ in range(n))

    one, two = ("ka", "to", "mi", "ru"), ("sch", "ung", "ber", "ein")
    rows = [(i, prose(one, 200) + " " + prose(two if i % 2 else one, 800), "two" if i % 2 else "one") for i in range(80)]
    samples = sample_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    plain = spark.createDataFrame([(i, prose(two if i % 2 else one, 50)) for i in range(20)], "doc_id long, text string")
    found = identify_languages(plain, samples).collect()
    assert all(r.lang_pred == ("two" if r.doc_id % 2 else "one") for r in found)


def test_parse_runs_across_words():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdé", k=rng.choice([1, 2, 5]))) for _ in range(30)]
    samples = [" ".join(words[i * step % 30] for i in range(300)) for step in (1, 7)]  # the same words in another order
    texts = [" ".join(rng.choices(words, k=n)) for n in (1, 5, 400, 9000)] + ["a" * 5000, "x1y" * 300, samples[0], samples[1][40:900], "", None, "7"]
    references = automata(samples)
    for text, costs in zip(texts, parse_costs(pa.array(texts), references)):
        plain = [w + b" " for w in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode())]
        for sample, bits, cost in zip(samples, references.bits, costs):
            known, piece, pieces = f" {sample} ".encode(), b" ", int(bool(plain))
            for byte in b"".join(plain):
                piece += bytes([byte])
                if piece not in known:
                    piece, pieces = bytes([byte]) if byte in known else b"", pieces + 1
            assert cost == pieces * bits
    for i, step in enumerate((1, 7)):
        text = " ".join(words[(i * step + 3) % 30] for i in range(20))
        assert parse_costs(pa.array([text]), references)[0].argmin() == i


def test_small_source_is_mixed_in_order_of_size_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr("catalog_refinery.llm.mixing.PART_ROWS", 60)
    rows = [(i, "w " * (i % 97 + 1), "small" if i < 60 else None if i < 120 else "large", 0) for i in range(2000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), most=1.3).collect()
    assert len(mixed) == len(rows)
    for source in ("small", None):
        found = sorted((r for r in mixed if r.source == source), key=lambda r: (-r["size"], r.doc_id))
        copies = np.cumsum([r.copies for r in found])
        assert np.abs(copies - 1.3 * np.arange(1, 61)).max() < 1
