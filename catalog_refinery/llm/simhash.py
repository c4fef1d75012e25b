"""Near-duplicate documents by SimHash: texts whose fingerprints differ in few bits.

A fingerprint has one bit per bit of a 64-bit shingle hash, set where over half of
the text's shingles set it.  Close fingerprints are found with the pigeonring
principle: cut the 64 bits into a ring of segments, one more than the bits that may
differ.  For any two close fingerprints there is a segment from which every chain of
consecutive segments stays within its proportional share of the differences.  The
first segment of such a chain is therefore equal, and of the next one at least one
half.  These bits form the key under which fingerprints meet; the longer chains are
checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_refinery.llm.runs import joined_labels, whole_runs
from catalog_refinery.llm.words import find_words, text_slices
from catalog_refinery.operators.components import connected_components
from catalog_refinery.plans.storage import shared_root

BITS = 64
_KEY = (1 << 48) - 1  # a key uses no more bits than these; the segment's number goes below them
#: Bytes with A-Z as a-z and every blank as a space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[0x09:0x0E] = 0x20
#: For each byte, its eight bits spread over the bytes of a 64-bit word.
_BIT_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per group of hashes ``first[i]:first[i + 1]``, the bits that over half of them set.

    Counts eight bits at a time in the eight bytes of a word, over blocks of at most 255 hashes.
    """
    sizes = np.diff(first)
    blocks = -(-sizes // 255)
    block_first = np.concatenate(([0], np.cumsum(blocks)))
    at = np.repeat(first[:-1], blocks) + 255 * (np.arange(block_first[-1]) - np.repeat(block_first[:-1], blocks))
    some = np.flatnonzero(sizes)
    bits = np.zeros((len(sizes), BITS), bool)
    if len(some):
        parts = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones = np.add.reduceat(_BIT_BYTES[parts[:, k]], at).view(np.uint8).reshape(-1, 8)
            counts = np.add.reduceat(ones, block_first[:-1][some], axis=0, dtype=np.int64)
            bits[some, 8 * k : 8 * k + 8] = 2 * counts > sizes[some, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def text_fingerprints(texts: pa.Array, shingle_words: int, seed: int = 42) -> np.ndarray:
    """Unsigned 64-bit fingerprints; zero for a text without words.

    A-Z count as lower case.  A shingle is ``shingle_words`` consecutive words joined by
    one space, repeats included; a shorter text is one shingle.
    """
    words = find_words(texts)
    plain = _PLAIN[words.data]
    kept = plain != 32
    kept[1:] |= kept[:-1].copy()  # one space after each word stays
    place = np.concatenate(([0], np.cumsum(kept)))
    joined = plain[kept].tobytes()
    starts, ends = place[words.starts], place[words.ends]
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(shingles)))
    lead = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], shingles)
    last = np.minimum(lead + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    shingle = map(joined.__getitem__, map(slice, starts[lead].tolist(), ends[last].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingle, repeat(seed)), np.uint64, len(lead))
    return _majority_bits(hashes, first)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                bits = text_fingerprints(part.column("text"), shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits)], ["doc_id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, fingerprint long")


def _ring(max_bits: int) -> list[tuple[int, list[int]]]:
    """Per segment of the ring: its first bit, and how many bits each chain that starts there covers."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    widths = [b - a for a, b in zip(cuts, cuts[1:])]
    return [(cuts[i], np.cumsum(widths[i:] + widths[:i]).tolist()) for i in range(max_bits + 1)]


def _keyed(nodes: DataFrame, max_bits: int) -> DataFrame:
    """One row per key of each fingerprint, with the fingerprint turned so that the key's segment comes first."""
    rows = []
    for i, (first_bit, chains) in enumerate(_ring(max_bits)):
        bits = F.col("fingerprint")
        if first_bit:
            bits = F.shiftrightunsigned(bits, first_bit).bitwiseOR(F.shiftleft(bits, BITS - first_bit))
        middle = (chains[0] + chains[1]) // 2
        head, near, far = (1 << chains[0]) - 1, (1 << middle) - 1, (1 << chains[1]) - 1
        for half, mask in enumerate((near, far - near + head)):
            key = F.shiftleft(bits.bitwiseAND(F.lit(mask & _KEY)), 8).bitwiseOR(F.lit(2 * i + half))
            rows.append(F.struct(key.alias("key"), bits.alias("bits")))
    return nodes.select("node", F.explode(F.array(*rows)).alias("k")).select("k.key", "k.bits", "node")


def _close_pairs(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that share a key: of each linked set, one link from every member to its first."""
    masks = np.array([[(1 << n) - 1 for n in chains] for _, chains in _ring(max_bits)], dtype=np.uint64)
    for table in whole_runs(batches, "key"):
        key, bits, node = (table.column(c).to_numpy() for c in ("key", "bits", "node"))
        chain = masks[(key & 255) // 2]
        at, lag, found = np.arange(len(key)), 1, [np.zeros((2, 0), np.int64)]
        while len(at := at[at + lag < len(key)]) and len(at := at[key[at] == key[at + lag]]):
            differ, a = (bits[at] ^ bits[at + lag]).view(np.uint64), at
            for n in range(1, max_bits + 2):
                near = np.bitwise_count(differ & chain[a, n - 1]) <= n * max_bits // (max_bits + 1)
                differ, a = differ[near], a[near]
            found.append(np.stack((a, a + lag)))
            lag += 1
            if sum(x.shape[1] for x in found) > 1_000_000:
                found = [_forest(len(key), found)]
        a, b = _forest(len(key), found)
        yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["src", "dst"])


def _forest(n: int, pairs: list[np.ndarray]) -> np.ndarray:
    """The same connections with fewer pairs."""
    label = joined_labels(n, *np.concatenate(pairs, axis=1))
    member = np.flatnonzero(label != np.arange(n))
    return np.stack((member, label[member]))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id that the document reaches.  Null, empty and blank texts have fingerprint
    zero and are linked like any other.  Repeated rows are returned as often as they come;
    a row without an id takes the group of its fingerprint.  Other columns are ignored.
    """
    marked = fingerprints(docs, shingle_words, id_col, text_col)
    shared_root(docs.sparkSession)
    marked = marked.checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    labels = nodes.withColumnRenamed("node", "component_id")
    if max_bits:
        links = (
            _keyed(nodes.where("node is not null"), max_bits)
            .repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(lambda batches: _close_pairs(batches, max_bits), "src long, dst long")
        )
        reached = connected_components(links)
        labels = nodes.join(reached, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        )
    return marked.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
