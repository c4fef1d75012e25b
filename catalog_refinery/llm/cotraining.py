"""Quality classification by co-training: two views of a document teach each other.

One classifier sees the text's content, the other the page's metadata.  In each round both
label the unlabelled sample, and what one is sure of becomes training data of the other.
At the end both are calibrated on labelled documents they were not trained on, and a
document's quality is their joint verdict.  A view that tells nothing is calibrated to say
so and then neither teaches nor decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_refinery.llm.logistic import decide, fit_logistic, sigmoid
from catalog_refinery.llm.text_stats import STATS, text_stats
from catalog_refinery.llm.words import find_words, text_slices, word_hashes

#: Bounds of the samples that the classifiers are fitted on.
LABELLED_ROWS, UNLABELLED_ROWS = 10_000, 10_000
_WORD_BINS, _META_BINS = 64, 64


def content_view(texts: pa.Array) -> np.ndarray:
    """Shape of the text and a hashed profile of its words."""
    stats = dict(zip(STATS, text_stats(texts).T.astype(float)))
    words, letters, lines = (np.maximum(x, 1) for x in (stats["n_words"], stats["n_upper"] + stats["n_lower"], stats["n_lines"]))
    shape = [
        np.log1p(stats["n_words"]) / 4, stats["word_chars"] / words / 8, np.minimum(stats["n_symbols"] / words, 3),
        np.minimum(stats["n_marks"] / words, 3), stats["n_dup_lines"] / lines, stats["n_repeat_words"] / words,
        stats["n_upper"] / letters, stats["n_digits"] / np.maximum(stats["word_chars"], 1), stats["n_types"] / words,
    ]
    found = find_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    bins = (word_hashes(found) % np.uint64(_WORD_BINS)).astype(np.int64)
    profile = np.bincount(text * _WORD_BINS + bins, minlength=len(texts) * _WORD_BINS).reshape(-1, _WORD_BINS)
    return np.column_stack([*shape, np.sqrt(profile / words[:, None])])


def metadata_view(part: pa.RecordBatch) -> np.ndarray:
    """Source, language and stored length of the page."""
    out = np.zeros((part.num_rows, _META_BINS + 1))
    for column in ("source_bin", "lang_bin"):
        out[np.arange(part.num_rows), part.column(column).to_numpy()] += 1
    out[:, -1] = np.log1p(np.maximum(part.column("n_chars").to_numpy(zero_copy_only=False), 0)) / 8
    return out


def _views(docs: DataFrame) -> DataFrame:
    """What both views need; columns that ``docs`` lacks count as null."""
    get = lambda c, kind: (F.col(c) if c in docs.columns else F.lit(None)).cast(kind)
    place = lambda c: F.pmod(F.xxhash64(F.lit(c), get(c, "string")), F.lit(_META_BINS)).cast("int").alias(f"{c}_bin")
    return docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), get("text", "string").alias("text"), place("source"), place("lang"),
        F.coalesce(get("n_chars", "double"), F.lit(0.0)).alias("n_chars"),
    )


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both views and the label (nan: none) of a bounded sample, picked by a hash of the ids."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    order = F.xxhash64(F.lit(11), "doc_id")
    with_label = known.orderBy(order, "doc_id").limit(LABELLED_ROWS)
    without = docs.select("doc_id").where("doc_id is not null").join(labels, "doc_id", "left_anti")
    without = without.select("doc_id", F.lit(None).cast("double").alias("quality")).orderBy(order, "doc_id").limit(UNLABELLED_ROWS)
    picked = F.broadcast(with_label.union(without).withColumnsRenamed({"doc_id": "of", "quality": "label"}))
    rows = _views(docs).join(picked, F.col("row")["doc_id"] == F.col("of")).drop("row")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                both = [content_view(part.column("text")), metadata_view(part)]
                packed = [pa.array([r.tobytes() for r in view.astype(np.float32)], pa.binary()) for view in both]
                yield pa.RecordBatch.from_arrays([part.column("of"), part.column("label"), *packed], ["doc_id", "label", "a", "b"])

    found = rows.mapInArrow(run, "doc_id long, label double, a binary, b binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["a"], r["b"]))
    view = lambda c, width: np.array([np.frombuffer(r[c], np.float32) for r in found], float).reshape(len(found), width)
    labels_ = np.array([np.nan if r["label"] is None else r["label"] for r in found])
    return view("a", 9 + _WORD_BINS), view("b", _META_BINS + 1), labels_


def co_train(views: list[np.ndarray], label: np.ndarray, rounds: int = 4, sure: float = 0.98, added: int = 500) -> list[np.ndarray]:
    """Weights of both views and of their joint verdict; ``label`` is nan where unknown.

    A view passes on a verdict only if its calibrated probability is above ``sure``, and at
    most ``added`` per class and round.
    """
    known = np.flatnonzero(~np.isnan(label))
    held = known[::3]
    taught = [dict(zip(own.tolist(), label[own].tolist())) for own in [np.setdiff1d(known, held)] * 2]
    while True:
        models, odds = [], []
        for view, own in zip(views, taught):
            rows = np.fromiter(own, np.int64)
            model = fit_logistic(view[rows], np.fromiter(own.values(), float))
            scale = fit_logistic(decide(view[held], model)[:, None], label[held])
            models.append(np.append(model[:-1] * scale[0], model[-1] * scale[0] + scale[1]))
            odds.append(decide(view, models[-1]))
        if rounds == 0:
            joint = fit_logistic(np.column_stack(odds)[held], label[held])
            return [*models, joint]
        rounds -= 1
        for i, other in ((0, 1), (1, 0)):
            new = np.array([r for r in np.flatnonzero(np.isnan(label)).tolist() if r not in taught[other]], np.int64)
            for verdict, side in ((1.0, 1), (0.0, -1)):
                trust = sigmoid(side * odds[i][new])
                best = np.argsort(-trust, kind="stable")[:added]
                taught[other].update((r, verdict) for r in new[best[trust[best] > sure]].tolist())


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``score`` (probability of good quality) and ``kept`` (at least 0.5).

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  ``docs`` holds ``doc_id`` and
    ``text``, and ``source``, ``lang`` and ``n_chars`` where known; nulls there are values like
    others.  Null and empty texts are scored as texts without words.  Repeated rows are scored
    one by one.  If the labels do not show both classes, every document is kept with score 1.
    ``score`` and ``kept`` replace columns of these names.
    """
    docs = docs.drop("score", "kept")
    *views, label = _sample(docs, labels)
    known = label[~np.isnan(label)]
    models = co_train(views, label) if min((known == 1).sum(), (known == 0).sum()) >= 5 else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                score = np.ones(part.num_rows)
                if models:
                    both = content_view(part.column("text")), metadata_view(part)
                    score = sigmoid(decide(np.column_stack([decide(v, m) for v, m in zip(both, models)]), models[2]))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("text"), pa.array(score)], ["row", "text", "score"])

    rows = _views(docs)
    scored = rows.mapInArrow(run, rows.select("row", "text").schema.add("score", "double"))
    return scored.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], "score", (F.col("score") >= 0.5).alias("kept"))
