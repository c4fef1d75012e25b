"""Quality filtering by weak supervision: rules vote, and their agreement tells how far to trust each.

Every rule votes good or bad or abstains.  Expectation-maximisation over the counts of
vote patterns estimates how often each rule votes how on good and on bad texts, without
labels, and each pattern's probability of a good text decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_refinery.llm.text_stats import STATS, text_stats
from catalog_refinery.llm.words import text_slices
from catalog_refinery.plans.storage import shared_root

_REPORTED = STATS[:5]


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, tuple[float, float], tuple[float, float]]]:
    """Per rule: a measure, the range that votes good, and the wider range outside which it votes bad."""
    letters = F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))
    return {
        "few_symbols": (_share("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
        "new_lines": (_share("n_dup_lines", "n_lines"), (0, 0.05), (0, 0.3)),
        "new_phrases": (_share("n_repeat_words", "n_words"), (0, 0.15), (0, 0.4)),
        "word_length": (_share("word_chars", "n_words"), (3.5, 9), (2.5, 14)),
        "mixed_case": (F.col("n_upper") / letters, (0, 0.15), (0, 0.5)),
        "some_punctuation": (_share("n_marks", "n_words"), (0.02, 0.4), (0, 0.8)),
        "plain_characters": ((letters + F.col("n_digits")) / F.greatest(F.col("word_chars"), F.lit(1)), (0.93, 2), (0.88, 2)),
        "few_digits": (_share("n_digits", "word_chars"), (0, 0.05), (0, 0.25)),
    }


def _votes(stats: DataFrame) -> Column:
    """The vote pattern as a number, a base-3 digit per rule: 0 abstains, 1 good, 2 bad."""
    pattern = F.lit(0)
    for i, (measure, good, fair) in enumerate(rules().values()):
        vote = F.when(F.col("n_words") < 1, 0).when(measure.between(*good), 1).when(measure.between(*fair), 0).otherwise(2)
        pattern = pattern + vote * 3**i
    return pattern.cast("int")


def label_model(votes: np.ndarray, counts: np.ndarray, prior_good: float = 0.85, strength: float = 0.02) -> np.ndarray:
    """Probability of a good text for each vote pattern (rows of 0, 1, 2) with the given counts.

    A text is assumed good or bad, and rules to vote independently given that.  Each rule
    knows one kind of fault, so by the prior a bad vote says much and a good vote little; the
    prior weighs ``strength`` of all texts.
    """
    if not len(counts):
        return np.zeros(0)
    one_hot = votes[:, :, None] == np.arange(1, 3)  # an abstention says nothing
    prior = np.array([[0.97, 0.03], [0.6, 0.4]])  # good texts, bad texts: votes good, votes bad
    table = np.repeat(prior[:, None, :], votes.shape[1], axis=1)
    share, weight = prior_good, max(1.0, strength * counts.sum())
    posterior = None
    while True:
        scores = np.einsum("pkv,ckv->pc", one_hot, np.log(table)) + np.log([share, 1 - share])
        now = 1 / (1 + np.exp(np.clip(scores[:, 1] - scores[:, 0], -500, 500)))
        if posterior is not None and np.abs(now - posterior).max() < 1e-6:
            return now
        posterior = now
        for c, p in enumerate((posterior, 1 - posterior)):
            mass = np.einsum("p,pkv->kv", counts * p, one_hot) + weight * prior[c]
            table[c] = mass / mass.sum(axis=1, keepdims=True)
        share = ((counts * posterior).sum() + weight * prior_good) / (counts.sum() + weight)


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, probability and verdict per document.

    Returns ``doc_id``, the counts of ``text_stats`` that name a fault, ``base_failed`` (too
    short, or too many repeated phrases), ``good_probability`` and ``kept``.  Null and empty
    texts have no words, so they fail.  Repeated rows are judged one by one; other columns
    are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, text_stats(part.column("text")).T)], ["doc_id", *STATS])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    stats = narrow.mapInArrow(run, ", ".join(f"{c} long" for c in ("doc_id", *STATS)))
    shared_root(docs.sparkSession)
    judged = stats.select("doc_id", *_REPORTED, _votes(stats).alias("pattern")).checkpoint()
    found = judged.groupBy("pattern").count().orderBy("pattern").collect()  # at most 3 ** rules
    patterns = np.array([r["pattern"] for r in found], dtype=np.int64)
    votes = patterns[:, None] // 3 ** np.arange(len(rules())) % 3
    good = label_model(votes, np.array([r["count"] for r in found], dtype=float))
    table = docs.sparkSession.createDataFrame(
        list(zip(patterns.tolist(), good.tolist())), "pattern int, good_probability double"
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return judged.join(F.broadcast(table), "pattern").select(
        "doc_id", *_REPORTED, failed.alias("base_failed"), "good_probability",
        (~failed & (F.col("good_probability") >= 0.5)).alias("kept"),
    )
