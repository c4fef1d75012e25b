"""Near-duplicate embeddings: all pairs above a cosine, from products of int8 tiles.

Vectors are scaled to length one and rounded to int8 codes with a scale of their own, and
the length of each rounding error is kept.  The product of two tiles of codes is exact in
single precision, and the two error lengths bound how far it can be from the cosine.  Only
pairs whose bound reaches across the threshold are computed in full precision.

Every pair of tiles is one unit of work, so that no group of copies, however large, stays
in one task.  A unit returns link counts and one connection per linked vector, not pairs.
The work grows with the square of the number of vectors, the price of missing no pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_refinery.llm.runs import joined_labels
from catalog_refinery.operators.components import connected_components
from catalog_refinery.plans.storage import shared_root

TILE_ROWS, STRIP_ROWS = 4096, 256
_TILE = "tile int, ids binary, exact binary, codes binary, scales binary, errors binary"


def _usable(vector: Column) -> Column:
    """Not null, all components finite numbers, and some of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of the rows, a scale for each, and the length of what rounding takes away."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def _tile(table: pa.Table, stored: type) -> pa.Table:
    """One row that holds a tile; shorter vectors are filled up with zeros."""
    vectors = table.column("vector").combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), sizes.max()))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    codes, scales, errors = quantise(_unit(rows))
    parts = (table.column("id").to_numpy(), rows.astype(stored), codes, scales, errors)
    return pa.table({"tile": pa.array([table.column("tile")[0].as_py()], pa.int32())} | {
        name.split()[0]: [part.tobytes()] for name, part in zip(_TILE.split(", ")[1:], parts)
    })


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def tile_links(a: dict, b: dict, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two tiles with cosine >= threshold; within one tile, each pair once."""
    width = min(a["exact"].shape[1], b["exact"].shape[1])
    right = b["codes"][:, :width].astype(np.float32).T
    unit_a, unit_b = _unit(a["exact"]), _unit(b["exact"])
    # |u.v - u'.v'| <= |u - u'| |v'| + |u| |v - v'|, with |u| = 1 and |v'| <= 1 + |v - v'|; the rest covers rounding in floats
    slack_b, found = b["errors"] + 1e-6, []
    for at in range(0, len(unit_a), STRIP_ROWS):
        strip = slice(at, at + STRIP_ROWS)
        left = a["codes"][strip, :width].astype(np.float32)
        near = left @ right  # whole numbers below 2 ** 24 for up to 1040 components: exact
        near *= a["scales"][strip, None].astype(np.float32)
        near *= b["scales"].astype(np.float32)
        slack_a = a["errors"][strip] * (1 + b["errors"].max()) + width * 1e-7
        i, j = np.divmod(np.flatnonzero(near >= threshold - slack_a.max() - slack_b.max()), near.shape[1])
        if same:
            i, j = i[i + at < j], j[i + at < j]
        margin, value = slack_a[i] + slack_b[j], near[i, j]
        sure, open_ = value - margin >= threshold, np.abs(value - threshold) < margin
        for k in np.array_split(np.flatnonzero(open_), open_.sum() // 100_000 + 1):
            sure[k] = np.einsum("ij,ij->i", unit_a[at + i[k], :width], unit_b[j[k], :width]) >= threshold
        found.append((i[sure] + at, j[sure]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _unpack(row: dict, stored: type) -> dict:
    ids = np.frombuffer(row["ids"], np.int64)
    shape = (len(ids), -1)
    return {
        "ids": ids, "exact": np.frombuffer(row["exact"], stored).reshape(shape).astype(float), "codes": np.frombuffer(row["codes"], np.int8).reshape(shape),
        "scales": np.frombuffer(row["scales"]), "errors": np.frombuffer(row["errors"]),
    }


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and groups of the vectors with a cosine of at least ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links``, ``component_id`` (the smallest id that it
    reaches) and ``kept`` (whether that is itself).  A vector that is null, empty or zero or
    holds a null or non-finite component links with nothing.  Where rows share an id, the
    smallest vector counts; a null id is returned, without links.  Other columns are ignored.
    """
    stored = np.float32 if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else np.float64
    one = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    one = one.groupBy("id").agg(F.min(F.when(_usable(F.col("vector")), F.col("vector"))).alias("vector"))
    usable = one.where("id is not null and vector is not null")
    tiles = max(1, -(-usable.count() // TILE_ROWS))

    def compare(table: pa.Table) -> pa.Table:
        rows = [_unpack(r, stored) for r in table.sort_by("tile").to_pylist()]
        a, b, same = rows[0], rows[-1], len(rows) == 1
        i, j = tile_links(a, b, threshold, same)
        ids, j = (a["ids"], j) if same else (np.concatenate((a["ids"], b["ids"])), j + len(a["ids"]))
        links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        linked, label = np.flatnonzero(links), joined_labels(len(ids), i, j)
        return pa.table({"id": ids[linked], "links": links[linked], "joined": ids[label[linked]]})

    packed = (
        usable.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"))
        .groupBy("tile").applyInArrow(lambda table: _tile(table, stored), _TILE)
    )
    pairs = (
        packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    )
    shared_root(vectors.sparkSession)
    found = pairs.groupBy("low", "high").applyInArrow(compare, "id long, links long, joined long").checkpoint()
    groups = connected_components(found, "id", "joined")
    component = F.coalesce("component", "id")
    return (
        one.select("id").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
