"""Large quoted CSV exports, read by many tasks at once.

Whether a line break ends a record depends on how many quotes stand before it in the file.
A first pass counts quotes, lines and records in every split that Spark makes of the files;
from running totals over the splits each task then knows how its own one begins, and numbers
its records and lines as if it had read the whole file.  Only a record that lies across a
border between splits is put together from its pieces in a small shuffle.  Spark's CSV parser
reads the records, with the options of the export format.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_refinery.plans.storage import shared_root
from catalog_refinery.sources.csv_exports import CSV_OPTIONS, EXPORT_SCHEMA, TABLE_COLUMNS, _file_name

_COUNTS = "file string, block long, lines long, quotes long, records_even long, records_odd long, returns boolean"
_PIECE = "file string, file_name string, record long, first_line long, last_line long, text string, whole boolean"


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """Consecutive lines of one split, with its file and where it begins."""
    for batch in batches:
        if batch.num_rows:
            file, block = batch.column("file").dictionary_encode().indices.to_numpy(), batch.column("block").to_numpy()
            cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield batch.column("file")[a].as_py(), int(block[a]), batch.slice(a, b - a)


def _quotes_before(lines: pa.Array, so_far: int) -> np.ndarray:
    """How many quotes stand before each line, and behind the last one."""
    return so_far + np.concatenate(([0], np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))))


def _starts(lines: pa.Array, quotes: np.ndarray) -> np.ndarray:
    """The lines that begin a record: outside quotes and not empty but for a carriage return."""
    empty = pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
    return (quotes[:-1] % 2 == 0) & ~empty


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, block), runs in groupby(_runs(batches), key=lambda run: run[:2]):
        n_lines = quotes = even = odd = 0
        returns = None
        for *_, run in runs:
            lines = run.column("line")
            if returns is None:
                returns = (lines[0].as_py() or "").endswith("\r")
            before = _quotes_before(lines, quotes)
            even += int(_starts(lines, before).sum())
            odd += int(_starts(lines, before + 1).sum())
            n_lines, quotes = n_lines + len(lines), int(before[-1])
        row = [file, block, n_lines, quotes, even, odd, returns]
        yield pa.RecordBatch.from_pydict({c.split()[0]: [v] for c, v in zip(_COUNTS.split(", "), row)})


def _split_states(counts: Iterable[tuple]) -> dict[tuple[str, int], tuple[int, int, int, bool]]:
    """Quotes, lines and records before each split of a file, and whether its lines end in carriage returns too."""
    out = {}
    for file, splits in groupby(sorted(counts), key=lambda row: row[0]):
        quotes = lines = records = 0
        returns = None
        for _, block, n_lines, n_quotes, even, odd, own_returns in splits:
            returns = own_returns if returns is None else returns
            out[file, block] = quotes % 2, lines, records, returns
            quotes, lines, records = quotes + n_quotes, lines + n_lines, records + (odd if quotes % 2 else even)
    return out


def read_large_exports(spark: SparkSession, path: str) -> DataFrame:
    """Every data record of the export files with its place: file_name, record_no, first_line and last_line, then the export columns.

    Records count from 1 behind the header, lines from 1 with it; an empty line between
    records counts as a line only.  Values and malformed flags are those of a one-task read.
    A file may be cut anywhere, also inside quotes.  A quote inside an unquoted field is not
    supported, as it hides where records end.  The driver holds some 100 bytes per split.
    """
    shared_root(spark)
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        _file_name(text).alias("file_name"), F.col("value").alias("line"),
    )
    states = _split_states(tuple(r) for r in lines.drop("file_name").mapInArrow(_count, _COUNTS).collect())
    shared = spark.sparkContext.broadcast(states)

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, block), runs in groupby(_runs(batches), key=lambda run: run[:2]):
            if (file, block) not in shared.value:
                raise RuntimeError(f"{file} was split in another way while it was read")
            quotes, line_no, record, returns = shared.value[file, block]
            held: list[str] = []  # lines of a record that is still open
            held_from, cut = line_no + 1, quotes == 1
            for *_, run in runs:
                found, texts = run.column("line"), run.column("line").to_pylist()
                before = _quotes_before(found, quotes)
                starts, name, rows = _starts(found, before), run.column("file_name")[0].as_py(), []
                for i, line in enumerate(texts):
                    line_no += 1
                    if starts[i]:
                        record, held, held_from, cut = record + 1, [], line_no, False
                    elif before[i] % 2 == 0:
                        continue  # an empty line between records
                    held.append(line)
                    if before[i + 1] % 2 == 0:
                        held[-1] = line.removesuffix("\r") if returns else line
                        rows.append((file, name, record, held_from, line_no, "\n".join(held), not cut))
                        held = []
                quotes = int(before[-1])
                yield _pieces(rows)
            if held:
                yield _pieces([(file, name, record, held_from, line_no, "\n".join(held), False)])

    pieces = lines.mapInArrow(assemble, _PIECE).checkpoint()
    joined = pieces.where("not whole").groupBy("file", "file_name", "record").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first_line", "text"))), lambda p: p["text"]), "\n").alias("text"),
    )
    records = pieces.where("whole").drop("whole").unionByName(joined).where("record > 1")  # the first one is the header
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    parsed = records.withColumn("fields", F.from_csv("text", EXPORT_SCHEMA.simpleString()[7:-1].replace(":", " "), options))
    return parsed.select(
        "file_name", (F.col("record") - 1).alias("record_no"), "first_line", "last_line", *[F.col("fields")[c].alias(c) for c in TABLE_COLUMNS]
    )


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in _PIECE.split(", ")])
