"""Compress vectors to a few bytes: each part of a vector becomes the index of its nearest entry.

The nearest entry is looked up through a grid. All vectors in one grid cell share the entries that
may be nearest somewhere in the cell; these are worked out once per cell and task, and only they are
compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.llm.common import Stages

# Components beyond this would overflow the sums of squares.
LARGEST = 1 << 27


class CellCache:
    """For each grid cell of one part, which entries of its codebook may be nearest there."""

    def __init__(self, entries: np.ndarray, width: int, most: int = 50_000):
        self.entries = entries
        self.width = width
        self.most = most
        self.known: dict[bytes, np.ndarray] = {}
        self.compared = 0

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """One row per cell, true for every entry that no other beats all over the cell.

        The entry nearest to the middle is the rival: where even the greatest difference between its
        distance and another's is below zero, the other can't be nearest.
        """
        low = cells * self.width
        high = low + self.width - 1
        to_middle = ((2 * self.entries - (low + high)[:, None]) ** 2).sum(2)
        rival = self.entries[to_middle.argmin(1)][:, None]
        slope = 2 * (self.entries - rival)
        most = np.maximum(low[:, None] * slope, high[:, None] * slope).sum(2)
        return most + (rival ** 2).sum(2) - (self.entries ** 2).sum(1) >= 0

    def look_up(self, parts: np.ndarray) -> np.ndarray:
        cells, place = np.unique(parts // self.width, axis=0, return_inverse=True)
        names = [cell.tobytes() for cell in cells]
        new = [i for i, name in enumerate(names) if name not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known, new = {}, list(range(len(names)))
        if new:
            self.known.update(zip([names[i] for i in new], self.candidates(cells[new])))
        return np.stack([self.known[name] for name in names])[place.ravel()]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part its nearest entry (of equal ones the first) and the squared distance."""
        code = np.zeros(len(parts), np.int64)
        error = np.full(len(parts), np.iinfo(np.int64).max)
        if len(parts):
            possible = self.look_up(parts)
            self.compared += int(possible.sum())
            for entry, values in enumerate(self.entries):
                rows = np.flatnonzero(possible[:, entry])
                distance = ((parts[rows] - values) ** 2).sum(1)
                better = distance < error[rows]
                code[rows[better]], error[rows[better]] = entry, distance[better]
        return code, error


def encode(vectors: np.ndarray, caches: list[CellCache]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances of all parts, one column per part."""
    found = [cache.nearest(part) for cache, part in zip(caches, np.split(vectors, len(caches), axis=1))]
    return np.stack([code for code, _ in found], 1), np.stack([error for _, error in found], 1)


def matrix_of(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def refine(rows: DataFrame, books: np.ndarray, width: int) -> np.ndarray:
    """Replace every entry by the mean (rounded down) of the parts nearest to it, if there are any."""
    parts, entries, size = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(book, width) for book in books]
        sums = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            vectors = matrix_of(batch.column("components"))
            if len(vectors):
                codes, _ = encode(vectors, caches)
                for part, own in enumerate(np.split(vectors, parts, axis=1)):
                    np.add.at(sums[part], codes[:, part], np.pad(own, ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())],
                                         ["place", "total"])

    totals = np.zeros(parts * entries * (size + 1), np.int64)
    for place, total in (rows.select("components").mapInArrow(assign, "place int, total long")
                         .groupBy("place").agg(F.sum("total")).collect()):
        totals[place] = total
    totals = totals.reshape(parts, entries, size + 1)
    count = totals[:, :, size:]
    return np.where(count > 0, totals[:, :, :size] // np.maximum(count, 1), books)


def compress_vectors(df: DataFrame, stages: Stages, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096, cell_width: int = 512, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Each vector's code, two hex digits per part, with its error and that of all rows of its label.

    A component x counts as ``floor(scale * x)``. Vectors are cut into ``parts`` equal parts, each with
    a codebook that starts from the ``entries`` smallest ids and is refined ``rounds`` times. ``error``
    is the squared distance between a vector and its entries; ``label_error`` sums it over equal
    labels, NULLs together. ``codebooks_sha256`` is the digest of all entries' components.

    Vectors that are NULL, empty, or hold a NULL or non-finite component are left out, as are rows
    without an id. Repeated rows count each. With fewer vectors than ``entries`` the codebooks are
    smaller. Vectors of different lengths, a length that ``parts`` doesn't divide, or components too
    large for exact sums raise ValueError.
    """
    scaled = F.transform(F.col("vector"), lambda x: F.floor(x * scale))
    vectors = df.select(df[id_col].cast("long").alias("vec_id"), df[label_col].alias("label"),
                        df[vector_col].cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: F.abs(x) < float("inf")))
    sound = F.forall("vector", lambda x: F.abs(x * scale) < LARGEST)
    rows = stages.store(vectors.select("vec_id", "label", F.size("vector").alias("size"), sound.alias("sound"),
                                       F.when(sound, scaled).alias("components")))
    least, most, all_sound = rows.agg(F.min("size"), F.max("size"), F.bool_and("sound")).first()
    if least is not None and (least != most or least % parts or not all_sound):
        raise ValueError(f"vectors of {least} to {most} components, small enough: {all_sound}; "
                         f"expected one length that {parts} divides, and |x| < {LARGEST / scale}")

    first = rows.orderBy("vec_id", "components").limit(entries).select("components").collect()
    start = np.array([row[0] for row in first], np.int64).reshape(len(first), least or 0)
    books = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds if len(first) else 0):
        books = refine(rows, books, cell_width)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(book, cell_width) for book in books]
        for batch in batches:
            if batch.num_rows:
                codes, errors = encode(matrix_of(batch.column("components")), caches)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"),
                     pa.array([bytes(own).hex() for own in codes.astype(np.uint8)]), pa.array(errors.sum(1))],
                    ["vec_id", "label", "code", "error"])

    label_type = df.schema[label_col].dataType.simpleString()
    coded = stages.store(rows.select("vec_id", "label", "components").mapInArrow(
        code, f"vec_id long, label {label_type}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("vec_id").alias(id_col), "code", "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
