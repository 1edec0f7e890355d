"""Embedding columns: which vectors can be compared, and their numbers as a matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(column: str) -> Column:
    """True for a vector that has only finite numbers, and one that isn't zero."""
    v, finite = F.col(column), lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(v, finite) & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """The vectors as rows in double precision; shorter ones are filled with zeros."""
    sizes = np.array([len(v) for v in vectors], np.int64)
    out = np.zeros((len(sizes), width or max(sizes, default=1)), np.float64)
    if len(sizes):
        out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate(list(vectors))
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest number so that no square is lost."""
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
