"""Embedding columns as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(embeddings: DataFrame, *columns: str | Column, embedding: str = "embedding", scale: int = 256) -> DataFrame:
    """``columns`` and ``vector``, each component times ``scale`` and rounded down.

    Rows whose vector is NULL, empty, or holds a NULL or a component that is not
    finite are dropped.
    """
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(embedding) > 0)
    vector = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.coalesce(usable, F.lit(False))).select(*columns, vector.alias("vector"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of floats, which hold whole numbers up to 2**53 exactly."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)
