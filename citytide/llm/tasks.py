"""Utilities for operators that run Python code on executors."""

from __future__ import annotations

import os
from collections.abc import Callable, Sized
from functools import partial
from typing import Any
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from citytide.session import ship_package

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def configure_executors(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size for long texts, unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def make_batch_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array | list],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``function`` to a column one Arrow batch at a time.

    The function is broadcast along with any vocabulary it holds, so each worker deserializes it once and reuses its
    cache across tasks.
    """
    configure_executors(spark)
    broadcast_fn = spark.sparkContext.broadcast(function)
    spark_type = DataType.fromDDL(return_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(broadcast_fn.value(values), to_arrow_type(spark_type))

    return F.arrow_udf(apply, spark_type)


def make_scalar_udf(
    spark: SparkSession, function: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``function`` to each value, using :func:`make_batch_udf`."""
    return make_batch_udf(spark, partial(_map_values, function), return_type)


def _map_values(function: Callable[[Any], Any], values: pa.Array) -> list:
    return list(map(function, values.to_pylist()))


class WordCache(dict):
    """A bounded cache of per-word results, computed on first access.

    Long words are not cached. When full, it evicts the newest quarter of its entries, since frequent words tend to
    be seen first.
    """

    LONGEST_WORD = 48

    def __init__(self, compute: Callable[[Any], Any], most_words: int = 800_000):
        super().__init__()
        self._compute = compute
        self._most_words = most_words

    def __missing__(self, word: Sized) -> Any:
        result = self._compute(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self._most_words:
                for _ in range(self._most_words // 4):
                    self.popitem()
            self[word] = result
        return result


def map_parts(segments: pa.ListArray, cache: WordCache) -> tuple[pa.Buffer, np.ndarray]:
    """Map each segment to bytes through ``cache``, and return the concatenated buffer and each text's byte offsets.

    Each distinct segment is looked up in Python only once. An empty segment must map to empty bytes.
    """
    dict_encoded = segments.values.dictionary_encode()
    distinct_segments = (
        dict_encoded.dictionary.view(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    results = pa.array(
        list(map(cache.__getitem__, distinct_segments)), pa.large_binary()
    )
    _, segment_offsets, data = results.take(dict_encoded.indices).buffers()
    text_offsets = np.frombuffer(segment_offsets, np.int64)[segments.offsets.to_numpy()]
    return data[: text_offsets[-1]], text_offsets


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and a path within it."""
    parsed = urlsplit(location)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            parsed.path if parsed.scheme else location
        )
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1).rstrip("/"))
