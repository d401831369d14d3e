"""Save and load fitted models and indexes for reuse across crawls.

Each save writes Parquet to a new subdirectory before committing it to the journal. A failed save leaves the previous
version current, and readers of older versions are unaffected. Nothing is pickled.
"""

import io
import uuid
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from visitcast.llm.attention import AttentionNetwork
from visitcast.llm.dimension_scan import BlockScanner
from visitcast.llm.languages import FilterConfig, LanguageFilters
from visitcast.llm.quality import QualityModel
from visitcast.llm.vector_index import VectorIndex
from visitcast.sources.files import Journal
from visitcast.sources.tables import create_local_df

_LANGUAGES = "language filters"
_QUALITY = "quality model"
_VECTORS = "vector index"


def save_language_filters(
    spark: SparkSession, filters: LanguageFilters, path: str
) -> None:
    settings = {"languages": filters.languages, "design": asdict(filters.design)}
    _save(spark, path, _LANGUAGES, settings, {"planes": filters.planes})


def load_language_filters(spark: SparkSession, path: str) -> LanguageFilters:
    settings, arrays, _ = _load(spark, path, _LANGUAGES)
    return LanguageFilters(
        tuple(settings["languages"]),
        arrays["planes"],
        FilterConfig(**settings["design"]),
    )


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    _save(
        spark,
        path,
        _QUALITY,
        {"passage_words": model.passage_words},
        model.network._asdict(),
    )


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    settings, weights, _ = _load(spark, path, _QUALITY)
    return QualityModel(AttentionNetwork(**weights), settings["passage_words"])


def save_vector_index(spark: SparkSession, index: VectorIndex, path: str) -> None:
    """Save a vector index. Executors write the segments, so its size is not limited by driver memory."""
    scanner = index.scanner._asdict()
    arrays = {
        "centroids": index.centroids,
        "list_sizes": index.list_sizes,
        "recall": index.recall,
    }
    arrays["rotation"] = scanner.pop("rotation")
    _save(
        spark,
        path,
        _VECTORS,
        {"shard_size": index.shard_size, "scanner": scanner},
        arrays,
        index.segments,
    )


def load_vector_index(spark: SparkSession, path: str) -> VectorIndex:
    settings, arrays, rows_path = _load(spark, path, _VECTORS)
    scanner = BlockScanner(arrays.pop("rotation"), **settings["scanner"])
    return VectorIndex(
        spark.read.parquet(rows_path),
        shard_size=settings["shard_size"],
        scanner=scanner,
        **arrays,
    )


class _ArtifactVersion(NamedTuple):
    settings: dict[str, Any]
    arrays: dict[str, np.ndarray]
    rows_path: str


def _save(
    spark: SparkSession,
    path: str,
    kind: str,
    settings: Mapping[str, Any],
    arrays: Mapping[str, np.ndarray],
    df: DataFrame | None = None,
) -> None:
    journal = Journal(spark, path)
    version = uuid.uuid4().hex
    if (latest_entry := journal.latest()) and latest_entry.get("kind") != kind:
        raise ValueError(
            f"cannot save the {kind} in {path}, which holds something else"
        )
    encoded = [(name, _to_npy_bytes(values)) for name, values in arrays.items()]
    create_local_df(spark, encoded, "name string, npy binary").write.parquet(
        f"{path}/{version}/arrays"
    )
    if df is not None:
        df.write.parquet(f"{path}/{version}/rows")
    journal.append({"kind": kind, "version": version, "settings": settings})


def _load(spark: SparkSession, path: str, kind: str) -> _ArtifactVersion:
    entry = Journal(spark, path).latest()
    if entry.get("kind") != kind:
        raise FileNotFoundError(f"found no {kind} in {path}")
    version_dir = f"{path}/{entry['version']}"
    arrays = {
        name: np.load(io.BytesIO(npy))
        for name, npy in spark.read.parquet(f"{version_dir}/arrays").collect()
    }
    return _ArtifactVersion(entry["settings"], arrays, f"{version_dir}/rows")


def _to_npy_bytes(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
