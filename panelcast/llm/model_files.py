"""Save and load trained models so later jobs can mask new text consistently and extend or decode stored vector codes.

Each model is a single JSON file in a folder on any file system Spark supports. Loading a model never executes code.
Files are never overwritten, since that would invalidate data produced with the previous model.
"""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from panelcast.llm.char_tagger import Tagger
from panelcast.llm.vector_codes import Codebooks
from panelcast.sources.storage import Folder, join_path

TAGGER_FILE = "tagger.json"
CODEBOOKS_FILE = "codebooks.json"


def _serialize_array(array: np.ndarray) -> dict[str, Any]:
    return {
        "type": array.dtype.name,
        "shape": array.shape,
        "values": array.ravel().tolist(),
    }


def _as_array(stored: dict[str, Any]) -> np.ndarray:
    return np.array(stored["values"], stored["type"]).reshape(stored["shape"])


def _read(spark: SparkSession, folder: str, filename: str) -> dict[str, Any]:
    content = Folder(spark, folder).read_json(filename)
    if content is None:
        raise FileNotFoundError(join_path(folder, filename))
    return content


def save_tagger(spark: SparkSession, folder: str, tagger: Tagger) -> None:
    """Save a tagger to ``folder``. Raises ``FileExistsError`` if one is already saved there."""
    content = {
        "kinds": tagger.kinds,
        "weights": list(map(_serialize_array, tagger.weights)),
    }
    Folder(spark, folder).create_json(TAGGER_FILE, content)


def load_tagger(spark: SparkSession, folder: str) -> Tagger:
    """Load the tagger from ``folder``, restoring its weights exactly."""
    content = _read(spark, folder, TAGGER_FILE)
    return Tagger(tuple(content["kinds"]), *map(_as_array, content["weights"]))


def save_codebooks(spark: SparkSession, folder: str, codebooks: Codebooks) -> None:
    """Save codebooks and their digest to ``folder``. Raises ``FileExistsError`` if it already contains codebooks."""
    content = {
        "entries": _serialize_array(codebooks.entries),
        "scale": codebooks.scale,
        "digest": codebooks.digest(),
    }
    Folder(spark, folder).create_json(CODEBOOKS_FILE, content)


def load_codebooks(spark: SparkSession, folder: str) -> Codebooks:
    """Load the codebooks from ``folder``. Raises ``ValueError`` if they do not match the saved digest."""
    content = _read(spark, folder, CODEBOOKS_FILE)
    codebooks = Codebooks(_as_array(content["entries"]), content["scale"])
    if codebooks.digest() != content["digest"]:
        raise ValueError(
            f"{join_path(folder, CODEBOOKS_FILE)} does not match its digest"
        )
    return codebooks
