"""Tests that saving and loading a model is a lossless round trip."""

from __future__ import annotations

import json

import numpy as np
import pytest

from panelcast.llm.char_tagger import Tagger
from panelcast.llm.model_files import (
    CODEBOOKS_FILE,
    load_codebooks,
    load_tagger,
    save_codebooks,
    save_tagger,
)
from panelcast.llm.vector_codes import Codebooks, compress_vectors, train_codebooks
from tests.llm.corpora import create_partitioned_df, collect_sorted_rows
from tests.llm.embeddings import SCHEMA, clustered


def test_tagger_round_trip_preserves_exact_weights(spark, tmp_path):
    tagger = Tagger.untrained(
        ["email", "badge"], hidden=5, features=3, chance=np.random.default_rng(0)
    )
    save_tagger(spark, str(tmp_path), tagger)
    loaded = load_tagger(spark, str(tmp_path))
    assert loaded.kinds == tagger.kinds
    for actual, expected in zip(loaded.weights, tagger.weights, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("rows", [clustered(60, 8), []])
def test_loaded_codebooks_produce_identical_codes(spark, tmp_path, rows):
    vectors_df = create_partitioned_df(spark, rows, SCHEMA)
    codebooks = train_codebooks(vectors_df, parts=4, entries=5, rounds=1, scale=100)
    save_codebooks(spark, str(tmp_path / "new"), codebooks)
    loaded = load_codebooks(spark, str(tmp_path / "new"))
    actual, expected = (
        collect_sorted_rows(compress_vectors(vectors_df, model), "code", "error")
        for model in (loaded, codebooks)
    )
    assert (
        actual == expected
        and len(actual) == len(rows)
        and loaded.entries.shape == codebooks.entries.shape
    )


def test_rejects_overwrite_and_missing_or_corrupted_model(spark, tmp_path):
    codebooks = Codebooks(np.arange(8).reshape(2, 2, 2))
    model_dir = tmp_path / "saved"
    with pytest.raises(FileNotFoundError):
        load_codebooks(spark, str(model_dir))
    save_codebooks(spark, str(model_dir), codebooks)
    with pytest.raises(FileExistsError):
        save_codebooks(spark, str(model_dir), Codebooks(codebooks.entries + 1))
    assert load_codebooks(spark, str(model_dir)).digest() == codebooks.digest()

    # Simulate file corruption by changing one stored value.
    corrupted = json.loads((model_dir / CODEBOOKS_FILE).read_text())
    corrupted["entries"]["values"][3] += 1
    (tmp_path / CODEBOOKS_FILE).write_text(json.dumps(corrupted))
    with pytest.raises(ValueError, match="digest"):
        load_codebooks(spark, str(tmp_path))
