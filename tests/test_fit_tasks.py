"""Tests for how a fit task groups models into training chunks."""

import numpy as np
import pyarrow as pa

from pickcast.models.settings import BoostingSettings
from pickcast.models.tasks import _iter_training_chunks


def get_series_chunks(
    sizes: list[int], boosting: BoostingSettings, **columns: list
) -> list[list[int]]:
    batch = pa.record_batch({"number": list(range(len(sizes))), **columns})
    return [
        chunk["number"].to_pylist()
        for chunk, _ in _iter_training_chunks(batch, np.array(sizes), boosting)
    ]


def test_full_task_trains_all_folds_and_learning_rates_in_one_chunk():
    assert get_series_chunks([480 * 5 * 3] * 34, BoostingSettings(patience=None)) == [
        list(range(34))
    ]


def test_short_and_long_series_are_chunked_separately_to_limit_padding():
    assert get_series_chunks([5, 30_000, 0, 7], BoostingSettings()) == [[1], [3, 0, 2]]


def test_chunks_are_split_by_seed_only_with_column_subsampling():
    columns = {
        "column_fraction": [1.0, 1.0, 1.0, 0.5, 0.5, 0.5],
        "seed": [3, 2, 1, 2, 1, 1],
    }
    assert get_series_chunks([100] * 6, BoostingSettings(), **columns) == [
        [0, 1, 2],
        [3],
        [4, 5],
    ]
    assert get_series_chunks(
        [100] * 2, BoostingSettings(column_fraction=0.5), seed=[2, 1]
    ) == [[0], [1]]
