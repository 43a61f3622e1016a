"""Test that worker memory usage for line hashing does not grow with corpus size."""

import gc
import random
import tracemalloc

import pyarrow as pa
import pytest

from clickloom.llm.lines import EditNeighbourhood
from tests.llm.corpora import generate_text


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_peak_memory_does_not_grow_with_batch_count(max_edits):
    batch = pa.array([generate_text(random.Random(n), 12) for n in range(400)])

    def measure_peak_bytes(n_batches: int) -> int:
        for _ in range(n_batches):
            assert (
                len(list(EditNeighbourhood(max_edits, 8).variants(batch)))
                == max_edits + 1
            )
        return tracemalloc.get_traced_memory()[1]

    measure_peak_bytes(1)
    gc.disable()
    tracemalloc.start()
    try:
        baseline = measure_peak_bytes(2)
        assert measure_peak_bytes(40) < 1.5 * baseline
    finally:
        tracemalloc.stop()
        gc.enable()
