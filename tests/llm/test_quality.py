import numpy as np
import pyarrow as pa
import pytest
from skyledger.llm.byte_network import CHUNK_BYTES, FILTER_WIDTH, split_into_chunks
from skyledger.llm.texts import Texts
from skyledger.runtime import create_local_df


def labels(spark, label_values):
    return create_local_df(spark, enumerate(label_values), "doc_id long, label int")


@pytest.mark.parametrize("size", [FILTER_WIDTH, CHUNK_BYTES, CHUNK_BYTES + 1, 1000])
def test_chunks_cover_every_filter_window(size):
    data = np.random.default_rng(size).bytes(size)
    chunks, _ = split_into_chunks(Texts.of(pa.array([data])))
    windows = {
        tuple(chunk[pos : pos + FILTER_WIDTH])
        for chunk in chunks.tolist()
        for pos in range(CHUNK_BYTES)
    }
    assert all(
        tuple(data[pos : pos + FILTER_WIDTH]) in windows
        for pos in range(size - FILTER_WIDTH + 1)
    )
