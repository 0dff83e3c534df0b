"""Remove documents from a corpus without shuffling the text of every retained document."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import union_by_name

BITS_PER_KEY = 64
MAX_FILTER_BITS = 1 << 27


def bitmap_anti_join(
    df: DataFrame,
    exclude_df: DataFrame,
    keys: Sequence[str],
    max_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return the exact left anti join of ``df`` and ``exclude_df`` on ``keys``.

    A bitmap of the excluded key hashes, capped at ``max_bits``, acts as a prefilter: most rows bypass the shuffle
    and only possible matches are joined. An overfull bitmap only sends more false positives through the join.
    """
    num_bits = min(BITS_PER_KEY * max(exclude_df.count(), 1), max_bits)
    slot = F.pmod(F.xxhash64(*keys), F.lit(num_bits))
    words = exclude_df.select(slot.alias("slot")).groupBy(
        F.shiftright("slot", 6).alias("word")
    )
    words = words.agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64 + 1, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()

    @F.arrow_udf("boolean")
    def is_set(slots: pa.Array) -> pa.Array:
        bit_indices = slots.to_numpy()
        return pa.array(
            (bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
        )

    return union_by_name(
        [
            df.filter(~is_set(slot)),
            df.filter(is_set(slot)).join(exclude_df, list(keys), "left_anti"),
        ]
    )
