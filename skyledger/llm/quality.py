"""Text quality classifier: a byte-level CNN trained on a bounded sample and applied to every document."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.byte_network import ByteNetwork, train_network
from skyledger.llm.texts import Texts, as_bytes, map_text_blocks
from skyledger.runtime import materialize

SAMPLE_ROWS = 8000
SAMPLE_BYTES = 32 << 20
TRAINING_STEPS = 400


@dataclass(frozen=True)
class QualityClassifier:
    network: ByteNetwork

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed over the full text. Null text is scored as empty."""
        network = self.network
        return map_text_blocks(
            text, lambda texts: {"score": network.probabilities(texts)}, "score double"
        )["score"]


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier to predict ``labels`` (``doc_id``, ``label`` of 0 or 1) from document ``text``.

    Training uses a random sample of whole texts, capped at ``sample_rows`` and ``sample_bytes``. Texts larger than
    1/16 of ``sample_bytes`` are excluded. Null ids and labels are dropped, multiple labels per id are averaged,
    and rows are deduplicated. With no labelled text, every score is 0.5. The result is deterministic for the
    same rows and ``seed``.
    """
    labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled_labels = labels.orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(
        sample_rows
    )

    text = F.coalesce(as_bytes("text"), F.lit(b""))
    sort_key = F.xxhash64("doc_id", text, F.lit(seed))
    texts = docs.select("doc_id", text.alias("text"), sort_key.alias("draw")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = materialize(texts.filter(F.length("text") <= sample_bytes // 16).distinct())

    sizes = (
        texts.select("draw", F.length("text").alias("size"))
        .orderBy("draw")
        .limit(sample_rows)
        .toArrow()
    )
    keys_in_budget = sizes["draw"].to_numpy()[
        sizes["size"].to_numpy().cumsum() <= sample_bytes
    ]
    sample = (
        texts.filter(F.col("draw") <= max(keys_in_budget.tolist(), default=None))
        .toArrow()
        .sort_by("draw")
    )
    return QualityClassifier(
        train_network(
            Texts.of(sample["text"].combine_chunks()),
            sample["label"].to_numpy(),
            steps,
            seed,
        )
    )
