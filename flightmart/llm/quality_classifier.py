"""Train a text quality classifier on labeled documents and score a corpus with it."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64

from flightmart.folders import Folder
from flightmart.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    chunk_starts,
    extract_chunks,
    fit_network,
)
from flightmart.llm.documents import batched_udf, text_bytes

_WEIGHTS_FILE = "weights.json"


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a row's doc_id is in the holdout fold, which is reserved for evaluating the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 4000,
    sample_chunks: int = 16,
    steps: int = 1000,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network to predict the `quality` (0 or 1) of each doc_id in `labels` from its text alone.

    Training uses a bounded sample: `sample_documents` labeled documents, selected by hash, with at most `sample_chunks`
    chunks evenly spaced across each text. By default that is 8 MB, regardless of corpus size.

    Labels that are null, have a null ID or match no document are ignored. Duplicate IDs use the lowest label and one of
    the texts. Without examples of both classes, the model gives every text the same score.
    """

    def select_chunks(text: bytes) -> bytes:
        starts = chunk_starts(text)
        indices = np.linspace(
            0, len(starts) - 1, min(len(starts), sample_chunks)
        ).astype(np.intp)
        return extract_chunks(text, starts[indices]).tobytes()

    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(sample_documents)
    )
    sample = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            batched_udf(select_chunks, "binary")(text_bytes()).alias("chunks"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    examples = [
        np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        for chunks in sample["chunks"].to_pylist()
    ]
    return fit_network(
        examples, sample["quality"].to_numpy().astype(np.float32), steps, seed
    )


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `quality_score`, the probability from 0 to 1 that a text is high quality. Requires no shuffle.

    Long texts are never truncated. A null text is scored as an empty one. The score depends only on the text, so null
    IDs and duplicate rows need no special handling. An existing `quality_score` is overwritten; other columns are
    preserved. Empty input returns no rows.
    """
    return documents.withColumn(
        "quality_score", batched_udf(network.probability, "double")(text_bytes())
    )


def save_network(spark: SparkSession, network: ByteNetwork, folder: str) -> None:
    """Save the weights to a folder, which must not already contain a weights file."""
    weights = {name: values.tolist() for name, values in network._asdict().items()}
    Folder(spark, folder).create_text(_WEIGHTS_FILE, json.dumps(weights))


def load_network(spark: SparkSession, folder: str) -> ByteNetwork:
    weights = json.loads(Folder(spark, folder).read_text(_WEIGHTS_FILE))
    return ByteNetwork(
        **{name: np.array(values, np.float32) for name, values in weights.items()}
    )
