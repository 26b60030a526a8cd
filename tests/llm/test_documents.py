"""Tests for joining annotations to documents. All texts are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightmart.llm.documents import row_key, join_annotations


def test_null_id_rows_join_to_their_own_annotations_despite_hash_collisions(spark):
    docs_df = spark.range(300_000).selectExpr(
        "CAST(NULL AS bigint) AS doc_id", "sha1(string(id)) AS text"
    )
    assert (
        docs_df.select(F.hash("text")).distinct().count() < 300_000
    ), "32 bits must be too few for these texts"
    annotated_df = join_annotations(
        docs_df, docs_df.select(*row_key(), col("text").alias("note")), "own"
    )
    assert tuple(
        annotated_df.selectExpr("count(*)", "count_if(own = text)").first()
    ) == (300_000, 300_000)
