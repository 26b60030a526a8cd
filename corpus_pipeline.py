"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the
last return the documents table schema and drop any extra columns. Stages never truncate long input texts, and return
an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from flightmart.folders import ScratchDir, materialize
from flightmart.llm.documents import use_small_batches
from flightmart.llm.line_dedup import remove_boilerplate
from flightmart.llm.mixing import mix, with_tokens_and_topic
from flightmart.llm.near_dedup import drop_near_duplicates
from flightmart.llm.quality_classifier import score_quality
from flightmart.llm.queries import (
    MIN_QUALITY_SCORE,
    MIXTURE_TARGETS,
    MIXTURE_TOKEN_SHARE,
    load_corpus_vocabulary,
    train_quality_model,
    read_corpus_table,
)
from flightmart.llm.tokenization import encode_and_check
from flightmart.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    If there are no labelled documents, all rows are kept. Scoring uses only the text, with null treated as empty, so
    duplicate rows and nulls in other columns get no special handling.
    """
    scored_df = score_quality(
        _select_document_columns(docs), train_quality_model(spark, sf_dir)
    )
    return scored_df.filter(col("quality_score") >= MIN_QUALITY_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in at least three documents, and recompute `n_chars`.

    Each such line is kept only in the document with the highest id. Documents that lose all their words are dropped;
    null and empty texts are kept. Rows with the same id count as one document, and rows with a null id are not counted.
    """
    cleaned_df = remove_boilerplate(_select_document_columns(docs)).filter(
        r"n_dropped = 0 OR text RLIKE '\\S'"
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (80 percent overlap in five-word shingles), keeping the lowest id in each group.

    Rows with a null id or no words are always kept. Rows with the same id are deduplicated to one row.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target token shares by source, language and topic.

    A null source or language is its own category, and identical rows are kept or dropped together. Texts with no words
    are dropped.
    """
    return mix(
        with_tokens_and_topic(_select_document_columns(docs)),
        MIXTURE_TARGETS,
        MIXTURE_TOKEN_SHARE,
    ).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids`, and record in `round_trips` whether they decode to the original text.

    All rows are kept, including duplicates and rows with nulls. Null and empty texts produce no tokens.
    """
    encoded_df = encode_and_check(
        _select_document_columns(docs), load_corpus_vocabulary()
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "round_trips"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_targets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into a tokenized training mixture."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder that receives the token ids as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


def _select_document_columns(docs: DataFrame) -> DataFrame:
    use_small_batches(docs.sparkSession)
    return docs.select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
