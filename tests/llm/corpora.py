"""Small test corpora. All texts, labels and vectors are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightmart.llm.statements import statement

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Intermediate column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """text_hash note key hash line lines spans first start end batch group groups payload sketch digest hub
    rank count size template diagonal gram value_0 tokens measured chunks quality parsed scope level shard""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ ß".split()


def words(count: int, seed: object) -> list[str]:
    choices = random.Random(str(seed)).choices
    return [
        "".join(choices(_SYLLABLES, k=length)) for length in choices([2, 3, 4], k=count)
    ]


def prose(count: int, seed: object, sentence_words: int = 10) -> str:
    return " ".join(
        word + "." * (n % sentence_words == 0)
        for n, word in enumerate(words(count, seed), 1)
    )


def junk(count: int, seed: object) -> str:
    return " ".join(f"{word.upper()}$$$" for word in words(count, seed))


def make_documents_df(
    spark: SparkSession, rows: Mapping | Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    pairs = list(rows.items()) if isinstance(rows, Mapping) else rows
    table = pa.table(
        {"doc_id": [row[0] for row in pairs], "text": [row[1] for row in pairs]}
    )
    return spark.createDataFrame(table.cast(pa.schema(list(SCHEMAS["documents"])[:2])))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *column_names], lit("mine"))
    )


def assert_preserves_extra_columns(result_df: DataFrame) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert set(result_df.select(*INTERNAL_COLUMN_NAMES).first()) == {"mine"}


def write_corpus(corpus_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def awkward_corpus(corpus_dir: Path) -> str:
    footer = "Subscribe to our Newsletter today"
    article = prose(120, "article")
    texts = [
        *[
            None,
            "",
            " \t\r\n\v\f",
            "\n",
            "one",
            "ONE",
            "one two three",
            "a a a a a a a",
            "a a a a",
        ]
        * 2,
        *(
            f"{prose(60, n)}\n{line}\n"
            for n, line in enumerate([footer, footer.upper(), f"\t{footer} \r", footer])
        ),
        *[f"{footer}\n{footer}", f" {footer}", "É" * 20, "É" * 20, "é" * 20],
        *["😀" * 20, "😀" * 19, "x" * 20 + "\n" + "y" * 19] * 3,
        *[
            article,
            article.upper(),
            article.replace(" ", "\n"),
            *(f"{article} {prose(n, 1)}" for n in (20, 50)),
        ],
        "MIT_License, the (Apache)\nlicense; GNU general-public LICENSE mit license mit licenseé permit license",
        "<a href> #1 * $2 % & | null\x00byte \x1c file separator",
        prose(4000, "long"),
    ]
    rows = [
        (
            n * 3 - 5,
            text,
            ["en", "de", None][n % 3],
            ["web", None, "web", "books"][n % 4],
            text and len(text) or None,
        )
        for n, text in enumerate(texts)
    ]
    uniform = random.Random(1).uniform
    vectors = [
        (n * 10, [round(uniform(-1, 1), 1) for _ in range(3)]) for n in range(-5, 40)
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 3,
        [0.5],
        [0.5, None, 0.5],
        [math.nan, 1, 1],
        [1, -math.inf, 1],
        *[[1, 1, 1]] * 8,
    ]
    return write_corpus(
        corpus_dir,
        documents=rows,
        labels=[(doc_id, [1, 1, None, 0][n % 4]) for n, (doc_id, *_) in enumerate(rows)]
        + [(10**6, 0)],
        embeddings=vectors
        + [(1000 + 50 * n, vector) for n, vector in enumerate(edge_case_vectors)],
    )


def run_statement(corpus_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement(name)).to_arrow_table()
