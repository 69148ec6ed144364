"""Five-stage pipeline from raw documents to token ids, with each stage's output materialized as Parquet.

Every stage takes a session, the previous stage's output and the data directory. All but the last return
exactly the `documents` columns, dropping any extra input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jaccard import drop_near_duplicates
from riskloom.llm.language import fit_language_model, predict_language
from riskloom.llm.queries import BENCHMARK, DOCUMENTS
from riskloom.llm.secrets import redact_secrets
from riskloom.llm.tokenization import encode, load_vocabulary
from riskloom.runtime import stored
from riskloom.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the labelled documents and drop the documents it rejects.

    Null texts and texts with no letters are dropped. Labels are left unchanged, including nulls. If there
    are no labels to train on, every text that contains a letter is kept.
    """
    docs = docs.select(*COLUMNS)
    model = fit_language_model(docs)
    return docs.filter(
        ~predict_language(spark, model)["rejected"]
        if model.languages
        else F.col("text").rlike(r"\p{L}")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group.

    Rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, BENCHMARK)
    )


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars`. All rows are kept, and null texts stay null."""
    return redact_secrets(docs.select(*COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and the SHA-256 of the decoded text. A null text has no tokens."""
    encoded_df = encode(docs, load_vocabulary(spark), decoded=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_out_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the materialized final output."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
