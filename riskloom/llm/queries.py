"""Jobs that run the corpus operators on the tables in a data directory, using production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import personal_data, secrets
from riskloom.llm.backoff import score_documents
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.jaccard import similar_components
from riskloom.llm.language import fit_language_model, identify_languages
from riskloom.llm.nearest import nearest_neighbors
from riskloom.llm.repeats import remove_repeated_passages
from riskloom.llm.spans import span_report
from riskloom.llm.tokenization import encode, load_vocabulary
from riskloom.sources.tables import read_table

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
BENCHMARK = "benchmark"


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the email addresses, IP addresses, and card, phone and account numbers in each document."""
    spans_df = personal_data.find_personal_data(read_table(spark, data_dir, DOCUMENTS))
    return span_report(spans_df, personal_data.BASE_KINDS)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, DOCUMENTS))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return score_documents(read_table(spark, data_dir, DOCUMENTS))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% of documents marked `held_out`."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.8 on five-word shingles."""
    return similar_components(read_table(spark, data_dir, DOCUMENTS))


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    encoded_df = encode(
        read_table(spark, data_dir, DOCUMENTS),
        load_vocabulary(spark, tokenizer_path),
        decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the passwords, access keys and random tokens in each document."""
    return span_report(
        secrets.find_secrets(read_table(spark, data_dir, DOCUMENTS)), secrets.BASE_KINDS
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors, among all embeddings, of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    return nearest_neighbors(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and maximum similarity."""
    matches_df = find_contamination(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )
