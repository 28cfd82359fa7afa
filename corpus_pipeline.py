"""Corpus pipeline: quality filtering, deduplication, PII redaction, mixing and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tallyloom.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from tallyloom.llm.jaccard_join import drop_near_duplicates
from tallyloom.llm.mixing import (
    mix,
    compute_sampling_rates,
    compute_source_sizes,
    assign_round_robin_weights,
)
from tallyloom.llm.pii import find_personal_data, train_span_classifiers
from tallyloom.llm.quality import score_quality
from tallyloom.llm.queries import (
    SOURCE_WEIGHTS,
    build_quality_model,
    resolve_tokenizer_path,
)
from tallyloom.sources.exports import read_table
from tallyloom.storage.scratch import new_scratch_path, store_in


def _pack_docs(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the row in `doc` so operators cannot overwrite columns."""
    return docs.select("doc_id", "text", struct("*").alias("doc"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the labelled documents in `sf_dir`.

    Nothing is dropped if there are no labelled documents.
    """
    scored_df = score_quality(_pack_docs(docs), build_quality_model(spark, sf_dir))
    return scored_df.where("predicted = 1").select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard >= 0.8), keeping the smallest id per group."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` for redacted documents."""
    pii_df = find_personal_data(_pack_docs(docs), train_span_classifiers(docs))
    redacted_doc = col("doc").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = length("redacted").cast(docs.schema["n_chars"].dataType)
        redacted_doc = redacted_doc.withField("n_chars", n_chars)
    doc = when(size("pii") > 0, redacted_doc).otherwise(col("doc"))
    return pii_df.select(doc.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match `SOURCE_WEIGHTS`. Copies keep their `doc_id`."""
    return mix(
        docs,
        compute_sampling_rates(
            assign_round_robin_weights(compute_source_sizes(docs), SOURCE_WEIGHTS)
        ),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids`, `n_tokens` and the decoded text's SHA-256."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return decode_ids(encode_texts(docs, vocabulary), vocabulary).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = store_in(f"{output_dir}/{name}", stage(spark, docs, sf_dir))
    return docs
