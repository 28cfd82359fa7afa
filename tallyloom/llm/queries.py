"""Reports that run each operator on a folder of `documents`, `labels` and `embeddings` tables.

Each report returns one row per document, vector or finding, with digests in place of large or
sensitive values.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyloom.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from tallyloom.llm.embedding_dedup import group_similar_embeddings
from tallyloom.llm.jaccard_join import group_by_jaccard_similarity
from tallyloom.llm.licences import scan_licences
from tallyloom.llm.mixing import (
    plan_mix,
    compute_sampling_rates,
    compute_source_sizes,
    assign_round_robin_weights,
    word_count,
)
from tallyloom.llm.neighbours import find_nearest_neighbours
from tallyloom.llm.pii import find_personal_data, train_span_classifiers
from tallyloom.llm.pii_labelers import HIGH_CONFIDENCE_PATTERNS
from tallyloom.llm.quality import QualityModel, score_quality, train_quality_model
from tallyloom.llm.secret_scan import scan_secrets, train_secret_model
from tallyloom.llm.token_counts import count_tokens
from tallyloom.sources.exports import read_table
from tallyloom.storage.scratch import materialize, new_scratch_path

# Licences for which the report includes the count and positions of name mentions.
MAIN_LICENCES = ("apache", "gpl", "mit")
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 1024

IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `filename` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_quality_model(spark: SparkSession, folder: str) -> QualityModel | None:
    """Train the quality model on the labelled documents, excluding the held-out third."""
    labels = read_table(spark, folder, "labels").where(f"NOT ({IS_HELD_OUT})")
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document mentions the main licences, and all licences it names or quotes.

    `score` is the highest coverage of any licence notice; a mention by name scores 0.5.
    """

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    main_mentions = F.filter(
        "licences", lambda s: (s.kind == "name") & s.label.isin(*MAIN_LICENCES)
    )
    scores_expr = (
        "transform(licences, span -> if(span.kind = 'name', 0.5D, span.coverage))"
    )
    scanned = scan_licences(_read_texts(spark, folder)).withColumn(
        "main", main_mentions
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("main").cast("long").alias("n_base"),
        array_min("main.start").alias("first_word"),
        array_max("main.start").alias("last_word"),
        format_labels("main").alias("base_labels"),
        format_labels("licences").alias("labels"),
        expr(f"coalesce(array_max({scores_expr}), 0D) AS score"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's near-duplicate group at cosine similarity 0.9 and whether it is kept."""
    return group_similar_embeddings(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted quality and whether it was held out from training."""
    scored = score_quality(
        _read_texts(spark, folder), build_quality_model(spark, folder)
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def secret_findings(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Classify candidate secrets with a model trained on `labelled`, using `source` as the path."""
    findings = scan_secrets(docs, train_secret_model(labelled), path="source")
    digest = "sha2(value, 256) AS value_sha256"
    return findings.selectExpr(
        "doc_id", "kind", "start", "end", digest, "probability", "is_secret"
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the high-confidence ones."""

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    docs = _read_texts(spark, folder)
    scanned = find_personal_data(docs, train_span_classifiers(docs))
    count_template = "bigint(size(filter(certain, span -> span.kind = '{0}'))) AS n_{0}"
    return scanned.withColumn(
        "certain", F.filter("pii", lambda span: span.certain)
    ).select(
        "doc_id",
        *(expr(count_template.format(kind)) for kind in HIGH_CONFIDENCE_PATTERNS),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a mix weighted by `SOURCE_WEIGHTS`."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    rates = compute_sampling_rates(
        assign_round_robin_weights(
            compute_source_sizes(doc_sizes, col("size")), SOURCE_WEIGHTS
        )
    )
    return plan_mix(doc_sizes, rates).selectExpr(
        "doc.doc_id",
        "doc.size",
        "source_size",
        "target",
        "doc.size * copies AS taken",
        "copies",
    )


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return group_by_jaccard_similarity(
        _read_texts(spark, folder), words=4, threshold=0.85, count_links=False
    )


def token_count_report(
    spark: SparkSession,
    folder: str,
    cache_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds `CONTEXT_TOKENS`.

    If `cache_path` is not given, a new cache is created in the shared scratch directory.
    """
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    cache_path = cache_path or new_scratch_path(spark, "token-counts")
    counts = count_tokens(_read_texts(spark, folder), tokenizer_path, cache_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def encoding_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.read(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return decode_ids(
        encode_texts(_read_texts(spark, folder), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
