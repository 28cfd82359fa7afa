"""Test that each pipeline stage's output carries through to the next. All PII is synthetic."""

import hashlib
from collections import Counter

from corpus_pipeline import STAGES, run
from tests.llm.support import generate_text, write_corpus
from tests.support import assert_same_rows, collect_sorted


def test_stages_filter_deduplicate_redact_mix_and_encode(spark, tmp_path):
    high_quality = {n: generate_text(n, 150) for n in range(60)}
    low_quality = {n: generate_text(n, 80).replace(" ", " | ") for n in range(60, 90)}
    duplicates = {90: high_quality[1], 91: f"{high_quality[2]} Extra words."}
    with_pii = {92: f"{generate_text(92, 150)} ann@example.com"}
    texts = (
        high_quality
        | low_quality
        | duplicates
        | with_pii
        | dict.fromkeys(range(93, 99))
    )
    rows = [
        (n, text, ["a", "b", None][n % 3 if n < 60 else 0], -1)
        for n, text in texts.items()
    ]
    labels = [(n, int(n not in low_quality)) for n in texts]
    data_dir = write_corpus(tmp_path, documents=[*rows, rows[0]], labels=labels)

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    docs_df, filtered_df, deduped_df, redacted_df, mixed_df, encoded_df = stage_dfs

    def count_ids(df):
        return Counter(doc_id for doc_id, in collect_sorted(df, "doc_id"))

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert count_ids(filtered_df) == count_ids(docs_df) - Counter(low_quality.keys())
    assert (
        count_ids(deduped_df)
        == count_ids(redacted_df)
        == Counter(texts.keys() - low_quality.keys() - duplicates.keys())
    )
    redacted_text = with_pii[92].replace("ann@example.com", "<EMAIL>")
    assert collect_sorted(redacted_df.exceptAll(deduped_df), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    assert mixed_df.subtract(redacted_df).isEmpty() and count_ids(mixed_df)[92] >= 1
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert (
        source_counts["a"] > 35
        and source_counts["a"] > source_counts["b"] > source_counts[None]
    )
    digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in collect_sorted(mixed_df, "doc_id", "text")
    ]
    assert_same_rows(collect_sorted(encoded_df, "doc_id", "decoded_sha256"), digests)


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    result_df = run(spark, write_corpus(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result_df.isEmpty()
    )
