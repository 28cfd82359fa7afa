"""Token counts match the tokenizer's output, and each text is encoded once per tokenizer."""

import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyloom.llm.queries import token_count_report
from tallyloom.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, tokenizer_path, write_corpus
from tests.support import collect_sorted

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def test_report_matches_tokenizer_counts(spark, tmp_path, as_if_huge):
    texts = [*EDGE_CASE_TEXTS, *["a copy"] * 30, " the" * 1024, " the" * 1025]
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL))
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    report = token_count_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert counts[-2:] == [1024, 1025]
    assert collect_sorted(report) == [
        (doc_id, len((text or "").encode()), count, count > 1024)
        for doc_id, (text, count) in enumerate(zip(texts, counts))
    ]


def test_cache_appends_only_distinct_misses_per_tokenizer(spark, tmp_path):
    def count_with_cache(rows, tokenizer_name=BYTE_LEVEL, **options):
        cache_path = str(tmp_path)
        counts_df = count_tokens(
            documents(spark, rows),
            tokenizer_path(tokenizer_name),
            cache_path,
            **options
        )
        return (
            collect_sorted(counts_df, "doc_id", "n_tokens"),
            spark.read.parquet(cache_path).count(),
        )

    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, None), (3, "")]
    assert count_with_cache(rows) == ([(None, 2), (1, 2), (1, 2), (2, 0), (3, 0)], 2)
    assert count_with_cache([(4, "  a b ")], normalise=trim) == ([(4, 2)], 2)
    assert count_with_cache([(5, "a b"), (5, "a b c")]) == ([(5, 2), (5, 3)], 3)
    pieces = SentencePieceProcessor(model_file=tokenizer_path(PIECES)).encode("a b")
    assert count_with_cache([(6, "a b")], PIECES) == ([(6, len(pieces))], 4)


def test_empty_table_and_unsupported_tokenizer_extension(spark, tmp_path):
    assert token_count_report(spark, write_corpus(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="does not end in"):
        count_tokens(documents(spark, []), "vocabulary.txt", str(tmp_path))
