"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical shingle sets are deduplicated into one node.
2. The threshold limits how many of a set's shingles a similar set can be missing: its *slack*. Most
   sets have more unshared shingles than that, and counting a sample is enough to prune them.
3. Prefix filtering: the remaining sets are sorted by global shingle frequency, rarest first. Similar
   sets share one of their first slack + 1 shingles, whose smallest node id is the bucket key.
4. Within each bucket, the sets are indexed in a prefix tree and probed against it (`set_trie`).

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallyloom.llm.linking import (
    build_all_tiles,
    assign_blocks,
    label_groups,
    link_tiles,
    build_diagonal_tiles,
)
from tallyloom.llm.set_trie import RankedSets, SetTrie
from tallyloom.llm.tasks import apply_in_chunks, lengths_to_offsets
from tallyloom.llm.texts import Words, row_key, hash_ngrams, sanitize_text
from tallyloom.operators.skew import skew_aware_join
from tallyloom.storage.scratch import Store, materialize, workspace

# Target capacity of one block of a bucket, which bounds memory usage per task.
BLOCK_SETS = 512
BLOCK_SHINGLES = 2**18

# Step 2 samples this multiple of the slack, so that it also prunes sets that are half shared.
_COUNTED_SLACK_FACTOR = 2


def group_by_jaccard_similarity(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Link documents with similar shingle sets and group them into connected components.

    Returns one row per input row: its `doc_id`, distinct shingle count (`n_shingles`), the smallest
    id in its component (`component_id`), and the number of directly linked rows (`n_links`).

    Texts are split on ASCII whitespace, ignoring ASCII case. A text shorter than one shingle yields
    a single shingle of all its words. Null or blank texts are never linked. Duplicate rows link to
    each other. `component_id` is null only if every id in the component is null.

    Args:
        words: The number of consecutive words in a shingle.
        threshold: The minimum Jaccard similarity for a link, compared using exact arithmetic.
        count_links: Whether to compute `n_links`, which requires comparing all near-duplicate
            pairs. If false, sets known to be connected are not compared and `n_links` is omitted.
    """
    return _group_similar_docs(
        docs, col("doc_id").cast("long"), words, threshold, count_links
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `group_by_jaccard_similarity`.

    Null ids sort last, and ties are broken by text hash. Unlinked texts are all kept, even if their
    id is null or not unique. Rows with the same id and text are deduplicated.
    """
    key = struct(isnull("doc_id").alias("lacks_id"), row_key().alias("row"))
    groups = _group_similar_docs(docs, key, words, threshold, count_links=False)
    canonical_ids = groups.where("doc_id = component_id").selectExpr("doc_id AS id")
    rows = docs.select(key.alias("id"), struct("*").alias("row"))
    deduplicated = rows.groupBy("id").agg(expr("first(row) AS row"))
    return deduplicated.join(canonical_ids, "id", "left_semi").select("row.*")


def _group_similar_docs(
    docs: DataFrame, doc_id: Column, words: int, threshold: float, count_links: bool
) -> DataFrame:
    """Implement `group_by_jaccard_similarity` for a `doc_id` of any orderable type."""
    min_similarity = Fraction(str(threshold))
    if not 0 < min_similarity <= 1 or words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and words at least 1"
        )
    texts = docs.select(doc_id.alias("doc_id"), row_key().alias("row"), "text")
    with workspace(docs.sparkSession, free_shuffles=True) as store:
        profiles = store(_build_shingle_profiles(texts, words, min_similarity))
        nodes = store(_build_nodes(profiles))
        candidates = nodes.where(
            f"n_unshared <= {_max_missing_shingles_sql(min_similarity)}"
        ).select("row", "node", "copies")
        shingles = apply_in_chunks(
            partial(_compute_shingles, words=words), sanitize_text(), "array<long>"
        )
        sets = store(
            texts.join(candidates, "row").select(
                "node", "copies", shingles.alias("set")
            )
        )
        members = store(_sort_shingles_by_frequency(sets, min_similarity)).withColumn(
            "bucket", explode("buckets")
        )
        links = (_find_all_links if count_links else _find_spanning_links)(
            members, min_similarity, store
        )
        rows = profiles.selectExpr("doc_id AS id", "size", "fingerprint")
        groups = label_groups(rows, nodes, links, store).selectExpr(
            "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
        )
        return materialize(groups if count_links else groups.drop("n_links"))


def _max_missing_shingles_sql(least: Fraction) -> str:
    """Return SQL for the maximum number of a set's shingles that a similar set can be missing."""
    return f"size * {least.denominator - least.numerator} div {least.denominator}"


def _iter_shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    tokenized = Words.of(texts)
    word_hashes = tokenized.hashes()
    ngram_hashes = hash_ngrams(word_hashes, words)
    for start, end in pairwise(tokenized.offsets.tolist()):
        if end - start < words:
            yield hash_ngrams(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - words + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))


def _compute_shingles(texts: pa.Array, words: int) -> pa.Array:
    return _to_list_array(list(_iter_shingle_sets(texts, words)))


def _build_shingle_profiles(texts: DataFrame, words: int, least: Fraction) -> DataFrame:
    """Compute the `size`, `fingerprint` and hash-range sample (`counted`) of each shingle set."""
    max_sampled_hash = np.uint64(
        int(min(_COUNTED_SLACK_FACTOR * (1 - least), 1) * (2**64 - 1))
    )

    def profile_chunk(chunk: pa.Array) -> pa.Array:
        sets = list(_iter_shingle_sets(chunk, words))
        fields = {
            "size": [len(shingles) for shingles in sets],
            "fingerprint": [xxhash.xxh3_128_hexdigest(shingles) for shingles in sets],
            "counted": _to_list_array(
                [shingles[shingles <= max_sampled_hash] for shingles in sets]
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "struct<size: long, fingerprint: string, counted: array<long>>"
    profiled = texts.withColumn(
        "profile", apply_in_chunks(profile_chunk, sanitize_text(), schema)
    )
    return profiled.select("doc_id", "row", "profile.*")


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Return distinct non-empty sets with a representative `row` and a lower bound `n_unshared`."""
    sets = profiles.where("size > 0").withColumn("owner", xxhash64("fingerprint"))
    unshared_counts = (
        sets.select("owner", explode("counted").alias("shingle"))
        .groupBy("shingle")
        .agg(expr("min(owner) AS owner"), expr("max(owner) AS last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .agg(expr("count(*) AS n_unshared"))
    )
    agg_exprs = ["count(*) AS copies", "min(doc_id) AS first_id", "min(row) AS row"]
    return (
        sets.groupBy("owner", "fingerprint", "size")
        .agg(*map(expr, agg_exprs))
        .join(unshared_counts, "owner", "left")
        .fillna({"n_unshared": 0})
        .withColumn("node", monotonically_increasing_id())
    )


def _sort_shingles_by_frequency(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return each set's shared `shingles` (rarest first), frequencies (`holders`) and `buckets`."""
    sets_with_size = sets.withColumn("size", expr("bigint(size(set))"))
    postings = sets_with_size.selectExpr(
        "node", "copies", "size", "explode(set) AS shingle"
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(expr("count(*) AS holders"), expr("min(node) AS bucket"))
        .where("holders > 1")
    )
    return (
        skew_aware_join(postings, shared_shingles, "shingle", "inner")
        .groupBy("node", "copies", "size")
        .agg(
            expr("sort_array(collect_set(struct(holders, shingle, bucket))) AS shared")
        )
        .withColumn(
            "prefix",
            expr(
                f"int({_max_missing_shingles_sql(least)} + 1 - (size - size(shared)))"
            ),
        )
        .where("prefix > 0")
        .selectExpr(
            "node",
            "copies",
            "size",
            "shared.shingle AS shingles",
            "shared.holders AS holders",
            "array_distinct(slice(shared.bucket, 1, prefix)) AS buckets",
        )
    )


def _block_load_sql() -> str:
    """Return SQL for the fraction of a block's capacity that a set uses."""
    return f"greatest(1 / {BLOCK_SETS}, size / {BLOCK_SHINGLES})"


def _find_all_links(members: DataFrame, least: Fraction, store: Store) -> DataFrame:
    tiles = build_all_tiles(assign_blocks(members, _block_load_sql(), store))
    return store(link_tiles(tiles, partial(_compare_blocks, least=least)))


def _find_spanning_links(
    members: DataFrame, least: Fraction, store: Store
) -> DataFrame:
    """Find enough links to connect each component, in linear time for a near-duplicate cluster.

    Each block is first joined with itself and its bucket's most representative set, the pivot. Sets
    connected to the pivot already share a component, so only the rest are compared across blocks.
    """
    compare = partial(_compare_blocks, least=least)
    blocks = store(assign_blocks(members, _block_load_sql(), store))
    multi_block_members = blocks.where("n_blocks > 1")
    if multi_block_members.isEmpty():
        return store(link_tiles(build_diagonal_tiles(blocks), compare))

    mean_frequency_sql = "aggregate(holders, 0L, (total, n) -> total + n) / size"
    bucket_pivots = store(
        multi_block_members.groupBy("bucket").agg(
            max_by(
                struct(*blocks.columns), expr(f"({mean_frequency_sql}, node)")
            ).alias("pivot"),
            expr("min(size) AS least_size"),
        )
    )
    other_blocks = expr("explode(array_remove(sequence(0, n_blocks - 1), block))")
    replicated_pivots = bucket_pivots.select("pivot.*").withColumn(
        "block", other_blocks
    )
    local_links = store(
        link_tiles(build_diagonal_tiles(blocks.unionByName(replicated_pivots)), compare)
    )

    member_keys = ["bucket", "node"]
    group_keys = ["root", "bucket"]
    pivot_groups = local_links.join(
        bucket_pivots.select("bucket", "pivot.node"), member_keys, "left_semi"
    )
    connected_to_pivot = skew_aware_join(
        local_links, pivot_groups.select(*group_keys), group_keys, "left_semi"
    )
    connected_flags = connected_to_pivot.selectExpr(
        *member_keys, "true AS settled"
    ).distinct()
    min_overlap_filter = (
        f"size(shingles) * {least.denominator + least.numerator}"
        f" >= (size + least_size) * {least.numerator}"
    )
    candidates = store(
        skew_aware_join(
            multi_block_members.select(*members.columns),
            bucket_pivots.drop("pivot"),
            "bucket",
            "inner",
        )
        .where(min_overlap_filter)
        .join(connected_flags, member_keys, "left")
    )
    tiles = build_all_tiles(
        assign_blocks(candidates, _block_load_sql(), store, "(settled IS NOT NULL)")
    )
    return local_links.unionByName(store(link_tiles(tiles, compare)))


def _compare_blocks(
    tile: pa.Table, stored: np.ndarray, probes: np.ndarray, least: Fraction
) -> np.ndarray:
    """Rank the shingles shared within the tile, then index one block and probe it with the other."""
    shingles, frequencies = (
        pc.list_flatten(tile[name]).to_numpy() for name in ("shingles", "holders")
    )
    _, first_indices, inverse_indices, counts = np.unique_all(shingles)
    ranks = np.argsort(np.lexsort([frequencies[first_indices], counts == 1]))
    is_shared = counts[inverse_indices] > 1
    row_indices = pc.list_parent_indices(tile["shingles"]).to_numpy()
    sets = RankedSets(
        row_indices[is_shared],
        ranks[inverse_indices[is_shared]],
        tile["size"].to_numpy(),
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    for row, neighbours in SetTrie(sets, stored).join(probes, least):
        adjacency[row, neighbours] = True
    return adjacency[np.ix_(stored, probes)]
