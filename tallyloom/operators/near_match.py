"""Fuzzy-match ids within an edit distance of 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein, lower

# A signature is the hash of a string and an edit position, where 0 means "no edit".
_EXACT_SIGNATURE = "array(xxhash64(0, _text))"


def _signatures_per_position_sql(hash_args: str, beyond_end: int = 0) -> str:
    positions = (
        f"slice(sequence(1, length(_text) + 1), 1, length(_text) + {beyond_end})"
    )
    return f"transform({positions}, at -> xxhash64({hash_args}))"


_POSITIONAL_DELETION_SIGNATURES = _signatures_per_position_sql(
    "at, overlay(_text, '', at, 1)"
)
_DELETION_SIGNATURES = _signatures_per_position_sql("0, overlay(_text, '', at, 1)")
_INSERTION_SIGNATURES = _signatures_per_position_sql("at, _text", beyond_end=1)


def find_near_matches(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str
) -> DataFrame:
    """Return all row pairs whose lower-cased ids have a Levenshtein distance of at most 1.

    The result has the columns of both sides plus `distance` (0 or 1). Column names must not overlap
    and ids must be unique on each side. Uses an equi-join on signatures that only matching ids
    share, so cost scales with input and output size even when ids are dense serial numbers:

        left id has       left signature   right signature
        no edit           exact            exact
        an insertion      any deletion     exact
        a substitution    deletion at i    deletion at i
        a deletion        insertion at i   deletion at i
    """
    candidates = _explode_signatures(
        left,
        left_id,
        _EXACT_SIGNATURE,
        _DELETION_SIGNATURES,
        _POSITIONAL_DELETION_SIGNATURES,
        _INSERTION_SIGNATURES,
    ).join(
        _explode_signatures(
            right, right_id, _EXACT_SIGNATURE, _POSITIONAL_DELETION_SIGNATURES
        ).hint("merge"),
        "_signature",
    )
    return (
        candidates.drop("_signature")
        .distinct()
        .withColumn(
            "distance", levenshtein(lower(left_id), lower(right_id), threshold=1)
        )
        .where("distance >= 0")
    )


def _explode_signatures(df: DataFrame, id_col: str, *signatures: str) -> DataFrame:
    return (
        df.withColumn("_text", lower(id_col))
        .selectExpr("*", f"explode(concat({', '.join(signatures)})) AS _signature")
        .drop("_text")
    )
