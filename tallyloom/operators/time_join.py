"""Range join of events to later events within a time window."""

from pyspark.sql import DataFrame

from tallyloom.operators.skew import NO_HOT_KEYS, HotKeys, salted_join


def join_within_days(
    earlier: DataFrame,
    later: DataFrame,
    key: str,
    time_columns: tuple[str, str],
    days: int,
    earlier_hot_keys: HotKeys = NO_HOT_KEYS,
    later_hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join on `key` where the later row follows the earlier one within `days`, bounds inclusive.

    `time_columns` names the time column of each side. Times are binned into periods of `days` days,
    so a row is only compared with its own period and the next, not with the key's whole history.
    """
    start, end = time_columns
    left_bin, right_bin = (
        f"floor(unix_date(date({name})) / {max(days, 1)})" for name in time_columns
    )
    left = earlier.selectExpr(
        "*", f"explode(array({left_bin}, {left_bin} + 1)) AS _period"
    )
    right = later.selectExpr("*", f"{right_bin} AS _period")
    return (
        salted_join(
            left, right, [key, "_period"], "inner", earlier_hot_keys, later_hot_keys
        )
        .where(f"{end} BETWEEN {start} AND {start} + INTERVAL {days} DAYS")
        .drop("_period")
    )
