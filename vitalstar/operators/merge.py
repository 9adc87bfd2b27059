"""Merging rows into tables: surrogate keys, inserts, upserts and slowly changing dimensions."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    isnull,
    lit,
    pmod,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)

OPEN_END_DATE = date(9999, 12, 31)

_KEY_BUCKETS = 16_384
_SIEVE_WORDS = 1 << 19


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches, tagging each row with its ``batch_id``."""
    return union_all(
        [rows.withColumn("batch_id", lit(name)) for name, rows in batches.items()]
    )


def _lane(natural_key: Sequence[str]) -> Column:
    return pmod(xxhash64(*natural_key), lit(_KEY_BUCKETS))


def _key_in_bucket(lane: Column, row_number: Column, above: int) -> Column:
    return (row_number.cast("bigint") - 1) * _KEY_BUCKETS + lane + (above + 1)


def with_surrogate_key(
    rows: DataFrame, name: str, natural_key: Sequence[str], above: int
) -> DataFrame:
    """Add unique surrogate keys greater than ``above`` to rows that are unique by ``natural_key``.

    Rows are hashed into buckets that are numbered independently and interleaved, so no task sees
    all rows. Keys have gaps but are deterministic: a retried task generates the same ones.
    """
    bucket = _lane(natural_key)
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(*natural_key))
    return rows.withColumn(name, _key_in_bucket(bucket, row_number, above))


def anti_join(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source.join(target, list(keys), "left_anti")


def split_by_key_bitmap(
    wanted: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches without shuffling them.

    Uses a bounded-size bitmap of the key hashes in ``wanted``. Key types must match on both sides.
    """
    word_index = pmod(xxhash64(*keys), lit(_SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(*keys), lit(64))
    )
    bitmap = broadcast(
        wanted.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return rows.join(bitmap, might_match, "left_semi"), rows.join(
        bitmap, might_match, "left_anti"
    )


def prefiltered_semi_join(
    wanted: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join with the much smaller ``wanted``, dropping most non-matches before the shuffle."""
    candidates, _ = split_by_key_bitmap(wanted, rows, keys)
    return candidates.join(wanted, list(keys), "left_semi")


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target plus one source row for each key not already in it."""
    new_rows = anti_join(target, source.dropDuplicates(list(keys)), keys)
    return target.unionByName(new_rows.select(*target.columns))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    insert_when: Column | None = None,
    new_keys: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the target with the source merged into it, using one shuffle and one sort.

    Matched source rows overwrite only the target's ``update_columns``, including with nulls.
    Unmatched source rows are inserted if they satisfy ``insert_when``. ``new_keys`` maps surrogate
    key columns, generated for inserted rows only, to their exclusive lower bounds. Duplicate
    source keys make the merge ambiguous and raise an error: deduplicate the source first,
    with :func:`vitalstar.operators.groups.latest_per_key` or a sum.
    """
    combined = union_all(
        [target, source.withColumn("_offered", lit(True))]
    ).repartition(_lane(keys))
    source_values = when(col("_offered"), struct(*update_columns))
    key_window = Window.partitionBy("_lane", *keys)
    match_columns = {
        "_new": first("_offer", ignorenulls=True).over(key_window),
        "_offers": count("_offer").over(key_window),
        "_rows": count("*").over(key_window),
    }
    matched = combined.withColumns(
        {"_lane": _lane(keys), "_offer": source_values}
    ).withColumns(match_columns)
    duplicate_key_error = raise_error(
        concat(lit("Repeated source key "), to_json(struct(*keys)))
    )
    is_target_row = isnull("_offer")
    should_insert = lit(True) if insert_when is None else insert_when
    should_keep = is_target_row | ((col("_rows") == 1) & should_insert)
    merged = matched.filter(
        when(col("_offers") > 1, duplicate_key_error).otherwise(should_keep)
    )

    insert_number = count("_offer").over(Window.partitionBy("_lane").orderBy(*keys))
    assignments = {
        name: expr(f"IF(_new IS NULL, `{name}`, _new.`{name}`)")
        for name in update_columns
    }
    for name, above in (new_keys or {}).items():
        new_key = _key_in_bucket(col("_lane"), insert_number, above)
        assignments[name] = when(is_target_row, col(name)).otherwise(new_key)
    return merged.withColumns(assignments).select(*target.columns)


def scd2_validity_columns(day: date) -> dict[str, Column]:
    """Return the validity columns for a current dimension row effective from ``day``."""
    return {
        "effective_date": lit(day),
        "expiration_date": lit(OPEN_END_DATE),
        "is_current": lit(True),
    }


def detect_scd2_changes(
    dimension: DataFrame,
    source: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    day: date,
) -> DataFrame:
    """Return the new SCD Type 2 versions to insert, given a source with one row per key.

    A key gets a new version if it has no current row or any of its ``tracked_columns`` changed.
    Untracked columns carry over from the current row; the source only supplies initial values.
    """
    untracked_columns = [
        name for name in source.columns if name not in (key, *tracked_columns)
    ]
    history = dimension.groupBy(key).agg(
        F.max("version_no").alias("_last_version"),
        F.max(
            when(col("is_current"), struct(*tracked_columns, *untracked_columns))
        ).alias("_current"),
    )
    current = col("_current")
    is_unchanged = struct(
        *[current[name].alias(name) for name in tracked_columns]
    ) == struct(*tracked_columns)
    changed = source.join(history, key, "left").filter(current.isNull() | ~is_unchanged)
    return changed.withColumns(
        {
            **{
                c: when(current.isNull(), col(c)).otherwise(current[c])
                for c in untracked_columns
            },
            **scd2_validity_columns(day),
            "version_no": coalesce("_last_version", lit(0)) + 1,
        }
    ).drop("_current", "_last_version")


def apply_scd2_changes(
    dimension: DataFrame, new_versions: DataFrame, key: str, day: date
) -> DataFrame:
    """Append ``new_versions`` to the dimension and expire the rows they supersede on ``day``."""
    flagged = dimension.join(
        new_versions.select(key, lit(True).alias("_succeeded")), key, "left"
    )
    should_expire = col("is_current") & col("_succeeded").isNotNull()
    updated = flagged.withColumns(
        {
            "expiration_date": when(should_expire, day).otherwise(
                col("expiration_date")
            ),
            "is_current": col("is_current") & ~should_expire,
        }
    )
    return updated.select(*dimension.columns).unionByName(
        new_versions.select(*dimension.columns)
    )
