"""Repartition a table's rows into output files and join lookup values in a single shuffle.

Joining a large table shuffles full rows, and repartitioning for the write shuffles them again.
Instead, each row is assigned to an output file first. Lookup rows are matched to files by join key
hash, and only the matches are shuffled to those files' partitions. The keys are then compared by
value, so hash collisions do not affect the result.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import integer_array, union_all
from orderloom.storage.store import Table

ROWS_PER_FILE = 400_000
_FILE, _HASH, _SIDE = "_file", "_hash", "_side"
_NO_DAY = -(1 << 31)


def arrange_with_lookups(
    table: Table,
    df: DataFrame,
    lookups: Mapping[tuple[str, ...], DataFrame],
    keys_df: DataFrame,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Left join each lookup and repartition like ``table.arrange``, for a partitioned table.

    ``lookups`` maps join keys to a DataFrame that is unique on those keys.
    ``keys_df`` is scanned twice instead of ``df``. It must contain the join keys, table key and
    partition column for every row of ``df``, and may contain extra rows.
    """
    if not lookups:
        return table.arrange(df)
    file_count, file_no = _assign_file_numbers(table, keys_df, rows_per_file)
    key_hashes = {
        join_keys: F.xxhash64(F.lit(side), *join_keys)
        for side, join_keys in enumerate(lookups)
    }
    routing_df = (
        keys_df.withColumn(_FILE, file_no)
        .select(_FILE, F.explode(F.array(*key_hashes.values())).alias(_HASH))
        .groupBy(_HASH)
        .agg(F.collect_set(_FILE).alias(_FILE))
    )
    join_sides = [df.withColumns({_FILE: file_no, _SIDE: F.lit(0)})]
    for side, (join_keys, lookup_df) in enumerate(lookups.items(), start=1):
        key_casts = {
            name: F.col(name).try_cast(df.schema[name].dataType) for name in join_keys
        }
        matched_df = (
            lookup_df.withColumns(key_casts)
            .dropna(subset=join_keys)
            .join(routing_df, key_hashes[join_keys] == F.col(_HASH))
        )
        join_sides.append(
            matched_df.withColumns({_FILE: F.explode(_FILE), _SIDE: F.lit(side)}).drop(
                _HASH
            )
        )

    partitioned_df = union_all(join_sides).repartitionById(file_count, _FILE)
    for side, (join_keys, lookup_df) in enumerate(lookups.items(), start=1):
        key_window = Window.partitionBy(_FILE, *join_keys)
        lookup_values = {
            name: F.max(name).over(key_window)
            for name in lookup_df.columns
            if name not in join_keys
        }
        partitioned_df = partitioned_df.withColumns(lookup_values).where(
            F.col(_SIDE) != side
        )
    return partitioned_df.drop(_FILE, _SIDE)


def _assign_file_numbers(
    table: Table, keys_df: DataFrame, rows_per_file: int
) -> tuple[int, Column]:
    """Return the file count and a file number expression, allocating files by partition size."""
    epoch_day = F.coalesce(F.unix_date(table.partition_by), F.lit(_NO_DAY))
    partitions = []
    file_offsets = []
    file_counts = []
    total_files = 0
    for partition, row_count in sorted(
        keys_df.groupBy(epoch_day).count().collect()
    ) or [(_NO_DAY, 1)]:
        partitions.append(partition)
        file_offsets.append(total_files)
        file_counts.append(math.ceil(row_count / rows_per_file))
        total_files += file_counts[-1]
    file_offset, file_count = (
        F.map_from_arrays(integer_array(partitions), integer_array(values))[epoch_day]
        for values in (file_offsets, file_counts)
    )
    return total_files, (
        file_offset + F.pmod(_distribution_hash(table), file_count)
    ).cast("int")


def _distribution_hash(table: Table) -> Column:
    """Hash the table key, colocating a cluster's consecutive rows in ranges that fit in a task."""
    hash_inputs = (
        (
            F.col(name)
            if table.cluster_by in (None, name)
            else F.shiftright(F.col(name).try_cast("bigint"), 10)
        )
        for name in table.key
    )
    return F.xxhash64(*hash_inputs)
