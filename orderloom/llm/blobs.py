"""Content-hash deduplication helpers, so that each distinct text is processed only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import unique_column_name
from orderloom.operators.joins import lookup


def content_hash(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text, treating null as an empty string."""
    digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
    # Make the result non-nullable, or Spark's null check on the join key would hash it twice.
    return F.coalesce(digest, F.lit(b""))


def select_representative_rows(
    df: DataFrame, representatives_df: DataFrame, id_column: str
) -> DataFrame:
    """Select one row of ``df`` per distinct ``blob`` and ID pair in ``representatives_df``.

    Null IDs match, and extra columns of ``representatives_df`` are included. Specifying one ID per
    blob avoids skew by spreading duplicate texts across tasks. If ``representatives_df`` is small
    enough to broadcast, Spark pushes the semi-join down to the scan; otherwise ``df`` is shuffled
    once and both joins reuse that shuffle.
    """
    join_key = unique_column_name("_copy", df)
    id_bytes = F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")
    lookup_df = representatives_df.withColumn(
        join_key, F.concat("blob", id_bytes)
    ).drop("blob", id_column)
    keyed_df = df.withColumn(join_key, F.concat(content_hash("text"), id_bytes))
    matched_df = keyed_df.dropDuplicates([join_key]).join(
        lookup_df, join_key, "left_semi"
    )
    return (
        matched_df
        if lookup_df.columns == [join_key]
        else matched_df.join(lookup_df, join_key)
    ).drop(join_key)


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_column: str
) -> DataFrame:
    """Left join a (unique key, value) lookup table and add the value as ``output_column``.

    Unmatched rows get null. An existing ``output_column`` is replaced; other columns are unchanged.
    """
    join_key = unique_column_name("_key", df)
    keyed_df = df.withColumn(join_key, key).drop(output_column)
    return lookup(
        keyed_df, lookup_df.toDF(join_key, output_column), join_key, "left"
    ).drop(join_key)
