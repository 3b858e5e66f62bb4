"""Temporary integer surrogate keys for string ids, to reduce the cost of repeated shuffles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import unique_column_name
from orderloom.operators.joins import lookup
from orderloom.runtime import materialize


@dataclass(frozen=True)
class Numbering:
    """An order-preserving mapping (``pairs``) from ids to non-consecutive surrogate keys."""

    pairs: DataFrame

    @classmethod
    def of(cls, df: DataFrame, id_col: str) -> "Numbering":
        """Assign a surrogate key to each distinct value of ``id_col``."""
        ids = df.select(id_col).distinct().orderBy(id_col)
        return cls(
            materialize(
                ids.select(id_col, F.monotonically_increasing_id()).toDF("id", "no")
            )
        )

    def encode(self, df: DataFrame, id_col: str) -> DataFrame:
        """Replace ids with surrogate keys, dropping rows with a null or unmapped id."""
        return _remap_column(df, id_col, self.pairs)

    def decode(self, df: DataFrame, id_col: str) -> DataFrame:
        """Replace surrogate keys with the original ids."""
        return _remap_column(df, id_col, self.pairs.select("no", "id"))


def _remap_column(df: DataFrame, id_col: str, mapping: DataFrame) -> DataFrame:
    mapped_col = unique_column_name("_other", df)
    joined = lookup(df, mapping.toDF(id_col, mapped_col), id_col)
    return joined.withColumn(id_col, F.col(mapped_col)).select(*df.columns)
