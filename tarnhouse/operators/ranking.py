"""Top-k selection and ranking, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREVIEW_ROWS = 20


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows. The scan stops once the limit is reached."""
    return df.limit(num_rows)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, using a per-task top-k instead of a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    position: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order_by``, numbered from 1 in column ``position``.

    Spark also applies the limit before the shuffle for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so even a very large group shuffles only
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position, row_number).filter(F.col(position) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1, position="_position").drop(
        "_position"
    )
