"""Turn a per-row count into that many copies of the row, in bounded chunks.

A row asking for ``n`` copies is first split into ``ceil(n / chunk)`` chunk
rows, the chunk rows are spread round-robin over the cluster, and each chunk
then expands to at most ``chunk`` rows. No task ever generates more than
``chunk`` copies of one key, however large ``n`` is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def repeat_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times (rows with a count below 1 vanish)."""
    n = F.col(count_col).cast("long")
    chunks = (
        df.filter(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
        .withColumn("_chunk_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    )
    # Hash on the whole chunk row, chunk number included, so the chunks of one
    # hot row land in different partitions.
    chunks = chunks.repartition(*[F.col(c) for c in chunks.columns])
    copies = chunks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_chunk_size").cast("int"))))
    return copies.drop("_chunk", "_chunk_size", "_copy")
