"""Warehouse tables stored as Parquet folders under one root.

A table lives at ``<root>/<layer>/<name>``. Writes replace the whole table
(``overwrite``) or, for tables partitioned by a column, only the partitions
present in the new data (dynamic partition overwrite), so reruns never
duplicate rows. The root must be shared storage on a cluster.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketflow.sources import files

# Session setting naming the warehouse root; unset means "<checkpoint dir>/warehouse".
WAREHOUSE_CONF = "spark.basketflow.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``).

    If the session names none, a local session gets a fresh scratch folder;
    a cluster session must name shared storage and gets an error instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketflow-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return sc.getCheckpointDir()


def default_warehouse(spark: SparkSession) -> "Warehouse":
    """Warehouse at ``spark.basketflow.warehouse.dir``, else under the checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/warehouse"
    return Warehouse(spark, root)


class Warehouse:
    """Layered Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # What was observed while tables were saved: rows and further figures, by layer and name.
        self.figures: dict[tuple[str, str], dict[str, int]] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return files.exists(self.spark, self.path(layer, name))

    def create_layer(self, layer: str, schemas: dict[str, str], replace: bool = False) -> None:
        """Lay down a layer's tables as empty Parquet tables with declared schemas.

        Existing tables are kept unless ``replace`` is set, so creating a layer
        twice is harmless.
        """
        for name, schema in schemas.items():
            if replace or not self.exists(layer, name):
                self.write(self.spark.createDataFrame([], schema), layer, name)

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        replace_partitions_only: bool = False,
    ) -> DataFrame:
        """Replace a table with ``df`` and return the table read back.

        With ``replace_partitions_only`` only the partitions present in
        ``df`` are replaced; the others stay.
        """
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if replace_partitions_only:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(layer, name))
        if partition_by and not any("=" in n for n in files.names(self.spark, self.path(layer, name))):
            # Without rows there are no partitions, so a file without rows keeps the columns.
            self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(self.path(layer, name))
        return self.read(layer, name)

    def save(
        self,
        layer: str,
        name: str,
        build: Callable[[], DataFrame],
        observed: dict[str, Column] | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table with what ``build`` returns and return the table read back.

        The number of ``rows`` and the ``observed`` aggregates are taken from
        the rows as they are written, without a pass of their own, and kept
        in ``figures``.
        """
        observation = Observation()
        counts = {"rows": F.count(F.lit(1)), **(observed or {})}
        watched = build().observe(observation, *[c.alias(k) for k, c in counts.items()])
        stored = self.write(watched, layer, name, partition_by)
        self.figures[layer, name] = {k: observation.get.get(k) or 0 for k in counts}
        return stored

    def write_clustered(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        cluster_by: Sequence[str],
        partitions: int | None = None,
        bounds: dict[str, tuple[int, int]] | None = None,
    ) -> DataFrame:
        """Replace a table laid out for lookups on each of ``cluster_by``.

        Rows are z-ordered on the columns (see :mod:`basketflow.operators.layout`),
        so Parquet statistics let a filter on any one of them skip most files
        and row groups. The rows themselves are unchanged.
        """
        from basketflow.operators.layout import z_ordered

        return self.write(z_ordered(df, list(cluster_by), partitions, bounds), layer, name)
