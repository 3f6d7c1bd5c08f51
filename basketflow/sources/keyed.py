"""Stored tables with one row per key that take in new rows by appending them.

A merge writes the new rows as a run of its own and leaves all files already
stored as they are, so its cost follows the batch, not the table. Readers see
one row per key: by default that of the latest run, or, with ``order_by``, the
one that sorts first, whichever run it came with. Once ``FANOUT`` runs of a
level have come together, they are compacted into one run of the next level,
so a row is rewritten only a few times however long the table lives.

``<path>/log`` lists the runs in force; each merge adds one small file to it as
its last step. A merge that stops before has no effect, and merging the same
rows again changes nothing. Of two merges at the same moment, one fails.
Files that a compaction replaced stay on storage; :meth:`KeyedTable.replaced`
names them, so that an operator can remove them when no reader needs them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketflow.operators.dedupe import dedupe
from basketflow.operators.relational import bounded_broadcast, stack
from basketflow.sources import files

FANOUT = 8

# Keys of newer runs above which they are shuffled to the older rows instead of broadcast.
BROADCAST_KEYS = 500_000


class KeyedTable:
    """The table at ``path``; ``keys`` and ``order_by`` are needed for its first merge only."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = (), order_by: Sequence[str] = ()):
        self.spark, self.path = spark, path.rstrip("/")
        self._entries = files.names(spark, f"{self.path}/log")
        # An entry whose writing was cut short is empty and doesn't count.
        texts = (files.read_text(spark, f"{self.path}/log/{entry}") for entry in reversed(self._entries))
        state = next((text for text in texts if text), None)
        self._state = json.loads(state) if state else {"keys": list(keys), "order_by": list(order_by), "runs": []}

    def _run(self, name: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self._state["schema"])).parquet(f"{self.path}/{name}")

    def _survivors(self, runs: list[DataFrame]) -> DataFrame:
        """One row per key of several runs, the oldest run first."""
        return self._first(stack(run.withColumn("_age", F.lit(-i)) for i, run in enumerate(runs)))

    def _first(self, aged: DataFrame) -> DataFrame:
        order = [F.col(c).asc_nulls_last() for c in self._state["order_by"]] or [F.col("_age").asc()]
        return dedupe(aged, self._state["keys"], order).drop("_age")

    def read(self) -> DataFrame:
        """The current row of every key. Of the oldest run, which holds most rows, only keys that came again move."""
        if not self._state["runs"]:
            raise ValueError(f"nothing has been merged into {self.path}")
        oldest, *newer = [self._run(run["name"]) for run in self._state["runs"]]
        if not newer:
            return oldest
        keys = self._state["keys"]
        named = stack(run.select(*[F.col(k).alias(f"_new_{k}") for k in keys]) for run in newer).distinct()
        again = bounded_broadcast(named, BROADCAST_KEYS)
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_new_{k}"))
        if self._state["order_by"]:  # an older row may still be the first
            newer = [oldest.join(again, same, "left_semi"), *newer]
        return oldest.join(again, same, "left_anti").unionByName(self._survivors(newer))

    @property
    def empty(self) -> bool:
        """Whether nothing has been merged yet."""
        return not self._state["runs"]

    def find(self, wanted: DataFrame) -> DataFrame:
        """The current rows of the keys in ``wanted``. Rows of other keys are left out before any are compared."""
        keys = self._state["keys"]
        named = bounded_broadcast(wanted.select(*[F.col(k).alias(f"_wanted_{k}") for k in keys]).distinct(), BROADCAST_KEYS)
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_wanted_{k}"))
        # One inner join over all runs: Spark would move a semi join into each run and work out the keys every time.
        stored = stack(self._run(run["name"]).withColumn("_age", F.lit(-i)) for i, run in enumerate(self._state["runs"]))
        return self._first(stored.join(named, same).drop(*named.columns))

    def merge(self, rows: DataFrame) -> None:
        """Add ``rows``, at most one per key."""
        self._state["schema"] = json.loads(rows.schema.json())
        runs = [*self._state["runs"], {"name": self._write(rows), "level": 0}]
        level = 0
        while len(group := [run for run in runs if run["level"] == level]) >= FANOUT:
            first = runs.index(group[0])
            merged = self._survivors([self._run(run["name"]) for run in group])
            runs[first : first + len(group)] = [{"name": self._write(merged), "level": level + 1}]
            level += 1
        self._state["runs"] = runs
        following = f"{int(self._entries[-1]) + 1 if self._entries else 1:09d}"
        files.write_text(self.spark, f"{self.path}/log/{following}", json.dumps(self._state), replace=False)
        self._entries.append(following)

    def _write(self, rows: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        rows.write.option("compression", "zstd").parquet(f"{self.path}/{name}")
        return name

    def replaced(self) -> list[str]:
        """Folders of runs that are no longer in force."""
        used = {run["name"] for run in self._state["runs"]}
        return [f"{self.path}/{n}" for n in files.names(self.spark, self.path) if n.startswith("run-") and n not in used]
