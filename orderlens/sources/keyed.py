"""Tables with one row for each key, kept current by merging batches into them.

Rows are dealt into parts by a hash of their key. A merge reads and writes only the parts that its
batch touches: their new files go into a folder of the merge's number, and a log entry, written last,
says which parts it holds. So a run that stops halfway leaves the table as it was and repeats that
merge, and a batch in the log isn't merged again.

Where many batches come one after the other, each is stored and logged by itself first (``add``), and
those that wait are merged together (``settle``) once they are more than the table holds. So the rows
written stay in proportion to the batches, while a merge for each would rewrite the table every time.

Files of earlier merges stay, so running readers keep what they read. Folders that no part refers to
any more can be removed while nothing reads the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.storage import shared_root

LOG = "versao bigint, lote string, total int, partes array<int>, espera boolean"
#: Parts of a new table. Take more for a large one: a part should hold some hundred MB at most.
PARTS = 16


def is_missing(err: AnalysisException) -> bool:
    """Whether the error says that a folder doesn't exist."""
    return err.getCondition() == "PATH_NOT_FOUND"


class KeyedTable:
    """The keyed table at ``path``, which may not exist yet.

    ``parts`` counts for a new table only. The driver holds the batches' names and a number for each
    part. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "id_pedido", parts: int = PARTS):
        self.spark, self.path, self.key, self.parts = spark, path, key, parts
        self.version, self.batches, self.current, self.waiting = 0, set(), {}, []
        shared_root(spark)  # merges use checkpoints
        try:
            log = spark.read.schema(LOG).json(f"{path}/_log")
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return
        entries = log.select("versao", "lote", "total", "espera").collect()
        self.batches = {r.lote for r in entries if r.lote is not None}
        settled = max((r.versao for r in entries if not r.espera), default=0)
        self.waiting = sorted(r.versao for r in entries if r.espera and r.versao > settled)
        self.version = max((r.versao for r in entries), default=0)
        self.parts = max((r.total for r in entries), default=parts)
        newest = log.select("versao", F.explode("partes").alias("parte")).groupBy("parte").agg(F.max("versao").alias("v"))
        self.current = {r.parte: r.v for r in newest.collect()}

    def _folder(self, version: int) -> str:
        return f"{self.path}/versao={version:08d}"

    def _rows(self, parts: list[int]) -> DataFrame | None:
        """The present rows of some parts; None if there are none."""
        paths = [f"{self._folder(self.current[p])}/parte={p}" for p in parts if p in self.current]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """All merged rows, or None if no batch had any."""
        return self._rows(sorted(self.current))

    def merge(self, name: str, rows: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> bool:
        """Merge the batch ``name`` unless that was done before; returns whether it was merged now.

        ``merge`` takes the present rows of the touched parts (or None) and the batch's, and returns one
        row for each key of either.
        """
        if name in self.batches:
            return False
        self.settle(merge)
        self._merge(name, rows.withColumn("parte", self._part()).checkpoint(), merge)
        return True

    def add(self, name: str, rows: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> bool:
        """Store the batch ``name`` unless that was done before; returns whether it was stored now.

        It is merged by ``settle``, at the latest, together with others that wait. So ``merge`` has to take
        batches with several rows for a key, and to give the same for any order of them.
        """
        if name in self.batches:
            return False
        rows.write.mode("overwrite").parquet(self._folder(self.version + 1))
        self._log(name, [], True)
        self.waiting.append(self.version)
        if 2 * len(self.waiting) > len(self.batches):
            self.settle(merge)
        return True

    def settle(self, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Merge the batches that wait."""
        if self.waiting:
            rows = self.spark.read.parquet(*map(self._folder, self.waiting))
            self._merge(None, rows.withColumn("parte", self._part()), merge)
            self.waiting = []

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def _merge(self, name: str | None, batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        touched = sorted(r.parte for r in batch.select("parte").distinct().collect())
        if touched:
            merged = merge(self._rows(touched), batch.drop("parte")).withColumn("parte", self._part())
            writer = merged.hint("rebalance", "parte").write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.partitionBy("parte").parquet(self._folder(self.version + 1))
        self._log(name, touched, False)
        self.current |= dict.fromkeys(touched, self.version)

    def _log(self, name: str | None, parts: list[int], waits: bool) -> None:
        entry = self.spark.createDataFrame([(self.version + 1, name, self.parts, parts, waits)], LOG)
        entry.coalesce(1).write.mode("append").json(f"{self.path}/_log")
        self.version += 1
        if name is not None:
            self.batches.add(name)
