"""A stored table kept current by merging batches into it (merge on read).

Every merged batch is written once to its own folder, named by a sequence
number and the batch, and published whole by one rename (``write_once``); a
batch that has a folder is never written again, which both records merged
batches and makes a repeated merge a no-op.  Writing a batch costs only the
batch; the current table is derived by a keyed aggregation (the rule belongs to
the caller: add weights, keep the newest version, ...).  ``compact`` folds all
batches into one base, and reads open only the latest base and what follows it.
One job at a time may write to a store.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.session import folder_names, write_once


class BatchStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folders(self) -> list[tuple[int, str, str]]:
        """Sequence number, kind (batch or base) and folder name, oldest first."""
        names = [n for n in folder_names(self.spark, self.path) if n[0].isdigit()]
        return sorted((int(n.split("-", 2)[0]), n.split("-", 2)[1], n) for n in names)

    def batches(self) -> list[str]:
        """Names of the merged batches (a batch folder exists only once complete)."""
        return [unquote(n.split("-", 2)[2]) for _, kind, n in self._folders() if kind == "batch"]

    def _live(self) -> list[str]:
        """Folders of the latest base and the batches after it."""
        folders = self._folders()
        first = max((i for i, f in enumerate(folders) if f[1] == "base"), default=0)
        return [name for _, _, name in folders[first:]]

    def has_base(self) -> bool:
        return any(kind == "base" for _, kind, _ in self._folders())

    def batches_since_base(self) -> int:
        """Batches merged after the latest base (all of them if none)."""
        return len(self._live()) - self.has_base()

    def _write(self, df: DataFrame, kind: str, name: str) -> None:
        seq = len(self._folders())
        write_once(df.withColumn("_seq", F.lit(seq).cast("bigint")), f"{self.path}/{seq:08d}-{kind}-{quote(name, safe='')}")

    def append(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as batch ``name`` unless that batch is already merged."""
        if name not in self.batches():
            self._write(df, "batch", name)

    def rows(self) -> DataFrame | None:
        """Rows of the latest base and the batches after it, with ``_seq``; None for an empty store."""
        live = self._live()
        return self.spark.read.parquet(*[f"{self.path}/{name}" for name in live]) if live else None

    def compact(self, current: DataFrame) -> None:
        """Write ``current`` (the table derived from all batches) as a new base."""
        self._write(current, "base", "all")
