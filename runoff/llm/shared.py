"""Helpers that the corpus operators share: midway tables, files for tasks, text columns."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CHARS = r"\x20\x09-\x0D"

#: Pieces over which ``running_start`` deals a group.
PIECES = 1024
#: Applications whose executors have this package.
_SENT: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors see.

    ``spark.checkpoint.dir`` names it. A local session may leave it unset and
    then gets a new temporary folder; on a cluster that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="runoff-llm-")


class Scratch:
    """A new folder for the midway tables of one job.

    Tables written here cut a plan's lineage and survive lost executors. The
    folder goes when the session's JVM ends, since results may read it until
    then; ``drop`` removes a table earlier.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/llm/{job}-{uuid.uuid4().hex}"
        path = self._path(self.root)
        self.fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.fs.mkdirs(path)
        self.fs.deleteOnExit(path)
        self._send_package()

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` and returns it as read back."""
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Removes a table that this job wrote and no longer reads."""
        self.fs.delete(self._path(f"{self.root}/{name}"), True)

    def _write(self, data: bytes, name: str) -> str:
        out = self.fs.create(self._path(path := f"{self.root}/{name}"))
        out.write(bytearray(data))
        out.close()
        return path

    def add_file(self, data: bytes, name: str) -> str:
        """Sends ``data`` to every executor; tasks find it with ``SparkFiles.get`` of the returned name."""
        name = f"{uuid.uuid4().hex}-{name}"
        self.spark.sparkContext.addFile(self._write(data, name))
        return name

    def _send_package(self) -> None:
        """Sends this package to the executors, which need not have it installed; once for each application."""
        context = self.spark.sparkContext
        if context.applicationId in _SENT:
            return
        package = Path(__file__).parent.parent
        with zipfile.ZipFile(data := io.BytesIO(), "w") as archive:
            for file in sorted(package.rglob("*.py")):
                archive.write(file, file.relative_to(package.parent))
        context.addPyFile(self._write(data.getvalue(), f"{package.name}-{uuid.uuid4().hex}.zip"))
        _SENT.add(context.applicationId)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_of(column: str) -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def keyed_rows(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Each document whole, as ``doc``, beside ``columns`` of it and ``row_key``, so none of its other columns can clash.

    The key is never null and tells rows apart whose identifiers are null or
    repeat. It sorts by identifier first. Only rows equal in all columns share
    a key, and reruns give the same keys.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    key = F.struct(F.col(f"doc.`{id_col}`").alias("id"), F.sha2(F.to_json("doc"), 256).alias("content"))
    return rows.select("doc", key.alias("row_key"), *(f"doc.`{c}`" for c in columns))


def field(df: DataFrame, source: str, name: str) -> T.StructField:
    """Column ``source`` of ``df`` as a nullable field called ``name``."""
    return T.StructField(name, df.schema[source].dataType, True)


def running_start(rows: DataFrame, group: str, order: str, amount: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows before a row in its group, in a shuffled order.

    ``order`` is a column of random longs. A group of any size is dealt over
    ``PIECES`` pieces: their sums give where each piece starts, and a window
    runs inside each piece. Ties go by ``id`` and ``size``, so that reruns agree
    where identifiers repeat. ``group`` has no nulls.
    """
    pieces = rows.withColumn("piece", F.pmod(F.shiftright(order, 7), F.lit(PIECES)).cast("int")).withColumn("amount", amount)
    before = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        pieces.groupBy(group, "piece")
        .agg(F.sum("amount").alias("piece_amount"))
        .withColumn("piece_start", F.coalesce(F.sum("piece_amount").over(before), F.lit(0)))
        .drop("piece_amount")
    )
    inside = Window.partitionBy(group, "piece").orderBy(order, *(c for c in ("id", "size") if c in rows.columns))
    own = F.coalesce(F.sum("amount").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        pieces.join(starts, [group, "piece"])
        .withColumn(name, (F.col("piece_start") + own).cast("long"))
        .drop("piece", "amount", "piece_start")
    )
