"""Reading and writing the loop's tables.

Tables are plain Parquet files or catalog tables. Nothing here collects rows; every
function returns a lazy DataFrame or writes with the DataFrame writer.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_session_rules(spark: SparkSession) -> None:
    """Rules that the loop's tables follow: dates and hours are those of UTC, and of repeated keys in a
    JSON body the last counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``.

    Timestamps stored with a time zone load as ``TIMESTAMP``; those stored without one load as
    ``TIMESTAMP_NTZ`` and are cast to ``TIMESTAMP`` so that every report, window and watermark
    sees one type. The session is set to the tables' rules (see ``apply_session_rules``).
    """
    apply_session_rules(spark)
    df = spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    return df


#: Read option for CSV: a text that no field holds. Only absent values then read as NULL, and quoted
#: empty text stays empty text.
NO_TEXT = "\x00"
#: How texts are written to CSV: quotes are doubled, and outer blanks stay.
CSV_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: How they are read: a quoted text may span lines.
CSV_READ = {"header": True, "escape": '"', "multiLine": True, "nullValue": NO_TEXT}


def csv_ingest(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a CSV export with a header row.

    With ``schema`` the declared types are used; without it Spark infers them, as the export
    reader of the screening notebooks does. Header names may contain spaces. A quoted field may hold
    line breaks and doubled quotes. Each file is read by one task, so a large export should come as
    many files.
    """
    reader = spark.read.options(**CSV_READ).option("mode", "PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def table_scan(
    spark: SparkSession, table: str, columns: list[str] | None = None, limit: int | None = None
) -> DataFrame:
    """Scan a catalog table with an optional projection and an optional preview limit."""
    df = spark.table(table)
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df


def table_overwrite(df: DataFrame, table: str) -> None:
    """Replace a catalog table's rows and schema (the training and feature tables)."""
    df.write.mode("overwrite").option("overwriteSchema", "true").format("parquet").saveAsTable(table)


def append_evolving(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet folder even when their columns differ from the stored ones."""
    df.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder whose files carry different columns: the schema is their union."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, saved models and stream checkpoints live under it, so that any executor
    (and a restarted driver) can read them. A local session that names none gets a temporary
    folder; on a cluster a missing setting raises.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if not root and re.match(r"local(\[|$)", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="screenloop-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before running jobs"
        )
    return root.rstrip("/")


def written_aside(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Workspace:
    """One run's folder under the checkpoint root, with its own catalog database.

    Each run writes only inside its own folder, so runs never overwrite each other and a
    run only ever replaces files that it wrote itself.
    """

    root: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession, name: str = "screening") -> Workspace:
        token = uuid.uuid4().hex[:12]
        root = f"{checkpoint_root(spark)}/screenloop-{name}-{token}"
        database = f"{name}_{token}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
        return cls(root=root, database=database)

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
