"""The six raw inputs of the click-propensity job and how to load them.

Every table is keyed by the user id ``usrid``.  Inputs may be Parquet files
``<dir>/<name>.parquet`` or tab-separated text with a header row
(``<dir>/<name>.tsv``, ``.txt`` or ``.csv``); text columns bind by header name,
never by position.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER = "usrid"

PROFILE_TABLES = ("profile_train", "profile_test")
LOG_TABLES = ("log_train", "log_test")
INPUT_TABLES = ("profile_train", "profile_test", "flag_train", "submit_sample", "log_train", "log_test")

LOG_SCHEMA = T.StructType(
    [
        T.StructField("usrid", T.LongType()),
        T.StructField("evt_lbl", T.StringType()),
        T.StructField("occ_tim", T.StringType()),
        T.StructField("tch_typ", T.IntegerType()),
    ]
)
FLAG_SCHEMA = T.StructType([T.StructField("usrid", T.LongType()), T.StructField("flag", T.IntegerType())])
ROSTER_SCHEMA = T.StructType([T.StructField("usrid", T.LongType()), T.StructField("rst", T.DoubleType())])

# Row identity of a raw log row: a hash of the file it came from and its
# position there.  It orders clicks that share a user and a second, and it is
# stable when a lost task is recomputed.
SRC_FILE = "src_file"
SRC_ROW = "src_row"

# Number of the range, in order, that a row of the stored log lies in.
RANGE = "log_range"


def attribute_columns(df: DataFrame) -> list[str]:
    """Profile attribute columns: every column except the user key, in table order."""
    return [c for c in df.columns if c.lower() != USER]


def table_path(data_dir: str, name: str) -> tuple[str, str]:
    """Locate ``name`` under ``data_dir``; returns (path, format)."""
    base = data_dir.rstrip("/")
    for ext, fmt in ((".parquet", "parquet"), (".tsv", "tsv"), (".txt", "tsv"), (".csv", "tsv")):
        path = f"{base}/{name}{ext}"
        if not base.startswith("/") or os.path.exists(path):
            return path, fmt
    return f"{base}/{name}.parquet", "parquet"


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Tab-separated text with a header; with ``schema``, columns bind by header name.

    Every column is first read as text, so a cell that fails to parse becomes
    NULL through ``try_cast`` instead of shifting or failing the row.
    """
    raw = spark.read.csv(path, sep="\t", header=True, inferSchema=False, mode="PERMISSIVE", quote="")
    if schema is None:
        return raw
    by_name = {c.lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        src = by_name.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, with_identity: bool = False) -> DataFrame:
    """Read one input table with lower-case column names."""
    path, fmt = table_path(data_dir, name)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        if with_identity:
            df = df.select(
                "*",
                F.xxhash64(F.col("_metadata.file_path")).alias(SRC_FILE),
                F.col("_metadata.row_index").alias(SRC_ROW),
            )
    else:
        df = read_tsv(spark, path)
        if with_identity:
            df = df.select("*", F.xxhash64(F.input_file_name()).alias(SRC_FILE),
                           F.monotonically_increasing_id().alias(SRC_ROW))
    return df.toDF(*[c.lower() for c in df.columns])


def with_row_identity(df: DataFrame) -> DataFrame:
    """Give an in-memory log the identity columns that file scans carry."""
    if SRC_FILE in df.columns and SRC_ROW in df.columns:
        return df
    return df.withColumn(SRC_FILE, F.lit(0).cast("bigint")).withColumn(SRC_ROW, F.monotonically_increasing_id())


@dataclass
class Inputs:
    """The six raw inputs as DataFrames."""

    profile_train: DataFrame
    profile_test: DataFrame
    flag_train: DataFrame
    submit_sample: DataFrame
    log_train: DataFrame
    log_test: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Load the six inputs of a data folder; logs carry row identity columns."""
    return Inputs(
        **{name: read_table(spark, data_dir, name, with_identity=name in LOG_TABLES) for name in INPUT_TABLES}
    )


def nan_to_null(c: Column | str) -> Column:
    """NaN is not NULL in Spark; features treat both as missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def inputs_version(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = INPUT_TABLES) -> str:
    """A key of the input files' paths, sizes and times, which changes whenever an input does."""
    paths = [table_path(data_dir, name)[0] for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.select("path", "length", "modificationTime").agg(F.sum(one)).first()[0])
