"""Shared setup of a job: the inputs of a data folder and the parsed log."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.clicks import DEFAULT_ZONE, parse_log, union_logs, valid_clicks
from clickwise.operators.users import profile_users, user_labels
from clickwise.session import work_path
from clickwise.sources.tables import INPUT_TABLES, LOG_TABLES, RANGE, SRC_FILE, SRC_ROW, USER, inputs_version, load_inputs
from clickwise.sources.versions import newest, publish

# Rows of the log that one task sorts: about 100 MB in memory.
ROWS_PER_RANGE = 250_000


class JobContext:
    """Inputs of one data folder with lazily built, shared intermediate frames."""

    def __init__(self, spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE):
        self.spark = spark
        self.data_dir = data_dir
        self.zone = zone
        self.inputs = load_inputs(spark, data_dir)
        self._versions: dict[tuple[str, ...], str] = {}

    @cached_property
    def parsed(self) -> DataFrame:
        """Both logs parsed: a stored table, written once for each state of the log files and read by every job.

        Its rows are sorted by user and time over ranges that cut very active users too, so a
        task counts most users whole before anything is shuffled.  Invalid rows lie in a folder of
        their own (``is_valid=false``) with their reasons, and jobs on valid clicks don't read it.
        The number of ranges grows with the log, so that a task sorts its rows in memory at any size.
        """
        def parse() -> DataFrame:
            order = (USER, "occ_tim", SRC_FILE, SRC_ROW)
            log = union_logs(self.inputs.log_train, self.inputs.log_test)
            ranges = math.ceil(log.count() / ROWS_PER_RANGE) or 1
            parsed = parse_log(log.repartitionByRange(ranges, *order), self.zone)
            return parsed.sortWithinPartitions("is_valid", *order).withColumn(RANGE, F.spark_partition_id())

        log = self.stored("parsed_log", parse, LOG_TABLES, partition_by="is_valid")
        return log.withColumn("is_valid", F.col("is_valid").cast("boolean"))

    @cached_property
    def valid(self) -> DataFrame:
        return valid_clicks(self.parsed)

    @cached_property
    def users(self) -> DataFrame:
        """Distinct profile users (key only)."""
        return profile_users(self.inputs.profile_train, self.inputs.profile_test, with_attributes=False).select(USER)

    @cached_property
    def profiles(self) -> DataFrame:
        """Profile users with source and attributes."""
        return profile_users(self.inputs.profile_train, self.inputs.profile_test)

    @cached_property
    def labels(self) -> DataFrame:
        return user_labels(self.inputs.flag_train, self.inputs.submit_sample)

    def version(self, tables: tuple[str, ...] = INPUT_TABLES) -> str:
        """Names stored results by the input files they come from, so that changed inputs never meet old results."""
        if tables not in self._versions:
            files = inputs_version(self.spark, self.data_dir, tables)
            self._versions[tables] = hashlib.sha1(f"{self.data_dir}|{self.zone}|{files}".encode()).hexdigest()[:12]
        return self._versions[tables]

    def path(self, name: str, tables: tuple[str, ...] = INPUT_TABLES) -> str:
        return work_path(self.spark, name, self.version(tables))

    def newest(self, name: str, tables: tuple[str, ...] = INPUT_TABLES) -> DataFrame | None:
        """The stored table ``name`` of these inputs, if it has been written."""
        path = newest(self.spark, self.path(name, tables))
        return path and self.spark.read.parquet(path)

    def publish(self, name: str, df: DataFrame, tables: tuple[str, ...] = INPUT_TABLES,
                partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as the newest version of table ``name`` and read it back, cutting the lineage."""
        writer = df.write.option("compression", "zstd")
        writer = writer.partitionBy(partition_by) if partition_by else writer
        return self.spark.read.parquet(publish(self.spark, self.path(name, tables), writer.parquet))

    def stored(self, name: str, build: Callable[[], DataFrame], tables: tuple[str, ...] = INPUT_TABLES,
               partition_by: str | None = None) -> DataFrame:
        """The stored table ``name`` of these inputs, built if there is none yet."""
        found = self.newest(name, tables)
        return found if found is not None else self.publish(name, build(), tables, partition_by)


def profile_only(df: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``df`` whose user has a profile (left semi join)."""
    return df.join(users, USER, "left_semi")


def zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))
