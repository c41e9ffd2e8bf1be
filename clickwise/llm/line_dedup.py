"""Site-relative line deduplication: drop the lines that a host repeats on many of its pages.

For each host the job counts the distinct pages that hold a line and divides by the
host's distinct pages.  Lines above ``MAX_RATIO`` are boilerplate and go from every page
of that host.  A host can have at most (distinct lines per page) / ``MAX_RATIO``
such lines, so the list joined back is short for any number of pages.

Copies of a page share all their lines, which is no sign of boilerplate.  Pages with
the same lines therefore count once.  Copies with small changes still count one by one, so
a page that would lose more than half of its characters stays as it is.

Defined results: a null host is a host of its own; a null text stays null; blank
lines always stay; a repeated row counts once; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.common import WHITE_SPACE, let, read_table, stored

# Common lines are on a tenth of a host's pages or more, give or take; half of that leaves room for chance.
MAX_RATIO = 0.05
# A line on one page repeats nothing, however small the host.
MIN_PAGES = 2


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(F.translate(line, WHITE_SPACE, " " * len(WHITE_SPACE))))


def boilerplate_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, lines): the keys of each host's boilerplate lines; ``pages`` has host and text."""
    blank = F.xxhash64(F.lit(""))
    # Each distinct page adds 1 to the key of every distinct line, and to the null key that counts pages.
    keys = F.array_distinct(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _line_key))
    keys = F.array_append(F.array_remove(keys, blank), F.lit(None).cast("long"))
    held = pages.select("host", keys.alias("keys")).select("host", F.xxhash64("keys").alias("page"), F.explode("keys").alias("line"))
    counts = held.groupBy("host", "line").agg(F.count_distinct("page").alias("n"))
    counts = stored(counts.filter((F.col("n") >= min_pages) | F.col("line").isNull()), "line-counts")
    totals = counts.filter("line is null").select(F.col("host").alias("of"), F.col("n").alias("pages"))
    return (counts.filter("line is not null").join(totals, F.col("host").eqNullSafe(F.col("of")))
            .filter(F.col("n") > max_ratio * F.col("pages")).groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` (columns packed in ``doc``) with cleaned ``text``, ``n_lines`` and ``n_dropped``."""
    pages = docs.select(F.col(host).alias("host"), "text")
    found = stored(boilerplate_lines(pages, max_ratio, min_pages), "boilerplate")
    found = found.select(F.col("host").alias("_host"), F.col("lines").alias("_lines"))
    packed = docs.select(F.struct("*").alias("doc"), F.col(host).alias("_of"))
    joined = packed.join(found, F.col("_of").eqNullSafe(F.col("_host")), "left")
    lines = F.split("doc.text", "\n")
    own = F.filter(lines, lambda line: ~F.array_contains("_lines", _line_key(line)))
    kept = F.when(F.col("_lines").isNull(), lines).otherwise(let(own, lambda left: F.when(
        2 * F.length(F.array_join(left, "\n")) < F.length("doc.text"), lines).otherwise(left)))
    split = joined.select("doc", F.inline(F.transform(F.array(kept), lambda left: F.struct(
        F.array_join(left, "\n").alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(left), F.lit(0)).cast("long").alias("n_left")))))
    return split.select("doc", "text", F.greatest("n_lines", F.lit(0)).alias("n_lines"),
                        (F.greatest("n_lines", F.lit(0)) - F.greatest("n_left", F.lit(0))).alias("n_dropped"))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the boilerplate lines of its source removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("doc.doc_id", "doc.source", "n_lines", "n_dropped", "text")


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with cleaned texts, in their own columns."""
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return drop_boilerplate(docs).select(*[fresh.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])
