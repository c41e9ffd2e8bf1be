"""The feature job: raw inputs to one row of features per profile user.

Plan: every per-user aggregate reads only the columns it needs from the stored
parsed log.  Each aggregate is a
partial aggregation keyed on the user (plus a small dimension), so its
output is hash-partitioned by ``usrid`` and the joins onto the profile
users reuse that partitioning.  The fill policy is applied last.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import features as feat
from clickwise.operators.learn import VEC, sparse_vector
from clickwise.operators.ordering import epoch_runs, gap_stats_from_runs
from clickwise.plans.context import JobContext
from clickwise.plans.reports import _vocabulary
from clickwise.sources.models import FeatureSchema
from clickwise.sources.sinks import export_csv
from clickwise.sources.tables import USER, nan_to_null

JOB = "feature_table"

BEHAVIOUR = ["top_hour", "is_active", "gap_mean", "gap_std", "gap_min", "gap_max", "n_events",
             "channel_0", "channel_1", "channel_2"]
LATE = ["p4_count", "p4_share", "p4_max_repeat"]
DAYS = ["first_day", "last_day", "top_category", "last_epoch"]
DUE = ["due_by_max", "due_by_mean"]
# Order of a vector's entries behind the categories.
TAIL = [*LATE, "last_day", "first_day", "top_category", "last_epoch", *DUE]
# Kept missing by the fill policy.
NEVER_FILLED = ("flag", "last_epoch")


def feature_frame(ctx: JobContext, parsed: DataFrame, fill: bool = True) -> DataFrame:
    """The feature table of a folder's profile users from a parsed log (lazy)."""
    return user_features(ctx.profiles.join(ctx.labels, USER, "left"), parsed, fill)


def user_features(people: DataFrame, parsed: DataFrame, fill: bool = True) -> DataFrame:
    """``people`` (usrid, source, flag and attributes) with the features of their clicks."""
    valid = parsed.filter("is_valid")
    summary = feat.click_summary(parsed).withColumn("is_active", F.lit(1))
    gaps = gap_stats_from_runs(epoch_runs(valid))
    cats = feat.long_counts(valid, "category")
    top_cat = feat.top_value(cats, "category", "top_category").select(USER, "top_category")
    cat_map = feat.category_map(cats)
    top_hr = feat.top_value(feat.long_counts(valid, "hour"), "hour", "top_hour").select(USER, "top_hour")
    repeats = feat.week_max_repeat(parsed).select(USER, "p4_max_repeat")

    attrs = [c for c in people.columns if c not in (USER, "source", "flag")]
    frame = (
        people.join(summary.select(USER, "is_active", "n_events", "channel_0", "channel_1", "channel_2",
                                   "p4_count", "first_day", "last_day", "last_epoch"), USER, "left")
        .join(gaps, USER, "left")
        .join(top_hr, USER, "left")
        .join(cat_map, USER, "left")
        .join(repeats, USER, "left")
        .join(top_cat, USER, "left")
    )
    frame = frame.withColumn("is_active", F.coalesce("is_active", F.lit(0)).cast("int")).withColumn(
        "n_events", F.coalesce("n_events", F.lit(0)).cast("bigint"))
    frame = feat.week_shares(frame, weeks=((4, 24, 32),))
    frame = feat.due_flags(feat.projected_next_event(frame))
    frame = frame.withColumn("category_counts", F.coalesce(
        "category_counts", F.create_map().cast("map<bigint,bigint>")))
    columns = [USER, "source", "flag", *attrs, *BEHAVIOUR, "category_counts", *LATE, *DAYS, *DUE]
    frame = frame.select(*columns).withColumn("flag", F.col("flag").cast("int"))
    return fill_missing(frame) if fill else frame


def fill_missing(frame: DataFrame) -> DataFrame:
    """Replace NULL and NaN with 0 in every numeric column except flag and last_epoch."""
    out = []
    for f in frame.schema.fields:
        numeric = f.dataType.typeName() in ("double", "float", "integer", "long", "short", "byte")
        if numeric and f.name not in NEVER_FILLED and f.name != USER:
            out.append(F.coalesce(nan_to_null(f.name), F.lit(0)).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return frame.select(*out)


def build_features(spark: SparkSession, data_dir: str, export_path: str | None = None,
                   reuse: bool = False) -> DataFrame:
    """Run the feature job and return the written feature table.

    A rerun writes a new version, which replaces the earlier one once it is complete.  With ``reuse`` a
    stored feature table of the same inputs is read instead.
    """
    ctx = JobContext(spark, data_dir)
    table = ctx.newest(JOB) if reuse else None
    if table is None:
        table = ctx.publish(JOB, feature_frame(ctx, ctx.parsed))
    if export_path:
        export_csv(table, export_path)
    return table


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One zero-filled row of profile attributes and click features per profile user."""
    return build_features(spark, data_dir)


# --- design matrix ----------------------------------------------------------

def feature_schema(ctx: JobContext, features: DataFrame) -> FeatureSchema:
    """The attributes of ``features`` and the log's categories in rank order, as a stored table."""
    vocabulary = ctx.stored("vocabulary", lambda: _vocabulary(ctx).select("category", "rank"))
    known = {USER, "source", "flag", "category_counts", *BEHAVIOUR, *LATE, *DAYS, *DUE}
    return FeatureSchema([c for c in features.columns if c not in known], vocabulary, vocabulary.count())


def feature_blocks(schema: FeatureSchema) -> list[tuple[str, int, int]]:
    """(name, first place from 1, length) of each feature in a vector; the categories are one feature."""
    lengths = [*[(c, 1) for c in schema.attributes + BEHAVIOUR], ("categories", schema.categories), *[(c, 1) for c in TAIL]]
    blocks, place = [], 1
    for name, length in lengths:
        blocks.append((name, place, length))
        place += length
    return blocks


def design_matrix(features: DataFrame, schema: FeatureSchema) -> DataFrame:
    """(usrid, flag, vec) for users with flag 0, 1 or -1; ``vec`` is a sparse ML vector.

    Attributes that ``features`` lacks are 0, and categories outside the schema are left out.
    """
    def numbers(names: list[str], first: int) -> Column:
        """Entries of one column each, from place ``first``."""
        values = [F.coalesce(F.col(c), F.lit(0)).cast("double") if c in features.columns else F.lit(0.0) for c in names]
        return F.transform(F.array(*values), lambda v, i: F.struct((i + first).alias("place"), v.alias("value")))

    head = schema.attributes + BEHAVIOUR
    tail = len(head) + schema.categories
    rows = features.filter(F.col("flag").isin(0, 1, -1))
    clicks = rows.select(USER, F.explode("category_counts").alias("category", "clicks")).join(schema.vocabulary, "category")
    entry = F.struct((F.col("rank") - 1 + len(head)).alias("place"), F.col("clicks").cast("double").alias("value"))
    clicks = clicks.groupBy(USER).agg(F.sort_array(F.collect_list(entry)).alias("_clicks"))
    entries = F.concat(numbers(head, 0), F.coalesce("_clicks", F.array().cast("array<struct<place:int,value:double>>")), numbers(TAIL, tail))
    filled = F.filter(entries, lambda e: e["value"] != 0)
    return rows.join(clicks, USER, "left").select(USER, "flag", sparse_vector(filled, tail + len(TAIL)).alias(VEC))


def with_arrays(matrix: DataFrame) -> DataFrame:
    """(usrid, flag, features ARRAY<DOUBLE>) of a design matrix, zeros written out."""
    return matrix.select(USER, "flag", vector_to_array(VEC).alias("features"))


def assemble(spark: SparkSession, data_dir: str, reuse: bool = False) -> tuple[DataFrame, FeatureSchema]:
    table = build_features(spark, data_dir, reuse=reuse)
    schema = feature_schema(JobContext(spark, data_dir), table)
    return design_matrix(table, schema), schema


def assemble_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric vector per labelled or roster user, in one shared column order."""
    return with_arrays(assemble(spark, data_dir)[0])


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and missing share of each numeric feature, labelled versus roster population.

    One aggregation grouped by source computes every feature's statistics;
    the result is then unpivoted to one row per (feature, source).
    """
    ctx = JobContext(spark, data_dir)
    frame = feature_frame(ctx, ctx.parsed, fill=False)
    attrs = [c for c in frame.columns if c.startswith("attr_")]
    names = attrs + ["top_hour", "gap_mean", "gap_std", "gap_min", "gap_max", "n_events", "channel_0",
                     "channel_1", "channel_2", *LATE, *DAYS]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(names):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}")]
    per_source = frame.groupBy("source").agg(*aggs)
    stack = ", ".join(f"'{c}', _rows - _n{i}, _m{i}" for i, c in enumerate(names))
    return per_source.selectExpr("source", "_rows", f"stack({len(names)}, {stack}) AS (feature, missing, mean)").select(
        "feature", "source", F.col("_rows").cast("bigint").alias("rows"), F.col("missing").cast("bigint"),
        F.col("mean").cast("double"))
