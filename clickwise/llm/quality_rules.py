"""Document quality rules: one threshold table compiled into one Spark projection.

Each rule bounds a ratio of a document: word length, symbols, stop words or
repeated lines.  The table becomes plain column expressions, so a verdict costs
one pass over the text, without a shuffle and without user functions.

Defined results: a null text counts as empty; an empty text fails the base
rule (too few words); repeated rows each get their own verdict; columns that
the input already has under a result name are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.common import WHITE_SPACE, let, read_table, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass "
    "le la les des et un une du en que qui dans est pour par sur au ce il ne pas se plus avec sont "
    "el los las del que y una por con no su para al lo como más pero sus le se de a"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; an undefined measure passes."""

    measure: str
    low: float
    high: float


RULES = (
    Rule("mean_word_chars", 1.5, 25.0),
    Rule("symbol_ratio", 0.0, 0.4),
    Rule("stop_word_ratio", 0.03, 2.0),
    Rule("dup_line_ratio", 0.0, 0.6),
)


def _repeat_words(words: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur at least twice in ``words``."""

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(grams: Column) -> Column:
        ordered = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda e, j: F.coalesce(
            F.get(s, j - 1)["g"] == e["g"], F.lit(False)) | F.coalesce(F.get(s, j + 1)["g"] == e["g"], F.lit(False))))
        starts = F.array_sort(F.transform(twice, lambda e: e["i"]))
        # Each window adds its words up to the start of the next one.
        steps = let(starts, lambda p: F.transform(
            p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    found = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) > WINDOW, let(
        windows(h), lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)))))
    return F.coalesce(found, F.lit(0)).cast("long")


def text_measures(text: Column) -> Column:
    """All counts of a text as one struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    return let(words_of(text), lambda words: let(lines, lambda line: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
        _repeat_words(words).alias("n_repeat_words"),
        F.size(line).cast("long").alias("n_lines"),
        # One more than found, so that a short text is not judged by chance.
        (F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))) + 1).cast("long").alias("stop_words_plus_one"),
    )))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "stop_words_plus_one")
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("stop_words_plus_one", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
}


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the measures outside their bounds."""
    checks = []
    for rule in rules:
        value = F.try_divide(*[F.col(c) for c in RATIOS[rule.measure]])
        checks.append(F.when(~value.between(rule.low, rule.high), F.lit(rule.measure)))
    return F.array_compact(F.array(*checks))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``failed_rules`` and ``kept``."""
    added = {*MEASURES, "base_failed", "failed_rules", "kept"}
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    # The generator keeps the optimizer from copying the measures into each later use.
    measured = docs.select(*own, F.inline(F.array(text_measures(F.col("text")))))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (measured.withColumn("base_failed", base_failed).withColumn("failed_rules", failed_rules(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs.select("doc_id", "text", F.struct("*").alias("doc"))).filter("kept").select("doc.*")
