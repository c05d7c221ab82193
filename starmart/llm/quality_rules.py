"""Rule-based quality filtering with thresholds that adapt to each language and source.

Counts taken from every whole text fail a fixed base rule or go on as ratios.
Mergeable quantile sketches of these ratios, per language and source, set the
fences beyond which a document is an outlier among its own kind.  The merged
sketch of the whole language steadies them, the more the smaller the source.
Only built-in SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import read_documents, stored

WINDOW_WORDS = 8  # a repeated passage is at least this long
MIN_WORDS = 20
MAX_REPEATED = 30  # percent of a text's words inside repeated passages
STEADY = 200  # documents of a source whose quartiles weigh as much as those of its language
REACH = 4.0  # fences lie this many interquartile ranges outside the quartiles
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# ratio: (value per document, least distance of a fence from its quartile)
RATIOS = {
    "mean_word": ("word_chars / n_words", 2.0),
    "symbols_per_word": ("n_symbols / n_words", 0.15),
    "dup_lines_per_word": ("n_dup_lines / n_words", 0.10),
    "repeated_share": ("n_repeat_words / n_words", 0.25),
}


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by windows that occur at least twice in the text.

    Most texts have as many distinct windows as windows, and end there.  For
    the others, window hashes are sorted with their positions, so that equal
    ones are neighbours; in order of position, each repeated window then adds
    the words that the one before it hasn't covered.
    """
    return (docs
            .withColumn("ordered", F.expr("""
                CASE WHEN size(array_distinct(windows)) < size(windows)
                THEN array_sort(transform(windows, (h, i) -> struct(h, i))) END"""))
            .withColumn("repeated", F.expr("""
                array_sort(transform(filter(ordered, (x, k) ->
                  x.h <=> get(ordered, k - 1).h OR x.h <=> get(ordered, k + 1).h), x -> x.i))"""))
            .withColumn("n_repeat_words", F.expr(f"""
                coalesce(aggregate(repeated, struct(0L AS words, -{WINDOW_WORDS} AS last),
                  (sum, i) -> struct(sum.words + least({WINDOW_WORDS}, i - sum.last) AS words, i AS last),
                  sum -> sum.words), 0L)"""))
            .drop("windows", "ordered", "repeated"))


def text_counts(docs: DataFrame) -> DataFrame:
    """Word, symbol, repeated-line and repeated-word counts of every document."""
    parts = (docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    windows = F.when(F.size("words") >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))))
    return _repeated_words(parts.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows")))


def fences(counts: DataFrame) -> DataFrame:
    """Per language and source, the lowest and highest value each ratio may take.

    The quartiles behind them are a mean of the source's and its language's, where
    the source weighs as much as it has documents and the language as ``STEADY``.
    """
    sketches = counts.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"),
        *[F.kll_sketch_agg_double(name).alias(name) for name in RATIOS])
    merged = sketches.groupBy("lang").agg(
        *[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in RATIOS])
    both = sketches.join(merged, sketches["lang"].eqNullSafe(merged["lang"])).drop(merged["lang"])
    limits = []
    for name, (_, least) in RATIOS.items():
        low, high = ((F.kll_sketch_get_quantile_double(name, F.lit(q)) * F.col("docs")
                      + F.kll_sketch_get_quantile_double(f"all_{name}", F.lit(q)) * STEADY) / (F.col("docs") + STEADY)
                     for q in (0.25, 0.75))
        reach = F.greatest(REACH * (high - low), F.lit(least))
        limits += [(low - reach).alias(f"low_{name}"), (high + reach).alias(f"high_{name}")]
    return both.select("lang", "source", *limits)


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document: ``base_failed`` and ``kept``.

    A null or blank text has no words and fails the base rule.  Null languages
    and sources form groups of their own.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counts = stored(text_counts(docs).withColumn("base_failed", failed), "text-counts")
    ratios = counts.select("*", *[F.when(F.col("n_words") > 0, F.expr(value)).alias(name)
                                  for name, (value, _) in RATIOS.items()])
    limits = stored(fences(ratios.where("not base_failed")), "quality-fences").toDF(
        "of_lang", "of_source", *[f"{end}_{name}" for name in RATIOS for end in ("low", "high")])
    inside = F.lit(True)
    for name in RATIOS:
        inside &= F.col(name).between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    judged = ratios.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                         & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def apply_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rules(read_documents(spark, tables_dir))
