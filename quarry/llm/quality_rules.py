"""Quality rules whose limits follow the texts of each language and source.

Fixed cutoffs fit one language and fail in the next.  Here every text gets a
few ratios; quantile sketches per language and source say what is usual there,
and a text far outside the middle half of its own group is dropped.  Sketches
merge: a group with few texts uses the sketch of its whole language.  All of
it is Spark SQL; texts are read once and only counts are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import job_dir

BLANK = r"\x20\x09-\x0D"
WINDOW = 8
MIN_GROUP_ROWS = 200
FENCE = 4.0  # distances between the quartiles that a text may lie outside them
# Ratio of two counts, and how far from the median is always allowed.
RULES = {
    "word_length": ("word_chars", "n_words", 2.5),
    "symbols_per_word": ("n_symbols", "n_words", 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.2),
}


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with the counts that the rules use; NULL has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    return (
        docs.withColumns({
            "_words": F.filter(F.split(text, f"[{BLANK}]+"), lambda w: w != ""),
            "_lines": lines,
            "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        })
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        })
        .withColumn("_windows", F.expr(
            f"if(n_words < {WINDOW}, array(), transform(sequence(1, size(_hashes) - {WINDOW - 1}), i -> xxhash64(slice(_hashes, i, {WINDOW}))))"
        ))
        # Most texts repeat nothing; only the others are sorted.
        .withColumn("_ranked", F.expr(
            "if(size(array_distinct(_windows)) < size(_windows), "
            "array_sort(transform(_windows, (h, i) -> struct(h AS h, i AS i))), array())"
        ))
        .withColumn("n_repeat_words", F.expr(f"""
            aggregate(
                array_sort(transform(
                    filter(_ranked, (x, k) -> get(_ranked, k - 1).h <=> x.h OR get(_ranked, k + 1).h <=> x.h),
                    x -> x.i
                )),
                struct(0L AS covered, -{WINDOW} AS last),
                (done, i) -> struct(done.covered + least({WINDOW}, i - done.last) AS covered, i AS last),
                done -> done.covered
            )"""))
        .drop("_words", "_lines", "_hashes", "_windows", "_ranked", text_col)
    )


def _limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest and highest allowed value of each ratio, from its sketch."""
    at = lambda rule, q: F.kll_sketch_get_quantile_double(f"s_{rule}", F.lit(q))
    columns = []
    for rule, (_, _, slack) in RULES.items():
        reach = FENCE * (at(rule, 0.75) - at(rule, 0.25))
        columns.append(F.least(at(rule, 0.25) - reach, at(rule, 0.5) - slack).alias(f"low_{rule}"))
        columns.append(F.greatest(at(rule, 0.75) + reach, at(rule, 0.5) + slack).alias(f"high_{rule}"))
    return sketches.select(*keys, "rows", *columns)


def apply_quality_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Judge every text against what is usual for its ``lang`` and ``source``.

    Returns the columns of ``docs`` but the text, the counts, ``base_failed``
    (under 20 words, or over 30 % of words in repeated runs of eight) and
    ``kept``.  Texts that fail the base rule do not shape the limits.  NULL
    languages and sources are groups of their own.
    """
    folder = job_dir(docs.sparkSession, "quality_rules")
    slim = docs.withColumns({"lang": F.coalesce("lang", F.lit("")), "source": F.coalesce("source", F.lit(""))})
    text_counts(slim, text_col).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    ).write.parquet(f"{folder}/counts")
    counts = docs.sparkSession.read.parquet(f"{folder}/counts")

    ratio = {rule: F.col(a) / F.greatest(F.col(b), F.lit(1)) for rule, (a, b, _) in RULES.items()}
    per_source = counts.filter("NOT base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"), *(F.kll_sketch_agg_double(r).alias(f"s_{rule}") for rule, r in ratio.items())
    )
    per_source.write.parquet(f"{folder}/sketches")
    per_source = docs.sparkSession.read.parquet(f"{folder}/sketches")
    per_lang = per_source.groupBy("lang").agg(
        F.sum("rows").alias("rows"), *(F.kll_merge_agg_double(f"s_{rule}").alias(f"s_{rule}") for rule in RULES)
    )
    own = _limits(per_source.filter(F.col("rows") >= MIN_GROUP_ROWS), ["lang", "source"]).drop("rows")
    broad = _limits(per_lang, ["lang"]).drop("rows")
    broad = broad.select("lang", *(F.col(c).alias(f"lang_{c}") for c in broad.columns[1:]))
    judged = counts.join(own, ["lang", "source"], "left").join(broad, "lang", "left")
    usual = F.lit(True)
    for rule, value in ratio.items():
        low, high = (F.coalesce(f"{side}_{rule}", f"lang_{side}_{rule}") for side in ("low", "high"))
        usual = usual & value.between(low, high)
    return judged.select(*counts.columns, (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))
