"""Quality rules whose cut-offs keep the share of good documents they reject within a limit.

Every document is measured by Spark's own array functions, without a shuffle.
Labelled documents are then the holdout on which each cut-off is tested: with
``k`` of ``n`` good documents rejected, a cut-off is allowed only if ``k`` or
fewer would be this unlikely at a true rejection rate of the limit (exact
binomial test).  The error chance is shared out over all tests made, and the
limit over the rules of a stratum, so that all chosen cut-offs hold together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hidromet.session import scratch_path

SPACE = " \t\n\x0b\f\r"
SPLIT = "[ \\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STRATUM_SHARE = 0.001

# What each rule compares with its cut-off: a share that is high in poor texts.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "lines": ("n_dup_lines", "n_lines"),
}
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``document`` (the whole input row) and its counts; a null text has no words."""
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), body.alias("body"))
    rows = rows.withColumn("hashes", F.expr(f"transform(array_remove(split(body, r'{SPLIT}'), ''), w -> xxhash64(w))"))
    rows = _kept(rows, "document", "body", "hashes", n="cast(size(hashes) as long)")
    # A window's hash gives up its lowest bits to the window's place, so that one
    # sort of plain numbers brings equal windows together.  Those that then seem
    # equal, few in most texts, are compared by their whole hashes.
    rows = _kept(
        rows, "document", "body", "n",
        mask="shiftleft(1L, cast(ceil(log2(n + 1)) as int)) - 1",
        windows="""slice(zip_with(zip_with(hashes, slice(hashes, 2, greatest(size(hashes), 1)), (a, b) -> xxhash64(a, b)),
                   slice(hashes, 3, greatest(size(hashes), 1)), (a, b) -> xxhash64(a, b)), 1, greatest(size(hashes) - 2, 0))""",
    )
    rows = _kept(
        rows, "document", "body", "n", "mask", "windows",
        sorted="sort_array(transform(windows, (w, i) -> coalesce((w & ~mask) | cast(i as long), 0L)))",
    )
    rows = _kept(
        rows, "document", "body", "n", "windows",
        alike="""array_distinct(flatten(filter(zip_with(sorted, slice(sorted, 2, greatest(size(sorted), 1)),
                 (a, b) -> if(((a ^ b) & ~mask) = 0, array(a & mask, b & mask), null)), x -> x is not null)))""",
    )
    rows = _kept(
        rows, "document", "body", "n",
        hashed="array_sort(transform(alike, i -> struct(windows[cast(i as int)] as hash, i as place)))",
    )
    rows = _kept(
        rows, "document", "body", "n",
        repeats="""sort_array(array_distinct(flatten(filter(zip_with(hashed, slice(hashed, 2, greatest(size(hashed), 1)),
                   (a, b) -> if(a.hash = b.hash, array(a.place, b.place), null)), x -> x is not null))))""",
        lines=f"filter(split(body, '\\n'), x -> btrim(x, '{_escaped(SPACE)}') != '')",
    )
    covered = """aggregate(zip_with(repeats, slice(repeats, 2, greatest(size(repeats), 1)),
                 (a, b) -> coalesce(least(b - a, 3L), 3L)), 0L, (sum, x) -> sum + x)"""
    length = F.length("body")
    return rows.select(
        "document",
        F.col("n").alias("n_words"),
        F.length(F.translate("body", SPACE, "")).cast("long").alias("word_chars"),
        (length - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (length - F.length(F.replace("body", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.expr("cast(size(lines) as long)").alias("n_lines"),
        F.expr("cast(size(lines) - size(array_distinct(lines)) as long)").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"),
    )


def _escaped(chars: str) -> str:
    return "".join(f"\\u{ord(c):04x}" for c in chars)


def _kept(rows: DataFrame, *columns: str, **new: str) -> DataFrame:
    """Select columns and expressions, computed once: a generated row isn't merged into later expressions."""
    made = F.expr("array(struct(" + ", ".join(f"{e} as {name}" for name, e in new.items()) + "))")
    return rows.select("*", F.inline(made))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """The chance of at most ``k`` successes in ``n`` tries, summed in logarithms."""
    odds = math.log(rate) - math.log1p(-rate)
    first = n * F.lit(math.log1p(-rate))

    def step(state: Column, j: Column) -> Column:
        term = state["term"] + F.log((n - j + 1) / j) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    start = F.struct(first.cast("double").alias("term"), first.cast("double").alias("total"))
    return F.exp(F.aggregate(steps, start, step, lambda s: s["total"]))


def tested_cutoffs(holdout: DataFrame, limit: float = 0.04, error: float = 0.05) -> DataFrame:
    """Per stratum and rule, the cut-off that rejects most poor documents for good ones lost.

    ``holdout`` has the counts of labelled documents, ``stratum`` and ``good``.
    Strata with under a thousandth of the good documents aren't tested, so there
    are at most a thousand tested ones.  The cut-off is null where none is
    allowed; with too few labels that is every rule.
    """
    sums = [
        F.sum(F.when((_share(rule) > cut) & (F.col("good") == good), 1).otherwise(0)).alias(f"{rule}_{i}_{good}")
        for rule in RULES
        for i, cut in enumerate(CUTOFFS)
        for good in (0, 1)
    ]
    counts = holdout.groupBy("stratum").agg(F.sum("good").alias("n"), *sums)
    total = counts.agg(F.sum("n").alias("all"))
    counts = counts.join(F.broadcast(total)).where(F.col("n") >= F.lit(STRATUM_SHARE) * F.col("all"))
    tests = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"), F.col(f"{rule}_{i}_1").alias("lost"), F.col(f"{rule}_{i}_0").alias("caught"))
            for rule in RULES
            for i, cut in enumerate(CUTOFFS)
        )
    )
    rate = limit / len(RULES)
    made = counts.select("stratum", "n", F.count("*").over(_everything()).alias("strata"), F.inline(tests))
    chance = F.when(F.col("lost") < rate * F.col("n"), binomial_tail(F.col("lost"), F.col("n"), rate)).otherwise(1.0)
    allowed = (chance <= error / (F.col("strata") * len(RULES) * len(CUTOFFS))) & (F.col("caught") > 0)
    best = F.max_by("cutoff", F.when(allowed, F.struct(F.col("caught") - F.col("lost"), F.col("cutoff"))))
    return made.groupBy("stratum", "rule").agg(best.alias("cutoff"))


def choose_cutoffs(holdout: DataFrame, **options) -> DataFrame:
    """The cut-offs of ``tested_cutoffs`` that are allowed."""
    return tested_cutoffs(holdout, **options).where("cutoff is not null")


def _everything():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(1))


def judged(rows: DataFrame, labels: DataFrame, doc_id: str = "doc_id", stratum: str = "lang", label: str = "quality", **options) -> DataFrame:
    """The measured rows with ``base_failed`` and ``kept``; ``labels`` has 1 for good and 0 for poor documents.

    A document with several labels counts as poor if one of them says so; null
    labels and null ids are no labels.  Cut-offs hold only in the stratum they were
    tested on (null is one too); elsewhere only the fixed rules reject.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("labelled"))
    known = known.agg(F.min(label).cast("int").alias("good"))
    numbers = [c for c in rows.columns if c != "document"]
    small = rows.select(F.col(f"document.{doc_id}").alias("labelled"), F.col(f"document.{stratum}").alias("stratum"), *numbers)
    chosen = tested_cutoffs(small.where(~base_failed()).join(known, "labelled"), **options).collect()
    by_rule: dict[str, list[Column]] = {rule: [] for rule in RULES}
    for r in chosen:
        if r.cutoff is not None:
            here = F.col(f"document.{stratum}").eqNullSafe(F.lit(r.stratum))
            by_rule[r.rule].append(here & (_share(r.rule) > r.cutoff))
    rejected = F.lit(False)
    for conditions in by_rule.values():
        for c in conditions:
            rejected = rejected | c
    return rows.withColumn("base_failed", base_failed()).withColumn("kept", ~(base_failed() | rejected))


def quality_report(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang", **options) -> DataFrame:
    """Per document its counts, whether it fails the fixed rules, and whether it is kept.

    Repeated rows are judged each; an empty table gives no rows.
    """
    rows = measured(docs.select(doc_id, stratum, text), text)
    slim = F.struct(F.col(f"document.{doc_id}"), F.col(f"document.{stratum}")).alias("document")
    path = scratch_path(docs.sparkSession, "quality")
    rows.select(slim, *(c for c in rows.columns if c != "document")).write.parquet(path)
    rows = judged(docs.sparkSession.read.parquet(path), labels, doc_id, stratum, **options)
    return rows.select(f"document.{doc_id}", *(c for c in rows.columns if c != "document"))


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang", **options) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    path = scratch_path(docs.sparkSession, "quality")
    measured(docs, text).write.option("compression", "zstd").parquet(path)
    return judged(docs.sparkSession.read.parquet(path), labels, doc_id, stratum, **options).where("kept").select("document.*")
