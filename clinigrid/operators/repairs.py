"""Past repairs for open work orders, by the words of the clinical problem."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.functions.dates import with_standard_date
from clinigrid.functions.text import normalize_text
from clinigrid.session import checkpointed


def problem_words(text: str) -> Column:
    """Distinct runs of letters and numerals in a text column's comparison form, sorted; null for null."""
    words = F.regexp_extract_all(normalize_text(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
    return F.when(F.col(text).isNotNull(), F.sort_array(F.array_distinct(words)))


def _with_rare_words_first(sets: DataFrame) -> DataFrame:
    """Add ``ordered``: the words of each set from the rarest to the most frequent."""
    words = sets.select("set_id", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = words.join(counts, "word").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "word"))).alias("_w")).select("set_id", F.col("_w.word").alias("ordered"))
    return sets.join(ordered, "set_id")


def _prefixes(sets: DataFrame, level: float, side: str) -> DataFrame:
    """One row per word that a set must share with any other set of similarity ``level`` or more."""
    n = F.size("ordered")
    prefix = F.slice("ordered", F.lit(1), (n - F.ceil(n * level - 1e-9) + 1).cast("int"))
    kept = sets.select(*[F.col(c).alias(f"{side}_{c}") for c in sets.columns], prefix.alias(f"{side}_prefix"))
    return kept.withColumn("word", F.explode(f"{side}_prefix"))


def similar_past_repairs(orders: DataFrame, open_orders: DataFrame, k: int = 3,
                         levels: tuple[float, ...] = (0.5, 0.2, 0.0)) -> DataFrame:
    """The ``k`` closed repairs whose problem shares most words with each open order's problem.

    ``orders`` is the raw work-order sheet, ``open_orders`` has the open ``OT``. Similarity is
    the share of common words; ties go to the latest repair. Texts with the same words are
    compared once. The search goes down the ``levels``: problems with ``k`` repairs at one
    level are finished there, and only the others compare more frequent words. The last
    level is 0, so the result is exact.
    """
    whole = orders.select("OT", "FECHA_CIERRE", "OBS_CLINICA", "OBS_EEMM").dropna()
    dated = with_standard_date(whole, F.col("FECHA_CIERRE"), "closed", dated_only=True)
    problems = (
        orders.select("OT", "OBS_CLINICA").join(open_orders.select("OT"), "OT", "left_semi").distinct()
        .withColumn("words", problem_words("OBS_CLINICA")).filter(F.size("words") > 0)
    )
    newest = [F.desc("closed"), F.asc("past_ot"), F.asc("repair")]
    repairs = (
        dated.select(F.col("OT").alias("past_ot"), "closed", "OBS_CLINICA", F.col("OBS_EEMM").alias("repair")).distinct()
        .withColumn("words", problem_words("OBS_CLINICA")).filter(F.size("words") > 0)
        .withColumn("_n", F.row_number().over(Window.partitionBy("words").orderBy(*newest))).filter(F.col("_n") <= k)
        .groupBy("words").agg(F.collect_list(F.struct("closed", "past_ot", "repair")).alias("best"))
    )
    asked = problems.select("words").distinct().withColumn("asked", F.lit(True))
    sets = checkpointed(repairs.join(asked, "words", "full").withColumn("set_id", F.monotonically_increasing_id()))
    sets = checkpointed(_with_rare_words_first(sets))
    past = sets.filter(F.col("best").isNotNull()).select("set_id", "ordered", "best")
    pending = sets.filter("asked").select("set_id", "ordered", "words")

    found = []
    shared = F.size(F.array_intersect("p_ordered", "r_ordered"))
    similarity = shared / (F.size("p_ordered") + F.size("r_ordered") - shared)
    best = Window.partitionBy("set_id").orderBy(F.desc("similarity"), *newest)
    for level in levels:
        pairs = _prefixes(pending, level, "p").join(_prefixes(past, level, "r"), "word").filter(
            F.get(F.array_intersect("p_prefix", "r_prefix"), 0) == F.col("word"))  # each pair at its first shared word
        near = pairs.select(F.col("p_set_id").alias("set_id"), F.col("p_words").alias("words"),
                            similarity.alias("similarity"), "r_best")
        top = checkpointed(
            near.filter(F.col("similarity") >= level).select("set_id", "words", "similarity", F.inline("r_best"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))
        if level > 0:
            done = top.filter(F.col("rank") == k).select("set_id")
            top, pending = top.join(done, "set_id", "left_semi"), pending.join(done, "set_id", "left_anti")
        found.append(top)
    return problems.join(reduce(DataFrame.unionByName, found), "words").select(
        "OT", "OBS_CLINICA", F.col("rank").cast("int").alias("rank"), "past_ot", "closed", "repair", "similarity")
