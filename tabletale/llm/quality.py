"""Quality rules whose cutoffs keep the rejection of good documents below a guaranteed rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletale.llm.common import in_training_fold, stage

#: Share of good documents that all rules together may reject in a stratum.
FALSE_REJECTIONS = 0.05
#: Chance that any guarantee fails.
FAILURE = 0.05
#: One good document in so many only decides the order in which cutoffs are tried.
PLANNING = 4
#: Cutoffs that each rule may take, from strict to mild.
CUTOFFS = [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]

_SPACE = " \t\n\x0b\x0c\r"
_SPLIT = r"[\x20\x09-\x0D]+"

#: Rules: a document is rejected if the measure lies above the cutoff.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / n_words",
}


def text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every document as ``row`` (without its text) with counts of its words, characters and repetitions.

    ``n_repeat_words`` are the words in three-word windows that occur at least
    twice in the text. Null and empty texts have no words.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    without = lambda c, characters: F.length(c) - F.length(F.translate(c, characters, ""))
    rest = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text]).alias("row")
    words = documents.select(rest, value.alias("body"), F.filter(F.split(value, _SPLIT), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("body", "\n"), lambda x: F.translate(x, _SPACE, "") != "")
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    counted = words.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("body", _SPACE, "")).cast("long").alias("word_chars"),
        without(F.col("body"), "#*$%&|<>").cast("long").alias("n_symbols"),
        without(F.col("body"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        without(F.col("body"), "!").cast("long").alias("n_exclamations"),
        lines.alias("lines"),
        F.when(F.size("words") > 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), window)).alias("marks"),
    )
    # Most texts repeat no window; only the others need theirs sorted.
    repeats = F.size(F.array_distinct("marks")) < F.size("marks")
    ordered = F.array_sort(F.transform("marks", lambda mark, i: F.struct(mark.alias("mark"), i.alias("at"))))
    counted = counted.withColumn("windows", F.when(repeats, ordered))
    same = lambda a, b: F.coalesce(a["mark"] == b["mark"], F.lit(False))
    twice = F.filter("windows", lambda w, i: same(w, F.get("windows", i + 1)) | ((i > 0) & same(w, F.get("windows", F.greatest(i - 1, F.lit(0))))))
    placed = counted.withColumn("places", F.array_sort(F.transform(twice, lambda w: w["at"])))
    gaps = F.zip_with(F.slice("places", 2, F.size("places")), F.slice("places", 1, F.size("places") - 1), lambda b, a: F.least(b - a, F.lit(3)))
    covered = F.when(F.size("places") > 1, F.aggregate(gaps, F.lit(3), lambda n, gap: n + gap)).otherwise(0)
    return placed.select(
        "row", "n_words", "word_chars", "n_symbols", "n_capitals", "n_exclamations",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """The exact chance of at most ``k`` hits in ``n`` trials of the given rate."""
    start = F.struct((n * F.log(F.lit(1 - rate))).alias("log"), F.exp(n * F.log(F.lit(1 - rate))).alias("sum"))

    def add(done: Column, i: Column) -> Column:
        log = done["log"] + F.log((n - i + 1) / i * (rate / (1 - rate)))
        return F.struct(log.alias("log"), (done["sum"] + F.exp(log)).alias("sum"))

    return F.aggregate(F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>")), start, add, lambda done: done["sum"])


def certified_cutoffs(labelled: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The strictest cutoffs in each stratum that together provably spare good documents.

    ``labelled`` has ``stratum``, ``good``, an id and the measures of
    :func:`text_measures`. A quarter of the good documents, by id, sets the
    order of all rules' cutoffs: those that reject fewest come first, and mild
    ones before strict ones. The other documents test the cutoffs in this
    order, each together with all before it, up to the first with which a true
    rate over ``FALSE_REJECTIONS`` is not excluded. As the order is fixed
    before the tests, each may use the stratum's whole share of ``FAILURE``:
    80 testing documents are enough for three strata, 90 for five.
    Returns ``stratum`` and ``cutoffs``, a map by rule; rules without a
    certified cutoff are absent, and so are strata without any.
    """
    values = F.array(*[F.coalesce(F.expr(f"try_divide({m.replace(' / ', ', ')})"), F.lit(0.0)) for m in RULES.values()])
    good = labelled.where("good").select("stratum", in_training_fold(doc_id, PLANNING, 0).alias("tests"), values.alias("values"))
    total = lambda counts, wanted: F.aggregate(F.map_values(F.map_filter(counts, lambda k, _: wanted(k))), F.lit(0).cast("long"), lambda a, b: a + b)

    level = lambda value: F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c < value))
    levels = good.select("stratum", "tests", F.posexplode("values").alias("rule", "value")).groupBy("stratum", "rule", level(F.col("value")).alias("level")).agg(F.sum((~F.col("tests")).cast("long")).alias("n"))
    by_rule = levels.groupBy("stratum", "rule").agg(F.map_from_entries(F.collect_list(F.struct("level", "n"))).alias("levels"))
    tried = by_rule.select("stratum", "rule", "levels", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("at", "cutoff"))
    step = F.struct(total("levels", lambda k: k > F.col("at")).alias("rejected"), (-F.col("cutoff")).alias("strictness"), "rule", "cutoff")
    order = tried.groupBy("stratum").agg(F.array_sort(F.collect_list(step)).alias("steps"))

    # The place of the first cutoff that rejects a document; none is place 0.
    first = F.array_position(F.transform("steps", lambda s: F.get("values", s["rule"]) > s["cutoff"]), True)
    places = good.where("tests").join(F.broadcast(order), "stratum").groupBy("stratum", first.alias("first")).agg(F.count("*").alias("n"))
    tested = places.groupBy("stratum").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("first", "n"))).alias("firsts"))
    tested = tested.withColumn("strata", F.count("*").over(Window.partitionBy(F.lit(0)))).join(order, "stratum")
    steps = tested.select("stratum", "n", "strata", "firsts", F.posexplode("steps").alias("at", "step"))
    rejected = total("firsts", lambda k: (k > 0) & (k <= F.col("at") + 1))
    possible = steps.withColumn("rejected", rejected).where(F.col("rejected") <= F.col("n") * FALSE_REJECTIONS)
    # Later steps reject more, so those that pass are the first ones.
    passed = possible.where(binomial_tail(F.col("n"), F.col("rejected"), FALSE_REJECTIONS) <= FAILURE / F.col("strata"))
    names = F.array(*map(F.lit, RULES))
    strictest = passed.groupBy("stratum", F.get(names, F.col("step.rule")).alias("rule")).agg(F.min("step.cutoff").alias("cutoff"))
    return strictest.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``passed``: whether no certified rule of the row's ``stratum`` rejects it."""
    broken = [F.coalesce(F.expr(f"try_divide({m.replace(' / ', ', ')})") > F.col("cutoffs")[name], F.lit(False)) for name, m in RULES.items()]
    rejected = broken[0]
    for b in broken[1:]:
        rejected = rejected | b
    return measured.join(cutoffs, "stratum", "left").withColumn("passed", ~rejected).drop("cutoffs")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for all documents; strata are languages, and labels tell good documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    measured = stage(text_measures(documents).select("row.doc_id", F.coalesce("row.lang", F.lit("")).alias("stratum"), "*").drop("row"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id", F.lit(True).alias("good"))
    judged = judge(measured, certified_cutoffs(measured.join(labels, "doc_id")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))
