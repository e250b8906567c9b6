"""Mixing sources to target weights: how often each document enters a training mix.

Every source gets a target number of words, and each of its documents is due copies in proportion to its worth, up
to MOST_COPIES: whole copies are certain, and the rest is a sampling chance. Pareto order sampling turns unequal
chances into a sample of fixed size: documents are ranked by the odds of a random number over the odds of their
chance, and the lowest ranks are taken until the source's remaining words are used up. Random numbers are hashes of
the documents, so a rerun takes the same ones.

Worth is read in STEPS steps, so the copies due follow from one small row per source and step. Everything is joins,
aggregations and window functions on (source, step, size, rank). The cut within a source is found from word sums of
SLICES rank intervals and then inside a single interval, so a source with a third of all documents is never sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqengine.plans.common import write_and_read
from dqengine.session import output_dir

MOST_COPIES = 3
SLICES = 4096
STEPS = 32


def n_words(text: Column) -> Column:
    """Number of runs of characters other than space and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def variety(text: Column) -> Column:
    """Share of different words among a text's words: low for lists and repeated lines. 1 without words."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.coalesce(F.try_divide(F.size(F.array_distinct(words)), F.size(words)), F.lit(1.0))


def _key(source: Column) -> Column:
    """The source as a join key that nulls share."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _draw(seed: int) -> Column:
    """A number in (0, 1) for each document, the same in every run."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """(source, weight): the sources in code point order, null last, take the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    listed = F.array(*map(F.lit, weights))
    return sources.select("source").distinct().select("source", F.get(listed, place % len(weights)).alias("weight"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add a target to sources (source, weight, source_size): shares of all words by weight.

    A target stops at MOST_COPIES times its source's size, and the excess is shared again by weight until
    none is above.
    """
    most = F.col("source_size") * float(MOST_COPIES)
    level, full = None, -1
    while True:
        above = F.lit(False) if level is None else F.col("weight") * level > most
        sums = sources.agg(F.sum("source_size"), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight"))),
                           F.count_if(above)).first()
        if sums[3] == full or not sums[2]:
            return sources.withColumn("target", F.least(most, F.col("weight") * (level or 0.0)))
        level, full = ((sums[0] or 0) - (sums[1] or 0.0)) / sums[2], sums[3]


def _due(steps: DataFrame, weights: DataFrame | None) -> DataFrame:
    """For each (key, step): its source's source_size and target, and the whole copies and chance of its documents.

    Copies due are the same multiple of worth for all documents of a source. Documents that would get more than
    MOST_COPIES stop there, which raises the multiple for the others.
    """
    sources = steps.groupBy("key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    given = repeating_weights(sources) if weights is None else weights
    given = given.select(_key(F.col("source")).alias("key"), "weight")
    sources = sources.join(given, "key", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    targets = source_targets(sources).select("key", "source_size", "target")
    worth = F.col("step") / STEPS
    higher = Window.partitionBy("key").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy("key").orderBy(F.desc("step")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("target") - MOST_COPIES * F.coalesce(F.sum("words").over(higher), F.lit(0))) / F.nullif(F.sum(worth * F.col("words")).over(others), F.lit(0.0))
    levels = steps.join(targets, "key").withColumn("level", level)
    fits = F.when(F.col("level") * worth <= MOST_COPIES + 1e-9, F.col("step"))
    levels = levels.withColumn("level", F.coalesce(F.max_by("level", fits).over(Window.partitionBy("key")), F.lit(0.0)))
    due = F.least(F.lit(float(MOST_COPIES)), F.round(F.col("level") * worth, 9))
    return levels.select("key", "step", "words", "source_size", "target", F.floor(due).alias("copies"), (due - F.floor(due)).alias("chance"))


def _cuts(ranked: DataFrame, plan: DataFrame, path: str) -> DataFrame:
    """(key, last, extra): a source's sample is its ranks up to last, and the rank extra if there is one."""
    rest = plan.groupBy("key").agg(F.sum(F.col("chance") * F.col("words")).alias("rest"))
    slices = ranked.groupBy("key", "slice").agg(F.sum("size").alias("words"))
    slices = slices.withColumn("end", F.sum("words").over(Window.partitionBy("key").orderBy("slice"))).join(rest, "key")
    cut = write_and_read(slices.where("end > rest").groupBy("key").agg(F.min(F.struct("slice", F.expr("rest - end + words").alias("open"))).alias("at"))
                         .select("key", "at.slice", "at.open"), f"{path}/slices")
    inside = ranked.join(cut, ["key", "slice"]).groupBy("key", "open", "rank").agg(F.sum("size").alias("size"))
    inside = inside.withColumn("end", F.sum("size").over(Window.partitionBy("key").orderBy("rank")))
    taken = inside.where("end <= open").groupBy("key").agg(F.max("rank").alias("last"), F.max("end").alias("filled"))
    cut = write_and_read(cut.join(taken, "key", "left").select("key", F.coalesce("last", F.col("slice") / SLICES).alias("last"),
                                                               (F.col("open") - F.coalesce("filled", F.lit(0))).alias("gap")), f"{path}/cut")
    # The words still missing go to the one document left out that fits them best.
    fit = F.abs(F.col("size") - F.col("gap"))
    best = (ranked.join(cut, "key").where((F.col("rank") > F.col("last")) & (fit < F.col("gap"))).groupBy("key")
            .agg(F.min_by("rank", F.struct(fit, "rank")).alias("extra")))
    return cut.join(best, "key", "left").select("key", "last", "extra")


def counted(docs: DataFrame, weights: DataFrame | None = None, worth: Column | None = None, seed: int = 0) -> DataFrame:
    """(row, copies, source_size, target): each row of docs as a struct, and how often it enters the mix.

    docs has doc_id, text and source. weights has source and weight, by default 1, 2, 3 repeating; sources without
    a weight get none of the words. worth is a number from 0 to 1 for each row: within a source, expected copies
    are in proportion to it. It counts in steps of 1 / STEPS, at least one; null counts as 1. By default all
    rows are worth the same.
    """
    path = output_dir(docs.sparkSession, "mix")
    step = F.greatest(F.lit(1), F.least(F.lit(STEPS), F.ceil(F.coalesce(F.lit(1.0) if worth is None else worth, F.lit(1.0)) * STEPS))).cast("int")
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _key(F.col("source")).alias("key"), "source",
                        n_words(F.col("text")).alias("size"), step.alias("step"), _draw(seed).alias("draw"))
    sized = write_and_read(named.drop("row"), f"{path}/sized")
    steps = write_and_read(sized.groupBy("key", "step").agg(F.first("source").alias("source"), F.sum("size").alias("words")), f"{path}/steps")
    plan = write_and_read(_due(steps, weights), f"{path}/due")
    ranked = sized.join(plan.select("key", "step", "chance"), ["key", "step"]).select("key", "size", _rank().alias("rank")).where("rank < 1")
    ranked = write_and_read(ranked.withColumn("slice", F.floor(F.col("rank") * SLICES)), f"{path}/ranked")
    plan = write_and_read(plan.drop("words").join(_cuts(ranked, plan, path), "key", "left"), f"{path}/plan")
    sampled = (_rank() < 1) & (F.coalesce(_rank() <= F.col("last"), F.lit(True)) | F.coalesce(_rank() == F.col("extra"), F.lit(False)))
    return named.join(plan, ["key", "step"]).select("row", (F.col("copies") + sampled.cast("long")).alias("copies"), "source_size", "target")


def _rank() -> Column:
    """The Pareto order, odds of the drawn number over odds of the chance, brought to 0 to 1. Rows without a chance get 1."""
    odds = F.col("draw") / (1 - F.col("draw"))
    return odds / (odds + F.col("chance") / (1 - F.col("chance")))


def mix(docs: DataFrame, weights: DataFrame | None = None, worth: Column | None = None, seed: int = 0) -> DataFrame:
    """The mix itself: rows of docs (columns unchanged), each as often as `counted` says.

    Null and empty texts have no words and enter with their source's whole copies or chance like others. A
    null source is a source of its own. Repeated rows are taken or left together.
    """
    often = counted(docs, weights, worth, seed).where("copies > 0")
    return often.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
