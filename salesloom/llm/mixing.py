"""Mix sources to target weights along a curriculum.

Each source gets a share of all words by weight, with a limit on repeats.
Its documents form a stream in a fixed random order, passed over as often as
the target asks.  A source's weight changes over training time; inverting the
integral of that schedule gives the moment at which a document's words are
due, and sorting by it gives the training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.words import split_words
from salesloom.operators.keys import with_dense_ids
from salesloom.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
# Weight of the sources of each weight class at the start, in the middle and at the end of training.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
ROWS_PER_BUCKET = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = 3.0) -> DataFrame:
    """``sizes`` (source, source_size) with the weight class and the target of each source.

    Sources in code point order, null last, take the weights in turn.  All
    words are shared by weight; a target above ``max_repeats`` times the
    source's size is cut to that and the excess shared again.
    """
    ranked = with_dense_ids(sizes, [F.col("source").asc_nulls_last()], "rank", start=0)
    rank = F.pmod(F.col("rank"), F.lit(len(weights))).cast("int")
    table = materialize(ranked.select("source", "source_size", rank.alias("class"), F.get(
        F.array(*[F.lit(float(w)) for w in weights]), rank).alias("weight")), "sources")
    limit = F.col("source_size") * max_repeats
    level, full = 0.0, -1
    while True:
        capped = F.col("weight") * level >= limit if full >= 0 else F.lit(False)
        n, fixed, free, total = table.agg(
            F.count_if(capped), F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight"))),
            F.sum("source_size")).first()
        if n == full or not free:
            break
        full, level = n, ((total or 0) - (fixed or 0.0)) / free
    return table.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))


def _due(done: Column, weight_class: Column, schedules: tuple[tuple[float, ...], ...]) -> Column:
    """Training time, 0 to 1, by which a source has supplied the share ``done`` of its target."""
    out = F.lit(None).cast("double")
    for k, points in enumerate(schedules):
        steps = len(points) - 1
        areas = [(a + b) / 2 for a, b in zip(points, points[1:])]
        demand = done * sum(areas)  # the integral of the schedule up to the moment looked for
        before, when = sum(areas), F.lit(1.0)
        for i in reversed(range(steps)):
            before -= areas[i]
            a, b = points[i], points[i + 1]
            rest = F.greatest(demand - before, F.lit(0.0))
            root = F.sqrt(F.greatest(a * a + 2 * (b - a) * rest, F.lit(0.0)))
            inside = (i + 2 * rest / F.greatest(a + root, F.lit(1e-12))) / steps
            when = F.when(demand < before + areas[i], inside).otherwise(when)
        out = F.when(weight_class == k, when).otherwise(out)
    return out


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             keep: list[str] | None = None, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = 3.0,
             schedules: tuple[tuple[float, ...], ...] = SCHEDULES) -> DataFrame:
    """(doc, mix): each row of ``docs`` as a struct of the columns ``keep`` (all by default), with its part in the mix.

    ``mix`` holds size, source_size, target, taken (words, repeats counted)
    and passes, an array with words and position (training time from 0 to 1)
    of each pass over the document.  In the last pass over a source, one
    document at most is taken in part, so that the source meets its target.
    A null text has no words; null is a source of its own.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)])
    rows = docs.select(kept.alias("doc"), F.col(source_col).alias("source"),
                       F.size(split_words(F.col(text_col))).cast("bigint").alias("size"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("draw"))
    narrow = materialize(rows.select("source", "size", "draw"), "document-sizes")
    buckets = max(1, math.ceil(narrow.count() / ROWS_PER_BUCKET))
    bucket = F.pmod(F.col("draw"), F.lit(buckets)).alias("bucket")
    by_bucket = materialize(narrow.groupBy("source", bucket).agg(F.sum("size").alias("n")), "bucket-sizes")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_bucket.select("source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    targets = source_targets(by_bucket.groupBy("source").agg(F.sum("n").alias("source_size")), weights, max_repeats)
    # One row for each source and bucket.
    plan = materialize(offsets.join(targets, offsets["source"].eqNullSafe(targets["source"])).select(
        offsets["source"].alias("of"), F.col("bucket").alias("part"), "offset", "source_size", "class", "target"), "mix")
    before = Window.partitionBy("source", "bucket").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select("*", bucket).withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("part")))
    at = F.col("before") + F.col("offset")

    def one_pass(k: Column) -> Column:
        begin = k * F.col("source_size") + at
        words = F.least(F.col("size"), F.greatest(F.round("target").cast("bigint") - begin, F.lit(0)))
        return F.struct(words.alias("words"), _due(F.try_divide(begin, F.col("target")), F.col("class"), schedules).alias("position"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(math.ceil(max_repeats))), one_pass), lambda p: p["words"] > 0)
    taken = F.aggregate("passes", F.lit(0).cast("bigint"), lambda n, p: n + p["words"])
    return joined.withColumn("passes", passes).select(
        "doc", F.struct("size", "source_size", "target", taken.alias("taken"), "passes").alias("mix"))


def in_training_order(rows: DataFrame, position: str) -> DataFrame:
    """``rows`` sorted by the training time in the column ``position``; those without one come last."""
    order = F.col(position).asc_nulls_last()
    return rows.repartitionByRange(order).sortWithinPartitions(order)


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  **settings) -> DataFrame:
    """The mix in training order: a row for each pass over a document, with ``mix_words`` and ``mix_position``.

    ``mix_words`` is how many of its words, from the start, belong to the
    mix; it is less than all for the last document of a source only.
    """
    plan = plan_mix(docs, id_col, text_col, source_col, **settings)
    rows = plan.select("doc", F.explode("mix.passes").alias("pass")).select(
        "doc", F.col("pass.words").alias("mix_words"), F.col("pass.position").alias("mix_position"))
    ordered = in_training_order(rows, "mix_position")
    old = [c for c in docs.columns if c not in ("mix_words", "mix_position")]
    return ordered.select(*[F.col(f"doc.`{c}`") for c in old], "mix_words", "mix_position")
