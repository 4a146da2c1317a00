"""Mixing document sources to target weights.

Each source gets a share of all words by its weight.  Whole passes over a
source come first; the rest is a weighted random sample without replacement
(Efraimidis and Spirakis): every document draws an exponential key divided by
its quality weight, and documents are taken in key order until the source's
word budget is spent.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.tables import stored, with_lookup
from dealflow.llm.text import WORD_PATTERN

#: A document is used at most this many times.
MAX_PASSES = 3
#: Characters that running text has few of.
_SYMBOLS = r"[^\p{L}\p{M}\s.,;:!?'\"()-]"


def quality_weight(text: str) -> F.Column:
    """0.1 to 1 in tenths: less for texts with many digits and symbols."""
    share = F.regexp_count(text, F.lit(_SYMBOLS)) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(1), F.round(10 - 40 * F.coalesce(share, F.lit(0.0)))) / 10


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to (source, source_size): words wanted from each source.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share
    the total size.  No source gives more than ``max_passes`` times its size;
    what it can't give goes to the others by weight.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumn("weight", (F.col("rank") - 1) % 3 + 1).withColumn("most", F.col("source_size") * max_passes)
    # Sources fill up in the order of most / weight. The common level is what the others get per weight once those are full.
    filled = Window.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = lambda c: F.coalesce(F.sum(c).over(filled), F.lit(0))
    left = F.sum("source_size").over(everything) - before("most")
    ranked = ranked.withColumn("level", left / (F.sum("weight").over(everything) - before("weight")))
    level = F.min(F.when(F.col("most") >= F.col("level") * F.col("weight") * (1 - 1e-12), F.struct(F.col("most") / F.col("weight"), "rank", "level"))).over(everything)["level"]
    target = F.least(F.col("most").cast("double"), level * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 7) -> DataFrame:
    """(id, source, size, source_size, target, taken) for every row of ``docs``.

    ``size`` counts words (0 for null and empty texts).  ``taken`` is the
    number of words that the mix takes from the row, repeats counted; the
    last document taken from a source may give only its first words, so that
    each source's taken words add up to its target.  Reruns agree; equal rows
    share a random draw.  An empty table gives an empty plan.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_column).cast("string"), F.lit(seed)), 11) + 0.5) / 2.0**53
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"), quality_weight(text_column).alias("quality"), (-F.log(draw)).alias("key"))
    rows = stored(rows.withColumn("key", F.col("key") / F.col("quality")), "mix-sizes")

    # Cells of equal expected size in key order, about as many as each has rows, so that neither list of a hot source is long.
    shares = rows.groupBy("quality").count().collect()  # ten rows at most
    total = sum(x["count"] for x in shares)
    cells = ceil(sqrt(total)) or 1
    below = sum((F.lit(x["count"] / total) * (1 - F.exp(-x["quality"] * F.col("key"))) for x in shares), F.lit(0.0))
    rows = rows.withColumn("cell", F.floor(below * cells).cast("long"))

    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    targets = targets.withColumn("passes", passes).withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    targets = stored(targets, "mix-targets")

    in_order = Window.partitionBy("source").orderBy("cell")
    sums = with_lookup(rows.groupBy("source", "cell").agg(F.sum("size").alias("words")), targets, "source")
    sums = sums.withColumn("before", F.sum("words").over(in_order) - F.col("words")).where(F.col("before") < F.col("rest"))
    last = sums.groupBy("source").agg(F.max("cell").alias("last_cell"), F.max("before").alias("before"))
    rows = with_lookup(with_lookup(rows, targets, "source"), stored(last, "mix-cells"), "source")

    edge = F.coalesce(F.col("cell") == F.col("last_cell"), F.lit(False))
    by_key = Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(by_key), F.lit(0))
    sampled = rows.where(edge).withColumn("part", F.greatest(F.lit(0), F.least("size", left)))
    others = rows.where(~edge).withColumn("part", F.when(F.col("cell") < F.col("last_cell"), F.col("size")).otherwise(0))
    return others.unionByName(sampled).select("id", "source", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("part")).alias("taken"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs``, unchanged, repeated or left out.

    The last document taken from a source counts as whole if most of its words
    are wanted, so a source may miss its target by half of that document.  Rows
    without words are kept once.  Columns may have any name.
    """
    plan = mix_plan(docs, id_column, text_column, source_column)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.try_divide("taken", "size"))).cast("int")
    kept = plan.groupBy(F.struct("id", "source", "size").alias("key")).agg(F.max(copies).alias("copies")).where("copies > 0")
    words = F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size")).alias("key"))
    rows = rows.join(kept, rows["key"].eqNullSafe(kept["key"]))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
