"""Finding the name that was meant where a deal's rep, account or product matches no dimension row.

Names are compared without case, white space and punctuation, and may differ by
up to two characters.  Comparing every name with every other would not scale, so
names meet through an index: two texts at most two edits apart become equal
when at most two characters are left out of each.  Long names would have too many
such forms; they are cut into three pieces, one of which two edits can't touch.
A name has hundreds of forms, so neither side of the index is sent to every executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.operators.enrich import sized
from dealflow.sources.storage import stored

MAX_EDITS = 2
#: Names of more characters are found by their pieces.
LONG = 48


def plain_form(name: Column | str) -> Column:
    """Lower case, with only letters and numbers left."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "")


def _without_one(text: Column) -> Column:
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))


def shortened_forms(text: Column) -> Column:
    """The text itself and all that is left of it without one or two characters."""
    once = _without_one(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))))


def _pieces(text: Column, length: Column, shifts: range) -> Column:
    """(length, number, piece): the thirds of a text of ``length`` characters, read from ``text`` up to so many places off."""
    third = F.floor(length / 3).cast("int")
    found = []
    for number in range(3):
        size = third if number < 2 else length - third * 2
        for shift in shifts:
            start = third * number + 1 + shift
            found.append(F.when(start > 0, F.xxhash64(length, F.lit(number), F.substring(text, start, size))))
    return F.array_compact(F.array(*found))


def _keys(plain: str, probing: bool) -> Column:
    """Hashes that two names within reach of each other share; only one side looks for shifted pieces."""
    text, length = F.col(plain), F.length(plain)
    forms = F.transform(shortened_forms(text), lambda x: F.xxhash64(x))
    none = F.array().cast("array<bigint>")
    if not probing:
        return F.when(length > LONG, _pieces(text, length, range(1))).otherwise(forms)
    near = range(-MAX_EDITS, MAX_EDITS + 1)
    shifted = F.array_distinct(F.flatten(F.array(*(_pieces(text, length + k, near) for k in near))))
    return F.concat(F.when(length <= LONG + MAX_EDITS, forms).otherwise(none), F.when(length > LONG - MAX_EDITS, shifted).otherwise(none))


def match_names(missing: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``matched_name``, ``edits`` and ``candidates`` to ``missing`` (dimension, value, ...).

    ``known`` has the names of each dimension (dimension, name).  The nearest
    names count as candidates; a name is matched only if it is the only one.
    """
    missing = stored(missing, "missing-names")
    values = missing.select("dimension", "value", plain_form("value").alias("plain")).where("plain <> ''")
    names = known.where("name is not null").distinct().withColumn("plain_name", plain_form("name")).where("plain_name <> ''")
    asked = values.select("dimension", "value", F.explode(_keys("plain", probing=True)).alias("key"))
    held = names.select("dimension", "name", F.explode(_keys("plain_name", probing=False)).alias("key"))
    # Spark takes the forms to be as small as the names, so it is told not to broadcast them.
    pairs = asked.join(held.hint("merge"), ["dimension", "key"]).select("dimension", "value", "name").distinct()
    pairs = pairs.withColumn("plain", plain_form("value")).withColumn("plain_name", plain_form("name"))
    near = pairs.withColumn("edits", F.levenshtein("plain", "plain_name")).where(F.col("edits") <= MAX_EDITS)
    counted = near.groupBy("dimension", "value", "edits").agg(F.count("*").alias("candidates"), F.min("name").alias("name"))
    best = counted.groupBy("dimension", "value").agg(F.min(F.struct("edits", "candidates", "name")).alias("best"))
    found = missing.join(best, ["dimension", "value"], "left")
    return found.select(
        *missing.columns,
        F.when(F.col("best.candidates") == 1, F.col("best.name")).alias("matched_name"),
        F.col("best.edits").alias("edits"),
        F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
    )


def repaired_deals(deals: DataFrame, matches: DataFrame) -> DataFrame:
    """``deals`` with each matched name put in place of the value that stood there; no row is added or lost."""

    def repaired(rows: DataFrame, dimension: str) -> DataFrame:
        names = matches.where((F.col("dimension") == dimension) & F.col("matched_name").isNotNull())
        names = sized(names.select(F.col("value").alias(dimension), "matched_name"))
        return rows.join(names, dimension, "left").withColumn(dimension, F.coalesce("matched_name", dimension)).drop("matched_name")

    return reduce(repaired, ("sales_agent", "account", "product"), deals).select(deals.columns)
