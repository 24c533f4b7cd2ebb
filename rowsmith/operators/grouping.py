"""Groups that stay bounded however many rows a key has: numbered chunks, and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.session import ensure_checkpoint_dir


def numbered_chunks(df: DataFrame, key: str, size: int) -> DataFrame:
    """Add ``chunk``: the rows of each key are numbered 1, 1, ..., 2, 2, ... with ``size`` rows to a number.

    Only the last chunk of a key may hold fewer. A row's place is its place among the rows of its key
    in its own input partition, plus their count in the partitions before. So no task takes all rows
    of a frequent key. The rows are checkpointed first, which fixes the partitions. A null key is a key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    fixed = df.checkpoint().withColumn("_row", F.monotonically_increasing_id())
    fixed = fixed.withColumn("_part", F.shiftright("_row", 33))  # the upper bits hold the partition
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = fixed.groupBy(key, "_part").count().select(
        F.col(key).alias("_key"), F.col("_part").alias("_of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    placed = fixed.withColumn("_place", F.row_number().over(Window.partitionBy(key, "_part").orderBy("_row")) - 1)
    joined = placed.join(counts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of")))
    chunk = F.floor((F.col("_before") + F.col("_place")) / size).cast("int") + 1
    return joined.select(*df.columns, chunk.alias("chunk"))


def _merged(spells: DataFrame, keys: list[str], gap: Column) -> DataFrame:
    """Join spells (``start``, ``end``, ``n``) of the same keys that are at most ``gap`` apart."""
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    opens = F.col("start") > F.lag("end").over(ordered) + gap
    marked = spells.withColumn("_opens", F.coalesce(opens, F.lit(False)).cast("int"))
    numbered = marked.withColumn("_session", F.sum("_opens").over(ordered))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")).drop("_session")


def sessions(events: DataFrame, keys: list[str], time: str, gap: Column) -> DataFrame:
    """Per key the sessions of its events: ``start``, ``end`` and number ``n`` of events.

    An event more than ``gap`` after the one before it opens a new session. Sessions are first built
    within each day and then joined across days, so a busy key is spread over as many tasks as it has days.
    """
    spells = events.select(*keys, F.col(time).alias("start"), F.col(time).alias("end"), F.lit(1).alias("n"))
    daily = _merged(spells.withColumn("_day", F.to_date("start")), [*keys, "_day"], gap)
    return _merged(daily.drop("_day"), keys, gap)
