"""Compares each snapshot of a table with the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snapshot_changes(snapshots: DataFrame, key: str, taken: str = "file_date") -> DataFrame:
    """(id, taken, change, fields) for each row that a snapshot adds, removes or changes.

    Snapshots are told apart by the column ``taken``. Repeated rows count once. ``fields`` names the columns that
    differ; nulls are equal to each other, and a struct that is null equals one whose fields all are.
    """
    fields = sorted(c for c in snapshots.columns if c not in (key, taken))

    def value(name: str):
        kind = snapshots.schema[name].dataType
        return F.struct(*(F.col(name)[f.name].alias(f.name) for f in kind)) if isinstance(kind, T.StructType) else F.col(name)

    rows = snapshots.select(F.col(key).alias("id"), F.col(taken).alias("taken"), F.struct(*(value(c).alias(c) for c in fields)).alias("row")).distinct()
    # One row per snapshot.
    order = rows.select("taken").distinct().withColumn("next", F.lead("taken").over(Window.orderBy("taken"))).where("next IS NOT NULL")
    old = rows.join(F.broadcast(order), "taken").select("id", F.col("next").alias("taken"), F.col("row").alias("old"))
    new = rows.join(F.broadcast(order.select(F.col("next").alias("taken"))), "taken").select("id", "taken", F.col("row").alias("new"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in fields)))
    none = F.array().cast("array<string>")
    both = old.join(new, ["id", "taken"], "full")
    found = both.select("id", F.col("taken").alias(taken), F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
                        F.when(F.col("old").isNull() | F.col("new").isNull(), none).otherwise(differing).alias("fields"))
    return found.where((F.col("change") != "changed") | (F.size("fields") > 0))
