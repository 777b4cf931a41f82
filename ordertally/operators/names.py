"""Names that are nearly the same, found by shared pieces.

Cut a name into one piece more than the number of edits allowed. Whatever the edits are, they
leave one piece whole, moved by no more places than there are edits. So names are joined on
pieces, and only those that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def suggest_names(typed: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """Find the name nearest to each typed one.

    ``typed`` has a column ``typed_name`` and ``names`` a column ``name``. Adds ``suggestion`` and
    ``distance``, the number of characters to insert, delete or replace; both are null if no name
    is within ``most``. Of equally near names the first in code point order wins. Characters are
    code points.
    """
    known = names.select("name").dropna().distinct()
    pieces = most + 1
    length = F.length("name")
    cut = lambda i: F.floor(length * i / pieces).cast("int")
    pieces_of_names = known.select("name", F.inline(F.array(*[F.struct(
        length.alias("length"), F.lit(i).alias("number"),
        F.substring(F.col("name"), cut(i) + 1, cut(i + 1) - cut(i)).alias("piece")) for i in range(pieces)])))

    wanted = typed.select("typed_name").dropna().distinct()
    # The same cuts for every length that a name within reach can have, moved by each possible shift.
    places = (wanted.withColumn("length", F.explode(F.sequence(F.length("typed_name") - most, F.length("typed_name") + most)))
              .where("length >= 0").withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(most))))
              .withColumn("shift", F.explode(F.sequence(F.lit(-most), F.lit(most)))))
    start = F.floor(F.col("length") * F.col("number") / pieces).cast("int")
    end = F.floor(F.col("length") * (F.col("number") + 1) / pieces).cast("int")
    begin = start + F.col("shift")
    looked_up = (places.where((begin >= 0) & (end + F.col("shift") <= F.length("typed_name")))
                 .select("typed_name", "length", "number", F.substring(F.col("typed_name"), begin + 1, end - start).alias("piece"))
                 .distinct())
    near = (looked_up.join(pieces_of_names, ["length", "number", "piece"]).select("typed_name", "name").distinct()
            .withColumn("distance", F.levenshtein("typed_name", "name", most)).where("distance >= 0"))
    best = near.groupBy("typed_name").agg(F.min(F.struct("distance", "name")).alias("best"))
    return typed.join(best, "typed_name", "left").select(
        *typed.columns, F.col("best.name").alias("suggestion"), F.col("best.distance").alias("distance"))
