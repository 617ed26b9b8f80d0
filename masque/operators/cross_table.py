"""A table of counts with totals from which hidden counts can't be worked out.

Small counts are hidden.  That alone doesn't protect them: a single gap in a row
follows from the row's total.  So each small count is made part of a rectangle
of four hidden counts, two rows by two columns.  Adding one to two opposite
corners and taking one from the others leaves all totals as they are, which
gives a second table that fits everything shown.  Totals count as a further row
and column here; for corners among them the signs turn.

Of the possible partners a small count gets one in the least populated places,
so that little else is lost.  The partner comes from a handful of anchors, the
same for the whole table, so nothing is compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masque.shared import settled

#: Counts from 1 up to this are hidden.
MOST_HIDDEN = 4


def _counts(persons: DataFrame) -> DataFrame:
    """Every pair of a country and an age group that occur, with its count, and all totals.

    A place is a struct (all, value): ``all`` marks a total, and null values stay apart from it.
    """
    cells = settled(persons.groupBy("country", F.col("birthday").alias("age_group")).agg(F.count(F.lit(1)).alias("n")))

    def place(name: str) -> Column:
        return F.struct(F.lit(False).alias("all"), F.col(name).alias("value"))

    total = F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("value"))
    rows = F.explode(F.array(place("country"), total))
    columns = F.explode(F.array(place("age_group"), total))
    known = cells.withColumn("r", rows).withColumn("c", columns).groupBy("r", "c").agg(F.sum("n").alias("users"))
    # Ages come in bands, so one list of them fits every row.
    bands = cells.agg(F.collect_set(place("age_group")).alias("bands")).scalar()
    every = known.where("c.all").select("r", F.explode(bands).alias("c"), F.lit(0).cast("long").alias("users"))
    return known.unionByName(every).groupBy("r", "c").agg(F.sum("users").alias("users"))


def _corner(r: Column, c: Column) -> Column:
    return F.struct(r.alias("r"), c.alias("c"))


def _partners(counts: DataFrame, small: DataFrame) -> DataFrame:
    """For each small count the three further corners (r, c) of its rectangle."""
    inner = counts.where("not r.all and not c.all and users > 0")
    sizes = counts.where("c.all and not r.all").select("r", F.col("users").alias("row_size"))
    widths = counts.where("r.all and not c.all").select("c", F.col("users").alias("column_size"))
    order = ["row_size", "column_size", "r", "c"]
    ranked = settled(inner.join(sizes, "r").join(widths, "c").select("r", "c", *order[:2]))

    def first(df: DataFrame) -> Column:
        """The corner (r, c) in the least populated place, as a constant; null if there is none."""
        return df.agg(F.min_by(F.struct("r", "c"), F.struct(*order))).scalar()

    one = first(ranked)
    two = first(ranked.where((F.col("r") != one["r"]) & (F.col("c") != one["c"])))
    other_row = first(ranked.where(F.col("r") != one["r"]))
    other_column = first(ranked.where(F.col("c") != one["c"]))
    total = F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("value"))
    given = small.select("r", "c", one.alias("one"), two.alias("two"), other_row.alias("other_row"),
                         other_column.alias("other_column"), total.alias("total"))
    r, c = F.col("r"), F.col("c")

    def apart(name: str) -> Column:
        return F.coalesce((F.col(f"{name}.r") != r) & (F.col(f"{name}.c") != c), F.lit(False))

    # A row's total needs another row and a column in which the row has persons; likewise for a column's total.
    row_there = F.coalesce(F.when(F.col("one.r") != r, F.col("one.r")), F.col("other_row.r"), F.col("total"))
    column_there = F.coalesce(F.when(F.col("one.c") != c, F.col("one.c")), F.col("other_column.c"), F.col("total"))
    own_column = ranked.groupBy("r").agg(F.min_by("c", F.struct(*order)).alias("own_column"))
    own_row = ranked.groupBy("c").agg(F.min_by("r", F.struct(*order)).alias("own_row"))
    given = given.join(own_column, "r", "left").join(own_row, "c", "left")
    partner = (
        F.when(r["all"] & c["all"], F.col("one"))
        .when(c["all"], _corner(row_there, F.col("own_column")))
        .when(r["all"], _corner(F.col("own_row"), column_there))
        .when(apart("one"), F.col("one")).when(apart("two"), F.col("two"))
        # In the first anchor's row and the second one's column, or the reverse: both anchors are corners.
        .when(F.col("two").isNotNull(), F.when(F.col("one.r") == r, _corner(F.col("two.r"), F.col("one.c")))
              .otherwise(_corner(F.col("one.r"), F.col("two.c"))))
        # All persons are in one row or one column: its totals complete the rectangle.
        .when(F.col("other_row").isNull(), _corner(F.col("total"), column_there))
        .otherwise(_corner(row_there, F.col("total"))))
    return given.select("r", "c", partner.alias("p")).select(F.explode(F.array(
        _corner(F.col("p.r"), F.col("p.c")), _corner(r, F.col("p.c")), _corner(F.col("p.r"), c))).alias("corner")).select("corner.*")


def suppressed_cross_table(persons: DataFrame, most_hidden: int = MOST_HIDDEN) -> DataFrame:
    """Persons by country and age group with all totals; ``users`` is null where the count is hidden.

    ``summed`` tells which of the two a total is over.  Counts from 1 to ``most_hidden`` are hidden, and at most
    three more for each of them.  Whoever knows all that is shown finds at least two possible values for each.
    """
    counts = settled(_counts(persons))
    small = counts.where(F.col("users").between(1, most_hidden))
    hidden = small.select("r", "c").unionByName(_partners(counts, small)).distinct().withColumn("hide", F.lit(True))
    summed = (F.when(F.col("r.all") & F.col("c.all"), "both").when(F.col("c.all"), "age_group")
              .when(F.col("r.all"), "country").otherwise("none"))
    shown = counts.join(hidden, ["r", "c"], "left").select(
        summed.alias("summed"), F.col("r.value").alias("country"), F.col("c.value").alias("age_group"),
        F.when(F.col("hide").isNull(), F.col("users")).alias("users"))
    none = persons.sparkSession.createDataFrame([("both", None, None, 0)], shown.schema)
    return shown if not counts.isEmpty() else none
