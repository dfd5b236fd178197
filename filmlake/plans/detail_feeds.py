"""Loading the feeds that describe titles further: other names, crews, episodes and credits.

They become stored tables as they are, typed by their declared schemas. Nothing is deduplicated,
split or checked against other tables; the reports do that for the question at hand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.plans import pipeline as pl
from filmlake.sources.feeds import read_tsv, schema_of

DETAIL_FEEDS = ("title_akas", "title_crew", "title_episode", "title_principals")
#: Ids have the same names in all stored tables.
STORED_NAMES = {"tconst": "titleId", "nconst": "artistId"}


def load_detail_feeds(spark: SparkSession, landed: dict[str, str], dest: str) -> DataFrame:
    """Load TSV feeds (paths or globs by table name) into new versions of stored tables at ``dest``.

    Quotes are ordinary characters; fields are trimmed, and an empty one or ``\\N`` is NULL. Returns
    :func:`column_report` of what was stored.
    """
    pl.write_tables({table: read_tsv(spark, path, schema_of(table)).withColumnsRenamed(STORED_NAMES)
                     for table, path in landed.items()}, dest)
    return reduce(DataFrame.unionByName, [column_report(pl.read_table(spark, dest, t), t) for t in landed])


def column_report(df: DataFrame, table: str) -> DataFrame:
    """Each column's position, type, and number of values that are not NULL, beside the rows of the table."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n{i}") for i, c in enumerate(df.columns)])
    columns = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString().upper()).alias("type"), F.col(f"n{i}").alias("filled"))
               for i, f in enumerate(df.schema.fields)]
    return counts.select(F.lit(table).alias("table"), "rows", F.explode(F.array(*columns)).alias("c")).select(
        "table", "c.column", "c.position", "c.type", "rows", "c.filled")
