"""What the corpus operators share: text atoms and tables saved between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit import session

#: The characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint directory and read it back.

    Later steps then read a table that outlives any executor, with exact
    statistics for join planning, instead of computing ``df`` again.
    """
    path = session.output_path(df.sparkSession, f"corpus/{name}", run_scoped=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, row_col: str = "row") -> DataFrame:
    """A saved copy of ``df`` whose rows carry a unique number.

    Saving fixes the numbers, so rows that repeat in every column can still be
    told apart by later joins.  A column called ``row_col`` is replaced.
    """
    return saved(df.withColumn(row_col, F.monotonically_increasing_id()), name)
