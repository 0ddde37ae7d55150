"""Tables that a job stores on its way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportmeter.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the session's shared folder and read it back.

    Later steps start from the stored rows, so a lost executor costs them nothing of the work before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_columns(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the text alone, under fixed names, whatever else the table holds."""
    return docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))


#: Largest side that is sent to all executors.
BROADCAST_BYTES = 32 << 20


def sent_if_small(df: DataFrame, row_bytes: int = 24) -> DataFrame:
    """`df`, a stored table, marked for broadcast when its counted rows are small; else joins shuffle it."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
