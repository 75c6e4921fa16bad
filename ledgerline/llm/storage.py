"""Intermediate tables in the cluster's shared folder, and joins to small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.session import file_system, new_work_area

# Tables of at most this many rows (of a few numbers each) are copied to every executor.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work.
    """
    path = new_work_area(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``left`` to a stored table, broadcasting it only after counting its rows.

    Beyond ``max_rows`` both sides are shuffled, and adaptive execution splits hot keys.
    """
    small = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if small else right, on, how)


def join_texts(texts: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join texts to a table that grows with them, by shuffling both whatever their size.

    Rows of ``right`` may hold long lists, so their number says little about its size.
    """
    return texts.join(right.hint("merge"), on, how)


class Steps:
    """Intermediate tables of one run, removed together once nothing reads them any more."""

    def __init__(self, docs: DataFrame, purpose: str):
        self.spark, self.folder = docs.sparkSession, new_work_area(docs.sparkSession, purpose)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back, like :func:`stored`."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def remove(self) -> None:
        fs, folder = file_system(self.spark, self.folder)
        fs.delete(folder, True)
