"""Compaction planning: detect fragmented eras and assign their rows to output files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame


def find_fragmented_eras(df: DataFrame, rows_per_file: int) -> list[int]:
    """Return eras with too many files, an oversized file, or files with overlapping block ranges.

    ``df`` must have ``block_era``, ``block_number`` and ``data_file``. A file is oversized if its
    row count exceeds twice the target plus the row count of its largest block.
    """
    era_window = Window.partitionBy("block_era").orderBy("first_block")
    overlaps = F.col("first_block") <= F.lag("last_block").over(era_window)
    is_oversized = F.col("rows") > 2 * rows_per_file + F.col("largest_block")
    too_many_files = F.count("*") > F.ceil(F.sum("rows") / rows_per_file)
    eras = (
        df.groupBy("block_era", "data_file", "block_number")
        .count()
        .groupBy("block_era", "data_file")
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.sum("count").alias("rows"),
            F.max("count").alias("largest_block"),
        )
        .withColumn("unfit", overlaps | is_oversized)
        .groupBy("block_era")
        .agg((too_many_files | F.bool_or("unfit")).alias("fragmented"))
    )
    return sorted(era for era, _ in eras.filter("fragmented").collect())


def with_file_numbers(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Add ``file_number``, packing an era's consecutive whole blocks into files of the target size.

    The window runs over one row per block, so its size is bounded by the blocks in an era.
    """
    block_counts = df.groupBy("block_era", "block_number").count()
    running_count = F.sum("count").over(
        Window.partitionBy("block_era").orderBy("block_number")
    )
    file_number = F.floor((running_count - F.col("count")) / rows_per_file).alias(
        "file_number"
    )
    blocks = CountedFrame.of(block_counts.select("block_number", "count", file_number))
    file_lookup = blocks.select("block_number", "file_number")
    return join_lookup(
        df, file_lookup, "block_number", sizes=blocks.frame.drop("file_number")
    )
