"""Export the denormalized star schema for downstream systems."""

from pyspark.sql import DataFrame

from smogmill.operators.star import Star


def export_sorted(star: Star, output_dir: str) -> DataFrame:
    """Write the joined star to a new directory, sorted by location and time, and read it back.

    Each Parquet file holds one range of `sort_position`, and file names sort in the same order.
    """
    sorted_df = star.sorted_by_place()
    sorted_df.write.mode("errorifexists").parquet(output_dir)
    return sorted_df.sparkSession.read.schema(sorted_df.schema).parquet(output_dir)
