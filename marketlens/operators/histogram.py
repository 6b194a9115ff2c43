"""Equal-width histograms with exact bin edges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.rounding import to_scaled_integer, truncated_quotient


def compute_histogram(
    df: DataFrame,
    column: str,
    digits: int,
    num_bins: int,
    value_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Compute the histogram of a score column with ``digits`` decimal places, including empty bins.

    Returns ``bin``, ``lower_edge``, ``upper_edge`` and ``count``, or no rows for empty input.
    Lower edges are inclusive, and out-of-range values are clamped to the outer bins. ``value_range``
    defaults to the observed range, widened by 0.5 on each side if all scores are equal.
    """
    scale = 10**digits
    # Scores have low cardinality, so every step after this aggregation works on a small table.
    value_counts_df = (
        df.groupBy(to_scaled_integer(column, digits).alias("value")).count().dropna()
    )
    if value_range:
        low, high = (F.lit(bound * scale) for bound in value_range)
    else:
        global_window = Window.partitionBy()
        min_value = F.min("value").over(global_window)
        max_value = F.max("value").over(global_window)
        margin = F.when(min_value == max_value, max(scale // 2, 1)).otherwise(0)
        low, high = min_value - margin, max_value + margin

    unclamped_bin = truncated_quotient(
        (F.col("value") - F.col("low")) * num_bins, F.col("width")
    )
    bin_counts_df = (
        value_counts_df.withColumns({"low": low, "width": high - low})
        .groupBy(
            "low",
            "width",
            F.greatest(F.lit(0), F.least(unclamped_bin, F.lit(num_bins - 1))).alias(
                "bin"
            ),
        )
        .agg(F.sum("count").alias("count"))
        .groupBy("low", "width")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )

    def get_bin_edge(index: Column) -> Column:
        return (F.col("low") * num_bins + F.col("width") * index) / (num_bins * scale)

    bin_index = F.col("bin")
    return bin_counts_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    ).select(
        "bin",
        get_bin_edge(bin_index).alias("lower_edge"),
        get_bin_edge(bin_index + 1).alias("upper_edge"),
        F.coalesce(F.try_element_at("counts", bin_index), F.lit(0)).alias("count"),
    )
