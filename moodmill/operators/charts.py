"""Bar coordinates for stacked charts, ready for any plotting tool. A bar spans ``y0`` to ``y1``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.keywords import HAPPY, SAD
from moodmill.functions.numbers import percentage
from moodmill.operators.splitting import TRAIN, VALID
from moodmill.sources.scratch import materialize


def diverging_stack(
    bars: DataFrame, category_col: str, series_col: str, value_col: str
) -> DataFrame:
    """Add ``y0`` and ``y1``, stacking each category in series order: positive values above 0, negative values below.

    The input must have one row per category and series.
    """
    height = F.col(value_col)
    is_negative = height < 0
    preceding_window = (
        Window.partitionBy(category_col, is_negative)
        .orderBy(series_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    base = F.coalesce(F.sum(height).over(preceding_window), F.lit(0))
    return bars.withColumns(
        {"y0": F.least(base, base + height), "y1": F.greatest(base, base + height)}
    )


def with_axis_limits(bars: DataFrame) -> DataFrame:
    """Add ``axis_min`` and ``axis_max``, the overall range of all bars."""
    bars = materialize(bars)
    axis_min, axis_max = bars.agg(F.min("y0"), F.max("y1")).first()
    data_type = bars.schema["y0"].dataType
    return bars.withColumns(
        {
            "axis_min": F.lit(axis_min).cast(data_type),
            "axis_max": F.lit(axis_max).cast(data_type),
        }
    )


def topic_chart(shares: DataFrame) -> DataFrame:
    """Build two stacked bars for each row of `polarity_share`, happy below sad, spanning 0 to 100 percent."""
    totals = shares.withColumn("total", F.col(HAPPY) + F.col(SAD))
    counts = totals.unpivot(["topic", "total"], [HAPPY, SAD], "series", "n_rows")
    # Counts are stacked before they are scaled, so every stack ends at exactly 100.
    stacked = diverging_stack(counts, "topic", "series", "n_rows")
    source_cols = {"pct": "n_rows", "y0": "y0", "y1": "y1"}
    percentages = [
        percentage(F.col(count_col), F.col("total")).alias(name)
        for name, count_col in source_cols.items()
    ]
    return with_axis_limits(stacked.select("topic", "series", "n_rows", *percentages))


def error_chart(errors: DataFrame) -> DataFrame:
    """Expand each row's ``train_error`` and ``valid_error`` into four bars.

    The training bar starts at 0. The validation bar is placed on top of it in the ``stacked`` chart and
    extends below 0 in the ``diverging`` chart.
    """
    train = F.col("train_error")
    valid = F.col("valid_error")

    def build_bar(
        split: str, chart: str, error: Column, y0: Column | float, y1: Column | float
    ) -> Column:
        bounds = [
            F.when(error.isNotNull(), bound).alias(name)
            for name, bound in (("y0", y0), ("y1", y1))
        ]
        return F.struct(
            F.lit(split).alias("split"),
            F.lit(chart).alias("chart"),
            error.alias("error_rate"),
            *bounds
        )

    bars = F.array(
        build_bar(TRAIN, "stacked", train, 0.0, train),
        build_bar(VALID, "stacked", valid, train, train + valid),
        build_bar(TRAIN, "diverging", train, 0.0, train),
        build_bar(VALID, "diverging", valid, 0.0 - valid, 0.0),
    )
    return errors.select("*", F.inline(bars)).drop("train_error", "valid_error")
