"""Target-encode series with their training means, so that a pooled model can distinguish them without their ids."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickcast.models.per_series import horizon_as_array
from pickcast.workspace import repartition_by_keys


@dataclass(frozen=True)
class Profile:
    """Target encoding of a series: its overall ``mean`` label and its mean per time category, such as the weekday.

    ``kinds`` maps each output column name to a low-cardinality expression that defines the categories. A category's
    mean is null with fewer than ``fewest_rows`` training rows, so the model uses pooled data instead of a noisy mean.
    """

    keys: Sequence[str]
    label: str
    kinds: Mapping[str, Column]
    fewest_rows: int = 3

    def of_history(self, split_df: DataFrame) -> DataFrame:
        """Add the overall and category means to each row. Windows reuse the split's shuffle; joins would add more."""
        train_label = F.when(F.col("is_train"), F.col(self.label))
        means = {"mean": F.avg(train_label).over(Window.partitionBy(*self.keys))}
        for name, category in self.kinds.items():
            window = Window.partitionBy(*self.keys, category)
            means[name] = F.when(
                F.count(train_label).over(window) >= self.fewest_rows,
                F.avg(train_label).over(window),
            )
        return split_df.withColumns(means)

    def of_horizon(self, history_df: DataFrame, horizon_df: DataFrame) -> DataFrame:
        """Return the horizon rows for every series, with the means ``of_history`` computed for their categories."""
        entries = (
            F.struct(category, name).alias(name)
            for name, category in self.kinds.items()
        )
        lookups = (
            F.map_from_entries(F.collect_set(name)).alias(name) for name in self.kinds
        )
        series_df = (
            history_df.select(*self.keys, "mean", *entries)
            .groupBy(*self.keys, "mean")
            .agg(*lookups)
        )
        with_horizon_df = repartition_by_keys(series_df, self.keys).withColumn(
            "horizon", horizon_as_array(horizon_df)
        )
        means = {name: F.col(name)[category] for name, category in self.kinds.items()}
        return with_horizon_df.select(
            *series_df.columns, F.inline("horizon")
        ).withColumns(means)


def quantize(value: Column, step: float) -> Column:
    """Quantize a feature into integer bins on an asinh scale, so that many series share the same feature rows.

    The bin width is ``step`` near zero and about ``step`` times the magnitude far from it. Bins are unbounded in both
    directions.
    """
    return F.rint(F.signum(value) * F.asinh(F.abs(value)) / step).cast("int")
