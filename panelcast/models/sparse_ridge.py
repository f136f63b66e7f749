"""Ridge regression on a long-format table of ``example``, ``feature`` and ``value``.

MLlib stores all coefficients in a single vector, which may not scale to a large vocabulary. This
module stores them as DataFrame rows and solves for them with the conjugate gradient method,
implemented as joins and aggregations.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.runtime import materialize


def weighted_sums(features_df: DataFrame, coefficients_df: DataFrame) -> DataFrame:
    """Return the dot product of each example's feature values and the coefficients as ``sum``.

    Missing coefficients default to 0. Decimal addition is order-independent, so identical examples
    get identical sums.
    """
    term = (F.col("value") * F.zeroifnull("coefficient")).cast("decimal(28, 15)")
    joined_df = features_df.join(coefficients_df, "feature", "left")
    return joined_df.groupBy("example").agg(F.sum(term).cast("double").alias("sum"))


@dataclass(frozen=True)
class SparseRidge:
    """Minimizes the weighted squared error plus ``penalty`` times the sum of squared coefficients.

    Stops when the gradient norm falls to ``tolerance`` times its initial value, or after ``steps``
    iterations.
    """

    penalty: float = 1.0
    tolerance: float = 0.01
    steps: int = 50

    def fit(self, features_df: DataFrame, examples_df: DataFrame) -> DataFrame:
        """Fit a ``coefficient`` per ``feature``, using each example's ``label`` and ``weight``."""
        col_names = (
            "weight",
            "value",
            "coefficient",
            "residual",
            "direction",
            "diagonal",
            "image",
        )
        weight, value, coefficient, residual, direction, diagonal, matvec = map(
            F.col, col_names
        )
        entries_df = materialize(features_df.join(examples_df, "example"))
        state_df = entries_df.groupBy("feature").agg(
            F.lit(0.0).alias("coefficient"),
            F.sum(weight * value * F.col("label")).alias("residual"),
            (F.sum(weight * value * value) + self.penalty).alias("diagonal"),
        )
        state_df = materialize(state_df.withColumn("direction", residual / diagonal))
        initial_norm_sq = norm_sq = (
            state_df.agg(F.sum(residual * direction)).first()[0] or 0.0
        )

        for _ in range(self.steps):
            if norm_sq <= self.tolerance**2 * initial_norm_sq:
                break
            state_df = materialize(self._with_image(entries_df, state_df))
            products = (
                direction * matvec,
                residual * matvec / diagonal,
                matvec * matvec / diagonal,
            )
            curvature, cross_term, matvec_norm_sq = state_df.agg(
                *map(F.sum, products)
            ).first()
            step_size = norm_sq / curvature
            prev_norm_sq = norm_sq
            norm_sq = (
                norm_sq - 2 * step_size * cross_term + step_size**2 * matvec_norm_sq
            )
            next_residual = residual - step_size * matvec
            updates = {
                "coefficient": coefficient + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal
                + norm_sq / prev_norm_sq * direction,
            }
            state_df = materialize(state_df.withColumns(updates).drop("image"))
        return state_df.select("feature", "coefficient")

    def _with_image(self, entries_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Add ``image``, the normal matrix times ``direction``, without materializing the matrix."""
        projections_df = (
            entries_df.join(state_df.select("feature", "direction"), "feature")
            .groupBy("example")
            .agg(F.sum(F.col("value") * F.col("direction")).alias("along"))
        )
        matvec_df = (
            entries_df.join(projections_df, "example")
            .groupBy("feature")
            .agg(
                F.sum(F.col("weight") * F.col("value") * F.col("along")).alias("image")
            )
        )
        regularized_matvec = F.col("image") + self.penalty * F.col("direction")
        return state_df.join(matvec_df, "feature").withColumn(
            "image", regularized_matvec
        )
