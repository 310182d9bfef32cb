"""Risk policy: per-type appetite lists and the two 5x5 rating matrices.

A policy is data, loaded from the ``appetite`` and ``rating_matrix`` tables, so an
organisation can supply its own.  The *scoring* matrix gives stored ratings; the
*display* matrix labels heat-map cells that hold no risk.  The two disagree in some
cells and each keeps its own role.

Policy tables are tiny next to the risk tables.  The matrices are limited by
construction to the 25 cells of a 5x5 grid, so they are read once and become
literal 25-entry arrays: a rating is then a plain projection,
``try_element_at(cells, (probability - 1) * 5 + impact)``, inside whole-stage code
code generation, with no join at all.  The appetite table is joined; Spark broadcasts
it while its size in bytes allows that.  Each table is read only when a job needs it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import level_score, rating_from_rank, rating_rank
from riskframe.schema import APPETITE_SCHEMA, MATRIX_SCHEMA, conform_schema


class Policy:
    """Appetite and matrices of one named policy.

    ``appetite`` is a small DataFrame with one row per risk type: ``risk_type,
    risk_appetite, ceiling, ceiling_rank``.  ``scoring_cells`` and ``display_cells``
    hold the 25 ratings of each matrix in (probability, impact) order, NULL for a
    cell the table leaves out.
    """

    def __init__(
        self,
        name: str,
        appetite: Callable[[], DataFrame],
        matrix: Callable[[], DataFrame],
        scoring_matrix: str = "scoring",
        display_matrix: str = "display",
    ):
        self.name = name
        self._read_appetite, self._read_matrix = appetite, matrix
        self._scoring_matrix, self._display_matrix = scoring_matrix, display_matrix

    @classmethod
    def from_tables(cls, appetite: DataFrame, matrix: DataFrame, name: str = "default", **matrices: str) -> "Policy":
        return cls(name, lambda: appetite, lambda: matrix, **matrices)

    @cached_property
    def appetite(self) -> DataFrame:
        entries = conform_schema(self._read_appetite(), APPETITE_SCHEMA).filter(
            (F.col("policy") == F.lit(self.name)) & F.col("risk_type").isNotNull()
        )
        app = entries.dropDuplicates(["risk_type"]).select(
            "risk_type",
            F.coalesce(F.col("risk_appetite"), F.array().cast("array<string>")).alias("risk_appetite"),
        )
        # Ceiling = highest-ranked rating of the list, computed once on the small table.
        ranked = app.withColumn("ceiling_rank", F.array_max(F.transform("risk_appetite", lambda r: rating_rank(r))))
        return ranked.withColumn("ceiling", rating_from_rank("ceiling_rank"))

    @cached_property
    def _cells(self) -> dict[str, tuple[str | None, ...]]:
        return _matrix_cells(self._read_matrix(), (self._scoring_matrix, self._display_matrix))

    @property
    def scoring_cells(self) -> tuple[str | None, ...]:
        return self._cells[self._scoring_matrix]

    @property
    def display_cells(self) -> tuple[str | None, ...]:
        return self._cells[self._display_matrix]

    def scoring_rating(self, probability: Column, impact: Column) -> Column:
        """The scoring-matrix rating at two level labels; NULL unless both are exact levels."""
        return cell_lookup(self.scoring_cells, level_score(probability), level_score(impact))

    def display_rating(self, probability: Column, impact: Column) -> Column:
        """The display-matrix rating at two scores (1-5)."""
        return cell_lookup(self.display_cells, probability, impact)

    def rating_of(self, df: DataFrame, probability: Column, impact: Column, out: str) -> DataFrame:
        """Add (or replace) column ``out``: the scoring-matrix rating at the two level labels."""
        return df.withColumn(out, self.scoring_rating(probability, impact))

    def with_ratings(self, df: DataFrame) -> DataFrame:
        """Recompute ``inherent_risk_rating`` and ``residual_risk_rating`` from the level labels."""
        out = self.rating_of(
            df, F.col("inherent_risk_probability"), F.col("inherent_risk_impact"), "inherent_risk_rating"
        )
        return self.rating_of(
            out, F.col("residual_risk_probability"), F.col("residual_risk_impact"), "residual_risk_rating"
        )


def cell_lookup(cells: tuple[str | None, ...], probability: Column, impact: Column) -> Column:
    """Rating of cell (probability, impact) of a 25-cell matrix; NULL for scores outside 1-5."""
    grid = F.array(*[F.lit(c).cast("string") for c in cells])
    index = (probability.cast("int") - F.lit(1)) * F.lit(5) + impact.cast("int")
    valid = probability.between(1, 5) & impact.between(1, 5)
    return F.when(valid, F.try_element_at(grid, index))


def _matrix_cells(matrix: DataFrame, names: tuple[str, ...]) -> dict[str, tuple[str | None, ...]]:
    """The 25 cells of each named matrix, read once.

    Keeping cells 1-5 x 1-5 once each bounds what is read to 25 rows per matrix, so
    the matrices are safe to hold as constants.
    """
    rows = (
        conform_schema(matrix, MATRIX_SCHEMA)
        .filter(F.col("matrix").isin(*names))
        .filter(F.col("probability").between(1, 5) & F.col("impact").between(1, 5))
        .groupBy("matrix", "probability", "impact")
        .agg(F.min("rating").alias("rating"))
        .collect()
    )
    out = {n: [None] * 25 for n in names}
    for r in rows:
        out[r["matrix"]][(r["probability"] - 1) * 5 + r["impact"] - 1] = r["rating"]
    return {n: tuple(v) for n, v in out.items()}
