"""Minimum-covariance-determinant estimates for many groups at once, in built-in functions only.

The estimate is the mean and covariance of the ``support`` share of a group that has the smallest determinant.
It is found by the concentration steps of Rousseeuw and Van Driessen (1999) from two deterministic starts: each
step refits on the rows nearest to the last fit. Every row takes part in every step. Rows are summed per thin
shell of distance before they are shuffled, so a group of any size reaches its task as a few hundred sums.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize

# Shells per unit of log(1 + squared distance). The rows of the shell in which the support ends count in part.
NUM_SHELLS = 16

# Concentration ends when a step lowers the log determinant by less than this.
TOLERANCE = 0.01
MAX_ITERATIONS = 30

# The rows within this quantile of the raw estimate make the final one.
REWEIGHTING_QUANTILE = 0.975

# Fits have a fixed width, of about 200 bytes for five measures.
MAX_BROADCAST_FITS = 50_000


def chi_square_cdf(value: float, degrees: int) -> float:
    """The distribution function of chi-square, by the series of the incomplete gamma function."""
    half, shape = value / 2, degrees / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    """The squared distance within which ``share`` of a normal distribution lies."""
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustEstimator:
    """Fits per value of the long column ``group``, over the columns that ``resolutions`` names.

    A measure's resolution is the smallest difference that matters. Its square is added to the measure's variance,
    which keeps a covariance invertible where most of a group has one value.
    """

    resolutions: Mapping[str, float]
    support: float = 0.75

    def fit(self, points: DataFrame) -> DataFrame:
        """Per group: ``mean_<i>``, ``inverse_<i>_<j>`` for i <= j, and ``log_det``. ``points`` is read many times."""
        fits = materialize(self._starts(points).withColumn("moving", F.lit(True)))
        moving = fits.count()
        lookup = F.broadcast if moving <= MAX_BROADCAST_FITS else materialize
        for _ in range(MAX_ITERATIONS):
            if not moving:
                break
            stepped = self._concentrate(
                points.join(lookup(fits.filter("moving")), "group")
            )
            fits = materialize(
                stepped.unionByName(fits.filter("NOT moving")).hint(
                    "rebalance", "group"
                )
            )
            moving = fits.filter("moving").count()

        by_determinant = Window.partitionBy("group").orderBy(
            F.round("log_det", 9), "start"
        )
        best = fits.withColumn("place", F.row_number().over(by_determinant)).filter(
            "place = 1"
        )
        limit = chi_square_quantile(REWEIGHTING_QUANTILE, len(self.resolutions))
        inliers = points.join(lookup(best), "group").filter(
            self.squared_distance() <= limit
        )
        return self._solve(self._sums(inliers, "group"), REWEIGHTING_QUANTILE, "group")

    def squared_distance(self) -> Column:
        """The squared Mahalanobis distance of a point that has been joined with its group's fit."""
        offsets = [f"({name} - mean_{i})" for i, name in enumerate(self.resolutions)]
        terms = (
            f"{1 if i == j else 2} * inverse_{i}_{j} * {offsets[i]} * {offsets[j]}"
            for i, j in self._pairs()
        )
        return F.expr(f"abs({' + '.join(terms)})")

    def _starts(self, points: DataFrame) -> DataFrame:
        """The classical estimate, and a ball around the medians for groups in which outliers mask each other."""
        ball = {
            f"inverse_{i}_{j}": F.lit(1 / self._variance_floor(i) if i == j else 0.0)
            for i, j in self._pairs()
        }
        classical = (
            self._solve(self._sums(points, "group"), 1.0, "group")
            .drop("log_det")
            .withColumn("start", F.lit(0))
        )
        around_medians = self._medians(points).withColumns(ball | {"start": F.lit(1)})
        return classical.unionByName(around_medians).withColumn(
            "log_det", F.lit(math.inf)
        )

    def _medians(self, points: DataFrame) -> DataFrame:
        """Each measure's median to a tenth of its resolution, from a histogram."""
        rounded = [
            F.rint(F.col(name) * 10 / step) * step / 10
            for name, step in self.resolutions.items()
        ]
        values = points.select(
            "group", F.posexplode(F.array(*rounded)).alias("measure", "value")
        )
        measure = Window.partitionBy("group", "measure")
        upper_half = 2 * F.sum("count").over(measure.orderBy("value")) >= F.sum(
            "count"
        ).over(measure)
        medians = [
            F.expr(f"min(if(measure = {i}, value, NULL)) AS mean_{i}")
            for i in range(len(rounded))
        ]
        histogram = values.groupBy("group", "measure", "value").count()
        return (
            histogram.withColumn("upper", upper_half)
            .filter("upper")
            .groupBy("group")
            .agg(*medians)
        )

    def _concentrate(self, placed: DataFrame) -> DataFrame:
        fit = ["group", "start", "before"]
        shell = F.floor(NUM_SHELLS * F.log1p(self.squared_distance()))
        shells = self._sums(
            placed.withColumns({"shell": shell, "before": F.col("log_det")}),
            *fit,
            "shell",
        )
        whole = Window.partitionBy("group", "start")
        room = (
            self.support * F.sum("n").over(whole)
            - F.sum("n").over(whole.orderBy("shell"))
            + F.col("n")
        )
        nearest = shells.withColumn(
            "share", F.least(room / F.col("n"), F.lit(1.0))
        ).filter("share > 0")
        sums = self._sums(nearest, *fit, term=lambda name, _: f"share * {name}")
        moving = F.col("before") - F.col("log_det") > TOLERANCE
        return (
            self._solve(sums, self.support, *fit)
            .withColumn("moving", moving)
            .drop("before")
        )

    def _sums(
        self,
        rows: DataFrame,
        *keys: str,
        term: Callable[[str, str], str] = lambda _, raw: raw,
    ) -> DataFrame:
        """The count, sums and sums of products per key. ``term`` makes a summand from a sum's name and raw term."""
        names = list(self.resolutions)
        terms = {"n": "1D"} | {f"sum_{i}": name for i, name in enumerate(names)}
        terms |= {f"sum_{i}_{j}": f"{names[i]} * {names[j]}" for i, j in self._pairs()}
        return rows.groupBy(*keys).agg(
            *(
                F.expr(f"sum({term(name, raw)}) AS {name}")
                for name, raw in terms.items()
            )
        )

    def _solve(self, sums: DataFrame, share: float, *keys: str) -> DataFrame:
        """Fits from the sums over the nearest ``share`` of each group, widened to be right for normal data.

        The covariance is inverted by sweeping one pivot after another, which also gives its determinant.
        """
        size = len(self.resolutions)
        widening = (
            share / chi_square_cdf(chi_square_quantile(share, size), size + 2)
            if share < 1
            else 1.0
        )
        means = [f"mean_{i}" for i in range(size)]

        def cell(i: int, j: int) -> str:
            return f"cell_{min(i, j)}_{max(i, j)}"

        def covariance(i: int, j: int) -> str:
            floor = self._variance_floor(i) if i == j else 0.0
            return f"{widening}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n + {floor}D"

        def swept(i: int, j: int, pivot: int) -> str:
            if pivot in (i, j):
                return f"{-1 if i == j else cell(i, j)} / {cell(pivot, pivot)}"
            return f"{cell(i, j)} - {cell(i, pivot)} * {cell(j, pivot)} / {cell(pivot, pivot)}"

        fits = sums.selectExpr(
            *keys,
            *(f"sum_{i} / n AS {mean}" for i, mean in enumerate(means)),
            *(f"{covariance(i, j)} AS {cell(i, j)}" for i, j in self._pairs()),
            "0D AS log_det",
        )
        for pivot in range(size):
            cells = (f"{swept(i, j, pivot)} AS {cell(i, j)}" for i, j in self._pairs())
            fits = fits.selectExpr(
                *keys, *means, f"log_det + ln({cell(pivot, pivot)}) AS log_det", *cells
            )
        inverse = (f"-{cell(i, j)} AS inverse_{i}_{j}" for i, j in self._pairs())
        return fits.selectExpr(*keys, *means, *inverse, "log_det")

    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(len(self.resolutions)), 2))

    def _variance_floor(self, measure: int) -> float:
        return list(self.resolutions.values())[measure] ** 2
