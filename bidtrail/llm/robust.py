"""Minimum covariance determinant estimates for many groups at once. Built-in functions only.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator"
(1999), and Boudt et al., "The Minimum Regularized Covariance Determinant Estimator" (2020).

A concentration step replaces a group's centre and scatter by those of its nearest rows, which
never raises the determinant. It needs no sort of the rows: their moments are summed by narrow
shells of distance before the shuffle, and the shells are added up from the inside out. So a group
of any size costs one task a bounded number of rows.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.llm.frames import broadcast_if_small
from bidtrail.operators.keyed import first_per_key

# Shells per unit of log(1 + squared distance). The shell on the edge of the support counts in part.
_BINS_PER_LOG_UNIT = 32
# A variance below this share of the squared floor is rounding noise.
_EPSILON = 1e-6
_FIT_KEY = ["peers", "start"]


def compute_stddevs(points: DataFrame, dimensions: int) -> list[float]:
    """Each coordinate's standard deviation over all rows, or 1 if it never varies."""
    spreads = points.agg(
        *(F.expr(f"stddev_pop(x[{i}])") for i in range(dimensions))
    ).first()
    return [spread if spread and spread > 1e-9 else 1.0 for spread in spreads]


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """The robust centre and scatter of the vectors ``x`` in each group that ``peers`` names.

    They are those of the share ``support`` of its rows whose covariance has the least determinant
    that the steps find. A row with a ``weight`` is taken to scatter in inverse proportion to it.
    A coordinate that is constant in the support has no spread to be measured by. Only then does it
    get the positive standard deviation that ``floors`` gives it.

    Each group is fitted from two starts, its plain covariance and the floors alone, until its log
    determinant falls by no more than ``tolerance``. Returns peers, ``size``, ``centre``, the
    scatter's Cholesky ``factor`` (lower triangle, row by row), ``log_det`` and the mean
    ``moments``.
    """
    sums = _moment_aggregates(points, len(floors))
    starts = points.groupBy("peers").agg(*sums.values())
    no_prior = f"array_repeat(0D, {len(sums)}) AS prior"
    starts = starts.selectExpr(
        "*", "n AS size", no_prior, "explode(array(0, 1)) AS start"
    )
    return _run_concentration_steps(
        points,
        _estimate_location_and_scatter(starts, floors, "start"),
        floors,
        support,
        tolerance,
    )


def fit_mcd_with_prior(
    points: DataFrame,
    parents: DataFrame,
    floors: Sequence[float],
    prior_rows: float,
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """As :func:`fit_mcd`, for groups that each lie within the ``parent`` that their rows name.

    A group starts from its parent's fit, and in every step that fit counts as ``prior_rows`` more
    rows of its support. So a small group is measured mostly like its parent and a large one mostly
    by itself, by one rule at every size.
    """
    prior = F.transform("moments", lambda moment: moment * prior_rows).alias("prior")
    inherited = parents.select(
        F.col("peers").alias("parent"), "centre", "factor", prior
    )
    groups = points.groupBy("peers", "parent").agg(F.count("*").alias("size"))
    starts = groups.join(inherited, "parent").withColumn("start", F.lit(0))
    return _run_concentration_steps(points, starts, floors, support, tolerance)


def with_mahalanobis_distance(rows: DataFrame, dimensions: int) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of ``x`` from ``centre``, given the ``factor``."""
    names = [f"z{i}" for i in range(dimensions)]
    factor = {
        cell: f"factor[{n}]"
        for n, cell in enumerate(_lower_triangle_indices(dimensions))
    }
    for i, name in enumerate(names):
        explained = "".join(f" - {factor[i, j]} * z{j}" for j in range(i))
        rows = rows.selectExpr(
            "*", f"(x[{i}] - centre[{i}]{explained}) / {factor[i, i]} AS {name}"
        )
    squares = " + ".join(f"{z} * {z}" for z in names)
    return rows.withColumn(
        "distance", F.expr(f"{_weight_sql(rows)} * ({squares})")
    ).drop(*names)


def chi_square_cdf(value: float, degrees: int) -> float:
    shape, half = degrees / 2, value / 2
    term = total = math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
    while term > 1e-17 * total:
        shape += 1
        term *= half / shape
        total += term
    return total


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _weight_sql(rows: DataFrame) -> str:
    return "weight" if "weight" in rows.columns else "1D"


def _moment_terms(dimensions: int) -> dict[str, str]:
    """The products that are summed with the rows' weights, by the names of their sums."""
    firsts = {f"s{i}": f"x[{i}]" for i in range(dimensions)}
    return (
        {"w": "1D"}
        | firsts
        | {
            f"s{i}_{j}": f"x[{i}] * x[{j}]"
            for i, j in _lower_triangle_indices(dimensions)
        }
    )


def _moment_aggregates(points: DataFrame, dimensions: int) -> dict[str, Column]:
    weighted = {
        name: f"{_weight_sql(points)} * {term}"
        for name, term in _moment_terms(dimensions).items()
    }
    terms = {"n": "1"} | weighted
    return {name: F.expr(f"sum({term}) AS {name}") for name, term in terms.items()}


def _run_concentration_steps(
    points: DataFrame,
    starts: DataFrame,
    floors: Sequence[float],
    support: float,
    tolerance: float,
) -> DataFrame:
    """Take steps from each start for as long as they gain, and keep each group's best."""
    sums = _moment_aggregates(points, len(floors))
    # The nearest rows of a normal group vary less than all of them, by this factor.
    widening = support / chi_square_cdf(
        chi_square_quantile(support, len(floors)), len(floors) + 2
    )
    with_prior = {name: F.expr(f"{name} + prior[{n}]") for n, name in enumerate(sums)}
    # A start isn't the scatter of any subset, so its determinant is no mark to beat.
    moving = broadcast_if_small(starts).withColumn("log_det", F.lit(math.inf))
    steps = []
    while not steps or moving.count():
        shell = F.floor(F.log1p("distance") * _BINS_PER_LOG_UNIT).alias("shell")
        measured = with_mahalanobis_distance(points.join(moving, "peers"), len(floors))
        inner = _sum_support_moments(
            measured.groupBy(*_FIT_KEY, "size", shell).agg(*sums.values()), support
        )
        before = moving.select(*_FIT_KEY, "prior", F.col("log_det").alias("before"))
        pooled = inner.join(before, _FIT_KEY).withColumns(with_prior)
        steps.append(
            broadcast_if_small(
                _estimate_location_and_scatter(pooled, floors, f"{widening}D", "before")
            )
        )
        moving = steps[-1].filter(F.col("log_det") < F.col("before") - tolerance)
    best = first_per_key(
        reduce(DataFrame.unionByName, steps), ["peers"], "log_det", "start"
    )
    return best.select("peers", "size", "centre", "factor", "log_det", "moments")


def _sum_support_moments(shells: DataFrame, support: float) -> DataFrame:
    """The moments of the nearest rows of each fit."""
    key = [*_FIT_KEY, "size"]
    inside = F.sum("n").over(Window.partitionBy(*_FIT_KEY).orderBy("shell")) - F.col(
        "n"
    )
    share = F.least((F.ceil(F.col("size") * support) - inside) / F.col("n"), F.lit(1.0))
    moments = [name for name in shells.columns if name not in [*key, "shell"]]
    return (
        shells.withColumn("share", share)
        .filter("share > 0")
        .groupBy(*key)
        .agg(*(F.expr(f"sum(share * {name}) AS {name}") for name in moments))
    )


def _estimate_location_and_scatter(
    sums: DataFrame, floors: Sequence[float], scale: str, *carried: str
) -> DataFrame:
    """From moments: the centre, and the factor of ``scale`` times the covariance."""

    def covariance(i: int, j: int) -> str:
        return f"{scale} * (s{i}_{j} - s{i} * s{j} / w) / n"

    def residual(i: int, j: int) -> str:
        return f"({covariance(i, j)}{''.join(f' - l{i}_{k} * l{j}_{k}' for k in range(j))})"

    axes = range(len(floors))
    for j, floor in enumerate(floors):
        noise = f"{_EPSILON * floor**2}D"
        own = f"greatest({residual(j, j)}, {noise})"
        root = f"if({covariance(j, j)} > {noise}, sqrt({own}), {floor}D)"
        below = [f"{residual(i, j)} / {root} AS l{i}_{j}" for i in axes[j + 1 :]]
        # The determinant leaves the floors out, or a step that finds a constant would seem to lose.
        sums = sums.selectExpr(
            "*", f"ln({own}) AS log_{j}", f"{root} AS l{j}_{j}", *below
        )
    return sums.selectExpr(
        *[*_FIT_KEY, "size", "prior", *carried],
        f"array({', '.join(f's{i} / w' for i in axes)}) AS centre",
        f"array({', '.join(f'l{i}_{j}' for i, j in _lower_triangle_indices(len(floors)))}) AS factor",
        f"{' + '.join(f'log_{i}' for i in axes)} AS log_det",
        f"array(1D, {', '.join(f'{name} / n' for name in _moment_terms(len(floors)))}) AS moments",
    )
