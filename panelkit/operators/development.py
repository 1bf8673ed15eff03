"""Models of how areas develop: elasticity, forecasts and groups of similar paths."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import safe_ratio
from panelkit.sources.sinks import stash
from panelkit.spec import CARBON_PANEL, Panel

TREND_YEARS = 20
LARGEST_LOG = 700.0  # exp() of more is infinite


def wealth_elasticity(entity_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per group: percent change of intensity for one percent more GDP per capita.

    Least squares on logarithms, each taken from its series' own mean, so that lasting differences
    between areas do not count. A series is one code in one group.
    """
    wealth, intensity = F.col(panel.mean_of(panel.wealth)), F.col(panel.mean_of(panel.intensity))
    x, y = F.log(wealth), F.log(intensity)
    series = (
        entity_gold.where((wealth > 0) & (intensity > 0))
        .groupBy(panel.key, panel.group)
        .agg(
            F.count("*").alias("n"),
            (F.min(wealth) < F.max(wealth)).alias("varies"),
            F.covar_pop(x, y).alias("xy"),
            F.var_pop(x).alias("xx"),
        )
    )
    # Rounding can leave a tiny variance where all values are equal.
    weight = F.when(F.col("varies"), F.col("n")).otherwise(0)
    sums = series.groupBy(panel.group).agg(
        F.sum(F.col("xy") * weight).alias("xy"),
        F.sum(F.col("xx") * weight).alias("xx"),
        F.count("*").alias("areas"),
        F.sum("n").alias("observations"),
    )
    return sums.select(panel.group, safe_ratio("xy", "xx").alias("elasticity"), "areas", "observations")


def income_curve(entity_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per group: how intensity depends on wealth and its square, and the wealth at which it turns.

    Least squares on logarithms over all rows of a group, with a level of its own for every series (one code
    in one group), so that lasting differences between areas do not count. The sums that this needs
    combine across series. ``turning_point_gdp`` is null outside the group's range of wealth, and the
    whole curve is null where no series has three different wealths.
    """
    wealth, intensity = F.col(panel.mean_of(panel.wealth)), F.col(panel.mean_of(panel.intensity))
    rows = stash(
        entity_gold.where((wealth > 0) & (intensity > 0)).select(
            panel.key, panel.group, wealth.alias("wealth"), F.log(wealth).alias("log"), F.log(intensity).alias("y")
        ),
        "income-curve",
    )
    # Logarithms from near their group's mean: far from it, they and their squares look alike.
    centres = rows.groupBy(panel.group).agg(F.avg("log").alias("centre"))
    x = F.col("log") - F.col("centre")
    terms = {"x": x, "z": x * x, "y": F.col("y")}
    products = [("x", "x"), ("x", "z"), ("z", "z"), ("x", "y"), ("z", "y")]
    series = (
        rows.join(centres, panel.group)
        .groupBy(panel.group, panel.key)
        .agg(
            F.count("*").alias("n"),
            F.size(F.collect_set("wealth")).alias("wealths"),
            F.min("wealth").alias("poorest"),
            F.max("wealth").alias("richest"),
            F.first("centre").alias("centre"),
            *(F.covar_pop(terms[a], terms[b]).alias(a + b) for a, b in products),
        )
    )
    # With one or two different wealths a series says nothing about the bend, but still about the slope.
    varies = F.when(F.col("wealths") > 1, F.col("n")).otherwise(0)
    fit = series.groupBy(panel.group).agg(
        *(F.sum(F.col(a + b) * varies).alias(a + b) for a, b in products),
        F.max("wealths").alias("wealths"),
        F.min("poorest").alias("poorest"),
        F.max("richest").alias("richest"),
        F.first("centre").alias("centre"),
        F.count("*").alias("areas"),
        F.sum("n").alias("observations"),
    )
    determinant = F.expr("xx * zz - xz * xz")
    solvable = (F.col("wealths") > 2) & (determinant != 0)
    curve = fit.withColumn("quadratic", F.when(solvable, F.expr("zy * xx - xy * xz") / determinant)).withColumn(
        "linear", F.when(solvable, F.expr("xy * zz - zy * xz") / determinant) - 2 * F.col("quadratic") * F.col("centre")
    )
    turn = F.exp(safe_ratio(-F.col("linear"), 2 * F.col("quadratic")))
    return curve.select(
        panel.group,
        "linear",
        "quadratic",
        F.when(turn.between(F.col("poorest"), F.col("richest")), turn).alias("turning_point_gdp"),
        (F.col("quadratic") < 0).alias("is_peak"),
        "areas",
        "observations",
    )


def intensity_forecast(current: DataFrame, origin: int, horizon: int, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Intensity of each code for the ``horizon`` years after ``origin``, beside the reported one.

    The forecast continues the code's exponential trend over its positive values of the last 20
    years up to the origin. Without two such years it repeats the code's latest value.
    """
    value, years = F.col(panel.intensity), F.col(panel.period) - origin
    recent = (value > 0) & (years > -TREND_YEARS)
    log_value = F.when(recent, F.log(value))
    trends = current.where(years <= 0).groupBy(panel.key).agg(
        F.regr_slope(log_value, years.cast("double")).alias("slope"),
        F.regr_intercept(log_value, years.cast("double")).alias("level"),
        F.max_by(panel.intensity, panel.period).alias("last"),
    )
    ahead = trends.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    logarithm = F.col("level") + F.col("slope") * F.col("step")
    predicted = F.exp(F.least(logarithm, F.lit(LARGEST_LOG)))
    forecast = ahead.select(
        panel.key,
        (F.col("step") + origin).alias(panel.period),
        F.when(logarithm.isNotNull(), predicted).otherwise(F.col("last")).alias(f"predicted_{panel.intensity}"),
        F.col("last").alias(f"last_{panel.intensity}"),
    )
    actual = current.where(years.between(1, horizon)).select(
        panel.key, panel.period, value.alias(f"actual_{panel.intensity}")
    )
    return forecast.join(actual, [panel.key, panel.period], "left")


def development_paths(
    current: DataFrame, start: int, end: int, clusters: int, panel: Panel = CARBON_PANEL
) -> DataFrame:
    """Group codes by the logarithmic change of both measures between two years (k-means).

    Codes need positive measures in both years. Clusters are numbered from 1 by their mean wealth
    change. Points are fitted once each with their number as weight, placed by value and not by
    arrival, so that a rerun starts from the same points.
    """
    measures = {"gdp_log_change": panel.wealth, "intensity_log_change": panel.intensity}

    def at(year: int, measure: str):
        return F.max(F.when((F.col(panel.period) == year) & (F.col(measure) > 0), F.col(measure)))

    # Only these two years' versions need to be compared.
    ends = current.where(F.col(panel.period).isin(start, end))
    changes = ends.groupBy(panel.key).agg(
        *(F.log(at(end, measure) / at(start, measure)).alias(name) for name, measure in measures.items())
    )
    points = stash(changes.where(" and ".join(f"{name} is not null" for name in measures)), "development-paths")
    spread = points.agg(*(F.stddev_pop(name).alias(name) for name in measures)).first()
    if spread[0] is None:
        return points.withColumn("cluster", F.lit(None).cast("int"))
    # The last digits of a deviation depend on the order of summation; without them a rerun scales alike.
    scales = {name: float(f"{spread[name] or 1.0:.9g}") for name in measures}
    axes = [f"{name}_scaled" for name in measures]

    def scaled(rows: DataFrame) -> DataFrame:
        return rows.select("*", *((F.col(name) / scales[name]).alias(f"{name}_scaled") for name in measures))

    vectors = VectorAssembler(inputCols=axes, outputCol="features")
    tasks = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = points.groupBy(*measures).agg(F.count("*").alias("weight"))
    distinct = scaled(weighted.repartition(tasks, *measures).sortWithinPartitions(*measures))
    means = KMeans(k=clusters, initMode="random", seed=1, maxIter=200, tol=1e-6, weightCol="weight")
    model = means.fit(vectors.transform(distinct))
    by_wealth = sorted(range(len(model.clusterCenters())), key=lambda i: tuple(model.clusterCenters()[i]))
    numbers = F.array(*(F.lit(by_wealth.index(i) + 1) for i in range(len(by_wealth))))
    return model.transform(vectors.transform(scaled(points))).select(
        panel.key, *measures, F.get(numbers, F.col("prediction")).alias("cluster")
    )
