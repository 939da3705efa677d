"""Training console logs: cost records per run and iteration, and what they say.

Iteration lines read ``Iteration(<t>) Cost: <c> Delta: <d>`` with an optional
`` DeltaDelta: <dd>`` and any prefix. Numbers are JVM double text (``1234.5``,
``2.94E7``, ``NaN``, ``Infinity``). A run may print an iteration several times (with and
without a log prefix, or again after a restart); the copies carry the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latentspark.operators.objective import convergence

ITERATION_PATTERN = r"Iteration\((\d+)\) Cost: (\S+) Delta: (\S+)(?: DeltaDelta: (\S+))?"
# A cost record needs only the iteration and its cost.
COST_PATTERN = r"Iteration\((\d+)\) Cost: (\S+)"
# The largest double: the "previous delta" before the first iteration of a run.
MAX_DOUBLE = 1.7976931348623157e308


def _number(text: Column) -> Column:
    return F.when(text != "", text.try_cast("double"))


def iteration_lines(logs: DataFrame) -> DataFrame:
    """Lines that print an iteration, parsed: run_id, line_no, iteration, cost, delta, delta_delta."""
    value = F.col("value")
    hit = value.rlike(ITERATION_PATTERN)
    return logs.where(hit).select(
        "run_id", "line_no",
        F.regexp_extract(value, ITERATION_PATTERN, 1).cast("int").alias("iteration"),
        _number(F.regexp_extract(value, ITERATION_PATTERN, 2)).alias("cost"),
        _number(F.regexp_extract(value, ITERATION_PATTERN, 3)).alias("delta"),
        _number(F.regexp_extract(value, ITERATION_PATTERN, 4)).alias("delta_delta"))


def parse_cost_logs(logs: DataFrame) -> DataFrame:
    """One record per (run_id, iteration): cost, delta, delta_delta and the first line printing it."""
    first = F.col("line_no")
    return iteration_lines(logs).groupBy("run_id", "iteration").agg(
        F.min_by("cost", first).alias("cost"),
        F.min_by("delta", first).alias("delta"),
        F.min_by("delta_delta", F.when(F.col("delta_delta").isNotNull(), first)).alias("delta_delta"),
        F.min("line_no").cast("int").alias("first_line_no"))


def cost_lines(logs: DataFrame) -> DataFrame:
    """Lines that print an iteration's cost: run_id, line_no, iteration, cost."""
    value = F.col("value")
    return logs.where(value.rlike(COST_PATTERN)).select(
        "run_id", "line_no",
        F.regexp_extract(value, COST_PATTERN, 1).cast("int").alias("iteration"),
        _number(F.regexp_extract(value, COST_PATTERN, 2)).alias("cost"))


def run_costs(logs: DataFrame) -> DataFrame:
    """(run_id, iteration, cost), one row per printed iteration (copies count once)."""
    return cost_lines(logs).groupBy("run_id", "iteration").agg(F.min_by("cost", F.col("line_no")).alias("cost"))


def log_convergence(logs: DataFrame, tol: float = 0.05) -> DataFrame:
    """Per run and iteration: cost, delta, delta_delta and the stop decision, recomputed."""
    return convergence(run_costs(logs), tol=tol, by="run_id").select(
        "run_id", "iteration", "cost", "delta", "delta_delta", "converged")


def _ieee_divide(num: Column, den: Column) -> Column:
    """num / den with IEEE results for a zero denominator (x/0 = inf for x > 0, 0/0 = NaN)."""
    return (F.when(F.isnan(num) | F.isnan(den), F.lit(float("nan")))
            .when(den != 0, num / den)
            .when(num > 0, F.lit(float("inf")))
            .when(num < 0, F.lit(float("-inf")))
            .otherwise(F.lit(float("nan"))))


def stop_points(logs: DataFrame, tol: float = 0.05) -> DataFrame:
    """Per run and iteration: whether the committed stop rule ends the run there.

    delta_t = |cost_t - cost_(t-1)| with cost_0 = 0; dd_t = |delta_t - delta_(t-1)| / delta_t
    with delta_0 the largest double. The run continues while dd_t >= tol; NaN stops.
    """
    w = Window.partitionBy("run_id").orderBy("iteration")
    costs = run_costs(logs)
    prev_cost = F.coalesce(F.lag("cost").over(w), F.lit(0.0))
    with_delta = costs.withColumn("delta", F.abs(F.col("cost") - prev_cost))
    prev_delta = F.coalesce(F.lag("delta").over(w), F.lit(MAX_DOUBLE))
    dd = _ieee_divide(F.abs(F.col("delta") - F.col("_prev_delta")), F.col("delta"))
    out = with_delta.withColumn("_prev_delta", prev_delta).withColumn("dd", dd)
    stops = F.isnan(F.col("dd")) | (F.col("dd") < F.lit(float(tol)))
    return out.withColumn("stops", stops).drop("_prev_delta")


def cost_log_convergence(logs: DataFrame, tol: float = 0.05) -> DataFrame:
    """Per run: iterations printed, where the stop rule would end it, finished, any NaN cost."""
    points = stop_points(logs, tol).groupBy("run_id").agg(
        F.max("iteration").alias("iterations"),
        F.min(F.when(F.col("stops"), F.col("iteration"))).alias("stop_iteration"),
        F.max(F.isnan(F.col("cost")).cast("int")).cast("boolean").alias("has_nan"))
    finished = logs.groupBy("run_id").agg(
        F.max(F.col("value").contains("Cost History").cast("int")).cast("boolean").alias("finished"))
    return points.join(finished, "run_id").select("run_id", "iterations", "stop_iteration", "finished", "has_nan")


def cost_log_regressions(logs: DataFrame) -> DataFrame:
    """Logged iterations whose cost rose above that of the iteration just before; none where that was not logged."""
    w = Window.partitionBy("run_id").orderBy("iteration")
    before = F.lag(F.struct("iteration", "cost")).over(w)
    costs = run_costs(logs).withColumn("_before", before).where(F.col("_before.iteration") == F.col("iteration") - 1).withColumn(
        "previous_cost", F.col("_before.cost"))
    rose = (F.col("cost") > F.col("previous_cost")) & ~F.isnan(F.col("cost")) & ~F.isnan(F.col("previous_cost"))
    return costs.where(rose).select("run_id", "iteration", "cost", "previous_cost")


PARSE_COST_LOGS_SQL = r"""
WITH hits AS (
  SELECT run_id, line_no,
         CAST(regexp_extract(value, 'Iteration\((\d+)\) Cost: (\S+) Delta: (\S+)', 1) AS INTEGER) AS iteration,
         CAST(regexp_extract(value, 'Iteration\((\d+)\) Cost: (\S+) Delta: (\S+)', 2) AS DOUBLE) AS cost,
         CAST(regexp_extract(value, 'Iteration\((\d+)\) Cost: (\S+) Delta: (\S+)', 3) AS DOUBLE) AS delta,
         TRY_CAST(NULLIF(regexp_extract(value, 'DeltaDelta: (\S+)', 1), '') AS DOUBLE) AS delta_delta
  FROM cost_logs WHERE regexp_matches(value, 'Iteration\(\d+\) Cost: \S+ Delta: \S+'))
SELECT run_id, iteration, arg_min(cost, line_no) AS cost, arg_min(delta, line_no) AS delta,
       max(delta_delta) AS delta_delta, CAST(min(line_no) AS INTEGER) AS first_line_no
FROM hits GROUP BY run_id, iteration
"""

_COSTS_SQL = r"""
WITH hits AS (
  SELECT run_id, line_no,
         CAST(regexp_extract(value, 'Iteration\((\d+)\) Cost: (\S+)', 1) AS INTEGER) AS iteration,
         CAST(regexp_extract(value, 'Iteration\((\d+)\) Cost: (\S+)', 2) AS DOUBLE) AS cost
  FROM cost_logs WHERE regexp_matches(value, 'Iteration\(\d+\) Cost: \S+')),
costs AS (SELECT run_id, iteration, arg_min(cost, line_no) AS cost FROM hits GROUP BY run_id, iteration)
"""

CONVERGENCE_SQL = _COSTS_SQL + """,
d AS (SELECT *, abs(cost - coalesce(lag(cost) OVER w, 0)) AS delta,
             row_number() OVER w = 1 AS first
      FROM costs WINDOW w AS (PARTITION BY run_id ORDER BY iteration)),
e AS (SELECT *, lag(delta) OVER (PARTITION BY run_id ORDER BY iteration) AS prev_delta FROM d),
f AS (SELECT *, CASE WHEN NOT first AND delta <> 0 THEN abs(delta - prev_delta) / delta END AS delta_delta FROM e)
SELECT run_id, iteration, cost, delta, delta_delta,
       NOT first AND NOT isnan(delta) AND NOT isnan(cost)
         AND coalesce(CASE WHEN delta = 0 THEN prev_delta = 0
                           ELSE delta_delta < 0.05 AND NOT isnan(delta_delta) END, false) AS converged
FROM f
"""

COST_LOG_CONVERGENCE_SQL = _COSTS_SQL + """,
d AS (SELECT *, abs(cost - coalesce(lag(cost) OVER w, 0)) AS delta
      FROM costs WINDOW w AS (PARTITION BY run_id ORDER BY iteration)),
e AS (SELECT *, abs(delta - coalesce(lag(delta) OVER (PARTITION BY run_id ORDER BY iteration),
                                     1.7976931348623157e308)) AS num FROM d),
f AS (SELECT *, CASE WHEN isnan(num) OR isnan(delta) THEN 'NaN'::DOUBLE
                     WHEN delta <> 0 THEN num / delta
                     WHEN num > 0 THEN 'Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS dd FROM e),
runs AS (SELECT run_id, max(iteration) AS iterations,
                min(iteration) FILTER (WHERE isnan(dd) OR dd < 0.05) AS stop_iteration,
                bool_or(isnan(cost)) AS has_nan
         FROM f GROUP BY run_id)
SELECT r.run_id, r.iterations, r.stop_iteration,
       (SELECT bool_or(value LIKE '%Cost History%') FROM cost_logs c WHERE c.run_id = r.run_id) AS finished,
       r.has_nan
FROM runs r
"""

COST_LOG_REGRESSIONS_SQL = _COSTS_SQL + """
SELECT run_id, iteration, cost, previous_cost FROM (
  SELECT *, lag(cost) OVER w AS previous_cost, lag(iteration) OVER w AS previous FROM costs
  WINDOW w AS (PARTITION BY run_id ORDER BY iteration))
WHERE previous = iteration - 1 AND cost > previous_cost AND NOT isnan(cost) AND NOT isnan(previous_cost)
"""
