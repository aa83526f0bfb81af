"""Online least-squares line fitted batch by batch with a fixed gradient rule.

Each batch runs up to ``steps`` full-batch gradient steps on the squared error, step size
``step / sqrt(t)``, starting from the previous batch's (w, b) and stopping early once the
change of (w, b) is below ``tol`` times max(|(w, b)|, 1). The mean gradient of a batch needs
only its moments n, sum x, sum y, sum x^2 and sum x*y, so the points are reduced on the
executors to one row per batch and only those moments reach the driver, where the
sequential rule runs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


STEP = 0.1
STEPS = 50
TOL = 0.001


def batch_moments(points: DataFrame, batch_col: str) -> DataFrame:
    """(batch, n, sx, sy, sxx, sxy) of one-feature points ``x``, ``y`` per batch."""
    x, y = F.col("x"), F.col("y")
    return points.groupBy(F.col(batch_col).alias("batch")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))


def update_line(w: float, b: float, n: int, sx: float, sy: float, sxx: float, sxy: float,
                step: float = STEP, steps: int = STEPS, tol: float = TOL) -> tuple[float, float]:
    """Apply one batch's gradient steps to (w, b) from the batch moments."""
    mx, my, mxx, mxy = sx / n, sy / n, sxx / n, sxy / n
    for t in range(1, steps + 1):
        g_w = w * mxx + b * mx - mxy
        g_b = w * mx + b - my
        rate = step / math.sqrt(t)
        nw, nb = w - rate * g_w, b - rate * g_b
        change = math.hypot(nw - w, nb - b)
        w, b = nw, nb
        if change < tol * max(math.hypot(w, b), 1.0):
            break
    return w, b


def fold_batches(moments_rows, w: float = 0.0, b: float = 0.0) -> list[tuple]:
    """Run the rule over moment rows in batch order; one (batch, n, w, b) per batch."""
    out = []
    for r in sorted(moments_rows, key=lambda r: r["batch"]):
        w, b = update_line(w, b, r["n"], r["sx"], r["sy"], r["sxx"], r["sxy"])
        out.append((r["batch"], int(r["n"]), w, b))
    return out


def predict_as_of(points: DataFrame, models: DataFrame, hour_col: str = "hour") -> DataFrame:
    """Score each point with the model of the latest batch hour strictly before its hour.

    ``models`` holds (batch_start, weight, intercept), one row per batch hour. Each version is
    expanded to the hours it serves (from the hour after its batch to the next version's
    batch hour), giving one row per hour of the span, which is joined to the points on the
    hour. Points before the first version get w = 0, b = 0 and a null model_batch.
    """
    last_hour = points.agg(F.max(hour_col).alias("last")).first()["last"]
    one_hour = F.expr("INTERVAL 1 HOUR")
    bs = F.col("batch_start")
    # Versions are one row per batch hour, so ordering them globally is cheap.
    until = F.coalesce(F.lead(bs).over(Window.orderBy(bs)),
                       F.greatest(F.lit(last_hour).cast("timestamp"), bs + one_hour))
    hours = models.withColumn("until", until).select(
        F.explode(F.sequence(bs + one_hour, F.col("until"), one_hour)).alias(hour_col),
        bs.alias("model_batch"), "weight", "intercept")
    joined = points.join(hours, hour_col, "left")
    pred = (F.coalesce(F.col("weight"), F.lit(0.0)) * F.col("x")
            + F.coalesce(F.col("intercept"), F.lit(0.0)))
    return joined.withColumn("prediction", pred)
