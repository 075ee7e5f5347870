"""One-month-ahead forecasts, refitted every month on what was known by then.

Each month adds one training pair to running means and cross products, and the month's ridge fit is solved from those
alone, so no refit reads earlier rows again and no forecast depends on later ones. A group is one market's months.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrocast.models.trees import by_group


class RunningMoments:
    """Count, means and centred cross products of the rows added so far; a constant column's spread is exactly 0."""

    def __init__(self, width: int):
        self.n = 0
        self.mean = np.zeros(width)
        self.cross = np.zeros((width, width))

    def add(self, row: np.ndarray) -> None:
        self.n += 1
        before = row - self.mean
        self.mean += before / self.n
        self.cross += np.outer(before, row - self.mean)


def ridge_forecast(moments: RunningMoments, x: np.ndarray, alpha: float) -> np.ndarray:
    """Values at ``x`` of a ridge fit on standardised features; the columns after those of ``x`` are the targets."""
    p = len(x)
    spread = np.sqrt(np.diag(moments.cross)[:p] / moments.n)
    used = np.flatnonzero(spread > 0)
    scale = spread[used]
    cross = (moments.cross[np.ix_(used, used)] + moments.cross[np.ix_(used, used)].T) / 2
    system = cross / np.outer(scale, scale) + alpha * np.eye(len(used))
    slopes = np.linalg.solve(system, moments.cross[used, p:] / scale[:, None])
    return moments.mean[p:] + (x[used] - moments.mean[used]) / scale @ slopes


def walk_forward(
    table: DataFrame, keys: list[str], features: list[str], targets: list[str], alpha: float = 1.0, least: int = 12
) -> DataFrame:
    """Forecast of each target for the month after every row: (keys, target, period, n_train, last_actual, predicted, actual).

    A row of ``table`` trains the models if the next calendar month has one too. Months with fewer than ``least`` training
    pairs by then get no forecast. ``actual`` is null where the forecast month has no row yet.
    """
    number = T.DoubleType()
    fields = {"target": T.StringType(), "period": T.DateType(), "n_train": T.LongType(), "last_actual": number, "predicted": number, "actual": number}
    schema = T.StructType([*(table.schema[k] for k in keys), *(T.StructField(*field) for field in fields.items())])

    def forecast(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("period")
        months = pd.to_datetime(group["period"]).dt.to_period("M")
        x, y = group[features].to_numpy(float), group[targets].to_numpy(float)
        follows = np.append(np.diff(months.astype("int64")) == 1, False)
        moments, found = RunningMoments(len(features) + len(targets)), []
        for i, month in enumerate(months):
            if i and follows[i - 1]:
                moments.add(np.concatenate([x[i - 1], y[i]]))
            if moments.n >= least:
                predicted = ridge_forecast(moments, x[i], alpha)
                actual = y[i + 1] if follows[i] else [None] * len(targets)
                period = (month + 1).start_time.date()
                found += [(target, period, moments.n, *values) for target, *values in zip(targets, y[i], predicted, actual)]
        out = pd.DataFrame(found, columns=list(fields))
        for place, key in enumerate(keys):
            out.insert(place, key, group[key].iloc[0])
        return out

    columns = [F.col(c).cast("double").alias(c) for c in dict.fromkeys([*features, *targets])]
    return by_group(table.select(*keys, "period", *columns), keys).applyInPandas(forecast, schema)
