"""Cluster trading days into regimes by the position of the open and close within the daily range.

A day that opens at its low and closes at its high is a trend day; one that opens and closes at the same
extreme is a reversal day.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from tickloom.functions.columns import translate
from tickloom.operators.bars import INSTRUMENT
from tickloom.sources.scratch import checkpoint
from tickloom.sources.store import Store


def learn_regimes(
    daily_bars: DataFrame, store: Store, num_regimes: int = 4, seed: int = 1
) -> DataFrame:
    """Assign a k-means ``regime`` to each day with a non-zero range.

    Writes the cluster centroids and sizes to ``regime_centres``. Regimes are numbered in ascending order
    of their open-to-close move, from most bearish to most bullish.
    """
    position_exprs = (
        f"({price} - low) / (high - low) AS {price}_pos" for price in ("open", "close")
    )
    days = checkpoint(
        daily_bars.filter("high > low").selectExpr(
            INSTRUMENT, "session_date", *position_exprs
        )
    )
    if days.isEmpty():
        labelled = days.withColumn("regime", lit(0))
    else:
        features_df = days.withColumn(
            "features", array_to_vector(array("open_pos", "close_pos"))
        )
        kmeans = KMeans(k=num_regimes, seed=seed, maxIter=100, tol=1e-3)
        model = kmeans.fit(features_df)
        intraday_moves = [
            close_pos - open_pos for open_pos, close_pos in model.clusterCenters()
        ]
        regime_ids = {
            cluster: rank
            for rank, cluster in enumerate(np.argsort(intraday_moves).tolist())
        }
        labelled = model.transform(features_df).select(
            *days.columns, translate("prediction", regime_ids).alias("regime")
        )
    centroids = labelled.groupBy("regime").agg(
        expr("avg(open_pos) AS open_pos"),
        expr("avg(close_pos) AS close_pos"),
        expr("count(*) AS n_days"),
    )
    store.table("regime_centres").replace(centroids)
    return labelled
