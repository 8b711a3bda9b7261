"""The load forecast and the hold scores: idle days, held-out weeks and facts that matter."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from harborlake.plans import catalog
from tests.conftest import data_dir


def test_hold_scores_cover_every_arrival_and_keep_the_overall_share(spark):
    folder = data_dir("sf0.01")
    scores = catalog.customs_hold_prediction(spark, folder)
    arrived = catalog.layers(spark, folder).clean_movements().where(F.col("arrival_time") >= catalog.TRAIN_CUTOFF)
    r = scores.agg(F.count(F.lit(1)).alias("n"), F.avg("hold_probability").alias("p"),
                   F.avg(F.col("held").cast("double")).alias("held")).first()
    assert r.n == arrived.count() and abs(r.p - r.held) <= 0.03
