"""Forecasts of returning commenters against what happened."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from agora import jobs
from agora.operators.forecast import return_forecast
from agora.tables import badges, comments, posts
from conftest import data_root

UNTIL = dt.date(2024, 7, 1)


def test_forecast_ranks_those_who_return(spark):
    folder = os.path.join(data_root(), "sf0.1")
    got = {r.user_id: r.return_probability for r in jobs.commenter_return_forecast(spark, folder).collect()}
    rows = comments(spark, folder).where("user_id >= 1")
    assert set(got) == {r.user_id for r in rows.where("creation_date < '2024-07-01'").select("user_id").distinct().collect()}
    came = {r.user_id for r in rows.where("creation_date >= '2024-07-01' AND creation_date < '2024-10-01'").select("user_id").distinct().collect()}
    yes, no = ([p for u, p in got.items() if (u in came) == side] for side in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)) >= 0.76
    assert 0.8 < sum(got.values()) / len(yes) < 1.2 and all(0 <= p <= 1 for p in got.values())


def test_later_rows_change_nothing(spark, sf001):
    c, p, b = comments(spark, sf001), posts(spark, sf001), badges(spark, sf001)
    before = return_forecast(c, p, b, UNTIL).collect()
    after = return_forecast(c.where("creation_date < '2024-07-01'").unionByName(c.withColumn("creation_date", c.creation_date + dt.timedelta(days=9000))),
                            p.where("creation_date < '2024-07-01'"), b.where("date < '2024-07-01'"), UNTIL).collect()
    assert sorted(before) == sorted(after) and before


def test_little_to_learn_from(spark):
    p = spark.createDataFrame([], "id long, owner_user_id long, creation_date timestamp_ntz")
    b = spark.createDataFrame([(None, None), (7, dt.datetime(2024, 1, 1))], "user_id long, date timestamp_ntz")
    c = spark.createDataFrame([(1, dt.datetime(2024, 6, 30, 23, 59)), (2, dt.datetime(2024, 7, 1)), (-1, dt.datetime(2020, 1, 1))],
                              "user_id long, creation_date timestamp_ntz")
    assert return_forecast(c, p, b, UNTIL).collect() == [(1, 0.5)]
    assert return_forecast(c.where("false"), p, b, UNTIL).collect() == []
    # One user who always returned: nobody to tell apart, still a probability.
    c = spark.createDataFrame([(1, dt.datetime(2023, m, 5)) for m in (1, 4, 7, 10)], "user_id long, creation_date timestamp_ntz")
    assert all(0 <= r.return_probability <= 1 for r in return_forecast(c, p, b, UNTIL).collect())
    with pytest.raises(ValueError):
        return_forecast(c, p, b, dt.date(2024, 8, 1))
