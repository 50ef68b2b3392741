"""Estimates against exact answers: approximate distinct counts and
quantiles on the sample fact table, and k-means clusters on planted
groups."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.operators import segments
from orderlake.sources.tables import read_table


def test_clusters_recover_planted_groups(spark):
    # Made-up customers in three clearly separated value groups.
    rnd = random.Random(3)
    rows = []
    groups = {}
    for g, (days_ago, orders, amount) in enumerate([(400, 1, 20), (60, 6, 300), (5, 30, 5000)]):
        for c in range(40):
            cid = f"G{g}-{c}"
            groups[cid] = g
            for o in range(orders + rnd.randint(0, 1)):
                day = dt.date(2024, 12, 31) - dt.timedelta(days=days_ago + rnd.randint(0, 10))
                amt = Decimal(str(round(amount * rnd.uniform(0.8, 1.2), 2)))
                rows.append((f"{cid}-{o}", cid, day, amt, amt))
    fact = spark.createDataFrame(rows, "order_id string, customer_id string, order_date date, sales_amount decimal(12,2), revenue decimal(12,2)")
    out = segments.customer_value_clusters(fact, k=3, as_of=dt.date(2025, 1, 1)).collect()
    assert len(out) == len(groups)
    assignment = {r["customer_id"]: r["cluster"] for r in out}
    # Clusters are numbered from the lowest money, so they line up with the groups.
    agree = sum(assignment[c] == g for c, g in groups.items())
    assert agree >= 0.95 * len(groups)


def test_clusters_on_sample_cover_every_customer(spark, sf001):
    fact = read_table(spark, sf001, "order_fact")
    out = segments.customer_value_clusters(fact, k=4)
    assert out.count() == fact.select("customer_id").distinct().count()
    by_cluster = out.groupBy("cluster").agg(F.avg(F.log1p("monetary_value")).alias("m")).orderBy("cluster").collect()
    assert [r["cluster"] for r in by_cluster] == list(range(len(by_cluster)))
    ms = [r["m"] for r in by_cluster]
    assert ms == sorted(ms)
