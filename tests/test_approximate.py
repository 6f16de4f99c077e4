"""Approximate medians stay within one percent of the median rank."""

from __future__ import annotations

import math
from collections import defaultdict

from bookpulse import schema as S
from bookpulse.functions.columns import weekday_label
from bookpulse.plans import jobs


def _allowed(values, tolerance=0.01):
    s = sorted(values)
    n = len(s)
    target = math.ceil(n / 2)
    return {s[p - 1] for p in range(1, n + 1) if abs(p - target) <= tolerance * n}


def test_weekday_median_within_rank_bound(spark, small_dir):
    report = {r.day_of_week: r for r in jobs.weekday_report(spark, small_dir).collect()}
    enriched = jobs.enrich_sessions(spark, small_dir).select(weekday_label(S.DATE).alias("d"), S.HOURS).collect()
    groups = defaultdict(list)
    for d, h in enriched:
        groups[d].append(h)
    assert set(report) == set(groups)
    for day, hours in groups.items():
        assert report[day].sessions == len(hours)
        assert report[day].median_hours in {round(v, 4) for v in _allowed(hours)}
        assert abs(report[day].avg_hours - sum(hours) / len(hours)) <= 0.00005 + 1e-12


def test_approximate_imputation_uses_one_positive_duration_near_the_median(spark, small_dir):
    stored = [r.main_content_duration_hours for r in spark.read.parquet(f"{small_dir}/content_titles.parquet").collect()]
    usable = [d for d in stored if d is not None and not math.isnan(d) and d > 0]
    imputed = jobs.impute_median_duration_approx(spark, small_dir).collect()
    got = sorted(r.main_content_duration_hours for r in imputed)
    extra = list(got)
    for d in usable:
        extra.remove(d)
    # Every usable duration is kept; the others all received one value near the median rank.
    assert len(extra) == len(stored) - len(usable)
    assert len(set(extra)) <= 1 and set(extra) <= _allowed(usable)
