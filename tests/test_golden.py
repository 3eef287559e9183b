"""Survey, blend and non-understanding arithmetic against tallies of published monthly figures."""

from __future__ import annotations

import pytest

from parlastat.period import Period
from parlastat.plans import surveys as sv
from parlastat.plans.understanding import OUTCOMES, understanding_kpis

MAY = Period.month("2026-05")


def _answers(spark, rows):
    return spark.createDataFrame(rows, "survey string, flow int, answer string, rule_name string, polarity string, "
                                       "weight int, sessions bigint")


def test_may_effectiveness(spark):
    yes_no = [(1, 30573, 14213), (2, 5299, 5038), (3, 7, 0), (4, 10999, 7848)]
    rows = []
    for flow, yes, no in yes_no:
        rows.append(("effectiveness", flow, "yes", f"E{flow}Y", "positive", None, yes))
        rows.append(("effectiveness", flow, "no", f"E{flow}N", "negative", None, no))
    out = sv.effectiveness(_answers(spark, rows), MAY).first()
    assert (out["yes"], out["yes"] + out["no"]) == (46878, 73977)
    assert out["rate"] == pytest.approx(46878 / 73977)


def test_may_effort_score(spark):
    levels = {1: [16229, 6374, 3536, 1578, 3079], 2: [2069, 1326, 1088, 778, 1674]}
    rows = [("ces", flow, f"level{w}", f"C{flow}{w}", None, w, n)
            for flow, counts in levels.items() for w, n in enumerate(counts, start=1)]
    out = sv.effort_score(_answers(spark, rows), MAY).first()
    assert out["ces"] == pytest.approx(80759 / 37731)


def test_may_satisfaction(spark):
    names = ["very satisfied", "satisfied", "don't know", "dissatisfied", "very dissatisfied"]
    counts = {1: [13629, 6029, 2074, 2014, 2525], 2: [2153, 1306, 691, 690, 1045], 3: [1, 0, 1, 0, 0]}
    rows = [("csat", flow, name, f"S{flow}{i}", "positive" if i < 2 else "negative", None, n)
            for flow, ns in counts.items() for i, (name, n) in enumerate(zip(names, ns))]
    out = sv.satisfaction_rate(_answers(spark, rows), MAY).first()
    assert out["csat"] == pytest.approx(23118 / 32158)


def test_blend_reads_a_web_percentage(spark):
    channels = spark.createDataFrame([("bot", 43170, 0.6012), ("web", 25478, 80.17)],
                                     "channel string, responses bigint, rate double")
    rows = {r["channel"]: r for r in sv.blended_rate(channels).collect()}
    assert round(rows["blended"]["rate"], 4) == 0.6756
    assert rows["web"]["rate"] == pytest.approx(0.8017)
    assert rows["bot"]["weight"] + rows["web"]["weight"] == pytest.approx(1.0)


def test_indicator_from_rounded_shares(spark):
    shares = {"one_shot": .651, "click": .130, "free_text": .048, "abandoned": .054, "none_of_these": .055,
              "not_understood": .062, "invalid_letter": .001}
    row = spark.createDataFrame([tuple([100] + [shares[o] for o in OUTCOMES])],
                                ", ".join(["users bigint"] + [f"{o} double" for o in OUTCOMES]))
    out = understanding_kpis(row, MAY).first()
    assert out["d13"] == pytest.approx(0.117)
    assert out["resolution"] == pytest.approx(0.829)
    assert out["problem_rate"] == pytest.approx(0.055)
