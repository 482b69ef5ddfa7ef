"""Every arm is compared with the control arm, and intervals have the expected width."""

from __future__ import annotations

from armature.operators.bootstrap import bootstrap_rate_difference


def test_three_arms(spark):
    rows = [(f"{arm}{i}", arm, i % every == 0) for arm, every in (("A", 10), ("B", 5), ("C", 4)) for i in range(4000)]
    results = spark.createDataFrame(rows, "user_pseudo_id string, test_version string, is_converted boolean")
    found = {r.arm_b: r for r in bootstrap_rate_difference(results).collect()}
    assert found.keys() == {"B", "C"}
    for arm, rate in (("B", 0.2), ("C", 0.25)):
        assert abs(found[arm].rate_difference - (rate - 0.1)) < 1e-9
        width = 2 * 1.96 * (0.1 * 0.9 / 4000 + rate * (1 - rate) / 4000) ** 0.5
        assert 0.75 * width < found[arm].ci_upper - found[arm].ci_lower < 1.25 * width
