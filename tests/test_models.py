"""Held-out quality of the comment models on separable made-up reviews."""

from __future__ import annotations

from armature.operators.models import rating_model_report, tag_classifier_report


def _reviews(spark):
    # Made-up reviews for the test: wording decides tags and rating.
    rows = []
    for i in range(300):
        if i % 2:
            rows.append((f"u{i}", "Version B", f"bright orange button easy checkout {i}", 5, 3.0, ["stands_out"]))
        else:
            rows.append((f"u{i}", "Version A", f"dull navy button hard to find {i}", 1, 9.0, ["low_contrast"]))
    return spark.createDataFrame(
        rows,
        "user_pseudo_id string, test_version string, comment_text string, star_rating int, "
        "time_to_convert_seconds double, tags array<string>",
    )


def test_tag_classifier_beats_baseline(spark):
    (r,) = tag_classifier_report(_reviews(spark)).collect()
    assert r["test_reviews"] > 0 and r["precision_at_1"] > 0.9 > r["baseline_precision_at_1"]


def test_rating_model_beats_baseline(spark):
    (r,) = rating_model_report(_reviews(spark)).collect()
    assert r["accuracy"] > 0.9 > r["baseline_accuracy"]
    assert r["mean_absolute_error"] < r["baseline_mean_absolute_error"]
