"""Comment words and the decision report compared with plain Python, on given tables and made-up reviews."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
import regex

from armature.operators import comment_words as words
from armature.operators.decision import decision_report
from armature.plans import decision, experiment, feedback

#: Made-up comments in several scripts, with the words they hold.
COMMENTS = {
    "Don't STOP, it’s 2nd-best!": ["don't", "stop", "it’s", "2nd", "best"],
    "'quoted' rock''n roll'": ["quoted", "rock", "n", "roll"],
    "とても良い button です": ["と", "て", "も", "良", "い", "button", "で", "す"],
    "café naïve हिन्दी भाषा": ["café", "naïve", "हिन्दी", "भाषा"],
    "ok👍ok  _x_y": ["ok", "ok", "x", "y"],
    "買う'a": ["買", "う", "a"],
    "Ärger ÉTÉ Привет": ["ärger", "été", "привет"],
    "!!! 😀": [],
    "": [],
}


def cut(comment):
    """Words, one character at a time."""
    found, run = [], ""
    own = lambda x: regex.match(r"[\p{Han}\p{Hiragana}\p{Katakana}]", x)
    letter = lambda x: regex.match(r"[\p{L}\p{Nd}]", x) and not own(x)
    text = comment.lower()
    for i, x in enumerate(text):
        if letter(x) or (run and regex.match(r"\p{M}", x)):
            run += x
        elif run and x in "'’" and text[i + 1 : i + 2] and letter(text[i + 1]):
            run += x
        else:
            found += [run] * bool(run) + [x] * bool(own(x))
            run = ""
    return found + [run] * bool(run)


def test_words_of_comments(spark):
    rows = spark.createDataFrame([(x,) for x in COMMENTS], "comment string")
    got = {r.comment: r.words for r in rows.select("comment", words.comment_words(rows.comment).alias("words")).collect()}
    assert got == COMMENTS == {x: cut(x) for x in COMMENTS}


@pytest.fixture(scope="module", params=["odd"])
def folder(request, tables_root):
    return f"{tables_root}/{request.param}"


def test_words_by_variant(spark, folder):
    reviews, totals = defaultdict(Counter), Counter()
    for r in feedback.parse_feedback(spark, folder).collect():
        if r.test_version is not None and r.comment_text is not None:
            totals[r.test_version] += 1
            reviews[r.test_version].update(set(cut(r.comment_text)))
    got = {(r.test_version, r.word): r for r in feedback.comment_words_by_variant(spark, folder).collect()}
    assert {k: r.reviews for k, r in got.items()} == {(v, w): n for v, own in reviews.items() for w, n in own.items()}
    for (variant, word), r in got.items():
        share = r.reviews / totals[variant]
        anywhere = sum(own[word] for own in reviews.values()) / sum(totals.values())
        assert (r.share, r.lift) == pytest.approx((share, share / anywhere))


def test_decision_of_the_tables(spark, folder):
    rates = {r.test_version: r for r in experiment.significance_report(spark, folder).collect()}
    opinions = {r.test_version: r for r in feedback.feedback_summary(spark, folder).collect()}
    tags = defaultdict(list)
    for r in feedback.tag_frequency(spark, folder).collect():
        if r.feedback_tag is not None:
            tags[r.test_version].append((-r.tag_count, r.feedback_tag.encode()))
    got = {r.test_version: r for r in decision.decision_report(spark, folder).collect()}
    assert set(got) == {"Version A", "Version B"}
    key = "conversion_rate" if rates["Version A"].p_value < 0.05 else "average_star_rating"
    best = max(got[x][key] for x in got)
    for variant, r in got.items():
        rate, opinion = rates[variant], opinions[variant]
        assert r[1:5] == (rate.total_visitors, rate.total_conversions, rate.conversion_rate, rate.p_value)
        assert r[5:7] == (pytest.approx(opinion.average_star_rating), opinion.total_reviews)
        assert r.top_tag == min(tags[variant])[1].decode() and r.is_recommended == (r[key] == best)


@pytest.mark.parametrize("p_value,recommended", [(0.01, {"B", "C"}), (0.3, {"A"}), (None, {"A"})])
def test_ties_and_absent_arms(spark, p_value, recommended):
    arms = spark.createDataFrame([(x,) for x in "ABCD"], "test_version string")
    rates = spark.createDataFrame(
        [("A", 10, 1, 0.1, p_value), ("B", 10, 2, 0.2, p_value), ("C", 5, 1, 0.2, p_value), ("X", 1, 1, 1.0, p_value)],
        "test_version string, total_visitors long, total_conversions long, conversion_rate double, p_value double")
    opinions = spark.createDataFrame([("A", 4.0, 3), ("B", 3.0, 2), ("C", None, 1)], "test_version string, average_star_rating double, total_reviews long")
    tags = spark.createDataFrame([("A", "b", 2), ("A", "a", 2), ("A", None, 9)], "test_version string, feedback_tag string, tag_count long")
    got = {r.test_version: r for r in decision_report(arms, rates, opinions, tags).collect()}
    assert {x for x, r in got.items() if r.is_recommended} == recommended and got["A"].top_tag == "a"
    assert got["D"][1:8] == (0, 0, None, p_value, None, 0, None)
