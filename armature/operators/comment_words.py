"""Words that set one variant's review comments apart from the others'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.schemas import VARIANT
from armature.session import ensure_checkpoint_dir

_SINGLE = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_LETTER = rf"[\p{{L}}\p{{Nd}}&&[^{_SINGLE}]]\p{{M}}*+"
#: One Han or kana character, or a run of letters and digits with their marks and inner apostrophes.
WORD = rf"[{_SINGLE}]|{_LETTER}(?:['’]?{_LETTER})*+"


def comment_words(comment: Column) -> Column:
    """The words of a comment in lower case, in order."""
    return F.regexp_extract_all(F.lower(comment), F.lit(WORD), F.lit(0))


def comment_words_by_variant(parsed: DataFrame) -> DataFrame:
    """Per variant and word: reviews holding it, their share, and that share against all variants'.

    Reviews without a variant or comment are left out. A review counts once for each of
    its words, and once more for a NULL word, which gives the totals from the same pass.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    words = F.array_distinct(comment_words(F.col("comment_text")))
    counts = (
        parsed.where(F.col(VARIANT).isNotNull() & F.col("comment_text").isNotNull())
        .select(VARIANT, F.explode(F.array_append(words, F.lit(None).cast("string"))).alias("word"))
        .groupBy(VARIANT, "word").agg(F.count("*").alias("reviews"))
        .checkpoint()
    )
    totals = counts.where("word IS NULL").select(VARIANT, F.col("reviews").alias("total"))
    everyone = totals.agg(F.sum("total")).scalar()
    found = counts.where("word IS NOT NULL")
    anywhere = found.groupBy("word").agg(F.sum("reviews").alias("anywhere"))
    share = F.col("reviews") / F.col("total")
    return found.join(totals, VARIANT).join(anywhere, "word").select(
        VARIANT, "word", "reviews", share.alias("share"), (share / (F.col("anywhere") / everyone)).alias("lift")
    )
