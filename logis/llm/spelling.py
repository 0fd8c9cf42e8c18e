"""Spelling variants: words one edit apart, and the common form that each leads to.

A word is closed with a mark and turned around, once for each place. Two words
that differ in one character then have turned forms that start alike and differ
in their last character only, or in which one ends where the other has one
character more. So a turned form without its last character is a prefix, and
all words that share it are one edit apart at the same place.

Words are distinct, so a prefix has at most one word for each letter and one
without a letter there. No group can grow beyond the alphabet, however common a
word is. Each word learns from its group how many neighbours it has there and
which of them is the most frequent, so no pairs are written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.llm.graph import written

#: Letters of a word once A-Z are lower-cased: a to z and U+00C0 to U+00FF.
LETTERS = "a-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Prefixes beyond this length are compared by their digest.
LONG = 64


def count_words(documents: DataFrame, text_col: str = "text", min_length: int = 7) -> DataFrame:
    """`word` and `n` (occurrences in all texts) of the words of at least `min_length` letters."""
    text = F.translate(F.col(text_col).cast("string"), UPPER, LOWER)
    words = documents.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def neighbours(words: DataFrame) -> DataFrame:
    """For each `id` with words one edit away: their number and the best of them.

    `words` has `id`, `word` and `n`; words are distinct and have no `$`. `best`
    is a struct of `n` and `rank`, the negated id: the most frequent neighbour,
    and of equally frequent ones that with the smallest id.
    """
    # Places 0 to length keep the whole word; the others skip one character.
    turned = words.select("id", "word", "n", F.explode(F.sequence(F.lit(0), 2 * F.length("word"))).alias("place"))
    turned = turned.withColumn("skips", (F.col("place") > F.length("word")).cast("int"))
    turned = turned.withColumn("at", F.expr("if(skips = 1, place - length(word), place)"))
    prefix = F.expr("concat(substring(word, at + 1), '$', substring(word, 1, at - skips))")
    # Of equal letters in a row only the first is taken out, so that a pair meets once.
    again = F.expr("skips = 1 and at > 1 and substring(word, at, 1) = substring(word, at - 1, 1)")
    rows = turned.select(
        F.when(F.length("word") + 1 - F.col("skips") > LONG, F.md5(prefix)).otherwise(prefix).alias("prefix"),
        (F.col("skips") == 0).alias("whole"), again.alias("again"), F.struct("n", (-F.col("id")).alias("rank")).alias("self"),
    )
    group = Window.partitionBy("prefix")
    ranked = group.orderBy("whole", F.desc("self"))
    everywhere = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    next_self, next_whole = F.lead("self").over(ranked), F.lead("whole").over(ranked)
    met = rows.select(
        "self", "whole", "again",
        F.row_number().over(ranked).alias("place"),
        F.first("self").over(everywhere).alias("top"),
        F.when(~next_whole, next_self).alias("second"),
        F.count_if(~F.col("whole")).over(everywhere).alias("edited"),
        F.count_if(~F.col("whole") & ~F.col("again")).over(everywhere).alias("shortened"),
        F.max(F.when(~F.col("whole") & ~F.col("again"), F.col("self"))).over(everywhere).alias("top_shortened"),
        F.max(F.when(F.col("whole"), F.col("self"))).over(everywhere).alias("short"),
    )
    short = F.when(~F.col("again"), F.col("short"))
    other = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("top"))
    found = met.select(
        (-F.col("self.rank")).alias("id"),
        F.when(F.col("whole"), F.col("shortened")).otherwise(F.col("edited") - 1 + short.isNotNull().cast("long")).alias("near"),
        F.when(F.col("whole"), F.col("top_shortened")).otherwise(F.greatest(other, short)).alias("best"),
    )
    return found.where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def last_forms(links: DataFrame) -> DataFrame:
    """Follow `up` from each `id` to the last one; links form no rings.

    Every step doubles the distance covered.
    """
    links, _ = written(links.select("id", "up"), "forms")
    while True:
        ahead = links.select(F.col("id").alias("up"), F.col("up").alias("further"))
        joined = links.join(ahead, "up", "left").select("id", F.coalesce("further", "up").alias("up"), F.col("further").isNotNull().alias("moved"))
        moved, _ = written(joined, "forms")
        links = moved.select("id", "up")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(
    documents: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """The words of all texts, and for rare variants the common word they stand for.

    Words are maximal runs of letters (A-Z lower-cased) with at least
    `min_length` letters and `min_count` occurrences. Two words are near if one
    inserted, deleted or replaced letter makes them equal. Returns one row per
    word: `word`, `n`, `n_near` (near words), `form` and `form_n` (the most
    frequent near word, the first in code-point order among equals, if it is at
    least `ratio` times as frequent, else null) and `root` (the last word that
    forms lead to; the word itself without a form). Null and empty texts have
    no words; without words the result is empty. Further columns don't matter.
    """
    counted, _ = written(count_words(documents, text_col, min_length).where(F.col("n") >= min_count), "words")
    # Sorted first, so that ids follow the order of the words.
    words, _ = written(counted.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "numbered-words")
    near = neighbours(words)
    form = F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.rank")).alias("form_id")
    linked, _ = written(words.select("id", "n").join(near, "id").select("id", "n_near", form), "near-words")
    roots = last_forms(linked.where("form_id is not null").select("id", F.col("form_id").alias("up")))
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name), F.col("n").alias(f"{name}_n"))
    forms = linked.where("form_id is not null").select("id", "form_id").join(roots.withColumnRenamed("up", "root_id"), "id")
    forms = forms.join(named("form"), "form_id").join(named("root"), "root_id").select("id", "form", "form_n", "root")
    return words.join(linked.select("id", "n_near"), "id", "left").join(forms, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")
    )
