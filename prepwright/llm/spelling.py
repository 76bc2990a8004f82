"""Group spelling variants of words by permuterm rotations.

A word with a terminator, ``word$``, is turned round at every letter.  Two words that differ in one letter have
rotations that agree in everything but their last letter: the edited letter stands at the end and is skipped, so a
replacement is a shared prefix.  An insertion or deletion is the case in which one of the two has no letter there.  With
all rotations sorted, each such prefix is a short run of rows, at most one for every letter of the alphabet, and one
scan over the run gives each word its neighbours.  No pair of words is ever written out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepwright.llm.common import LOWER_BYTES, stored
from prepwright.session import cut_lineage, ship_package

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A neighbour is a word's usual form when it occurs at least this many times as often.
USUAL = 10
#: Different words that a Python worker counts before it passes them on.
HELD_WORDS = 200_000


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts and how often each occurs: word, n.

    A word is a longest run of Latin letters, with A-Z lower-cased; shorter and rarer words are left out.  Null texts
    have no words.
    """
    ship_package(docs.sparkSession)
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    text = text.encode("utf-8", "surrogatepass").translate(LOWER_BYTES).decode("utf-8", "surrogatepass")
                    found.update(run.findall(text))
                if len(found) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"word": list(found), "n": list(found.values())}).astype({"word": object, "n": "int64"})

    counts = docs.select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def neighbours(words: DataFrame) -> DataFrame:
    """Words (word, n) that have others one inserted, deleted or replaced letter away.

    Returns word, n_near (how many) and best (the most frequent of them as n and word; ties go to the word that
    comes first).
    """
    # Letter i is skipped: what follows it, the terminator, what precedes it.
    skipped = """transform(sequence(1, length(word)), i -> struct(
        concat(substring(word, i + 1), '$', substring(word, 1, i - 1)) AS prefix,
        substring(word, i, 1) AS letter,
        i = 1 OR substring(word, i, 1) <> substring(word, i - 1, 1) AS counted))"""
    # Nothing is skipped: the word may be another one without its skipped letter.
    whole = """transform(sequence(0, length(word)), i -> struct(
        concat(substring(word, i + 1), '$', substring(word, 1, i)) AS prefix, '' AS letter, false AS counted))"""
    rotations = words.select("n", F.explode(F.expr(f"concat({skipped}, {whole})")).alias("r")).select("r.*", "n")

    # A rotation tells its word, so the word itself is not shuffled.
    word = F.concat(F.substring_index("prefix", "$", -1), "letter", F.substring_index("prefix", "$", 1))
    run = Window.partitionBy("prefix")
    ranked = run.orderBy(F.desc("n"), "letter")
    every = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct("n", "letter")
    shorter = F.col("letter") == ""
    # Dropping either letter of a pair like "ss" gives one word: only the first of them counts as a deletion.
    near = F.when(shorter, F.sum(F.col("counted").cast("long")).over(every)).otherwise(
        F.count("*").over(every) - 1 - F.when(F.max(shorter).over(every) & ~F.col("counted"), 1).otherwise(0))
    scanned = rotations.select(
        "prefix", "letter", near.alias("near"),
        F.when(F.row_number().over(ranked) == 1, F.lead(entry).over(ranked)).otherwise(F.first(entry).over(every)).alias("other"))
    other = F.concat(F.substring_index("prefix", "$", -1), F.col("other.letter"), F.substring_index("prefix", "$", 1))
    return (scanned.where("other IS NOT NULL")
            .select(word.alias("word"), "near", F.struct((-F.col("other.n")).alias("less"), other.alias("word")).alias("best"))
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """Last form of each word (word, form): word, root.  A form is ten times as frequent, so chains are short and end."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        jump = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = cut_lineage(roots.join(jump, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")))
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        roots = step.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Usual form of every word in the texts.

    Returns word, form (the most frequent word one letter away, if it occurs at least ten times as often, else null),
    root (the last form, following forms from word to word; the word itself if it has none), n, n_near (how many
    words are one letter away) and form_n.  Without words the result is empty.
    """
    words = stored(word_counts(docs), "words")
    found = words.join(neighbours(words), "word", "left")
    usual = F.col("best.n") >= USUAL * F.col("n")
    found = cut_lineage(found.select("word", F.when(usual, F.col("best.word")).alias("form"), "n",
                                     F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.n")).alias("form_n")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
