"""Spelling variants: rare words that differ from a frequent one by a single character.

Candidates are found by asymmetric chunks.  The shorter word of a pair contributes two
disjoint chunks, its halves; the longer one contributes its positional
grams of the same lengths.  One inserted, deleted or replaced character leaves one of the
chunks whole and moves it by one place at most, so joining chunks with grams finds every
pair, and the join itself verifies it.  The half with the edit is halved again, and the piece of it
that stays whole is part of the join's key.  So a key holds three quarters of a word, and few
words share one however many there are.  Both sides are shuffled for the join alone, so adaptive execution can split a frequent key.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.workspace import scratch_path

#: Letters of Western European languages.
WORD_LETTERS = "A-Za-zÀ-ÿ"


def count_words(docs: DataFrame, text_column: str = "text", letters: str = WORD_LETTERS, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: the words of all texts and how often each occurs.

    Words are maximal runs of ``letters``, with A-Z in lower case.  Shorter and rarer ones are left out.
    """
    runs = docs.select(F.explode(F.split(text_column, f"[^{letters}]+")).alias("run")).where(F.length("run") >= min_chars)
    spelled = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))  # few are left to put into lower case
    word = F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    return spelled.groupBy(word).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _cuts(size: Column) -> list[Column]:
    """Where the halves of a word of ``size`` characters, and their halves, begin and end."""
    middle = lambda a, b: F.floor((a + b) / 2).cast("int")
    half = middle(F.lit(0), size)
    return [F.lit(0), middle(F.lit(0), half), half, middle(half, size), size]


def _keys(word: str, size: Column) -> Column:
    """A key for each quarter that may hold the edit: the chunk beside it and the rest of its half.

    ``size`` is the length of the shorter word of a pair; in the longer one, what follows the edit lies one place further on.
    """
    cuts = _cuts(size)
    whole = lambda a, b: F.concat(F.substring(word, F.lit(1), a), F.right(word, size - b))
    return F.array(*(F.struct(size.alias("size"), F.lit(i).alias("edited"), whole(a, b).alias("gram")) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``: pairs of ``words(word, n)`` one inserted, deleted or replaced character apart, each once.

    ``word`` is the shorter, or the first in code-point order.  Words are distinct and have two characters or more.
    """
    size = F.length("word")
    chunks = words.select("word", "n", F.explode(_keys("word", size)).alias("key")).select("word", "n", "key.*")
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.concat(_keys("word", size), _keys("word", size - 1))).alias("key"))
    # An edit between two quarters may be put down to either; the first counts.
    rest = F.col("size") - F.element_at(F.array(*_cuts(F.col("size"))), F.col("edited") + 1)
    once = (F.col("edited") == 0) | (F.right("word", rest) != F.right("other", rest))
    ordered = (F.length("other") > F.length("word")) | (F.col("word") < F.col("other"))
    near = ordered & once & (F.levenshtein("word", "other", 1) == 1)
    return chunks.join(grams.select("other", "other_n", "key.*"), ["size", "edited", "gram"]).where(near).select("word", "n", "other", "other_n")


def _follow(links: DataFrame) -> DataFrame:
    """``(word, root)`` for ``links(word, form)``: the end of the chain that begins at each word.

    Every round doubles the steps taken.  Chains are short, as each form is several times as frequent as the last.
    """
    spark, ends = links.sparkSession, links.select("word", F.col("form").alias("root"))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        path = scratch_path(spark, "spelling-roots")
        ends.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(path)
        ends = spark.read.parquet(path)
        if ends.where("moved").isEmpty():
            return ends.select("word", "root")


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every row of ``words(word, n)``, as :func:`count_words` returns them.

    ``n_near`` counts the words one character apart.  The most frequent of them (of equals the
    first in code-point order) is the word's form if it is at least ``times`` as frequent, else form is null.
    ``root`` is where following the forms ends, for a word without form the word itself.  No words give no rows.
    """
    spark, path = words.sparkSession, scratch_path(words.sparkSession, "words")
    words.write.parquet(path)
    words = spark.read.parquet(path)
    seen = lambda word, other, n: F.struct(F.col(word).alias("word"), F.struct((-F.col(n)).alias("minus_n"), F.col(other).alias("word")).alias("near"))
    both = F.array(seen("word", "other", "other_n"), seen("other", "word", "n"))
    near = near_words(words).select(F.explode(both).alias("pair")).select("pair.*")
    stats = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    path = scratch_path(spark, "spelling-forms")
    words.join(stats, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.minus_n")).alias("form_n")
    ).write.parquet(path)
    forms = spark.read.parquet(path)
    roots = _follow(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
