"""Group words that differ in one letter, and lead rare spellings to frequent ones.

One changed, added or lost letter lies in one half of a word and leaves the other half whole, so
two words that near share a half, moved by at most one place.  Many words share a half, though, so
the spoilt half is halved again, until about three letters are left.  A word's chunks are what
stands before and after these few letters; the other word offers the text at the same places, or
one place later where it is the longer one.  Words that agree there are then compared letter by
letter.  As words that meet differ in a few letters only, no group of them grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.sources.tables import ensure_checkpoint_dir

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters between a word's chunks, at most, and how often a word is cut in half at most.
GAP_LETTERS, MOST_CUTS = 3, 4


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """word and n, how often it occurs, for the words of all texts with enough letters and occurrences.

    A word is a run of Latin letters, as long as can be; only A to Z lose their case.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _gaps(length: Column) -> Column:
    """How many gaps a word of this length is compared around: 1, 2, 4, ..."""
    count = F.lit(1)
    for cuts in range(1, MOST_CUTS + 1):
        count = F.when(length > GAP_LETTERS * 2 ** (cuts - 1), F.lit(2**cuts)).otherwise(count)
    return count


def _gap_start(length: Column, gap: Column) -> Column:
    return F.floor(length * gap / _gaps(length)).cast("int")


def _chunks(words: DataFrame, shift: int) -> DataFrame:
    """Each word's chunks around every gap, as they stand in a word that is ``shift`` letters shorter."""
    length = F.length("word") - shift
    cut = words.select("word", "n", length.alias("length"), F.explode(F.sequence(F.lit(0), _gaps(length) - 1)).alias("gap"))
    begin, end = _gap_start(F.col("length"), F.col("gap")), _gap_start(F.col("length"), F.col("gap") + 1)
    before, after = F.substr("word", F.lit(1), begin), F.substr("word", end + 1 + shift)
    # A rare clash of hashes only brings together two words that the comparison then parts.
    return cut.select("word", "n", "gap", F.xxhash64("length", "gap", before, after).alias("chunks"))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words that are one letter apart, once: word, n, other, other_n."""
    short = _chunks(words, 0)
    long = _chunks(words, 0).unionAll(_chunks(words.where(F.length("word") > 1), 1))
    long = long.select("chunks", F.col("word").alias("other"), F.col("n").alias("other_n"))
    length = F.length("word")
    begin, end = _gap_start(length, F.col("gap")), _gap_start(length, F.col("gap") + 1)

    def same_up_to(place: Column) -> Column:
        return F.substr("word", F.lit(1), place) == F.substr("other", F.lit(1), place)

    met = short.join(long, "chunks").where((F.length("other") > length) | (F.col("word") < F.col("other")))
    # Words may agree around several gaps; the one where they first differ counts.
    first = same_up_to(begin) & (~same_up_to(end) | (end == length))
    return met.where(first & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word's usual form: the most frequent word one letter away, if ``ratio`` times as frequent.

    ``words`` has word and n, each word once.  Returns word, n, n_near (words one letter away), form,
    form_n and root, where following forms from the word ends (the word itself if it has no form).  Of
    equally frequent forms the first in code-point order counts.  Rows with a null word or n are left out;
    an empty table gives no rows; other columns are ignored.  Words of any length take part.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.where(F.col("word").isNotNull() & F.col("n").isNotNull()).select("word", F.col("n").cast("long").alias("n")).checkpoint()
    pairs = near_words(words)
    sides = F.array(F.struct("word", "n", "other", "other_n"),
                    F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    both = pairs.select(F.inline(sides))
    alone = words.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n"))
    usual = F.when(F.col("other_n") >= ratio * F.col("n"), F.struct((-F.col("other_n")).alias("rank"), "other"))
    found = both.unionAll(alone).groupBy("word", "n").agg(F.count("other").alias("n_near"), F.min(usual).alias("usual"))
    forms = found.select("word", "n", "n_near", F.col("usual.other").alias("form"), (-F.col("usual.rank")).alias("form_n")).checkpoint()
    roots = _roots(forms.where("form is not null").select("word", "form"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Where each word's forms end.  Forms get more frequent step by step, so there are few steps."""
    onward = links.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = links.select("word", F.col("form").alias("root"))
    while True:
        step = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots
