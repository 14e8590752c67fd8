"""Spellings one letter apart, the rare ones led back to the frequent ones."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored

# Parts that the alphabet is dealt to, and bits of a part's hash; together at most 63.
PARTS = 5
BITS = 12
# One edit changes at most two letters, so the parts besides some two stay equal.
CUTS = list(combinations(range(PARTS), 2))


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the whole texts, with
    A-Z in lower case.  Null texts have none."""
    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(small, F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def letter_parts(word: Column) -> Column:
    """The letters of a word, whatever their order, as one hash for each part
    of the alphabet, side by side in a long."""
    letters = F.array_sort(F.split(word, ""))
    own = lambda part: F.filter(letters, lambda c: F.pmod(F.ascii(c), F.lit(PARTS)) == part)
    fields = (F.shiftleft(F.pmod(F.xxhash64(own(part)), F.lit(1 << BITS)), part * BITS) for part in range(PARTS))
    return reduce(Column.bitwiseOR, fields)


def without(letters: Column, cut: tuple[int, int]) -> Column:
    """``letters`` with two parts blanked."""
    kept = sum(((1 << BITS) - 1) << (part * BITS) for part in range(PARTS) if part not in cut)
    return letters.bitwiseAND(F.lit(kept))


def near_words(counts: DataFrame, least_length: int) -> DataFrame:
    """(word, n, near, near_n): both directions of every pair of words that
    differ by one inserted, deleted or replaced letter.

    ``counts`` has different words (word, n) of at least ``least_length``
    letters.  A word is the set of its letters, and one edit changes at most
    two members of it.  The alphabet is cut into parts, and a word has one
    signature for each way to leave out two of them; any near pair has one in
    common.  It also has the first or the last letters in common, which are part
    of the signature.  Words are joined on equal signatures and then compared.
    A pair that shares several signatures is taken at the first one alone.

    The join is a merge join whatever size Spark expects: it doesn't count that
    each word has many signatures, and would send them all through the driver.
    """
    half = least_length // 2
    rows = counts.select("word", "n", letter_parts(F.col("word")).alias("letters"), F.left("word", F.lit(half)).alias("start"))
    ends = [F.col("start"), F.right("word", F.lit(half))]
    signatures = [F.xxhash64(F.lit(2 * k + side), without(F.col("letters"), cut), end) for k, cut in enumerate(CUTS) for side, end in enumerate(ends)]
    rows = rows.select("word", "n", "letters", "start", F.posexplode(F.array(*signatures)).alias("turn", "signature"))
    a, b = rows.alias("a"), rows.alias("b")
    differ = F.col("a.letters").bitwiseXOR(F.col("b.letters"))
    first = F.coalesce(*(F.when(without(differ, cut) == 0, F.lit(2 * k)) for k, cut in enumerate(CUTS)))
    first = first + (F.col("a.start") != F.col("b.start")).cast("int")
    met = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")) & (F.col("a.turn") == first)
    pairs = a.join(b.hint("merge"), met & (F.levenshtein("a.word", "b.word", 1) == 1))
    both = [F.struct(F.col(f"{x}.word"), F.col(f"{x}.n"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*both)))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each chain of (word, form) ends.

    Every round doubles the stretch that a word has covered.  The links grow
    with the vocabulary, so they are never broadcast.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-links")


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent enough word.

    ``words`` has one row for each occurrence of a word (column ``word``);
    other columns don't matter, nulls are left out.  Words count if they have
    ``least_length`` letters and ``least_count`` occurrences, ``n``.  ``n_near``
    is the number of such words that are one edit away.  The most frequent of
    them (the smallest of equals) is the word's ``form`` if it occurs at least
    ``ratio`` times as often, else ``form`` and ``form_n`` are null.  ``root``
    is the end of the chain of forms, the word itself if it has none.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= least_count), "word-counts")
    near = near_words(counts, least_length).groupBy("word", "n")
    near = near.agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    form_n = F.when(-F.col("best.order") >= ratio * F.col("n"), -F.col("best.order"))
    forms = stored(near.select("word", "n_near", F.when(form_n.isNotNull(), F.col("best.near")).alias("form"), form_n.alias("form_n")), "spelling-forms")
    roots = last_forms(forms.where("form is not null"))
    found = counts.join(forms.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
