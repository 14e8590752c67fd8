"""Lines that recur across documents, variable fields aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored

# Leading words that, with the number of words, lead to a leaf of the tree.
DEPTH = 3
# Share of the other words in which a line must agree with its template.
ALIKE = 0.75
# Words in a row that a variable field may have; more are text of the line's own.
FIELD = 3
# Earliest lines of a bucket that the others are compared with at first.
HEADS = 8
# Lines that are broadcast at most, 24 bytes each.
BROADCAST_ROWS = 1_000_000


def masked(line: Column) -> Column:
    """The line without outer blanks, each word with a digit as ``*``.

    Lines of no more words than the leading ones keep their digits: a number
    alone says nothing about another number.
    """
    line = F.trim(F.rtrim(line, F.lit("\r")))
    return F.when(line.rlike("[0-9]") & line.rlike(f"^([^ ]* ){{{DEPTH}}}"), F.regexp_replace(line, "[^ ]*[0-9][^ ]*", "*")).otherwise(line)


def masked_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text, line) of each different line of each document that isn't
    blank: the masked text and its hash."""
    lines = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("text"))
    lines = lines.select("doc_id", masked(F.col("text")).alias("text")).where(F.col("text").rlike(r"\S"))
    return lines.select("doc_id", "text", F.xxhash64("text").alias("line"))


def parse_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, leaf) of each different line of each document.

    ``leaf`` is the hash of the line's number of words and its leading words;
    lines that are too short for a variable word have none.
    """
    size = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    leaf = F.when(_may_differ(size - DEPTH) > 0, F.xxhash64(size, F.substring_index("text", " ", DEPTH)))
    return masked_lines(docs).select("doc_id", "line", leaf.alias("leaf"))


def with_words(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` (line, leaf, first) with ``words``, the hashes of the words after
    the leading ones, taken from the texts once more.

    Few lines need them, so these go to the texts as long as there are few.
    """
    small = lines.count() <= BROADCAST_ROWS
    found = masked_lines(docs).withColumnRenamed("doc_id", "first").join(F.broadcast(lines) if small else lines, ["line", "first"])
    words = F.transform(F.slice(F.split("text", " "), DEPTH + 1, F.length("text")), lambda w: F.hash(w))
    return found.select("line", "leaf", "first", words.alias("words")).dropDuplicates(["line"])


def _may_differ(size: Column) -> Column:
    """How many of so many words may differ from the template."""
    return F.floor(size * (1 - ALIKE)).cast("int")


def agree(a: Column, b: Column) -> Column:
    """Whether two lines of one leaf are equal in enough words, place by place,
    and differ in variable fields only."""
    places = F.array_join(F.zip_with(a, b, lambda x, y: F.when(x == y, "=").otherwise("x")), "")
    differ = F.length(F.replace(places, F.lit("="), F.lit("")))
    return (differ <= _may_differ(F.size(a))) & ~F.contains(places, F.lit("x" * (FIELD + 1)))


def template_heads(lines: DataFrame) -> DataFrame:
    """(line, head_first) of the lines that belong to the template of another.

    ``lines`` has (line, leaf, words, first).  In the order of their first
    documents, each line joins an earlier one that it agrees with, or else is
    the head of a template of its own, so a leaf may have any number of them
    and lines that don't agree have no influence on each other.

    A line in which n words may differ is cut into n + 1 parts.  Lines that
    agree have one of them in common, so they meet in the bucket of that part.
    There they are compared with the earliest lines only.  A line that is among
    these in all its buckets has met all earlier ones; if it agrees with none it
    is a head, and the lines that agree with it are done.  The others go on,
    with more lines to compare, until each is done or has met all earlier ones.
    """
    parts = _may_differ(F.size("words")) + 1
    bound = lambda i: F.floor(i * F.size("words") / parts).cast("int")
    part = lambda i: F.xxhash64("leaf", i, F.slice("words", bound(i) + 1, bound(i + 1) - bound(i)))
    words = lines.select("line", "words")
    buckets = stored(lines.select("line", "first", F.explode(F.transform(F.sequence(F.lit(0), parts - 1), part)).alias("bucket")), "line-buckets")
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = stored(buckets.join(stored(shared, "shared-buckets"), "bucket"), "line-buckets")
    done, heads = None, HEADS
    while True:
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy("first", "line"))
        top = stored(buckets.select("bucket", "line", "first", rank.alias("rank")).where(F.col("rank") <= heads).select("bucket", F.col("line").alias("head"), F.col("first").alias("head_first")), "line-heads")
        met = buckets.join(top, "bucket").where(F.struct("head_first", "head") < F.struct("first", "line")).select("line", "head", "head_first").distinct()
        met = stored(met, "met-lines").join(words, "line").join(words.select(F.col("line").alias("head"), F.col("words").alias("head_words")), "head")
        alike = stored(met.where(agree(F.col("words"), F.col("head_words"))).select("line", "head", "head_first"), "agreeing-lines")
        # Lines that have not met all earlier ones of some bucket.
        late = stored(buckets.join(top.select("bucket", F.col("head").alias("line")), ["bucket", "line"], "left_anti").select("line").distinct(), "late-lines")
        open_ = stored(alike.select("line").union(late).distinct(), "open-lines")
        joined = alike.join(open_.withColumnRenamed("line", "head"), "head", "left_anti").groupBy("line").agg(F.min("head_first").alias("head_first"))
        joined = stored(joined, "joined-lines")
        done = joined if done is None else done.union(joined)
        if open_.join(joined, "line", "left_anti").isEmpty():
            return done
        buckets = stored(buckets.join(joined, "line", "left_anti"), "line-buckets")
        heads *= 4


def recurring_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, first) of lines whose template stands in several documents, with
    the smallest of their ids.  ``lines`` are the parsed lines of ``docs``."""
    each = stored(lines.groupBy("line").agg(F.min("leaf").alias("leaf"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "lines")
    mixed = each.where("leaf is not null").groupBy("leaf").count().where("count > 1").select("leaf")
    mixed = stored(each.join(stored(mixed, "mixed-leaves"), "leaf").select("line", "leaf", "first"), "mixed-lines")
    heads = template_heads(stored(with_words(docs, mixed), "mixed-lines"))
    whole = each.select("line", "first", "last").join(stored(heads, "templates"), "line", "left")
    return whole.select("line", F.coalesce("head_first", "first").alias("first"), "last").where("first != last").select("line", "first")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that an earlier document has as well, and with
    the columns n_lines and n_dropped (which replace any of that name).

    Each recurring template stays in the document with the smallest id, so
    nothing is lost from the corpus.  Lines of up to three words recur only word
    for word, numbers included.  Blank lines stay, as do all lines of rows with
    a null id.  Every row is returned; a text may become empty, a null text
    stays null.  Repeated rows count as one document and are all treated alike.
    """
    lines = stored(parse_lines(docs), "parsed-lines")
    again = lines.select("doc_id", "line").join(stored(recurring_lines(docs, lines), "recurring-lines"), "line").where("doc_id != first")
    drops = again.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_lines"))
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(stored(drops, "line-drops"), F.col("row.doc_id") == F.col("_doc"), "left")
    whole = F.split("row.text", "\n")
    rows = rows.select("row", F.when(F.col("_lines").isNotNull(), F.filter(whole, lambda line: ~F.array_contains("_lines", F.xxhash64(masked(line))))).alias("kept"))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    counts = {"n_lines": F.when(F.col("row.text").isNull(), 0).otherwise(F.size(whole)), "n_dropped": F.when(F.col("kept").isNull(), 0).otherwise(F.size(whole) - F.size("kept"))}
    same = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in counts]
    return rows.select(*same, *(value.alias(name) for name, value in counts.items()))
