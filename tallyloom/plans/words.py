"""Word counting over the text corpus.

Tokens everywhere are those of :mod:`tallyloom.functions.text`: a line is
split on single spaces after its trailing spaces are dropped, an empty line is
one empty token and a blank line has none.  Repeated input rows count again
unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import is_blank, token_count
from tallyloom.operators.aggregate import dedup_copies, detect_hot_keys, tokenize, word_count
from tallyloom.operators.balance import balanced_buckets
from tallyloom.operators.edits import intended_words
from tallyloom.operators.joins import materialize
from tallyloom.operators.layout import dictionary_bucket, sort_total_order, spread
from tallyloom.operators.passages import shared_passages
from tallyloom.operators.sketches import distinct_estimate, heavy_hitters
from tallyloom.operators.topk import top_k
from tallyloom.plans import jobs
from tallyloom.session import default_tasks, fresh_dir
from tallyloom.sources.tables import read_table
from tallyloom.sources.text import kv_line, scan_text_lines, sink_kv_text, write_lines

# Output used by the routed word count for words the dictionary lacks.
DEFAULT_BUCKET = 4

# Tokens in DuckDB: the same rule as the Spark tokenizer.
TOKENS_SQL = """
SELECT line_id, source_file, unnest(string_split(rtrim(line, ' '), ' ')) AS word
FROM corpus_lines WHERE line = '' OR rtrim(line, ' ') <> ''
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY word"


def corpus(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "corpus_lines")


def word_count_query(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every distinct token over the whole corpus."""
    return word_count(corpus(spark, base))


WORD_TOKENS_SQL = """
SELECT line_id, CAST(generate_subscripts(t, 1) AS INT) AS pos, unnest(t) AS word
FROM (SELECT line_id, string_split(rtrim(line, ' '), ' ') AS t
      FROM corpus_lines WHERE line = '' OR rtrim(line, ' ') <> '')
"""


def word_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per token with its line id and 1-based position."""
    return tokenize(corpus(spark, base), keep=["line_id"], pos=True).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word"
    )


WORD_COUNT_PER_FILE_SQL = f"SELECT source_file, word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY ALL"


def word_count_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every word per source file."""
    return word_count(corpus(spark, base), by=["source_file"])


WORD_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INT) AS rank, word, cnt
FROM ({WORD_COUNT_SQL}) QUALIFY rank <= 100
"""


def word_top_k(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k most frequent words, ties broken by word (UTF-8 byte order)."""
    counts = word_count_query(spark, base)
    return top_k(counts, [F.desc("cnt"), F.asc("word")], k).select("rank", "word", "cnt")


WORD_HOT_REPORT_SQL = f"""
SELECT word, cnt AS total, cnt AS n_values, cnt > 10000 AS is_hot FROM ({WORD_COUNT_SQL})
"""


def word_hot_report(spark: SparkSession, base: str, threshold: int = 10000) -> DataFrame:
    """Every word with its count and whether it exceeds the hot-key threshold."""
    tokens = tokenize(corpus(spark, base))
    return detect_hot_keys(tokens, "word", value=None, threshold=threshold)


WORD_LINE_INDEX_SQL = f"""
SELECT word, list_sort(list(DISTINCT line_id)) AS line_ids, count(DISTINCT line_id) AS n_lines
FROM ({TOKENS_SQL}) GROUP BY word
"""


def word_line_index(spark: SparkSession, base: str) -> DataFrame:
    """Inverted index: per word the ascending distinct ids of its lines.

    (word, line_id) pairs are de-duplicated first, with map-side combining,
    so a repeated line or a word used twice in a line adds nothing to the
    shuffle; the per-word arrays are exactly as long as the result demands.
    """
    pairs = tokenize(corpus(spark, base), keep=["line_id"]).dropDuplicates(["word", "line_id"])
    return pairs.groupBy("word").agg(
        F.sort_array(F.collect_list("line_id")).alias("line_ids"),
        F.count(F.lit(1)).alias("n_lines"),
    )


WORD_BIGRAM_COUNT_SQL = """
SELECT t[i] AS first, t[i + 1] AS second, count(*) AS cnt
FROM (SELECT string_split(rtrim(line, ' '), ' ') AS t
      FROM corpus_lines WHERE line = '' OR rtrim(line, ' ') <> ''),
     LATERAL (SELECT unnest(range(1, len(t))) AS i)
GROUP BY ALL
"""


def word_bigram_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each pair of adjacent tokens within a line."""
    parts = corpus(spark, base).select(F.split(F.rtrim(F.col("line")), " ").alias("t"))
    # The tokens are split once per line; zipping the array with itself
    # shifted by one gives the adjacent pairs in linear time.
    t = F.col("t")
    pairs = F.arrays_zip(F.slice(t, 1, F.size(t) - 1), F.slice(t, 2, F.size(t) - 1))
    return (
        parts.where(F.size(t) >= 2)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p")["0"].alias("first"), F.col("p")["1"].alias("second"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


CORPUS_FILE_STATS_SQL = f"""
SELECT l.source_file, n_lines, n_empty, n_blank, coalesce(n_tokens, 0) AS n_tokens,
       coalesce(n_words, 0) AS n_words, max_line_no
FROM (SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE line = '') AS n_empty,
             count(*) FILTER (WHERE line <> '' AND rtrim(line, ' ') = '') AS n_blank,
             max(line_no) AS max_line_no
      FROM corpus_lines GROUP BY source_file) l
LEFT JOIN (SELECT source_file, count(*) AS n_tokens, count(DISTINCT word) AS n_words
           FROM ({TOKENS_SQL}) GROUP BY source_file) t USING (source_file)
"""


def corpus_file_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lines, empty lines, blank lines, tokens, distinct words and
    the highest line number.

    Line statistics and token statistics are two aggregations over the same
    scan; the distinct-word count de-duplicates (file, word) pairs with
    map-side combining before counting them.
    """
    lines = corpus(spark, base)
    line_stats = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("line") == "", 1)).alias("n_empty"),
        F.count(F.when(is_blank(F.col("line")), 1)).alias("n_blank"),
        F.sum(token_count(F.col("line"))).alias("n_tokens"),
        F.max("line_no").alias("max_line_no"),
    )
    words = (
        tokenize(lines, keep=["source_file"])
        .dropDuplicates(["source_file", "word"])
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_words"))
    )
    return line_stats.join(words, "source_file", "left").select(
        "source_file",
        "n_lines",
        "n_empty",
        "n_blank",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        "max_line_no",
    )


CORPUS_REPEATED_LINES_SQL = """
SELECT line, count(DISTINCT line_id) AS n_ids, count(DISTINCT source_file) AS n_files
FROM corpus_lines WHERE rtrim(line, ' ') <> '' GROUP BY line HAVING count(DISTINCT line_id) >= 2
"""


def corpus_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line texts that occur under at least two line ids (boilerplate).

    Copies of one line id are collapsed first (shuffle on the id), so the
    per-text counts are plain row counts and distinct files come from a
    second map-side-combined aggregation; a boilerplate line that appears
    millions of times never gathers its ids in one task.
    """
    lines = corpus(spark, base).where(F.rtrim(F.col("line")) != "")
    ids = lines.select("line", "line_id", "source_file").dropDuplicates(["line_id"])
    per_line = ids.groupBy("line").agg(F.count(F.lit(1)).alias("n_ids"))
    per_file = ids.select("line", "source_file").dropDuplicates().groupBy("line").agg(
        F.count(F.lit(1)).alias("n_files")
    )
    return per_line.where(F.col("n_ids") >= 2).join(per_file, "line").select("line", "n_ids", "n_files")


CORPUS_FILE_KEYWORDS_SQL = f"""
WITH c AS (SELECT source_file, word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY ALL),
f AS (SELECT word, count(*) AS n_files FROM c GROUP BY word),
s AS (SELECT source_file, word, cnt, n_files,
             round(cnt * ln((SELECT count(DISTINCT source_file) FROM corpus_lines) / n_files), 6) AS score
      FROM c JOIN f USING (word) WHERE n_files < (SELECT count(DISTINCT source_file) FROM corpus_lines))
SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY score DESC, encode(word)) AS INT) AS rank,
       word, cnt, n_files, score
FROM s QUALIFY rank <= 10
"""


def corpus_file_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k words most typical of each file: frequent there, rare in others.
    Files without a word count as others, too.

    Counts per file and word are stored once; how many files have a word then
    comes from those counts, and only k rows per file and task are ranked.
    """
    counts = materialize(word_count_per_file(spark, base))
    total = corpus(spark, base).agg(F.count_distinct("source_file")).first()[0]
    files = counts.groupBy("word").agg(F.count("*").alias("n_files")).where(F.col("n_files") < total)
    score = F.round(F.col("cnt") * F.ln(F.lit(total) / F.col("n_files")), 6)
    scored = counts.join(files, "word").withColumn("score", score)
    best = top_k(scored, [F.desc("score"), F.asc("word")], k, by=["source_file"])
    return best.select("source_file", "rank", "word", "cnt", "n_files", "score")


def corpus_repeated_passages(spark: SparkSession, base: str, min_words: int = 8) -> DataFrame:
    """Passages that a file shares with another one, such as quotations and
    reprints, at their full length and over line ends."""
    lines = dedup_copies(corpus(spark, base), "line_id", None).withColumnRenamed("source_file", "file")
    return shared_passages(lines, min_words).withColumnRenamed("file", "source_file")


ROUTED_SQL = f"""
SELECT c.word, c.cnt, coalesce(b.bucket, {DEFAULT_BUCKET}) AS bucket
FROM ({WORD_COUNT_SQL}) c LEFT JOIN word_buckets b ON c.word = b.word
"""

WORD_BUCKET_ROUTE_SQL = f"""
SELECT word, cnt, bucket, row_number() OVER (PARTITION BY bucket ORDER BY encode(word)) AS pos
FROM ({ROUTED_SQL})
"""


def word_bucket_route(spark: SparkSession, base: str, default: int = DEFAULT_BUCKET) -> DataFrame:
    """Every counted word in the output its dictionary bucket names, with its
    1-based position in that output (sorted by word).  Output b is the folder
    ``bucket=<b>/``; several tasks fill that of the words without an entry."""
    mapping = read_table(spark, base, "word_buckets")
    counts = materialize(word_count_query(spark, base))
    routed = dictionary_bucket(counts, "word", mapping, default=default)
    laid = spread(routed, F.col("bucket"), default_tasks(spark), [F.asc("word")], positions="local")
    laid = laid.drop("bucket").withColumnRenamed("file", "bucket")
    write_lines(laid, fresh_dir(spark, "word_bucket_route"), kv_line(F.col("word"), F.col("cnt")), partition_by="bucket")
    return laid.select("word", "cnt", "bucket", "pos")


WORD_BUCKET_TOTALS_SQL = f"""
SELECT bucket, count(*) AS n_words, sum(cnt)::BIGINT AS n_tokens FROM ({ROUTED_SQL}) GROUP BY bucket
"""


def word_bucket_totals(spark: SparkSession, base: str, default: int = DEFAULT_BUCKET) -> DataFrame:
    """Distinct words and tokens in each routed output."""
    mapping = read_table(spark, base, "word_buckets")
    routed = dictionary_bucket(word_count_query(spark, base), "word", mapping, default=default)
    return routed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("cnt").cast("bigint").alias("n_tokens")
    )


WORD_COUNT_ROUTED_SQL = ROUTED_SQL


def word_count_routed(spark: SparkSession, base: str, default: int = DEFAULT_BUCKET) -> DataFrame:
    """Run the routed word count into a fresh folder and read it back:
    ``word, cnt, bucket`` where bucket is the output file the word was
    found in."""
    dst = fresh_dir(spark, "word_count_routed")
    jobs.routed_word_count(
        corpus(spark, base), read_table(spark, base, "word_buckets"), dst, default=default
    )
    return jobs.read_routed_output(spark, dst)


def word_count_routed_strict(spark: SparkSession, base: str) -> DataFrame:
    """The routed word count without a default bucket: it fails, naming a
    word, when the corpus holds a word the dictionary lacks."""
    dst = fresh_dir(spark, "word_count_routed_strict")
    jobs.routed_word_count(corpus(spark, base), read_table(spark, base, "word_buckets"), dst, default=None)
    return jobs.read_routed_output(spark, dst)


WORD_COUNT_ORDERED_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, encode(word)) AS pos FROM ({WORD_COUNT_SQL})
"""


def word_count_ordered(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """All word counts in one global order (most frequent first, then by
    word) over n outputs that are contiguous runs of it; a count value never
    straddles two outputs.  Each output is a text folder ``file=<i>/``
    written by several tasks over ascending sub-ranges of (count, word), so
    the words seen once - usually most of the vocabulary, all in one output -
    are not sorted by a single task.  The rows carry the output number and
    the global position."""
    counts = materialize(word_count_query(spark, base))
    order = [F.desc("cnt"), F.asc("word")]
    m = -(-default_tasks(spark) // n)
    laid = sort_total_order(counts, order, -F.col("cnt"), n=n, sample_id="word", tasks_per_output=m)
    write_lines(
        laid,
        fresh_dir(spark, "word_count_ordered"),
        F.concat(F.col("word"), F.lit("\t"), F.col("cnt").cast("string")),
        partition_by="file",
    )
    return laid.select("word", "cnt", "file", "pos")


WORD_DISTINCT_APPROX_SQL = f"""
SELECT count(*) AS n_tokens, count(DISTINCT word) AS n_words_est FROM ({TOKENS_SQL})
"""


def word_distinct_approx(spark: SparkSession, base: str, lg_k: int = 16) -> DataFrame:
    """Exact token count and an HLL sketch estimate of the vocabulary size
    (relative standard error about 1.04/sqrt(2**lg_k), 0.4% at the default,
    so the 2% bound holds by a wide margin)."""
    tokens = tokenize(corpus(spark, base))
    return tokens.agg(
        F.count(F.lit(1)).alias("n_tokens"), distinct_estimate(F.col("word"), lg_k).alias("n_words_est")
    )


def word_heavy_hitters_approx(
    spark: SparkSession, base: str, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Words making up at least ``support`` of all tokens, with counts at
    most ``error`` times the token count too low, from bounded-memory
    Misra-Gries summaries."""
    tokens = tokenize(corpus(spark, base))
    return heavy_hitters(tokens, "word", support=support, error=error).withColumnRenamed("item", "word")


KV_TEXT_SINK_SQL = f"""
SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})
"""


def kv_text_sink(spark: SparkSession, base: str) -> DataFrame:
    """Write the word counts as ``word<TAB>cnt`` text into a fresh folder and
    return the lines read back."""
    dst = fresh_dir(spark, "kv_text_sink")
    sink_kv_text(word_count_query(spark, base), dst, key="word", value="cnt")
    return scan_text_lines(spark, dst, line_sep="\n")


def hot_word_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of all tokens held by each word in the top 100, with the running
    share: how much of a word-count shuffle the hottest keys carry."""
    counts = materialize(word_count_query(spark, base))
    total = counts.agg(F.sum("cnt").alias("n")).first()["n"] or 0
    top = top_k(counts, [F.desc("cnt"), F.asc("word")], 100)
    window = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return top.select(
        "rank",
        "word",
        "cnt",
        (F.col("cnt") / F.lit(max(total, 1))).alias("share"),
        (F.sum("cnt").over(window) / F.lit(max(total, 1))).alias("cum_share"),
    )


def word_bucket_balance(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Build a routing dictionary for all words that fills n outputs evenly,
    store it as a table, and write the word count by it.

    The routing is strict, so it also shows that no word is missing.
    """
    work = fresh_dir(spark, "word_bucket_balance")
    counts = materialize(word_count_query(spark, base))
    balanced_buckets(counts, n).select("word", "bucket").write.mode("error").parquet(f"{work}/dictionary")
    dictionary = spark.read.schema("word STRING, bucket INT").parquet(f"{work}/dictionary")
    jobs.route_counts(counts, dictionary, f"{work}/counts")
    return jobs.read_routed_output(spark, f"{work}/counts")


WORD_SPELLING_VARIANTS_SQL = f"""
WITH c AS (SELECT word, cnt FROM ({WORD_COUNT_SQL}) WHERE word <> ''),
-- What a deletion leaves: words one edit apart have a part in common.
p AS (SELECT DISTINCT word, cnt, unnest(list_append(list_transform(range(1, length(word) + 1),
             lambda i: left(word, i - 1) || substr(word, i + 1)), word)) AS part FROM c)
SELECT w.word, w.cnt, v.word AS intended, v.cnt AS intended_cnt
FROM p w JOIN p v ON w.part = v.part AND v.cnt >= 10 * w.cnt AND abs(length(w.word) - length(v.word)) <= 1
WHERE list_bool_or(list_transform(range(0, least(length(w.word), length(v.word)) + 1), lambda i:
      left(w.word, i) = left(v.word, i) AND substr(w.word, i + 1 + CAST(length(w.word) >= length(v.word) AS INT))
                                          = substr(v.word, i + 1 + CAST(length(v.word) >= length(w.word) AS INT))))
QUALIFY row_number() OVER (PARTITION BY w.word ORDER BY v.cnt DESC, encode(v.word)) = 1
"""


def word_spelling_variants(spark: SparkSession, base: str, ratio: int = 10) -> DataFrame:
    """For each rare spelling the far more frequent word it probably stands for."""
    counts = materialize(word_count_query(spark, base).where("word != ''"))
    return intended_words(counts, ratio)
