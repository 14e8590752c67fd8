"""Credentials in texts, told from examples by how many documents and owners have them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored

# kind: pattern, group that must have the length, least length, and a text
# that must occur in lower case before the pattern is worth a search.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "password|passwd|secret|token|apikey|api_key"),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "akia"),
    "hex": (r"[0-9a-f]+", 0, 24, ""),
}
# Long runs of mixed letters and digits; they count only if they look live.
KEY = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}", 0, 32, "")
KINDS = [*PATTERNS, "key"]


def find_spans(text: Column, kind: str, pattern: str, group: int, least: int, hint: str) -> Column:
    """Leftmost matches as array<struct<start, kind, end, value>>, in code points.

    What stands between the matches gives their places.
    """
    between, whole, value = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    order = F.lit(KINDS.index(kind))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    parts = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), order.alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(worth_search(text, pattern, least, hint), found).otherwise(none)


def worth_search(text: Column, pattern: str, least: int, hint: str) -> Column:
    """A quick test that no text with a span fails."""
    if hint:
        small, tests = F.lower(text), [F.lit(word) for word in hint.split("|")]
        found = F.contains(small, tests[0])
        for word in tests[1:]:
            found = found | F.contains(small, word)
        return found
    return text.rlike(pattern.removesuffix("+") + f"{{{least},}}" if pattern.endswith("]+") else pattern)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner_col: str = "source", widely: int = 3) -> DataFrame:
    """Spans of credentials in every whole text, and whose they are.

    Returns (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live,
    n_copied).  Counts and the digest cover the kinds of ``PATTERNS``.  Each
    value is hashed and counted over the corpus by distinct documents and
    owners: one that ``widely`` or more documents or owners have is a copied
    example (``n_copied``), any other value of a single owner looks live
    (``n_live``).  ``spans`` also has long random-looking keys that look live.
    Every row gives one row; null texts count as empty, null owners as one
    owner and null ids as one document.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.col(owner_col).alias("owner"), text.alias("text"))
    base = F.array_sort(F.concat(*(find_spans(F.col("text"), kind, *how) for kind, how in PATTERNS.items())))
    rows = rows.select("doc_id", "owner", base.alias("base"), find_spans(F.col("text"), "key", *KEY).alias("keys"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "secrets")

    values = rows.select("row", "doc_id", "owner", F.explode(F.concat("base", "keys")).alias("span"))
    values = stored(values.select("row", "doc_id", "owner", "span", F.xxhash64("span.value").alias("value")), "secret-values")
    # Structs, since nulls alone would not be counted.
    spread = values.groupBy("value").agg(F.count_distinct(F.struct("owner")).alias("owners"), F.count_distinct(F.struct("doc_id")).alias("documents"))
    copied = F.greatest("owners", "documents") >= widely
    spread = spread.select("value", copied.alias("copied"), (~copied & (F.col("owners") == 1)).alias("live"))
    known = values.join(stored(spread, "secret-spread"), "value")
    own = known.groupBy("row").agg(
        F.count_if("live").alias("n_live"),
        F.count_if("copied").alias("n_copied"),
        F.collect_list(F.when((F.col("span.kind") == KINDS.index("key")) & F.col("live"), F.col("span"))).alias("added"),
    )
    out = rows.join(stored(own, "secret-rows"), "row", "left")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    spans = F.when(F.size("added") > 0, F.array_sort(F.concat("base", "added"))).otherwise(F.col("base"))
    digest = F.sha2(listed(F.col("base")).cast("binary"), 256)
    return out.select("doc_id", *map(count, PATTERNS), digest.alias("base_sha256"), listed(spans).alias("spans"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied")))
