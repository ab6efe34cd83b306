"""Block or allow pages by their URLs.

Two things decide. Rules name a host and the start of a path; they hold for
the host and all of its subdomains, and the longest fitting rule wins. All
other pages are looked up in a list of blocked pages, which can be as long as
the crawl itself. A blocked Bloom filter of the listed URLs, in which all bits of
a URL lie in one 64-bit word, rules out most pages on the spot. Its size is
bounded, so it can be broadcast. The pages that it lets through are joined
with the list by exact text, so that no page is blocked by a false hit.

URLs are compared in canonical form: without scheme, ``www.``, default port,
fragment, tracking parameters and closing slash, parameters in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.staging import staged
from visitflow.sources.tables import read_table

# (verdict, host, start of the path)
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# Words in host names of gambling and pill shops.
SPAM_WORDS = ["casino", "bets", "pills"]
# Parameters that only say where a visitor came from.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"

KEYS_PER_WORD = 4  # 16 bits for each listed URL
BITS_PER_KEY = 4
MAX_WORDS = 1 << 20  # 8 MB of filter; longer lists let more pages through to the exact join
SALTS = 16  # parts into which the pages of one listed URL are split for the join


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _after_scheme(url: Column) -> Column:
    """The URL behind its first ``://``; empty if there is none."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without parameters; both empty for no URL."""
    parts = r"^([^/?#]*)([^?#]*)"
    rest = _after_scheme(url)
    return _ascii_lower(F.regexp_extract(rest, parts, 1)), F.regexp_extract(rest, parts, 2)


def canonical_url(url: Column) -> Column:
    """The form in which URLs of one page are equal; empty for no URL."""
    host, path = host_and_path(url)
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, F.rtrim(path, F.lit("/")), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits; NULL if none does.

    Of equally long rules the one with the longer host wins, then the one that blocks.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, h, p in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]), r[0] == "block")):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        found = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _word_and_bits(url: Column, words: int) -> tuple[Column, Column]:
    """The filter word of a URL and its bits in that word."""
    place, bits = F.xxhash64(url), F.xxhash64(url, F.lit("bits"))
    one = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return F.pmod(place, F.lit(words)), mask


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``.

    ``listed`` has a column ``url``. Pages without a rule are blocked if their
    URL is listed, and allowed otherwise. A missing URL, or one without
    ``://``, has an empty host and path and is allowed. Repeated rows are
    judged one by one; empty tables and other columns do no harm.
    """
    blocked = staged(listed.select(canonical_url(F.col("url")).alias("_key")).where("_key <> ''").distinct(), "url-list")
    words = min(MAX_WORDS, blocked.count() // KEYS_PER_WORD + 1)
    word, bits = _word_and_bits(F.col("_key"), words)
    bloom = blocked.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_set"))

    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("_key"))
    judged = judged.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("_word", word).join(F.broadcast(bloom), "_word", "left")
    possible = F.col("_rule").isNull() & F.coalesce(F.col("_set").bitwiseAND(bits) == bits, F.lit(False))
    judged = judged.withColumn("_possible", possible)

    salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
    exact = blocked.withColumn("_salt", F.explode(salts)).withColumn("_listed", F.lit(True))
    salt = F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(SALTS)).cast("int")
    hits = judged.where("_possible").withColumn("_salt", salt).join(exact, ["_key", "_salt"], "left")
    columns = ["page_id", "host", "path", "_rule", "_listed"]
    rows = judged.where("NOT _possible").withColumn("_listed", F.lit(False)).select(*columns).unionByName(hits.select(*columns))
    own = F.when(F.col("_listed"), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", own).alias("verdict"))


def spam_urls(pages: DataFrame, words: list[str] = SPAM_WORDS) -> DataFrame:
    """URLs of the pages whose host has one of ``words`` in its name."""
    host, _ = host_and_path(F.col("url"))
    return pages.select("url").where(host.rlike("|".join(words)))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all pages by the rules, and by the list of pages on spam hosts."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, spam_urls(pages))
