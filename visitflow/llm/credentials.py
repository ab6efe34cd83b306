"""Secrets in texts, with multipart credentials linked by distance.

Strong patterns are always reported. Weak ones (a short password, an e-mail
address or user name, a host) are common in harmless text and reported only
when a complementary part stands within reach: an identity or endpoint near a
secret, a weak secret near an identity or endpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run shorter than its least length never holds a longer match, so the
# length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# The parts before "@" and "://" have a greatest length, and no group repeats without
# one: so a very long run of letters or dots takes neither long nor a deep stack.
IDENTITY = r"""(?i)[a-z0-9._+-]{1,64}@[a-z0-9-]{1,63}\.[a-z0-9.-]*[a-z0-9-]|\b(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[a-z0-9_.@-]+"""
ENDPOINT = r"""[a-z][a-z0-9+.-]{0,30}://[^\s"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?(?![0-9.])"""

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "secret", "identity", "endpoint"]
STRONG = KINDS[:3]
# A weak part counts only if the other one is at most this many characters away.
REACH = 200
MASK = "[REDACTED]"


def _pieces(text: Column, kind: str, pattern: str, hints: list[str]) -> Column:
    """The matches of a pattern, each with the length of the text since the last one.

    ``hints`` are strings of which every matching text holds one in lower case.
    """
    lower = F.lower(text)
    possible = reduce(lambda a, b: a | b, [F.contains(lower, F.lit(h)) for h in hints]) if hints else text.rlike(pattern)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(
        matches,
        F.slice(between, F.lit(1), F.size(matches)),
        lambda match, gap: F.struct(F.lit(kind).alias("kind"), match.alias("match"), F.char_length(gap).alias("gap")),
    )
    return F.when(possible, F.transform(pairs, lambda x, i: x.withField("place", i)))


def _row_key(text: Column) -> Column:
    return F.xxhash64(text)


def credential_spans(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id, text_key, kind, start, end`` for every reported span.

    Positions are code points, the end exclusive. ``text_key`` is the hash of
    the text, which tells rows with the same id apart; equal rows are reported
    once. Null and empty texts hold nothing.
    """
    body = F.col("text")
    found = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).select(
        "doc_id",
        _row_key(body).alias("text_key"),
        F.explode(
            F.flatten(
                F.array_compact(
                    F.array(
                        _pieces(body, "assign", ASSIGN, ["password", "passwd", "secret", "token", "apikey", "api_key"]),
                        _pieces(body, "access", ACCESS, ["akia"]),
                        _pieces(body, "hex", HEX, []),
                        _pieces(body, "identity", IDENTITY, ["@", "user", "login", "client", "account"]),
                        _pieces(body, "endpoint", ENDPOINT, []),
                    )
                )
            )
        ).alias("p"),
    )
    found = found.select("doc_id", "text_key", "p.*").distinct()
    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.char_length("match")).over(so_far)
    value = F.char_length(F.regexp_extract("match", ASSIGN, 2))
    spans = (
        found.withColumn("end", end)
        .withColumn("start", F.col("end") - F.char_length("match"))
        .withColumn("kind", F.when((F.col("kind") == "assign") & (value < 12), "secret").otherwise(F.col("kind")))
    )
    # The nearest other part ends after start - REACH and begins before end + REACH.
    secret = F.col("kind").isin("assign", "hex", "secret")
    owner = F.col("kind").isin("access", "identity", "endpoint")
    row = Window.partitionBy("doc_id", "text_key").orderBy("start")
    before, after = row.rangeBetween(Window.unboundedPreceding, 0), row.rangeBetween(0, Window.unboundedFollowing)

    def near(part: Column) -> Column:
        left = F.max(F.when(part, F.col("end"))).over(before) >= F.col("start") - REACH
        right = F.min(F.when(part, F.col("start"))).over(after) <= F.col("end") + REACH
        return F.coalesce(left, F.lit(False)) | F.coalesce(right, F.lit(False))

    spans = spans.withColumn("near_secret", near(secret)).withColumn("near_owner", near(owner))
    linked = F.when(F.col("kind") == "secret", F.col("near_owner")).otherwise(F.col("near_secret"))
    return spans.where(F.col("kind").isin(STRONG) | linked).select("doc_id", "text_key", "kind", "start", "end")


def scan_secrets(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the counts and positions of its secrets.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (digest of the strong spans) and ``spans`` (all spans), both written as
    ``kind:start:end`` by start and kind, joined by commas. Documents without
    secrets have zeros and empty lists. Repeated rows all come back; other
    columns are ignored.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind")
    lists = credential_spans(documents, doc_id=doc_id, text=text).groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(span)).alias("found"))
    rows = documents.select(F.col(doc_id).alias("doc_id"), _row_key(F.col(text)).alias("text_key")).alias("d")
    rows = rows.join(lists.alias("s"), F.expr("d.doc_id <=> s.doc_id and d.text_key = s.text_key"), "left")
    found = F.coalesce("found", F.array().cast(lists.schema["found"].dataType))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter(found, lambda s: s["kind"].isin(STRONG))
    return rows.select("d.doc_id", *map(counted, STRONG), F.sha2(listed(strong), 256).alias("base_sha256"), listed(found).alias("spans"))


def redact(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace every reported span by a mask; overlapping spans share one.

    All rows and columns stay.
    """
    spans = credential_spans(documents, doc_id=doc_id, text=text)
    row = Window.partitionBy("doc_id", "text_key").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    clear = spans.withColumn("from", F.coalesce(F.max("end").over(row), F.lit(0))).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.when((F.col("start") > F.col("from")) | (F.col("from") == 0), F.struct("from", "start")))).alias("__kept"),
        F.max("end").alias("__end"),
    )
    clear = clear.withColumnsRenamed({"doc_id": "__id", "text_key": "__key"})
    body = F.col(text)
    kept = F.transform("__kept", lambda p: F.substr(body, (p["from"] + 1).cast("int"), (p["start"] - p["from"]).cast("int")))
    masked = F.concat(F.array_join(kept, MASK), F.lit(MASK), F.substr(body, (F.col("__end") + 1).cast("int")))
    joined = documents.join(clear, F.col(doc_id).eqNullSafe(F.col("__id")) & (_row_key(body) == F.col("__key")), "left")
    return joined.withColumn(text, F.when(F.col("__end").isNull(), body).otherwise(masked)).select(*documents.columns)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
