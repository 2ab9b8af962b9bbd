"""Scan for secrets, with the ownership of each found value across the corpus.

Assignments, access keys and long hexadecimal strings are always reported.  Other strings that look like credentials
are candidates.  Each candidate's hash is counted by distinct repository and owner: a value that several owners hold is
a widely copied example; a value of one owner looks like a live credential, and its place is reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillstream.llm.tables import kept, table

#: Kind, pattern, the group that holds the value, and the fewest characters of that group.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
CANDIDATE = ("owned", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
#: A value that more owners than this hold is an example.
MOST_OWNERS = 1


#: Text scanned at a time, in characters; longer if no pattern can end there.
STRETCH = 4000
#: A stretch ends after a character that no pattern takes, or between two words.
STRETCHES = rf"""(?s).{{{STRETCH}}}.*?(?:(?<=[^A-Za-z0-9+/_.=\-"':\x20])|(?<=[A-Za-z0-9])(?=\x20[A-Za-z0-9])|\z)|.+"""


def _stretches(text: Column) -> Column:
    """The text in stretches that no match crosses, each with its start.  So the work grows with the length of a text,
    not with the square of its number of matches."""
    parts = F.when(F.length(text) > STRETCH, F.regexp_extract_all(text, F.lit(STRETCHES), F.lit(0))).otherwise(F.array(text))

    def step(state: Column, part: Column) -> Column:
        here = F.struct(state["at"].alias("at"), part.alias("text"))
        return F.struct((state["at"] + F.length(part)).alias("at"), F.concat(state["parts"], F.array(here)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,text:string>>").alias("parts"))
    return F.aggregate(parts, start, step, lambda state: state["parts"])


def _spans(stretch: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start and end, in characters, and value of a pattern's matches, from the lengths of what lies between them."""
    text = stretch["text"]
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    lengths = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.coalesce(F.length(item["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), item["value"].alias("value"))
        found = F.concat(state["spans"], F.array(span))
        return F.struct(end.alias("at"), F.when(F.length(item["value"]) >= least, found).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(lengths, F.struct(stretch["at"].alias("at"), nothing.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def _apart(stretch: Column) -> Column:
    """The candidates of a stretch that look like credentials and touch nothing that the patterns found."""
    base = F.concat(*(stretch[kind] for kind, *_ in PATTERNS))
    return F.filter(stretch[CANDIDATE[0]], lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def _joined(spans: Column) -> Column:
    """kind:start:end of all spans, by start and then by kind in the order of the patterns."""
    order = F.create_map(*(F.lit(x) for i, (kind, *_) in enumerate((*PATTERNS, CANDIDATE)) for x in (kind, i)))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Returns per row of ``docs`` (doc_id, text, repository, owner): doc_id, n_assign, n_access, n_hex, base_sha256,
    spans, and how many values in it are examples and how many look live.

    base_sha256 is the digest of the places that the patterns alone give.  A null text counts as empty; rows without a
    repository or owner don't add to the counts.  Repeated rows are all kept.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
    scanned = F.transform(_stretches(F.col("text")), lambda part: F.struct(*(_spans(part, *p).alias(p[0]) for p in (*PATTERNS, CANDIDATE))))
    found = rows.select("doc_id", "repository", "owner", scanned.alias("found"))
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", *(F.flatten(F.col("found")[kind]).alias(kind) for kind, *_ in PATTERNS),
                         F.flatten(F.transform("found", _apart)).alias("apart"))
    hashed = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.sha2(s["value"], 256).alias("hash")))
    found = found.select("row", "doc_id", "repository", "owner", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS), hashed(F.concat(*(F.col(kind) for kind, *_ in PATTERNS))).alias("base"), hashed("apart").alias("owned"))
    found = kept(found, "secrets")

    spans = found.select("row", "repository", "owner", F.explode(F.concat("base", "owned")).alias("span"))
    held = spans.groupBy(F.col("span.hash").alias("hash"), "repository", "owner").agg(F.lit(1).alias("one"))
    held = held.groupBy("hash", "owner").agg(F.count("repository").alias("repositories"))
    held = held.groupBy("hash").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = spans.select("row", "span", F.col("span.hash").alias("hash")).join(held, "hash")
    live = F.col("owners") <= MOST_OWNERS
    judged = judged.groupBy("row").agg(
        F.collect_list(F.when(live & (F.col("span.kind") == CANDIDATE[0]), F.col("span"))).alias("added"),
        F.count_distinct(F.when(live, F.col("hash"))).alias("n_live"), F.count_distinct(F.when(~live, F.col("hash"))).alias("n_examples"), F.max("repositories").alias("most_repositories"))
    out = found.join(judged, "row", "left")
    every = F.when(F.size("added") > 0, F.concat("base", "added")).otherwise(F.col("base"))
    none = F.lit(0).cast("long")
    return out.select("doc_id", *(f"n_{kind}" for kind, *_ in PATTERNS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(every).alias("spans"),
                      F.coalesce("n_live", none).alias("n_live"), F.coalesce("n_examples", none).alias("n_examples"), F.coalesce("most_repositories", none).alias("most_repositories"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all ``documents``: each document is a repository, each source an owner."""
    return secret_spans(table(spark, tables_dir, "documents"), "doc_id", "source")
