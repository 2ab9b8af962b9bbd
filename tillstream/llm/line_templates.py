"""Removal of lines whose template recurs across documents, such as licence notes, menus and shared passages.

A line's way through the template tree has a fixed depth: its number of words, then its first ``DEPTH`` words.  Words with a
digit are variable fields, unless too few words would stay fixed; lines of numbers so stand for themselves.  The leaves hold
templates of two sorts:

- a line as it is, but for its variable fields;
- lines of a leaf that share a block of further words with a reference line, and most places with it.  There are more
  blocks than a template may have variable words, so any two lines of a template share a block, whatever else is in the leaf.

A template recurs if it is found in ``documents`` documents that are not copies of each other; for a line of ``LONG`` words
two are enough, as so many words don't meet by chance.  Two documents are copies if two fifths of what they hold beside the
line are the same, judged by their pairs of neighbouring words, or a sample of them in texts of over ``WHOLE`` characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillstream.llm.tables import kept, small_side, table

DEPTH = 3
#: A line with variable fields needs so many fixed words, and half of its words.
LEAST_FIXED = 2
#: A template with variable words needs so many places, and this share of them equal.
LEAST_PLACES, EQUAL = 6, 0.8
LONG = 10
#: Texts of up to this many characters are compared by all their word pairs; with each doubling, half as many are sampled.
WHOLE = 1000
_FIELD = "<*>"


def _form(line: Column) -> Column:
    """A trimmed line, with words that hold a digit made a variable field if enough other words are left."""
    masked = F.regexp_replace(line, "[^ 0-9]*+[0-9][^ ]*", _FIELD)
    fields = (F.length(masked) - F.length(F.replace(masked, F.lit(_FIELD), F.lit("")))) / len(_FIELD)
    words = F.length(masked) - F.length(F.replace(masked, F.lit(" "), F.lit(""))) + 1
    return F.when(line.rlike("[0-9]"), F.when(words - fields >= F.greatest(F.lit(LEAST_FIXED), fields), masked).otherwise(line)).otherwise(line)


def _split_lines(text: DataFrame) -> DataFrame:
    """Each line that isn't blank: its template, its length and its words as 16-bit hashes.

    So few bits do, since lines are compared by many of their words.
    """
    lines = text.select("text_id", F.length("text").alias("size"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.withColumn("line", F.trim("line")).filter("line <> ''").withColumn("own", F.length("line")).withColumn("line", _form(F.col("line")))
    lines = lines.select("text_id", "size", "own", F.xxhash64("line").alias("template"), F.transform(F.split("line", " "), lambda w: F.hash(w).bitwiseAND(0xFFFF)).alias("words"))
    return lines.withColumn("places", F.size("words"))


def _variable_templates(seen: DataFrame) -> DataFrame:
    """Templates with variable words (key), and the lines that fit them (template)."""
    long_enough = seen.filter(F.col("places") >= LEAST_PLACES).withColumn("leaf", F.xxhash64("places", F.slice("words", 1, DEPTH)))
    leaves = long_enough.groupBy("leaf").agg((F.min("template") < F.max("template")).alias("several")).filter("several").select("leaf")
    words = kept(long_enough.join(small_side(kept(leaves, "leaves")), "leaf", "left_semi").select("template", "leaf", "places", "words").dropDuplicates(["template"]), "words")

    blocks = (F.col("places") - F.ceil(F.col("places") * EQUAL) + 1).cast("int")
    cut = words.withColumn("blocks", blocks).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    size = F.floor((F.col("places") - DEPTH) / F.col("blocks")).cast("int")
    own = F.slice("words", DEPTH + 1 + F.col("block") * size, F.when(F.col("block") < F.col("blocks") - 1, size).otherwise(F.col("places")))
    cut = kept(cut.select(F.xxhash64("leaf", "block", own).alias("key"), "template"), "blocks")
    groups = cut.groupBy("key").agg(F.count("*").alias("lines"), F.min("template").alias("first"), F.max("template").alias("last"), F.sum(F.hash("template")).alias("sum"))
    # Lines that share several blocks are one group.
    groups = groups.filter("lines > 1").groupBy("lines", "first", "last", "sum").agg(F.min("key").alias("key")).select("key", "first")
    references = words.select(F.col("template").alias("first"), F.col("words").alias("reference"))
    members = kept(cut.join(kept(groups, "groups"), "key"), "members").join(words.select("template", "words"), "template").join(references, "first")
    differing = F.size(F.filter(F.zip_with("words", "reference", lambda one, other: one != other), lambda differs: differs))
    return members.filter(differing <= F.size("words") * (1 - EQUAL)).select("key", "template")


def _surroundings(seen: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each text and wanted line in it: the sampled word pairs that the text holds beside the line."""
    marked = seen.join(small_side(wanted.withColumn("wanted", F.lit(True))), "template", "left")
    # A power of two; pairs sampled at a lower rate are sampled at all higher ones.
    rate = F.pow(F.lit(2.0), F.greatest(F.ceil(F.log2(F.col("size") / WHOLE)), F.lit(0))).cast("int")
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda one, following: F.hash(one, following))
    marked = marked.withColumn("rate", rate).withColumn("pairs", F.when(F.col("rate") == 1, pairs).otherwise(F.filter(pairs, lambda pair: pair.bitwiseAND(F.col("rate") - 1) == 0)))
    # Sets, so that many copies of one text don't add up.
    texts = marked.groupBy("text_id", "size", "rate").agg(F.collect_set(F.struct("template", "places", "own", "wanted", "pairs")).alias("lines"))
    asked = texts.withColumn("asked", F.filter("lines", lambda line: line["wanted"].isNotNull())).filter("size(asked) > 0")
    each = asked.select("text_id", "size", "rate", F.flatten("lines.pairs").alias("sample"), F.explode("asked").alias("line"))
    return each.select("text_id", "rate", "line.template", "line.places", "line.own", (F.col("size") - F.col("line.own")).alias("others"), F.array_except("sample", "line.pairs").alias("pairs"))


def _copies() -> Column:
    """Whether a text is a copy of the one in ``first``, judged by what they hold beside a line of both."""
    rate = F.greatest("rate", "first.rate")
    one, other = (F.when(own == rate, F.col(pairs)).otherwise(F.filter(pairs, lambda pair: pair.bitwiseAND(rate - 1) == 0))
                  for own, pairs in ((F.col("rate"), "pairs"), (F.col("first.rate"), "first.pairs")))
    both, least = F.size(F.array_intersect(one, other)), F.least(F.size(one), F.size(other))
    # With next to nothing beside the line, they are copies unless the other one has more than the line.
    bare = (least < 4) & (F.greatest("others", "first.others") <= F.col("own"))
    return (F.col("text_id") == F.col("first.text_id")) | ((both > 0) & (both * 5 >= least * 2)) | bare


def _recurring(found: DataFrame, documents: int) -> DataFrame:
    """The keys that are found in enough documents of which none is a copy of another."""
    out = None
    for others in range(1, documents):
        # Written first, so that Spark can deal out the rows of a key that many documents have.
        first = kept(found.groupBy("key").agg(F.min(F.struct("text_id", "others", "rate", "pairs")).alias("first")), "first")
        found = kept(found.join(first, "key").filter(~_copies()).drop("first"), "unlike")
        enough = found if others == documents - 1 else found.filter(F.col("places") >= LONG) if others == 1 else None
        if enough is not None:
            out = enough.select("key") if out is None else out.union(enough.select("key"))
        found = found.filter(F.col("places") < LONG)
    return out.distinct()


def without_recurring_lines(docs: DataFrame, documents: int = 3) -> DataFrame:
    """Returns every row and column of ``docs`` (text, ...), with the lines of recurring templates gone from text.

    ``n_chars``, if there is such a column, is set to the new length.  Null and empty texts stay as they are, and so
    do empty lines and a text without recurring lines.  Repeated rows are all kept.
    """
    text = docs.filter("text <> ''").select(F.xxhash64("text").alias("text_id"), "text")
    seen = kept(_split_lines(text), "lines")
    repeated = seen.groupBy("template").agg((F.min("text_id") < F.max("text_id")).alias("repeated")).filter("repeated")
    fitting = kept(repeated.select(F.col("template").alias("key"), "template").union(_variable_templates(seen)), "fitting")
    around = kept(_surroundings(seen, kept(fitting.select("template").distinct(), "candidates")), "surroundings")
    recurring = kept(_recurring(kept(around.join(fitting, "template"), "found"), documents), "recurring-keys")
    recurring = kept(fitting.join(small_side(recurring), "key", "left_semi").select("template").distinct(), "recurring")

    gone = seen.select("text_id", "template").join(small_side(recurring), "template", "left_semi").groupBy("text_id").agg(F.collect_set("template").alias("gone"))
    gone = kept(gone.withColumnRenamed("text_id", "__text_id").withColumnRenamed("gone", "__gone"), "gone").hint("shuffle_hash")
    joined = docs.join(gone, (F.xxhash64("text") == F.col("__text_id")) & (F.col("text") != ""), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("__gone", F.xxhash64(_form(F.trim(line))))), "\n")
    out = joined.withColumn("text", F.when(F.col("__gone").isNotNull(), left).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the lines that recur across them."""
    return without_recurring_lines(table(spark, tables_dir, "documents"))
