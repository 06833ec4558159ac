"""Line dedup: lines that fill in the same template in several documents stay in the first one only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.session import checkpoint_root
from farelane.sources.tables import read_table

# Leading words that lead to a leaf of the template tree, after the word count.
DEPTH = 3
# Parts of a line of which one may hold variable fields, and the most words of a part.
PARTS = 4
PART_WORDS = 16
# Shorter lines may recur by chance: each missing word asks for one more document that shares the line.
MIN_WORDS = 8

# Column that holds a document's recurring lines while they are taken out.
RECURRING = "_farelane_recurring_lines"


def line_templates(line: Column) -> Column:
    """The templates that a line fits: their ``keys``, and the ``sharers``, how many documents must have one.

    A line's leaf is its word count and its leading words. Words with digits
    count as variable fields anywhere; besides, two lines of a leaf have a
    template in common when they differ within one of their parts only. A line
    has ``PARTS`` parts, and more where these would exceed ``PART_WORDS`` words.
    A line of fewer than ``MIN_WORDS`` words has one template, with no part
    left open; without any fixed word, that is the line itself. Blank lines
    separate paragraphs and have none.
    """
    plain = F.lower(F.trim(line))
    words = F.split(F.regexp_replace(plain, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "<*>"), r"\s+")

    def templates(entry: Column) -> Column:
        n = F.size(entry)
        start = lambda part: F.floor(n * part / PARTS).cast("int") + 1
        parts = [F.xxhash64(F.slice(entry, start(p), start(p + 1) - start(p))) for p in range(PARTS)]
        leaf = [n, F.slice(entry, 1, DEPTH)]
        long = F.array(*(F.xxhash64(*leaf, F.lit(p), *parts[:p], *parts[p + 1 :]) for p in range(PARTS)))
        # In a longer line, each template combines the hashes of all parts but one.
        count = F.ceil(n / PART_WORDS).cast("int")
        begin = lambda part: F.floor(n * part / count).cast("int") + 1
        numbered = F.transform(F.sequence(F.lit(0), count - 1), lambda p: F.xxhash64(p, F.slice(entry, begin(p), begin(p + 1) - begin(p))))
        every = F.struct(numbered.alias("own"), F.aggregate(numbered, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)).alias("all"))
        but_one = lambda h: F.transform(h["own"], lambda own, p: F.xxhash64(*leaf, p, h["all"].bitwiseXOR(own)))
        longer = F.element_at(F.transform(F.array(every), but_one), 1)
        fixed = F.exists(entry, lambda word: word != "<*>")
        short = F.array(F.when(fixed, F.xxhash64(n, entry)).otherwise(F.xxhash64(n, plain)))
        return F.struct(
            F.greatest(F.lit(2), 2 + MIN_WORDS - n).alias("sharers"),
            F.when(n > PARTS * PART_WORDS, longer)
            .when(n >= MIN_WORDS, long).when(plain.rlike(r"\S"), short).alias("keys"),
        )

    # A one-element array binds the words, so that they are split once.
    return F.element_at(F.transform(F.array(words), templates), 1)


def drop_recurring_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``documents`` without the lines whose template occurs in a document with a smaller id.

    The first document of a template keeps its lines, and lines repeated
    within one document only stay, as do short lines that few documents share.
    All columns are kept and two are added or replaced: ``n_lines`` and ``n_dropped``. A text that loses no line is unchanged; a
    NULL text stays NULL, with no lines. Rows with the same id count as one
    document; rows without an id are kept as they are.

    Only hashes of lines are shuffled to find templates. Minima and counts
    combine before that shuffle and are joined back by key, so a line that a
    third of all documents share is spread over many tasks.
    """
    checkpoint_root(documents.sparkSession)
    lines = F.split(F.col(text_column), "\n")
    keyed = documents.select(F.col(id_column).alias("id"), F.posexplode(lines).alias("line", "content")).where(
        F.col("id").isNotNull()
    )
    # Saved once, as hashes: both uses below would else cut every line into words again.
    hashed = keyed.select("id", "line", line_templates(F.col("content")).alias("templates"))
    filled = hashed.checkpoint().select("id", "line", "templates.sharers", F.explode("templates.keys").alias("template"))
    first = (
        filled.where("sharers = 2")
        .groupBy("template")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    first_of_short = (
        filled.where("sharers > 2")
        .select("template", "sharers", "id")
        .distinct()
        .groupBy("template", "sharers")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("documents"))
        .where("documents >= sharers")
        .select("template", "first_id")
    )
    recurring = (
        filled.join(first.union(first_of_short), "template")
        .where("first_id < id")
        .groupBy(F.col("id").alias(id_column))
        .agg(F.collect_set("line").alias(RECURRING))
    )

    def without_recurring(content: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(content) - 1), RECURRING)
        return F.array_join(F.transform(places, lambda at: F.get(content, at)), "\n")

    # Bound like the words above: the text is cut into lines once, and the work is linear in them.
    kept = F.element_at(F.transform(F.array(lines), without_recurring), 1)
    found = documents.drop("n_lines", "n_dropped").join(recurring, id_column, "left")
    return found.select(
        *(
            F.when(F.col(RECURRING).isNull(), F.col(text_column))
            .otherwise(kept)
            .alias(text_column)
            if name == text_column
            else F.col(name)
            for name in documents.columns
            if name not in ("n_lines", "n_dropped")
        ),
        F.when(F.col(text_column).isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col(RECURRING).isNull(), 0).otherwise(F.size(RECURRING)).alias("n_dropped"),
    )


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier document already has."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(documents)
