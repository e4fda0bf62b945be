"""I-Match fingerprints of texts over random parts of a lexicon, with column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.session import scratch_path

#: Random parts into which the lexicon falls. With so many, a part has few terms of any one
#: text, and an edit leaves most parts of the text as they were.
PARTS = 256

#: Stands in a fingerprint for a part of which the text has no term.
NO_TERMS = "0000"

#: Terms of a lexicon that are sent to the texts as one row, to need little more than their own
#: eight bytes each.
ROW_TERMS = 16

#: A lexicon of up to so many terms (some 400 MB) is sent to the texts; otherwise the terms of
#: all texts are shuffled to it.
SENT_TERMS = 32_000_000


def _terms(text: Column) -> Column:
    """Hashes of the distinct words (runs of letters and digits, in lower case) of a text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""),
                                         lambda w: F.xxhash64(w)))


def fit_lexicon(docs: DataFrame, min_docs: int = 2, max_share: float = 0.1) -> DataFrame:
    """The terms (as hashes) within a band of inverse document frequency over all of ``docs``.

    They occur in at least ``min_docs`` documents and at most ``max_share`` of the different
    ones. Near copies mostly share their terms of the three smallest hashes, and texts that do
    count as one there; so a large group of copies doesn't make its words common ones.
    """
    spark = docs.sparkSession
    terms = _terms(F.col("text"))
    kind = F.xxhash64(F.slice(F.array_sort(terms), 1, 3))
    most = max(docs.select(kind).distinct().count() * max_share, min_docs)

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Read back, its size is known, and a join can send a small table to the texts.
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    counts = stored(docs.select(F.explode(terms).alias("term")).groupBy("term").count()
                    .where(F.col("count") >= min_docs), "term_counts")
    frequent = stored(counts.where(F.col("count") > most).select("term"), "frequent_terms")
    # One struct holds both, or the kind would be worked out anew for each term.
    both = F.transform(F.array(terms), lambda t: F.struct(
        t.alias("terms"), F.xxhash64(F.slice(F.array_sort(t), 1, 3)).alias("kind")))[0]
    common = (docs.select(both.alias("_t"))
              .select(F.col("_t.kind").alias("kind"), F.explode("_t.terms").alias("term"))
              .join(frequent, "term").groupBy("term").agg(F.count_distinct("kind").alias("n"))
              .where(F.col("n") > most))
    return stored(counts.join(common, "term", "left_anti").select("term"), "lexicon")


def lexicon_fingerprints(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a ``fingerprint`` in place of ``text``.

    Each term of the lexicon belongs to one of 256 random parts, by its hash. A fingerprint has
    257 fields of four characters: for each part, a hash of the set of the text's terms in it,
    and at last a hash of all terms of the text, in the lexicon or not. Equal texts have equal
    fingerprints; null and empty texts have that of no terms. A column that is already named
    ``fingerprint`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "fingerprint")]
    # Maps can't be grouping keys; every row is a group of its own, so any of its values will do.
    maps = [f.name for f in docs.schema if "map<" in f.dataType.simpleString()]
    keys = [c for c in others if c not in maps]
    whole = F.transform(F.array(_terms(F.col("text"))), lambda t: F.struct(
        t.alias("terms"), F.xxhash64(F.array_sort(t)).alias("whole")))[0]
    size = lexicon.count()
    rows = F.lit(size // ROW_TERMS + 1)
    known = lexicon.groupBy(F.pmod("term", rows).alias("_slot")).agg(
        F.collect_list("term").alias("_terms")).withColumn("_known", F.lit(True))
    found_in = (F.pmod("_term", rows) == F.col("_slot")) & F.array_contains("_terms", F.col("_term"))
    if size <= SENT_TERMS:
        known = F.broadcast(known)
    else:
        known = lexicon.select(F.col("term").alias("_slot"), F.lit(True).alias("_known"))
        found_in = F.col("_term") == F.col("_slot")
    found = (docs.select(*others, F.monotonically_increasing_id().alias("_row"),
                         whole.alias("_t"))
             .select(*others, "_row", F.col("_t.whole").alias("_whole"),
                     F.explode_outer("_t.terms").alias("_term"))
             .join(known, found_in, "left"))
    # Four fields fill a number, and exclusive or adds a term to its field in any order.
    part = F.pmod("_term", F.lit(PARTS)).cast("int")
    digits = F.xxhash64("_term").bitwiseAND(F.lit(0xFFFF))
    place = F.when(F.col("_known"), F.floor(part / 4).cast("int"))
    bits = F.call_function("shiftleft", digits, (3 - part % 4) * 16)
    numbers = [F.bit_xor(F.when(F.col("_place") == i, F.col("_bits"))).alias(f"_n{i}")
               for i in range(PARTS // 4)]
    fields = [F.lpad(F.hex(F.coalesce(f"_n{i}", F.lit(0))), 16, "0") for i in range(PARTS // 4)]
    return (found.select(*others, "_row", "_whole", place.alias("_place"), bits.alias("_bits"))
            .groupBy(*keys, "_row", "_whole").agg(*numbers, *[F.first(c).alias(c) for c in maps])
            .select(*others, F.lower(F.concat(*fields, F.lpad(F.hex(
                F.col("_whole").bitwiseAND(F.lit(0xFFFF))), 4, "0"))).alias("fingerprint")))


def fingerprint_likeness(a: str, b: str) -> Column:
    """The share of fields in which two fingerprint columns agree, of those that either has."""
    def fields(column: str) -> Column:
        return F.regexp_extract_all(column, F.lit(".{4}"), F.lit(0))

    equal = F.filter(F.zip_with(fields(a), fields(b), lambda x, y: F.when(
        (x != NO_TERMS) | (y != NO_TERMS), x == y)), lambda e: e.isNotNull())
    return F.size(F.filter(equal, lambda e: e)) / F.size(equal)
