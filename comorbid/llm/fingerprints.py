"""SimHash fingerprints of documents, and the search for near ones.

Terms are pairs of adjacent words.  Each term's 64-bit hash votes on the bits of the
fingerprint, for a set bit and against a clear one, with a weight that grows with the length of
the pair, since long words say more about a text than short ones.  Documents that share many
terms get fingerprints that differ in few bits (Charikar, 2002).

The votes of bits j and j + 32 are summed in the two halves of one long integer, so 32 sums
count all 64 bits and partial aggregation leaves one small row per document to shuffle.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comorbid.llm.common import stored, words_of

BITS = 64
_LANES = (1 << 32) + 1
#: Longest pair, in characters, that adds weight.
_HEAVIEST = 16
#: Documents are put in order in this number of buckets, squared.
ORDER_WIDTH = 64
#: Most tables of permuted fingerprints.
MAX_TABLES = 128
#: Documents whose id is a multiple of this look for near fingerprints, within so many bits.
SEARCH_EVERY, SEARCH_RADIUS = 100, 3


def _terms(words: Column) -> Column:
    """``(h, w)``: hash and weight of each pair of adjacent words; a lone word is a term itself."""
    n = F.greatest(F.size(words) - 1, F.lit(1))
    pairs = F.arrays_zip(F.slice(words, F.lit(1), n).alias("x"), F.slice(words, F.lit(2), n).alias("y"))
    return F.transform(pairs, lambda p: F.struct(
        F.xxhash64(p["x"], p["y"]).alias("h"),
        F.least(F.lit(_HEAVIEST), F.length(p["x"]) + F.coalesce(F.length(p["y"]), F.lit(0))).alias("w")))


def fingerprint(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fp``, a signed 64-bit integer, for each row; ``keys`` must tell rows apart.

    A text without words, or null, gets fingerprint zero.
    """
    worded = texts.select(*keys, words_of(F.col("text")).alias("words"))
    votes = worded.select(*keys, F.inline_outer(_terms(F.col("words"))))
    sums = [F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(_LANES)) * F.col("w")).alias(f"s{j}")
            for j in range(32)]
    summed = votes.groupBy(*keys).agg(F.sum("w").alias("total"), *sums)

    def bit(j: int) -> Column:
        both = F.col(f"s{j % 32}")
        half = both.bitwiseAND(F.lit((1 << 32) - 1)) if j < 32 else F.shiftrightunsigned(both, 32)
        return F.when(2 * half > F.col("total"), F.lit(1 << j if j < 63 else -(1 << 63))).otherwise(F.lit(0))

    return summed.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(BITS))).cast("long").alias("fp"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_hex(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def block_masks(distance: int, prints: int) -> list[int]:
    """Bits to compare so that any two values within ``distance`` bits agree on one of the masks at least.

    The bits are cut into blocks.  As differences spoil ``distance`` blocks at most, the others agree,
    two or more.  The more ``prints`` there are, the more blocks, so that masks stay selective.
    """
    blocks = distance + 2
    while 1 << BITS * (blocks - distance) // blocks < prints and comb(blocks + 1, distance) <= MAX_TABLES:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept) for kept in combinations(range(blocks), blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """``(query, fp)``: all values in ``prints.fp`` within ``radius`` bits of a value in ``queries.fp``.

    There is a table for each of ``block_masks``, in which its bits lead the permuted fingerprint and
    form its key (Manku et al., 2007).  Distinct values are compared; nulls match nothing.
    """
    leads = block_masks(radius, prints.count())

    def tables(df: DataFrame, name: str) -> DataFrame:
        lead = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m).cast("long")))
                         for i, m in enumerate(leads)])
        return df.select("fp").where("fp is not null").distinct().select(F.col("fp").alias(name), F.explode(lead).alias("lead"))

    return (tables(queries, "query").join(tables(prints, "fp"), "lead")
            .where(F.bit_count(F.col("query").bitwiseXOR(F.col("fp"))) <= radius)
            .select("query", "fp").distinct())


def with_near(prints: DataFrame) -> DataFrame:
    """``prints`` (``doc_id``, ``fp``, ...) with ``near``: all fingerprints near the row's own, in hexadecimal.

    It includes the row's own and is null for documents that do not search.
    """
    searches = F.coalesce(F.col("doc_id") % SEARCH_EVERY == 0, F.lit(False))
    searching = prints.where(searches)
    found = within_radius(searching, prints, SEARCH_RADIUS).groupBy("query").agg(F.sort_array(F.collect_list(as_hex(F.col("fp")))).alias("near"))
    # Only rows that search are joined, or else the others would share one key.
    return (searching.join(found.withColumnRenamed("query", "fp"), "fp").select(*prints.columns, "near")
            .union(prints.where(~searches).withColumn("near", F.lit(None).cast("array<string>"))))


def _bucket(documents: DataFrame) -> Column:
    """Number of a row's bucket: up to ``ORDER_WIDTH`` squared ranges of ``doc_id`` that hold about as many rows each."""
    n = ORDER_WIDTH ** 2
    cuts = documents.agg(F.percentile_approx("doc_id", [i / n for i in range(n)], 4 * n)).first()[0] or [0]
    rows = [cuts[i:i + ORDER_WIDTH] for i in range(0, len(cuts), ORDER_WIDTH)]
    table = F.expr(f"array({', '.join(f'array({str(row)[1:-1]})' for row in rows)})").cast("array<array<bigint>>")

    def reached(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda least: least <= F.col("doc_id")))

    row = F.greatest(reached(F.transform(table, lambda bounds: bounds[0])), F.lit(1))
    # Never null, and Spark must know it: see with_next.
    return F.coalesce(F.when(F.col("doc_id").isNotNull(), row * (ORDER_WIDTH + 1) + reached(F.element_at(table, row))), F.lit(-1))


def with_next(documents: DataFrame) -> DataFrame:
    """``(bucket, rank, doc_id, text, next_bucket, next_rank, next_text)``: each row and its successor.

    Rows are in ascending order of ``doc_id``, an integer, nulls first and equal ids by text; the
    last row's successor is the first.  ``bucket`` and ``rank`` tell rows apart.  Texts are
    shuffled once, to buckets of neighbouring ids; only rows at the edge of a bucket look for
    their successor elsewhere.  Both kinds of rows share that shuffle as long as the join of the
    edges needs no filter for null buckets below it.
    """
    bucket = _bucket(documents)
    docs = documents.select(bucket.alias("bucket"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("bucket").orderBy("doc_id", "text")
    ranked = docs.withColumns({"rank": F.row_number().over(order), "next_text": F.lead("text").over(order)})

    everything = Window.orderBy("bucket")  # a row for each bucket, so a few thousand
    follow = docs.select("bucket").distinct().select(
        "bucket", F.coalesce(F.lead("bucket").over(everything), F.first("bucket").over(everything)).alias("next_bucket"))

    inner = ranked.where("next_text is not null").select(
        "bucket", "rank", "doc_id", "text", F.col("bucket").alias("next_bucket"), (F.col("rank") + 1).alias("next_rank"), "next_text")
    heads = ranked.where("rank = 1").select(F.col("bucket").alias("next_bucket"), F.col("text").alias("next_text"))
    last = (ranked.where("next_text is null").drop("next_text").join(follow, "bucket").join(heads, "next_bucket")
            .select("bucket", "rank", "doc_id", "text", "next_bucket", F.lit(1).alias("next_rank"), "next_text"))
    return inner.union(last)


def edit_sensitivity(documents: DataFrame) -> DataFrame:
    """How fingerprints react when half of a document is replaced.

    The last half of each text gives way to the beginning of the next document, by ``doc_id``.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``
    (hexadecimal) and the likeness of the fingerprint to the edited text's and to the next
    document's.  A good fingerprint keeps the first well above the second.  ``near`` lists the
fingerprints near that of a document that searches (``with_near``).  Null texts count as
    empty; every row gets a result, repeated ones too; a lone document follows itself.
    """
    rows = with_next(documents)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    texts = rows.select("bucket", "rank", "doc_id", "next_bucket", "next_rank", F.length("text").cast("long").alias("n_chars"),
                        "text", edited.alias("edited"))
    keys = ["bucket", "rank", "doc_id", "next_bucket", "next_rank", "n_chars", "sha", "edit"]
    both = texts.select(*keys[:6], F.sha2("edited", 256).alias("sha"),
                        F.posexplode(F.array("text", "edited")).alias("edit", "text"))
    prints = fingerprint(both, keys).groupBy(*keys[:7]).agg(
        F.max(F.when(F.col("edit") == 0, F.col("fp"))).alias("fp"),
        F.max(F.when(F.col("edit") == 1, F.col("fp"))).alias("edited_fp"))
    prints = stored(prints, "fingerprints")
    following = prints.select(F.col("bucket").alias("next_bucket"), F.col("rank").alias("next_rank"),
                              F.col("fp").alias("next_fp"))
    return with_near(prints).join(following, ["next_bucket", "next_rank"]).select(
        "doc_id", "n_chars", F.col("sha").alias("edited_sha256"),
        as_hex(F.col("fp")).alias("fingerprint"), as_hex(F.col("edited_fp")).alias("edited_fingerprint"),
        likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        likeness(F.col("fp"), F.col("next_fp")).alias("near_next"), "near")
