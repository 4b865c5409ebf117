"""Removing lines that repeat an earlier line, or nearly so, with SQL functions only.

Two lines may differ by one edit for each EDIT_CHARS characters. So few edits
leave a stretch in common whose least length is known. Of every window of that
length the substring with the least hash is taken, so that near lines share at
least one of these, at nearly the same place. Lines that do are compared by
their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.llm.tables import stored

#: One edit is allowed for each so many characters of the longer line.
EDIT_CHARS = 25
#: Length of the substrings by which near lines are found.
GRAM = 8
#: Bits that hold a substring's place beside its hash.
PLACE_BITS = 24


def within_edits(a: Column, b: Column, edits: int | Column) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions and changes apart."""
    return F.call_function("levenshtein", a, b, edits if isinstance(edits, Column) else F.lit(edits)) >= 0


def allowed_edits(length: Column) -> Column:
    """How many edits a line may be away from one that is no longer than it."""
    return F.floor(length / EDIT_CHARS).cast("int")


def line_keys(line: Column) -> Column:
    """Structs (key, at) of a line; lines within their allowed edits share a key, ``at`` at most as far apart.

    Keys hold for lines of one level, whose lengths are EDIT_CHARS * unit to
    twice that, and for one part of the line. What lies close to the next level
    or part has keys for both.
    """
    size = F.length(line)

    def keys(letters: Column, unit: Column) -> Column:
        # The edits cut a line of j * EDIT_CHARS characters into j + 1 stretches at most.
        stretch = F.ceil((EDIT_CHARS - 1) * unit / (unit + 1)).cast("int")
        window = stretch - GRAM + 1
        grams = F.transform(F.sequence(F.lit(1), size - GRAM + 1), lambda i: F.shiftleft(
            F.xxhash64(F.slice(letters, i, GRAM)), PLACE_BITS).bitwiseOR(i.cast("long")))
        least = F.transform(F.array(grams), lambda held: F.array_distinct(F.transform(
            F.sequence(F.lit(1), size - stretch + 1), lambda i: F.array_min(F.slice(held, i, window)))))[0]
        # Twice the level's most edits fit many times into a part.
        part = unit * 16

        def placed(gram: Column) -> Column:
            at = gram.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
            own, near = F.floor(at / part), F.floor((at + 2 * unit) / part)
            return F.transform(F.array_distinct(F.array(own, near)), lambda k: F.struct(
                F.xxhash64(unit, k, F.shiftright(gram, PLACE_BITS)).alias("key"), at.alias("at")))

        return F.flatten(F.transform(least, placed))

    def unit_of(length: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), F.length(F.bin(F.floor(length / EDIT_CHARS))) - 1)

    # The longest line that may be near: its length less its allowed edits is at most this one's.
    longest = F.floor(size * EDIT_CHARS / (EDIT_CHARS - 1)).cast("int")
    units = F.array_distinct(F.array(unit_of(size), unit_of(longest)))
    # As the only element of an array, the letters are split once and not for every step.
    return F.flatten(F.transform(F.array(F.split(line, "")), lambda letters: F.flatten(
        F.transform(units, lambda unit: keys(letters, unit)))))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """document and line numbers (``lines``) of what repeats an earlier line; first come doc_id, then place."""
    lines = (documents.select(F.xxhash64("doc_id", "text").alias("document"), "doc_id",
                              F.posexplode(F.split("text", "\n")).alias("no", "line"))
             .where("line != ''").withColumn("id", F.xxhash64("line")))
    # Orders lines by doc_id, then by place; null ids come first.
    place = F.coalesce("doc_id", F.lit(-1 << 62)).cast("decimal(38,0)") * (1 << 31) + F.col("no")
    places = stored(lines.select("document", "no", "id", place.cast("decimal(38,0)").alias("place")), "lines-places")
    firsts = places.groupBy("id").agg(F.min("place").alias("first"), F.count("*").alias("rows"))

    long = lines.where(F.length("line") >= EDIT_CHARS - 1).select("id", "line").distinct()
    keys = stored(long.select("id", F.length("line").alias("size"), F.explode(line_keys(F.col("line"))).alias("k"))
                  .select("k.key", "id", "size", "k.at"), "lines-keys")
    # Most keys belong to one line; they go before the join.
    met = keys.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1").select("key")
    keys = stored(keys.join(met, "key", "left_semi"), "lines-met")
    one, other = (keys.select("key", F.col("id").alias(x), F.col("size").alias(f"size_{x}"),
                              F.col("at").alias(f"at_{x}")) for x in "ab")
    edits = allowed_edits(F.greatest("size_a", "size_b"))
    pairs = (one.join(other, "key").where((F.col("a") < F.col("b")) & (F.abs(F.col("size_a") - F.col("size_b")) <= edits)
                                          & (F.abs(F.col("at_a") - F.col("at_b")) <= edits))
             .select("a", "b").distinct())
    pairs = stored(pairs, "lines-pairs")
    wanted = pairs.select(F.col("a").alias("id")).unionAll(pairs.select("b")).distinct()
    # The wanted lines grow with the input, so they are never sent to every task.
    texts = stored(lines.select("id", "line").join(wanted.hint("merge"), "id", "left_semi").distinct(), "lines-texts")
    one, other = (texts.select(F.col("id").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab")
    edits = allowed_edits(F.greatest(F.length("line_a"), F.length("line_b")))
    near = (pairs.join(one, "a").join(other, "b").where(within_edits(F.col("line_a"), F.col("line_b"), edits))
            .select("a", "b"))
    first_a, first_b = (firsts.select(F.col("id").alias(x), F.col("first").alias(f"first_{x}")) for x in "ab")
    later = (near.join(first_a, "a").join(first_b, "b")
             .select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("id"))
             .distinct().withColumn("later", F.lit(True)))
    # A table of its own, so that the join may split a line with very many places.
    repeated = stored(firsts.join(later, "id", "left").where("rows > 1 or later").drop("rows"), "lines-repeated")
    return (places.join(repeated, "id").where((F.col("place") > F.col("first")) | F.col("later"))
            .groupBy("document").agg(F.sort_array(F.collect_set("no")).alias("lines")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_removed and the text without repeated lines.

    A line goes if an earlier one, in the same document or one with a smaller
    doc_id, is the same but for one edit at most for each EDIT_CHARS characters
    of the longer line; shorter lines must be equal. Empty lines stay.
    The order of two rows with one doc_id goes by line number; equal rows count
    as one document, whose lines are judged once. A null text stays null and
    has no lines.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    gone = F.coalesce("lines", F.array().cast("array<int>"))
    lines = F.split("text", "\n")
    kept = F.when(F.size(gone) == 0, F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(gone, i)), "\n"))
    return texts.join(repeated_lines(documents), "document", "left").select(
        "doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"), kept.alias("text"))
