"""Keep one occurrence of each line of a corpus, with small differences between lines overlooked.

Lines are compared as lower-case words, without digits and punctuation.  Equal lines fall together by
their hash.  Other lines are linked if at most a fifth of the words has to be edited.  The earliest line
of each group stays.

A SimHash of a whole line is of no use here: with a fifth of the words changed, 13 of its 64 bits flip, so
that no block of bits stays as it was.  Each line is therefore cut into parts of two neighbouring words,
and each part gets a SimHash.  An edit reaches two parts at most, so that similar lines share one of their
first parts, in any order that is the same for all lines, if they use one more than the edits can reach.
Parts with long words come first, as these are rare.

Lines with an equal part are compared in two steps.  The first compares all lines of a part with one of
them, which finds large families without comparing all their members.  The second compares all lines of
a part that are not in one group by then, so that no similar pair is left in two groups.  Its work grows with the
square of the unrelated lines that share a part.

All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.components import components
from trendhouse.operators.materialize import discard, materialize

SIMILARITY = 0.8
#: Word hashes have this many bits; the length of the word stands above them.
_HASH_BITS = 57
_HASH = (1 << _HASH_BITS) - 1
#: Decides the bits in which the hashes of two words differ.
_TIES = 0x0169_5A3C_C3A5_96B4
#: Keeps rounding errors from taking an edit away.
_TINY = 1e-9


def word_hashes(line: Column) -> Column:
    """A hash for each lower-case word of a line, longer words higher; whatever is no letter stands between words."""
    def code(word: Column) -> Column:
        length = F.shiftleft(F.least(F.length(word), F.lit(31)).cast("long"), _HASH_BITS)
        return F.xxhash64(word).bitwiseAND(F.lit(_HASH)).bitwiseOR(length)

    return F.array_remove(F.transform(F.split(F.lower(line), r"\P{L}+"), code), code(F.lit("")))


def _parts(hashes: Column) -> Column:
    """The SimHash of each two neighbouring words, with the sum of their lengths above it.

    Where the bits of two words differ, those of ``_TIES`` decide.
    """
    def simhash(first: Column, place: Column) -> Column:
        second = F.get(hashes, place + 1)
        both = first.bitwiseAND(second).bitwiseAND(F.lit(_HASH)).bitwiseOR(first.bitwiseOR(second).bitwiseAND(F.lit(_TIES)))
        return both + first.bitwiseAND(F.lit(31 << _HASH_BITS)) + second.bitwiseAND(F.lit(31 << _HASH_BITS))

    return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0))), simhash)


def _print(hashes: Column, half: int) -> Column:
    """Half of 128 bits, of which each word turns one: an edit changes two of them at most."""
    own = F.filter(hashes, lambda word: word.bitwiseAND(F.lit(64)) == half * 64)
    return F.aggregate(own, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))))


def _lines(docs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, place, line, words, print, print2, parts`` of each line; ``line`` is the hash of its words."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "text"))
    hashed = lines.select("doc_id", "place", word_hashes(F.col("text")).alias("hashes"))
    hashes, words = F.col("hashes"), F.size("hashes")
    # A fifth of the words can be edited, and each edit reaches two parts: one part more is sure to be shared.
    enough = F.floor(words * (2 * (1 - similarity)) + _TINY).cast("int") + 1
    parts = F.slice(F.sort_array(F.array_distinct(_parts(hashes)), asc=False), F.lit(1), enough)
    return hashed.select("doc_id", "place", F.xxhash64("hashes").alias("line"), words.alias("words"),
                         _print(hashes, 0).alias("print"), _print(hashes, 1).alias("print2"), parts.alias("parts"))


def _codes(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``line, code``: one character for each word, so that edits of words can be counted."""
    wanted = places.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.place", "line")).alias("wanted"))
    found = docs.join(wanted, "doc_id").select(F.split("text", "\n").alias("lines"), "wanted").select(
        F.explode(F.transform("wanted", lambda one: F.struct(one.line.alias("line"), F.get("lines", one.place).alias("text")))).alias("one"))
    # 16-bit characters from 0x1000 on, below those that only stand in pairs.
    digits = F.transform(word_hashes(F.col("one.text")), lambda word: F.hex(F.pmod(word, F.lit(0xC800)) + 0x1000))
    return found.select("one.line", F.decode(F.unhex(F.array_join(digits, "")), "UTF-16BE").alias("code"))


def _edits(longest: Column, similarity: float) -> Column:
    return F.floor((1 - similarity) * longest + _TINY).cast("int")


def _shared_parts(lines: DataFrame) -> DataFrame:
    """``part, line, first`` of the parts that several lines have; ``first`` is the line with the lowest hash."""
    # Both uses of the parts need lines that are not null; said here, they are the same plan and dealt out once.
    parts = lines.where("size(parts) > 0 AND line IS NOT NULL").select("line", F.explode("parts").alias("part")).repartition("part")
    ends = parts.groupBy("part").agg(F.min("line").alias("first"), F.max("line").alias("last")).where("first < last")
    return parts.join(ends.select("part", "first"), "part")


def _may_be_similar(similarity: float) -> Column:
    """If the lengths and prints of ``line`` and ``other`` allow them to be similar."""
    longest, shortest = F.greatest("words", "other_words"), F.least("words", "other_words")
    edits = _edits(longest, similarity)
    changed = sum(F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in ("print", "print2"))
    return (longest - shortest <= edits) & (changed <= 2 * edits)


def _others(lines: DataFrame) -> DataFrame:
    """The same rows under the names that the other line of a pair has."""
    return lines.withColumnsRenamed({"line": "other", "words": "other_words", "print": "other_print", "print2": "other_print2", "group": "other_group"})


def _pairs_with_first(shared: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``line, other``: each line with the first line of each of its parts."""
    facts = lines.select("line", "words", "print", "print2")
    pairs = shared.where("line <> first").select("line", F.col("first").alias("other")).distinct()
    return pairs.join(facts, "line").join(_others(facts), "other").where(_may_be_similar(similarity)).select("line", "other")


def _grouped_parts(shared: DataFrame, lines: DataFrame, groups: DataFrame) -> DataFrame:
    """``part, line, words, print, print2, group`` of lines that have not been compared with all others of the part."""
    facts = lines.select("line", "words", "print", "print2").join(groups, F.col("line") == F.col("node"), "left").select(
        "line", "words", "print", "print2", F.coalesce("component", "line").alias("group"))
    return shared.where("line <> first").join(facts, "line").select("part", "line", "words", "print", "print2", "group")


def _pairs_between_groups(rows: DataFrame, similarity: float) -> DataFrame:
    """``line, other``: all lines with an equal part that are not in one group yet."""
    mixed = rows.groupBy("part").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = rows.join(mixed.select("part"), "part", "left_semi")
    apart = (F.col("line") < F.col("other")) & (F.col("group") != F.col("other_group"))
    return left.join(_others(left), "part").where(apart & _may_be_similar(similarity)).select("line", "other").distinct()


def _similar(docs: DataFrame, pairs: DataFrame, firsts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``line, other`` that are similar."""
    compared = pairs.select("line").union(pairs.select("other")).distinct()
    codes = materialize(_codes(docs, firsts.join(compared, "line")), "line-codes")
    texts = pairs.join(codes, "line").join(codes.select(F.col("line").alias("other"), F.col("code").alias("other_code")), "other")
    edits = _edits(F.greatest(F.length("code"), F.length("other_code")), similarity)
    near = F.call_function("levenshtein", F.col("code"), F.col("other_code"), edits) >= 0
    links = materialize(texts.where(near).select("line", "other"), "similar-lines")
    discard(codes)
    return links


def _groups(docs: DataFrame, lines: DataFrame, firsts: DataFrame, similarity: float) -> DataFrame:
    """``node, component`` of the hashes of lines that are similar to others."""
    shared = materialize(_shared_parts(lines), "shared-parts")
    pairs = materialize(_pairs_with_first(shared, lines, similarity), "line-pairs")
    links = _similar(docs, pairs, firsts, similarity)
    rows = materialize(_grouped_parts(shared, lines, components(links)), "grouped-parts")
    discard(shared, pairs)
    rest = materialize(_pairs_between_groups(rows, similarity), "line-pairs")
    discard(rows)
    more = _similar(docs, rest, firsts, similarity)
    discard(rest)
    groups = components(links.union(more))
    discard(links, more)
    return groups


def deduplicate_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the first of equal or similar lines left in ``text``; other columns and rows stay.

    First is what has the lowest ``doc_id``, then the lowest place in the text.  Lines without letters
    stay.  So do null and empty texts, and all lines of rows without an id.  Rows that share an id count
    as one document.  A text may lose all its lines and become empty.  ``similarity`` has to be above two
    thirds, as lines that are less alike need not share two neighbouring words.
    """
    if similarity <= 2 / 3:
        raise ValueError(f"similarity has to be above two thirds, not {similarity}")
    texts = docs.select("doc_id", "text")
    cut = materialize(_lines(texts, similarity), "cut-lines")
    lines = materialize(cut.where("words > 0").select("doc_id", "place", "line"), "lines")
    firsts = materialize(lines.groupBy("line").agg(F.min(F.struct("doc_id", "place")).alias("at")), "first-lines")
    places = firsts.select("at.doc_id", "at.place")
    once = materialize(cut.join(places, ["doc_id", "place"], "left_semi").select("line", "words", "print", "print2", "parts"), "lines-once")
    discard(cut)
    groups = _groups(texts, once, firsts, similarity)
    discard(once)
    named = firsts.join(groups, F.col("line") == F.col("node"), "left").select("line", "at", F.coalesce("component", "line").alias("group"))
    kept = named.groupBy("group").agg(F.min("at").alias("first"))
    later = lines.select("doc_id", "place", "line").join(named.select("line", "group").join(kept, "group"), "line").where(
        F.struct("doc_id", "place") != F.col("first"))
    gone = later.groupBy(F.col("doc_id").alias("gone_from")).agg(F.collect_set("place").alias("gone"))
    whole = docs.select(F.struct("*").alias("doc"))
    left = F.filter(F.split("doc.text", "\n"), lambda line, place: ~F.array_contains("gone", place))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    return whole.join(gone, F.col("doc.doc_id") == F.col("gone_from"), "left").select(
        *(text.alias(name) if name == "text" else F.col("doc").getField(name).alias(name) for name in docs.columns))
