"""Find documents whose sets of word shingles are nearly the same, and group what is linked.

The result is exact: two documents are linked if the Jaccard similarity of their sets reaches a given
percentage, and no link between different sets is missed.

1. Documents with equal sets are one from here on.
2. Each set is cut into segments by ranges of its hashes, more of them than two linked sets can differ in.
   Linked sets thus have an equal segment.  Sets that share one form a family around the smallest of them.
3. Most links are those to the centre of a family, which are checked first.
4. The rest of a family is compared in groups of bounded size.  A group's token matrix holds the union of
   its tokens with the members that have each.  A set is compared with the members only if enough of it
   lies in that union.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.batches import map_batches
from trendhouse.llm.components import components
from trendhouse.llm.words import hash_runs, hash_words, mix
from trendhouse.operators.joins import bounded_broadcast
from trendhouse.operators.materialize import discard, materialize

SHINGLE_WORDS, PERCENT = 5, 80
#: Documents of a group whose token matrix is made at once.
GROUP_SIZE = 256
#: So many ids are sent to the texts, in some 100 MB of memory; for more of them, all texts are shuffled.
SENT_IDS = 2_000_000
#: Members of families that are compared in one turn, as long as there are no more turns than this.
TURN_MEMBERS, MOST_TURNS = 200_000, 8
#: Sets whose sizes differ by less than this factor are cut alike.
_SIZE_STEP = 1.4


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of all words if there are fewer."""
    hashes = hash_words((text or "").encode().lower())
    if 0 < len(hashes) < words:
        return hash_runs(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(hash_runs(hashes, words))


def linked(common: np.ndarray | int, one: np.ndarray | int, other: np.ndarray | int, percent: int):
    """Whether sets of these sizes with so many common shingles are similar enough."""
    return 100 * common >= percent * (one + other - common)


def segments(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's segments, such that linked sets have one in common.

    Sets of sizes a and b differ in at most (100 - p) / (100 + p) * (a + b) tokens if they are linked.
    One more segment than that leaves an equal one, and a few more make up for empty ones.  The number
    depends on the size class, so a set near the upper end of its class is also cut as the next class is.
    Should nearly all segments of a small set be empty, it gets a segment that all such sets share.
    """
    if not len(tokens):
        return tokens
    found = []
    for size_class in {int(np.log(size) / np.log(_SIZE_STEP) + 1e-9) for size in (len(tokens), len(tokens) * 100 // percent)}:
        largest = _SIZE_STEP ** (size_class + 1)
        differing = int((100 - percent) / (100 + percent) * 2 * largest)
        count = differing + 1 + differing // 10 + (differing > 0)
        part = (tokens >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
        salt = mix(np.array([size_class], np.uint64))
        hashes = np.add.reduceat(mix(tokens ^ salt), starts) + part[starts]
        found.append(hashes if len(hashes) > differing else np.append(hashes, salt))
    return np.concatenate(found)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles`` and two hashes of the whole set."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(text, words) for text in batch.column(1).to_pylist()]
        sums = [(tokens.sum(dtype=np.uint64), mix(tokens).sum(dtype=np.uint64)) for tokens in sets]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, sets), pa.int64()),
             *(pa.array(np.array(column, np.uint64).view(np.int64)) for column in zip(*sums))],
            names=["doc_id", "n_shingles", "sum", "mixed"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, n_shingles long, sum long, mixed long")


def _segments(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``first, segment`` for each segment of each document's set."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        cut = [segments(shingles(text, words), percent).view(np.int64) for text in batch.column(1).to_pylist()]
        firsts = np.repeat(batch.column(0).to_numpy(), [len(found) for found in cut])
        return pa.RecordBatch.from_arrays([pa.array(firsts), pa.array(np.concatenate(cut))], names=["first", "segment"])

    return map_batches(docs.select("doc_id", "text"), run, "first long, segment long")


def _families(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``centre, doc_id`` of documents that share a segment with a smaller one, the smallest that has it."""
    # Segments take more room than texts.  They are made and shuffled once, as both uses are the same plan:
    # a join needs keys that are not null, so that is said here for both.
    parts = _segments(docs, words, percent).where("first IS NOT NULL AND segment IS NOT NULL").repartition("segment")
    centres = parts.groupBy("segment").agg(F.min("first").alias("centre"), F.max("first").alias("last")).where("centre < last")
    return parts.join(centres, "segment").where("centre < first").select("centre", F.col("first").alias("doc_id")).distinct()


def _tokens(docs: DataFrame, words: int) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = [shingles(text, words).tobytes() for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], names=["doc_id", "tokens"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, tokens binary")


def _array(tokens: bytes) -> np.ndarray:
    return np.frombuffer(tokens, np.uint64)


def matrix_links(queries: dict[int, np.ndarray], members: dict[int, np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links of each query to members of a group, leaving out those that its earlier links imply."""
    names = np.array(list(members))
    sizes = np.array([len(tokens) for tokens in members.values()])
    tokens = np.concatenate(list(members.values()))
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], np.repeat(np.arange(len(names)), sizes)[order]
    links, root = [], {name: name for name in (*queries, *members)}

    def top(name: int) -> int:
        while root[name] != name:
            root[name] = name = root[root[name]]
        return name

    for name, query in queries.items():
        starts, ends = np.searchsorted(tokens, query, "left"), np.searchsorted(tokens, query, "right")
        counts = ends - starts
        if 100 * np.count_nonzero(counts) < percent * len(query):  # too little of it is in the union
            continue
        places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owners[places], minlength=len(names))
        for other in names[linked(common, len(query), sizes, percent)].tolist():
            if top(name) != top(other):
                root[top(name)] = top(other)
                links.append((name, other))
    return links


def _family_links(families: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links within families ``centre, doc_id``."""
    def to_centre(batch: pa.RecordBatch) -> pa.RecordBatch:
        near = []
        for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            one, other = _array(one), _array(other)
            near.append(bool(linked(len(np.intersect1d(one, other, assume_unique=True)), len(one), len(other), percent)))
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near)], names=["centre", "doc_id", "near"])

    centres = bounded_broadcast(families.select("centre").distinct(), SENT_IDS)
    central = tokens.select(F.col("doc_id").alias("centre"), F.col("tokens").alias("central")).join(centres, "centre", "left_semi")
    pairs = tokens.join(bounded_broadcast(families, SENT_IDS), "doc_id").join(central, "centre")
    checked = materialize(map_batches(pairs.select("centre", "doc_id", "tokens", "central"), to_centre,
                                      "centre long, doc_id long, near boolean"), "family-checks")

    # Members near the centre are linked already: only the others are queries, in groups 0 to `far`.
    groups = lambda near: F.ceil(F.count_if(F.col("near") == near) / GROUP_SIZE).cast("int")
    sizes = checked.groupBy("centre").agg(groups(False).alias("far"), groups(True).alias("close"),
                                          F.count(F.lit(1)).alias("size")).where("far > 0 AND size > 1")
    salt = F.xxhash64("doc_id")
    own = F.when(F.col("near"), F.col("far") + F.pmod(salt, F.col("close"))).otherwise(F.pmod(salt, F.col("far")))
    placed = checked.join(sizes, "centre").withColumn("own", own.cast("int"))
    # Each group of queries meets itself, later groups of queries, and all groups near the centre.
    partner = F.when(F.col("near"), F.sequence(F.lit(0), F.col("far") - 1)).otherwise(
        F.sequence(F.lit(0), F.col("far") + F.col("close") - 1))
    met = placed.select("centre", "doc_id", "own", F.explode(partner).alias("other")).select(
        "centre", "doc_id", "own", F.least("own", "other").alias("queries"), F.greatest("own", "other").alias("members"))

    def compare(group: pa.Table) -> pa.Table:
        here = group.column("queries")[0].as_py(), group.column("members")[0].as_py()
        sets = {doc_id: (own, _array(tokens)) for doc_id, own, tokens in zip(
            *(group.column(name).to_pylist() for name in ("doc_id", "own", "tokens")))}
        sides = [{doc_id: tokens for doc_id, (own, tokens) in sets.items() if own == side} for side in here]
        links = matrix_links(*sides, percent) if all(sides) else []
        return pa.table([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], names=["one", "other"])

    rest = tokens.join(bounded_broadcast(met, SENT_IDS), "doc_id").groupBy("centre", "queries", "members").applyInArrow(compare, "one long, other long")
    return checked.where("near").select("centre", "doc_id").union(rest)


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, its own included.  Words stand between
    ASCII white space, with A-Z in lower case.  A document without words has an empty set and no link.
    Reads ``doc_id`` and ``text``; other columns are left out.  Different texts need different ids.
    Repeated rows stay, and so do rows without an id, which have no links.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    whole = ["n_shingles", "sum", "mixed"]
    sets = materialize(_sets(docs, words), "shingle-sets")
    filled = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = materialize(filled.groupBy(*whole).agg(F.min("doc_id").alias("first")), "set-classes")
    copies = filled.select("doc_id", *whole).join(classes, whole).where("doc_id > first").select("doc_id").distinct()
    distinct = docs.where("doc_id IS NOT NULL").join(bounded_broadcast(copies, SENT_IDS), "doc_id", "left_anti")
    families = materialize(_families(distinct, words, percent), "families")
    wanted = families.select("doc_id").union(families.select("centre")).distinct()
    # Texts would take another shuffle if there are many ids, so tokens are made first and chosen then.
    tokens = _tokens(docs.where("doc_id IS NOT NULL"), words).join(bounded_broadcast(wanted, SENT_IDS), "doc_id", "left_semi")
    tokens = materialize(tokens.dropDuplicates(["doc_id"]), "tokens")
    # Sets are shuffled for each family they are in.  Many families take turns, so that less is on disk at a time.
    turns = min(MOST_TURNS, 1 + families.count() // TURN_MEMBERS)
    turn = F.pmod(F.xxhash64("centre"), F.lit(turns))
    links = [materialize(_family_links(families.where(turn == now), tokens, percent), "family-links") for now in range(turns)]
    groups = components(reduce(DataFrame.union, links))
    discard(families, tokens, *links)
    component = F.coalesce("component", "first", "doc_id")
    return (sets.select("doc_id", *whole).join(classes, whole, "left")
            .join(groups, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id")))
