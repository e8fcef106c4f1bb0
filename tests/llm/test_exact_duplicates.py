"""Equal texts on small rows made up for the test, against a dictionary of texts."""

import hashlib
import re
from collections import defaultdict

import pytest

from trendhouse.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, range string, kept int"


def by_dictionary(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        for number, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), not number, digest


def documents(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)


@pytest.mark.parametrize("ranges", [1, 4, 60])
def test_groups_equal_those_of_a_dictionary(spark, ranges):
    """One text makes up a third of the rows, so that it spans many of the ranges."""
    head = "the same beginning of more than thirty-two characters "
    rows = [(i, "hot  text") for i in range(500, 700)]
    rows += [(i, f"{head}{i % 70}") for i in range(200)] + [(1000 + i, f"text {i}") for i in range(150)]
    rows += [(2000, "a\tb"), (2001, "a \n b"), (2002, "a b "), (2003, "a b"), (2004, None), (2005, ""), (2006, " "),
             (2007, "é漢字😀 " * 50_000), (2008, "é漢字😀 \t" * 50_000), (7, "a b"), (2000, "a b"), (2000, "a b"),
             (None, "a b"), (None, "only without an id"), (None, "only without an id")]
    earlier = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(row) for row in exact_duplicates(documents(spark, rows)).collect()]
    finally:
        for name, value in earlier.items():
            spark.conf.set(name, value)
    assert sorted(found, key=repr) == sorted(by_dictionary(rows), key=repr)


def test_no_documents(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()
