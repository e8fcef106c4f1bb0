"""Token alignment on small texts made up for the test, against a version that goes through all pairs."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trendhouse.llm.token_alignment import ByteTokenizer, align_tokens, score_links
from trendhouse.operators.materialize import materialize

TEXTS = ["The quick brown fox", "the quick  brown\nfox jumps", None, "", " ", "tab\there", "Überraschung! naïve café 漢字 😀😀",
         "<|endoftext|> is plain <0x41> text </s>", "▁ is no space", "The quick brown fox", "a" * 3000, "x" + " " * 5000 + "y",
         "1234567 8.90", "ab" * 40_000, "it's we'll don't", " 　wide", "é combining", "null \0 byte"]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def by_all_pairs(rows, vocabulary, model):
    """Expected rows, with each token's bytes taken from its written form."""
    one, other = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
    one.encode_special_tokens = True
    letters = ByteTokenizer(vocabulary).tokens.to_pylist()
    links, groups = {}, {}
    for key, text in rows:
        a = one.encode(f" {text or ''}", add_special_tokens=False).ids
        b = other.encode(text or "")
        parts_a = [letters[i] for i in a]
        parts_b = [bytes([int(p[3:-1], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [other.id_to_piece(i)]]
        if not text or {b"".join(parts_a), b"".join(parts_b)} != {f" {text}".encode()}:
            links[key], groups[key] = [], []
            continue
        found, here, at = [], ([], []), [0, 0]
        sides = [list(zip(a, parts_a)), list(zip(b, parts_b))]
        while sides[0] or sides[1]:
            side = 0 if at[0] <= at[1] else 1
            i, part = sides[side].pop(0)
            here[side].append(i)
            at[side] += len(part)
            if at[0] == at[1]:
                found.append(here)
                here = ([], [])
        groups[key], links[key] = found, Counter((i, j) for some_a, some_b in found for i in some_a for j in some_b)
    counts = Counter(pair for some in links.values() for pair in some)
    best = defaultdict(int)
    for (i, _), count in counts.items():
        best[i] = max(best[i], count)
    for key, _ in rows:
        some = Counter(links[key])
        yield (key, sum(len(g[0]) for g in groups[key]), sum(len(g[1]) for g in groups[key]), len(groups[key]), some.total(),
               ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[key]),
               sum(n for pair, n in some.items() if counts[pair] == best[pair[0]]), sum(n * counts[pair] for pair, n in some.items()))


def test_alignment_equals_that_by_all_pairs(spark, files):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], "doc_id long, text string, block int, pairs string").repartition(3)
    found = sorted(map(tuple, score_links(materialize(align_tokens(docs, *files))).collect()))
    expected = sorted(by_all_pairs(rows, *files))
    assert [row[0] for row in found] == [row[0] for row in expected]
    for one, other in zip(found, expected):
        assert one == other, TEXTS[one[0]]
    assert {row[0] for row in found if not row[1]} >= {2, 3, 8} and found[0][1] > 0


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(materialize(align_tokens(docs, *files))).isEmpty()


def test_long_texts(spark, files):
    """A million characters without or with only white space."""
    docs = spark.createDataFrame([(1, " " * 1_000_000), (2, "a" * 1_000_000), (None, "漢字" * 200_000)], "doc_id long, text string")
    found = {row.doc_id: row for row in align_tokens(docs, *files).drop("groups", "pairs", "uses").collect()}
    assert found[2].n_a == 250_001 and found[None].n_groups > 0 and found[1].n_a > 0
