"""Each operator on small rows made up for the test, against a brute-force version where there is one."""

import os
import random
from collections import Counter

import pytest
from trendhouse.llm import jobs, similar_documents as similarity
from trendhouse.llm.components import components
from trendhouse.llm.decontamination import drop_contaminated, find_contamination
from trendhouse.llm.fingerprints import entropy_rarity, fingerprint_texts
from trendhouse.llm.language_id import SLACK, identify_language, keep_known_languages, train_language_models
from trendhouse.llm.line_dedup import deduplicate_lines
from trendhouse.llm.packing import best_fit_plan, pack_documents
from trendhouse.llm.pseudonyms import pseudonymize
from trendhouse.llm.repeats import remove_repeats
from trendhouse.llm.similar_documents import similar_documents
from trendhouse.llm.toxicity import score_toxicity, train_toxicity
from trendhouse.llm.url_filter import Rule, UrlTrie, judge_urls, place_of

ODD = [(None, "no id"), (901, None), (902, ""), (903, " \n "), (904, "x"), (905, "é漢字😀 " * 40_000)]


def documents(spark, rows):
    """Documents with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(*row, "kept", 1) for row in rows], "doc_id long, text string, tokens string, row int")


def words(count, seed):
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(count)]


@pytest.fixture(scope="module")
def copies(spark):
    """Texts with exact and near copies and shared passages."""
    base, passage, rows = words(120, 1), words(50, 2), []
    for doc_id in range(60):
        text = words(100, doc_id + 10) if doc_id % 3 else list(base)
        for place in range(doc_id % 7):
            text[place * 13] = f"edit{doc_id}"
        if doc_id % 4 == 1:
            text[30:30] = passage
        rows.append((doc_id, " ".join(text)))
    return [*rows, (60, rows[5][1]), *ODD]


def test_contamination(spark):
    item = " ".join(words(14, 3))
    docs = [(1, "Start, " + item.upper().replace(" ", "--") + " end"), (2, " ".join(words(14, 3)[:9])), (3, "two WORDS here"), *ODD]
    benchmark = spark.createDataFrame([(10, item), (9, "two words"), (8, None), (None, "nothing like it")], "item_id long, text string")
    found = {r.doc_id: r for r in find_contamination(documents(spark, docs), benchmark, automaton_bytes=200).collect()}
    assert len(found) == len(docs)
    assert (found[1].n_words, found[1].n_hit, found[1].item_ids) == (16, 14, ["10"])
    assert docs[0][1][found[1].hits[0].start : found[1].hits[0].end].lower() == item.replace(" ", "--")
    assert found[2].n_hit == 0 and found[3].item_ids == ["9"] and found[901].n_words == 0
    assert 1 not in [r.doc_id for r in drop_contaminated(documents(spark, docs), benchmark).collect()]
    assert find_contamination(documents(spark, docs), benchmark.limit(0)).where("n_hit > 0").isEmpty()


def test_line_dedup(spark):
    line = "the quick brown fox jumps over the lazy dog today"
    docs = [(2, line.replace("jumps", "leaps") + "\nown line"), (1, line + "\n--\n" + line.title() + "!"), *ODD]
    kept = {r.doc_id: r.text for r in deduplicate_lines(documents(spark, docs)).collect()}
    assert kept[1] == line + "\n--" and kept[2] == "own line"
    assert {key: kept[key] for key in (None, 901, 902, 903)} == dict(ODD[:4])


def word_edits(one, other):
    row = list(range(len(other) + 1))
    for n, word in enumerate(one, 1):
        last, row[0] = row[0], n
        for k, against in enumerate(other, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (word != against))
    return row[-1]


def test_line_dedup_misses_no_similar_line(spark):
    rng, lines = random.Random(4), []
    letters_only = lambda count: ["".join(rng.choices("abcdefgh", k=rng.choice((1, 2, 5)))) for _ in range(count)]
    for size in (5, 6, 9, 10, 15, 20, 40, 70, 100):
        for _ in range(4):
            base = letters_only(size)
            lines.append(base)
            for edits in (size // 5, size // 5, size // 5 + 1):
                text = list(base)
                for place in rng.sample(range(size), edits):
                    text[place] = "new" + "".join(rng.choices("xyz", k=9))
                lines.append(text)
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for a, one in enumerate(lines):
        for b in range(a):
            longest = max(len(one), len(lines[b]))
            if abs(len(one) - len(lines[b])) * 5 <= longest and word_edits(one, lines[b]) * 5 <= longest:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    docs = documents(spark, [(n, " ".join(line)) for n, line in enumerate(lines)])
    kept = {r.doc_id for r in deduplicate_lines(docs).where("text <> ''").collect()}
    assert kept == set(group)


def test_line_dedup_finds_inserted_and_deleted_words_and_lines_of_one_template(spark):
    """Also a line of four words with a fifth added, and lines that differ only in a name."""
    rng, lines = random.Random(8), ["one two three four", "one two extra three four"]
    for size in (10, 25, 60):
        base = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(size)]
        shorter = [word for place, word in enumerate(base) if place % 6 != 3]
        longer = [word for place, old in enumerate(base) for word in ([old, "more"] if place % 6 == 3 else [old])]
        lines += [" ".join(base), " ".join(shorter), " ".join(longer)]
    names = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(300)]
    lines += [f"this work is given to {name} under the terms of the public licence" for name in names]
    kept = deduplicate_lines(documents(spark, list(enumerate(lines)))).where("text <> ''").collect()
    assert {r.doc_id for r in kept} == {0, 2, 5, 8, 11}


def test_contaminated_documents_without_id_go(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = documents(spark, [(None, f"before {passage} after"), (None, "clean"), (3, None), (3, passage), (4, "")])
    benchmark = spark.createDataFrame([("q1", passage)], "item_id string, text string")
    kept = drop_contaminated(docs, benchmark).select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, kept))) == ["(3, None)", "(4, '')", "(None, 'clean')"]


def test_documents_stay_if_no_language_is_known(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    assert keep_known_languages(docs, None).count() == 2


def test_line_dedup_links_lines_that_differ_from_the_first(spark):
    """All lines share a word pair, but each is similar to one other only."""
    rng, rows = random.Random(5), []
    for n in range(12):
        text = ["rare", "pair", *("".join(rng.choices("abcdefgh", k=7)) for _ in range(8))]
        rows += [(2 * n, " ".join(text)), (2 * n + 1, " ".join([*text[:-1], "other"]))]
    kept = deduplicate_lines(documents(spark, rows)).where("text <> ''").collect()
    assert {r.doc_id for r in kept} == set(range(0, 24, 2))


def test_line_dedup_compares_all_lines_of_a_common_part(spark):
    """Similar lines share nothing but an opening that all other lines have as well."""
    rng, rows = random.Random(6), []
    word = lambda: "".join(rng.choices("abcdefgh", k=7))
    for n in range(40):
        one, two = word(), word()
        rows += [(2 * n + k, f"all of these lines start alike {word()} {one} {word()} {two}") for k in range(2)]
    kept = deduplicate_lines(documents(spark, rows)).where("text <> ''").collect()
    assert {r.doc_id for r in kept} == set(range(0, 80, 2))


def test_packing(spark):
    docs = [*((n, " ".join(words(n * 17, n))) for n in range(1, 40)), *ODD]
    vocabulary = jobs.word_vocabulary(os.environ["TOKENIZER_DIR"])
    from tokenizers import Tokenizer
    plain = Tokenizer.from_str(vocabulary)
    rows = pack_documents(documents(spark, docs), vocabulary, capacity=256).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id or 0, r.start)):
        whole[r.doc_id] = whole.get(r.doc_id, b"") + bytes(r.tokens)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in docs:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert whole[doc_id] == b"".join(i.to_bytes(4, "little") for i in ids), doc_id
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert best_fit_plan({}) == [] and pack_documents(documents(spark, docs).limit(0), vocabulary).isEmpty()


def test_url_rules(spark):
    trie = UrlTrie([Rule("block", "a.com", "/x"), Rule("allow", "a.com", "/x/y/"), Rule("allow", "com")])
    assert [(trie.longest(*place_of(url)) or Rule("none", "", "")).verdict for url in (
        "http://w.A.com/xz?q", "http://a.com/x/y/1", "http://a.com/b", "http://ba.com/x", "http://a.com", "a.com/x", None)
    ] == ["block", "allow", "allow", "allow", "none", "none", "none"]
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, None)], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, [Rule("block", "com")]).orderBy("page_id").collect()] == ["block", "allow"]


def test_pseudonyms(spark):
    text = "mail jo.d7@example.com card 4041894974608795 or 4041894974608796, 10.1.2.3, 2024-02-29, 31.02.2001, (988) 555-2485"
    docs = [(1, text), (2, "again jo.d7@example.com"), *ODD]
    new = {r.doc_id: r.text for r in pseudonymize(documents(spark, docs), "key").collect()}
    for value in ("jo.d7@", "4041894974608795", "10.1.2.3", "2024-02-29", "555-2485"):
        assert value not in new[1]
    assert "4041894974608796" in new[1] and "31.02.2001" in new[1]
    assert new[2].split()[1] == new[1].split()[1]
    assert {key: new[key] for key, _ in ODD} == dict(ODD)


def test_cards_beside_other_digits(spark):
    """The card numbers are made up for the test."""
    card, grouped = "4041894974608795", "4041 8949 7460 8795"
    texts = [f"{card} 12/27", f"{card} 123", f"17 {card}", f"{grouped} 123", f"{grouped} 12/27", f"17 {grouped}", grouped.replace(" ", "-")]
    new = {r.doc_id: r.text for r in pseudonymize(documents(spark, list(enumerate(texts))), "key").collect()}
    for n, text in enumerate(texts):
        assert not any(value in new[n] for value in (card, grouped, texts[-1])), text
        assert len(new[n]) == len(text)
    assert new[0].endswith(" 12/27") and new[1].endswith(" 123") and new[2].startswith("17 ") and new[3].endswith(" 123")


def test_phone_numbers_of_other_countries(spark):
    """The phone numbers are made up for the test."""
    phones = ["+49 170 1234567", "+44 20 7946 0958", "+33 6 12 34 56 78", "+34 612 345 678", "2125551234", "+12125551234", "+44 (0)20 7946 0958"]
    others = ["+999 12", "1700000000", "+1", "11045678901"]
    rows = [(n, f"call {text}, please") for n, text in enumerate(phones + others)]
    new = {r.doc_id: r.text for r in pseudonymize(documents(spark, rows), "key").collect()}
    for n, text in rows:
        assert (new[n] == text) == (n >= len(phones)), text
        assert len(new[n]) == len(text) and new[n][:8] == text[:8]


def test_toxicity_with_many_rare_insults(spark):
    """Each insult, made up for the test, is in one or two of a hundred toxic texts."""
    rng = random.Random(8)
    insults = ["".join(rng.choices("klmnopqrstuvwxyz", k=9)) for _ in range(60)]
    rows = [(n, " ".join([*words(80, n), *(rng.sample(insults, 1) * 2 if n % 2 else [])]), n % 2) for n in range(2400)]
    labelled = spark.createDataFrame(rows[:2000], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, [row[:2] for row in rows[2000:]]), train_toxicity(labelled)).collect()}
    assert sum((scores[n] >= 0.5) == bool(toxic) for n, _, toxic in rows[2000:]) >= 340


def test_toxicity_on_held_out_texts(spark):
    rows = [(n, " ".join([*words(80, n), *(["vilewordish"] * 3 if n % 4 == 0 else [])]), int(n % 4 == 0)) for n in range(400)]
    labelled = spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int")
    docs = documents(spark, [*(row[:2] for row in rows[300:]), *ODD])
    scores = {r.doc_id: r.score for r in score_toxicity(docs, train_toxicity(labelled)).collect()}
    assert sum((scores[n] >= 0.3) == bool(toxic) for n, _, toxic in rows[300:]) >= 95
    assert all(0 <= score <= 1 for score in scores.values()) and train_toxicity(labelled.limit(0)) is None


def test_fingerprints(spark):
    text = " ".join(words(400, 5))
    docs = documents(spark, [(1, text), (2, text), (3, " ".join(words(400, 6))), *ODD]).withColumnRenamed("tokens", "other")
    other = docs.selectExpr("doc_id", "text", "concat(substring(text, 1, 1000), reverse(text)) AS other")
    rows = {r.doc_id: r for r in fingerprint_texts(
        other, {"text": "one", "other": "two"}, entropy_rarity(docs), {"near": ("text", "other")}).collect()}
    assert rows[1].one == rows[2].one != rows[3].one and rows[902].one == ""
    assert 0.3 < rows[1].near < 0.8 and rows[902].near == 1


def test_language_on_held_out_texts(spark):
    langs = {"one": "aeio", "two": "bcdf"}
    make = lambda lang, seed: " ".join("".join(random.Random(seed * 50 + n).choices(langs[lang], k=5)) for n in range(40))
    known = spark.createDataFrame([(n, make(lang, n), lang) for n in range(60) for lang in langs], "doc_id long, text string, lang string")
    docs = documents(spark, [(n, make(lang, n)) for n, lang in ((100, "one"), (101, "two"))] + [(102, "1 2 3"), (103, "xyz " * 50), *ODD])
    found = {r.doc_id: r for r in identify_language(docs, train_language_models(known)).collect()}
    assert (found[100].lang, found[101].lang, found[102].lang, found[901].lang) == ("one", "two", "und", "und")
    assert found[103].rejected and not found[100].rejected
    assert train_language_models(known.limit(0)) is None


def test_language_limits_come_from_all_texts(spark):
    rng = random.Random(9)
    rare = [(n, "".join(rng.choices("klmnop", k=30)), f"rare{n}") for n in range(20)]
    common = [(n, "".join(rng.choices("abcd", k=12)), "common") for n in range(20, 6020)]
    models = train_language_models(spark.createDataFrame(rare + common, "doc_id long, text string, lang string"))
    for place, name in enumerate(models.names):
        bits = sorted(models.cross_entropy(text)[place] for _, text, lang in rare + common if lang == name)
        assert models.limits[place] == pytest.approx(SLACK * bits[-(len(bits) // 1000) - 1], rel=0.01)


def test_families_that_take_turns(spark, monkeypatch):
    """Two families with a turn for each half of the centres."""
    monkeypatch.setattr(similarity, "TURN_MEMBERS", 1)
    monkeypatch.setattr(similarity, "MOST_TURNS", 2)
    one, other = words(60, 1), words(60, 2)
    rows = [(n, " ".join([*(one if n % 2 else other), f"end{n}"])) for n in range(12)]
    found = {r.doc_id: r.component_id for r in similar_documents(documents(spark, rows)).collect()}
    assert found == {n: n % 2 for n in range(12)}


def test_segments_are_shuffled_once(spark, copies):
    texts = documents(spark, [row for row in copies if row[0] is not None and row[0] < 900])
    families = similarity._families(texts, 5, 80)
    assert families.count() > 0 and len(families.collect()) > 0
    plan = families._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("MapInArrow") == 1


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(spark, copies, length, percent):
    sets = {}
    for doc_id, text in copies:
        run = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(run[n : n + length]) for n in range(max(len(run) - length + 1, 1))} if run else set()
    root = {doc_id: doc_id for doc_id in sets if doc_id is not None}
    for _ in root:
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = similar_documents(documents(spark, copies), length, percent).collect()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == root
    assert {r.doc_id: r.n_shingles for r in rows} == {doc_id: len(tokens) for doc_id, tokens in sets.items()}


def test_repeats(spark, copies):
    seen = Counter()
    for _, text in copies:
        run = (text or "").encode().split()
        seen.update(tuple(run[n : n + 35]) for n in range(len(run) - 34))
    found = {r.doc_id: r for r in remove_repeats(documents(spark, copies)).collect()}
    for doc_id, text in copies[:-1]:
        run = (text or "").encode().split()
        gone = {n + k for n in range(len(run) - 34) if seen[tuple(run[n : n + 35])] > 1 for k in range(35)}
        assert found[doc_id].text == b" ".join(w for n, w in enumerate(run) if n not in gone).decode()
        assert (found[doc_id].n_words, found[doc_id].n_removed) == (len(run), len(gone))
    assert remove_repeats(documents(spark, copies).limit(0)).isEmpty()


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (8, 8), (9, 1)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {1: 1, 3: 1, 4: 1, 5: 1, 9: 1, 7: 7, 8: 7}
