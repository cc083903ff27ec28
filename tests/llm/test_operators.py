"""The corpus operators against brute force, exact expectations and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import pytest

from upliftkit.llm import (
    decontaminate,
    language,
    licenses,
    main_text,
    mixing,
    quality_model,
    quality_rules,
    repeats,
    simhash,
    surrogates,
)

SCHEMA = "doc_id long, text string, lang string, source string, id long, key string"
VOCABULARY = [a + b for a in "ka lo mi ne ru so ta ve".split() for b in "ban del fir gol hum jat kin lop".split()]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Prose, near and exact copies, a shared passage, and null, empty, blank, repeated and very long texts."""
    rng = random.Random(5)
    passage = prose(rng, 30)
    texts = [prose(rng, rng.randint(3, 120)) for _ in range(40)]
    texts += [f"{prose(rng, 20)} {passage}\n{prose(rng, 20)}" for _ in range(10)]
    texts += [texts[3], texts[3] + " end", texts[5].upper(), None, "", " \t\n", "word", passage, prose(rng, 40_000)]
    texts += ["same words again and again " * 9]
    out = [(i, t, "xx", f"s{i % 4}" if i % 7 else None, -1, "k") for i, t in enumerate(texts)]
    return [*out, out[4], (None, texts[7], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_match_a_search_of_all_windows(docs, rows):
    first: dict = {}
    for i, t, *_ in rows:
        w = words(t)
        for k in range(len(w) - 12):
            at = tuple(w[k : k + 13])
            if i is not None:
                first[at] = min(i, first.get(at, i))
    expected = []
    for i, t, *_ in rows:
        w = words(t)
        gone = set()
        for k in range(len(w) - 12):
            if i is not None and first[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = repeats.remove_repeats(docs).select("id", "n_words", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, got)) == Counter(expected)
    assert sum(x[2] for x in expected) > 200


def test_repeats_of_texts_that_share_an_id(spark):
    shared = " ".join(f"w{i}" for i in range(20))
    rows = [(1, shared), (2, "one two " + shared), (2, shared + " three"), (2, "other")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r.kept_text for r in got.collect()) == Counter([shared, "one two", "three", "other"])


def test_simhash_groups_match_comparing_all_pairs(docs, rows):
    got = {(r.id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, max_bits=8).collect()}
    prints = {(i, simhash.fingerprint(t)) for i, t, *_ in rows}
    groups = {p: p for _, p in prints}
    for _ in groups:
        for a in groups:
            for b in groups:
                if (a ^ b).bit_count() <= 8:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    smallest = defaultdict(lambda: 10**9)
    for i, p in prints:
        smallest[groups[p]] = min(smallest[groups[p]], 10**9 if i is None else i)
    signed = lambda p: p - 2**64 if p >= 2**63 else p
    assert got == {(i, signed(p), smallest[groups[p]]) for i, p in prints}
    assert len(smallest) < len(prints) - 5


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_PART", 4)
    prints = spark.createDataFrame([(1 << i,) for i in range(40)], "fingerprint long")
    links = simhash.near_links(prints, 2)
    assert simhash.connected_components(links).select("root").distinct().count() == 1


def test_one_document_of_each_group_stays(docs, rows):
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    found = simhash.near_duplicates(docs).where("id IS NOT NULL").select("component_id").distinct().count()
    assert kept.where("doc_id IS NOT NULL").count() == found
    assert kept.where("doc_id IS NULL").count() == 1


def test_quality_counts_match_plain_python(docs, rows):
    got = {r.id: r for r in quality_rules.quality_rules(docs).collect()}
    for i, t, *_ in rows:
        w, lines = words(t), [x for x in (t or "").split("\n") if words(x)]
        seen = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        again = {j for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))


def test_boilerplate_lines_deplete_a_document(spark):
    rng = random.Random(1)
    menu = prose(rng, 15)
    rows = [(i, f"{menu}\n{prose(rng, 40)}", "host") for i in range(30)] + [(99, f"{menu.upper()}\nthree more words", "host")]
    got = {r.id: r for r in quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].kept and got[i].n_boilerplate_words == 15 for i in range(30))
    assert not got[99].base_failed and not got[99].kept


def test_boilerplate_of_a_large_host_is_removed(spark):
    rng = random.Random(9)
    footer = "About us and  our Partners"
    bodies = [f"{prose(rng, 20)}\n\n{prose(rng, 20)}" for _ in range(1000)]
    rows = [(i, f"{b}\n{footer}" if i < 60 else b, "host") for i, b in enumerate(bodies)] + [(1000, None, "host")]
    got = {r.id: r for r in quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [got[i].clean_text for i in range(1001)] == [*bodies, None]
    assert [got[i].n_boilerplate_words for i in (0, 59, 60, 1000)] == [5, 5, 0, 0]
    assert all(got[i].kept for i in range(1000))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(1, 30)), "a" if i % 10 else rng.choice(["b", "c", None])) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, taken = mixing.mix_plays(frame)
    plays = Counter(r.key for r in taken.collect())
    by = defaultdict(lambda: [0, 0, 0])
    for r in sized.collect():
        by[r.source][0] += r.size * plays[r.key]
        by[r.source][1], by[r.source][2] = r.target, r.source_size
        assert plays[r.key] <= mixing.MOST_PLAYS
    total = sum(s for _, _, s in by.values())
    assert sum(t for _, t, _ in by.values()) == pytest.approx(total)
    for words_taken, target, size in by.values():
        assert target <= 3 * size + 1e-6 and abs(words_taken - target) <= 60
    assert [r.key for r in taken.orderBy("position").collect()] == [r.key for r in mixing.mix_plays(frame)[1].orderBy("position").collect()]


def test_mix_matches_plain_fair_queueing(spark):
    rng = random.Random(12)
    rows = [(i, prose(rng, rng.randint(1, 20)), rng.choice(["a"] * 8 + ["b", "c", "d", None])) for i in range(400)]
    sized, taken = mixing.mix_plays(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sized, taken = {r.key: r for r in sized.collect()}, taken.orderBy("position").collect()
    # Share the words by weight; whoever would get more than three times its words stops there, and the rest share anew.
    words_of = Counter()
    for _, text, source in rows:
        words_of[source] += len(words(text))
    sources = sorted(words_of, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(sources)}
    total, target = sum(words_of.values()), {}
    while True:
        free = [s for s in sources if s not in target]
        share = (total - sum(target.values())) / sum(weight[s] for s in free)
        full = [s for s in free if share * weight[s] > 3 * words_of[s]]
        target |= {s: 3 * words_of[s] for s in full} if full else {s: share * weight[s] for s in free}
        if not full:
            break
    assert {r.source: r.target for r in sized.values()} == pytest.approx(target)
    # Play each source in its own order, by the words played so far over its target, until the budget is used up.
    plays, played = [], Counter()
    for r in taken:
        row = sized[r.key]
        played[row.source] += row.size
        plays.append((played[row.source] / target[row.source], r.key, r.play))
    assert [p[0] for p in plays] == pytest.approx(sorted(p[0] for p in plays))
    left = total - sum(played.values())
    assert 0 <= left <= 20
    for source in sources:
        order = [r for r in taken if sized[r.key].source == source]
        for play in range(1, 3):
            again = [r.key for r in order if r.play == play]
            assert again == [r.key for r in order if r.play == 0][: len(again)]
        assert abs(played[source] - target[source]) <= 40


def test_mixed_documents_repeat_rows_in_order(docs):
    mixed = mixing.mixed_documents(docs).collect()
    assert [r.mix_position for r in mixed] == sorted(r.mix_position for r in mixed)
    assert {"doc_id", "text", "key", "mix_play"} <= set(mixed[0].asDict())


def test_repeated_rows_each_count_in_the_mix(spark):
    rows = [(1, "one two three", "a")] * 4 + [(2, "four five", "a"), (3, "six", "a")]
    out = mixing.words_taken(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert Counter(r.id for r in out) == {1: 4, 2: 1, 3: 1}
    assert sum(r.taken for r in out) == out[0].source_size == 15


def test_surrogates_keep_form_and_identity(spark):
    # Invented personal data.
    text = (
        "Mail ann.lee7@corp.example, call +1 (212) 555-0187 or pay with 4000123412341234 from 10.20.30.40. "
        'Mrs. Ana Torres and Mr. Torres have token = "0123456789abcdef0123456789abcdef01234567".'
    )
    rows = [(1, text), (2, "Ask ann.lee7@corp.example"), (3, None), (4, ""), (5, "Version 3 of 12 items, 2.0")]
    out = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "k1").collect()}
    new = out[1].text
    for secret in ("ann.lee7", "555-0187", "4000123412341234", "10.20.30.40", "Torres", "0123456789abcdef"):
        assert secret not in new
    form = (
        r"Mail ([a-z]{3}\.[a-z]{3}\d@example\.net), call \+1 \(\d{3}\) \d{3}-\d{4} or pay with \d{16} from [\d.]+\. "
        r'Mrs\. (\w+) (\w+) and Mr\. (\w+) have token = "[0-9a-f]{40}"\.'
    )
    found = re.fullmatch(form, new)
    assert found and found[3] == found[4]
    assert found[2] in surrogates.GIVEN_NAMES["female", "latin"].split()
    assert out[2].text == f"Ask {found[1]}"
    assert (out[3].text, out[4].text, out[5].text) == (None, "", "Version 3 of 12 items, 2.0")
    assert [out[i].n_replaced for i in range(1, 6)] == [7, 1, 0, 0, 0]


def test_colliding_surrogates_are_told_apart(spark):
    # Short local parts leave few surrogates, so many collide at first.
    rows = [(i, f"{chr(97 + i // 10)}{i % 10}@a.example") for i in range(120)]
    out = surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "k1").collect()
    assert len({r.text for r in out}) == 120


def test_values_with_few_surrogates_get_longer_ones(spark):
    # Invented addresses and numbers: more one-letter names than letters, and phone numbers without separators.
    rows = [(i, f"a@x{i}.example") for i in range(60)] + [(100, "Call +442071234567 now"), (101, "Call +12125550187 now")]
    out = {r.doc_id: r.text for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "k1").collect()}
    assert len(set(out.values())) == 62
    assert all(re.fullmatch(r"[a-z]\d*@example\.net", out[i]) for i in range(60))
    assert re.fullmatch(r"Call \+44\d{10} now", out[100]) and "2071234567" not in out[100]
    assert re.fullmatch(r"Call \+1\d{10} now", out[101]) and "2125550187" not in out[101]


def test_every_mention_of_a_name_is_replaced(spark):
    # Invented people.
    text = (
        "Mr. John Smith called. Smith said John's friend is out. Dr. Anna O'Neill met Frau Prof. Anna O'Neill; "
        "O'Neill and Smithson left. Prof. Lee came."
    )
    rows = [(1, text), (2, "Smith and Lee are not known here.")]
    out = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "k1").collect()}
    form = (
        r"Mr\. (\w+) (\w+) called\. (\w+) said (\w+)'s friend is out\. Dr\. (\w+) (\w+) met Frau Prof\. (\w+) (\w+); "
        r"(\w+) and Smithson left\. Prof\. (\w+) came\."
    )
    found = re.fullmatch(form, out[1].text)
    assert found
    john, smith, smith2, john2, anna, neill, anna2, neill2, neill3, lee = found.groups()
    assert (john, smith, anna, neill, neill) == (john2, smith2, anna2, neill2, neill3)
    assert anna in surrogates.GIVEN_NAMES["female", "latin"].split()
    assert len({john, smith, anna, neill, lee, "John", "Smith", "Anna", "Lee"}) == 9
    assert (out[1].n_replaced, out[2].n_replaced, out[2].text) == (7, 0, rows[1][1])


def test_people_with_different_given_names_stay_different(spark):
    # Invented people: every listed name and as many others, all with one surname.
    rows, genders = [], {"Mrs.": "female", "Mr.": "male", "Г-жа": "female", "Г-н": "male"}
    for title, gender in genders.items():
        script = "latin" if title.endswith(".") else "cyrillic"
        listed = surrogates.GIVEN_NAMES[gender, script].split()
        surname = "Smith" if script == "latin" else "Петров"
        rows += [(f"{title} {n} {surname}", title, n) for n in [*listed, *(n + n[1:] for n in listed)]]
    out = surrogates.with_surrogates(spark.createDataFrame(rows, "text string, title string, given string"), "k1").collect()
    names = {(r.title, r.given): r.text.split(" ")[1] for r in out}
    assert len(set(names.values())) == len(rows)
    assert not set(names.values()) & {r[2] for r in rows}
    assert all(bool(re.fullmatch("[А-Яа-я]+", n)) == title.startswith("Г") for (title, _), n in names.items())


def test_very_long_values_are_replaced(spark):
    # Made-up values of a length that no person has; a pattern that needs the stack for each letter fails here.
    n = 30_000
    texts = [f"Mr. J{'o' * n} left", f"Mail x@{'a.' * n}example now", f"Mail {'b' * n}@c.example", "4" * n, f"token {'0f' * n}", f"+1 {'23 ' * n}", f"DE12 {'3456 ' * n}", "Mr. " * n, "O'N" * n]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(9)
    out = {r.doc_id: r for r in surrogates.with_surrogates(rows, "k1").collect()}
    assert len(out) == len(texts)
    assert all(out[i].n_replaced == 1 for i in (0, 1, 2, 4)) and "oooo" not in out[0].text and "a.a." not in out[1].text


def test_names_without_a_title_and_numbers_that_are_none(spark):
    # Invented people and numbers.
    texts = {
        1: "Jane Doe and Doe's friend Peter O'Hara met. My name is Xaver Quux. Quux left.",
        2: "Version 1.2.3.4 and v10.0.0.1 of 1700000000000 cost 5. ISBN 978-3-16-148410-0 or 9783161484100.",
        3: "From 1.2.3.4 by 4000123412341 and 1700000000000123.",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.with_surrogates(rows, "k1").collect()}
    found = re.fullmatch(r"(\w+) (\w+) and (\w+)'s friend (\w+) (\w+) met\. My name is (\w+) (\w+)\. (\w+) left\.", out[1])
    assert found and found[2] == found[3] and found[7] == found[8]
    assert not set(found.groups()) & {"Jane", "Doe", "Peter", "Xaver", "Quux"}
    assert out[2] == texts[2]
    assert re.fullmatch(r"From [\d.]+ by \d{13} and \d{16}\.", out[3]) and not set(out[3].split()) & {"1.2.3.4", "4000123412341", "1700000000000123."}


def test_surrogate_key_comes_from_the_session(spark):
    assert surrogates.surrogate_key(spark) != surrogates.surrogate_key(spark)
    spark.conf.set(surrogates.KEY_SETTING, "secret-1")
    try:
        assert surrogates.surrogate_key(spark) == "secret-1"
    finally:
        spark.conf.unset(surrogates.KEY_SETTING)


def test_benchmark_items_are_found_despite_edits(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, 40)) for i in range(5)] + [(7, None), (8, "")]
    typo = items[1][1].replace("a", "", 3).upper()
    rows = [(1, f"{prose(rng, 50)} {items[0][1]}"), (2, f"Start. {typo}! {prose(rng, 9)}"), (3, prose(rng, 300)), (4, None), (5, "")]
    rows += [(6, items[2][1][: len(items[2][1]) // 2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in decontaminate.with_leaks(docs, benchmark).collect()}
    assert found == {1: [(0, 0)], 2: [(1, 3)], 3: [], 4: [], 5: [], 6: []}
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontaminate.without_leaks(docs, benchmark.limit(0)).count() == 6


def table_edits(pattern, text):
    """Least edits between a pattern and any part of a text, from the whole distance table."""
    column = list(range(len(pattern) + 1))
    best = len(pattern)
    for c in text:
        new = [0]
        for i, p in enumerate(pattern):
            new.append(min(column[i] + (p != c), column[i + 1] + 1, new[i] + 1))
        column = new
        best = min(best, column[-1])
    return best


def test_found_items_match_comparing_all_items_with_all_texts():
    rng = random.Random(14)
    say = lambda n: " ".join(rng.choice(["ab", "ba", "abba", "b", "aab"]) for _ in range(n))
    for _ in range(60):
        items = [(i, say(rng.randint(1, 14))) for i in range(4)]
        text = list(f"{say(6)} {rng.choice(items)[1]} {say(6)}")
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice("ab ")
        text = decontaminate.plain("".join(text))
        edits = [(i, table_edits(f" {item} ", f" {text} ")) for i, item in items]
        near = [(i, e) for (i, e), (_, item) in zip(edits, items) if e <= len(item) // decontaminate.EDIT_SHARE]
        assert decontaminate.ItemMatcher(items).find(text) == near


def test_a_benchmark_in_blocks_finds_the_same_items(spark, monkeypatch):
    rng = random.Random(15)
    items = [(i, prose(rng, 12)) for i in range(12)]
    rows = [(i, " ".join([prose(rng, 5), *(t for _, t in rng.sample(items, i % 4)), prose(rng, 5)]), "x") for i in range(30)]
    rows += [rows[3], (90, None, "x"), (91, "", "x"), (92, rows[2][1], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    key = lambda r: (r.doc_id, r.found, sorted(r.leaks))
    whole = decontaminate.with_leaks(docs, benchmark)
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 300)
    blocks = decontaminate.with_leaks(docs, benchmark)
    assert blocks.columns == whole.columns == ["doc_id", "text", "found", "leaks"]
    assert sorted(map(key, blocks.collect())) == sorted(map(key, whole.collect()))


def test_bit_parallel_edits_match_the_distance_table():
    rng = random.Random(4)
    for _ in range(200):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (9, 30))
        best = table_edits(pattern, text)
        masks = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in set(pattern)}
        assert decontaminate.least_edits(masks, len(pattern), text) == best


def test_language_of_texts_and_spans(spark):
    one, two = "kalo mine ruso tave".split(), "Ωβγα δεζα ηθια καλα".split()
    rng = random.Random(6)
    say = lambda of, n: " ".join(rng.choice(of) + rng.choice(of) for _ in range(n))
    known = spark.createDataFrame([(say(one, 30), "aa") for _ in range(20)] + [(say(two, 30), "bb") for _ in range(20)], "text string, lang string")
    model = language.learn_languages(known)
    texts = [say(one, 9), say(two, 9), f"{say(one, 30)} {say(two, 10)} {say(one, 5)}", None, "", "12 34 --"]
    found = model.label(texts)
    assert [f["lang"] for f in found] == ["aa", "bb", "aa", "und", "und", "und"]
    assert [(s["start"], s["words"], s["lang"]) for s in found[2]["spans"]] == [(0, 30, "aa"), (30, 10, "bb"), (40, 5, "aa")]
    assert all(0 <= f["score"] <= 1 for f in found)


def test_quality_rules_learn_a_threshold(spark):
    rng = random.Random(8)
    rows = [(prose(rng, 40), 1) for _ in range(150)] + [(prose(rng, 40).replace(" ", "### "), 0) for _ in range(60)]
    score = quality_model.learn_quality(spark.createDataFrame(rows, "text string, quality int"))
    tests = [(1, prose(rng, 30)), (2, prose(rng, 30).replace(" ", "### ")), (3, None), (4, "")]
    got = {r.doc_id: r.score for r in quality_model.score_quality(spark.createDataFrame(tests, "doc_id long, text string"), score).collect()}
    assert got[1] > 0.7 > 0.3 > got[2] and 0 <= got[3] == got[4] <= 1


def test_license_notices_are_placed(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = ["one two three " + notice, None, "", notice.replace("work", "thing") + " x" * 9, "a plain text of some words only"]
    rows = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    found = [r.f for r in rows.select("doc_id", licenses.find_licenses(rows.text).alias("f")).orderBy("doc_id").collect()]
    assert [[f.license for f in x] for x in found] == [["GPL-3.0"], [], [], ["GPL-3.0"], [], ["GPL-3.0"]]
    assert found[0][0].start == 3 and found[0][0].contained == 1.0 and found[3][0].contained < 1


def test_common_notices_are_found():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    cases = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "licensed under the Apache License 2.0": "Apache-2.0",
        "Licensed under the BSD 2-Clause License.": "BSD-2-Clause",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or"
        " distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.": "Unlicense",
    }
    assert [[f["license"] for f in x] for x in index.find(list(cases))] == [[name] for name in cases.values()]


def test_edited_notices_match_comparing_all_windows():
    rng = random.Random(11)
    index, wanted, kept, edited = licenses.TemplateIndex(licenses.TEMPLATES), 0, 0, 0
    for n, (name, text) in enumerate(licenses.TEMPLATES * 6):
        said = " ".join(w if rng.random() > 0.03 else rng.choice(["", "other", f"{w} {w}"]) for w in text.split())
        page = f"{prose(rng, 20)} {said} {prose(rng, 20)}"
        found = any(f["license"] == name for f in index.find([page])[0])
        edited += found
        # The share of the template's shingles in the best of all windows, without hashes.
        words, own = (re.findall("[a-z0-9]+", t.lower()) for t in (page, text))
        width = next((w for least, w in licenses.SHINGLES.items() if len(own) >= least), len(own))
        cut = lambda w: [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        template, all_ = cut(own), cut(words)
        best = max(len([s for s in template if s in set(all_[i : i + len(template)])]) for i in range(len(all_))) / len(template)
        if best >= licenses.CONTAINED:
            wanted, kept = wanted + 1, kept + found
    assert kept >= 0.98 * wanted and edited >= 0.9 * 6 * len(licenses.TEMPLATES)


def test_license_notices_of_a_few_words_are_found():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    long = "All rights reserved. No part of this publication may be reproduced without permission."
    found = index.find(["Some text. All rights reserved.", "all rights reserved", long, "all the rights are reserved", "rights reserved"])
    assert [[(f["license"], f["start"], f["words"]) for f in x] for x in found] == [
        [("Proprietary", 2, 3)],
        [("Proprietary", 0, 3)],
        [("Proprietary", 0, 13)],
        [],
        [],
    ]


PAGE = """<html><head><title>No</title></head><body><header>Site</header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies</div><{0}><h1>A  title</h1><p>First&nbsp;part &amp; more of a long
paragraph that has many words<br>in it.<p>Short.<div class="ad">Buy</div><p>Last <b>bold</b> part of the text, long enough to count.
</{0}><aside>Other</aside><section id="comments"><p>A reader writes a rather long comment about this.</section>
<form><label>Name</label></form><footer>&copy; us</footer><script>var t="</p>";</script></body></html>"""


@pytest.mark.parametrize("element", ["article", "main", 'div class="story"'])
def test_main_text_leaves_out_everything_around_it(element):
    page = PAGE.format(element).replace(f"</{element}>", f"</{element.split()[0]}>")
    assert main_text.main_text(page).split("\n") == [
        "A title",
        "First part & more of a long paragraph that has many words in it.",
        "Short.",
        "Last bold part of the text, long enough to count.",
    ]
    assert [main_text.main_text(x) for x in (None, "", "<p></p>", "just text")] == ["", "", "", "just text"]


def test_main_text_holds_titles_and_all_sections():
    long = "A long paragraph of the text that goes on for a good while, with many words in it."
    body = f"<p>{long}</p>" * 12
    titled = f"<body><nav><a href=x>Home</a></nav><div><h1>Title</h1><div>{body}</div></div><footer>Us</footer></body>"
    assert main_text.main_text(titled).split("\n") == ["Title", *[long] * 12]
    sections = f"<body><div><section>{body}</section><section><p>{long}</p></section></div></body>"
    assert main_text.main_text(sections).split("\n") == [long] * 13
    nested = f"<body><main><article>{body}</article><div>{body}</div></main></body>"
    assert main_text.main_text(nested).split("\n") == [long] * 24


LINE = "A long paragraph of the text that goes on for a good while, with many words in it."
STORY = f"<p>{LINE}</p>" * 6


def lines_of(page):
    return main_text.main_text(page).replace(LINE, "+").split("\n")


@pytest.mark.parametrize("wrapper", ['form id="aspnetForm"', 'div class="layout has-sidebar"', 'div class="widget-area"', 'section id="banner"'])
def test_marks_on_a_wrapper_keep_its_article(wrapper):
    inner = f'<nav>Home</nav><div><h1>T</h1><p class="byline">By Ann</p>{STORY}</div><div class="sidebar"><p>More to read</p></div>'
    page = f"<body><a href=#>Skip</a><{wrapper}>{inner}</{wrapper.split()[0]}></body>"
    assert lines_of(page) == ["T", "By Ann", *"++++++"]
    # Long comments of readers are not the article, however long they are.
    talk = f"<article>{STORY}</article>" * 9
    assert lines_of(f'<body><article><h1>T</h1>{STORY}</article><div id="comments">{talk}</div></body>') == ["T", *"++++++"]
    assert main_text.main_text('<body><div class="ad">Buy now</div></body>') == ""


def test_clusters_choose_among_regions():
    # None of these pages marks what is around the text; only its long lines tell where it is.
    links = "<div><a>Home</a><br><a>News</a></div><div><ul><li><a>One</a><li><a>Two</a></ul></div>"
    assert lines_of(f"<body>{links}<div><h2>T</h2>{STORY}</div>{links}</body>") == ["T", *"++++++"]
    teaser = "<article><h3>Other</h3><p>Short one.</p></article>"
    assert lines_of(f"<body>{teaser}<div><h2>T</h2>{STORY}</div>{teaser}</body>") == ["T", *"++++++"]
    assert lines_of(f"<body>{teaser}<article><h2>T</h2>{STORY}</article>{teaser}</body>") == ["T", *"++++++"]


def test_deeply_nested_pages_take_linear_time():
    n = 40_000
    start = time.process_time()
    assert main_text.main_text("<div>" * n + f"<p>{LINE}" + "</div>" * n) == LINE
    assert main_text.main_text("<b>" * n + LINE + "</i>" * n + "<p></p>" * n) == LINE
    assert time.process_time() - start < 20


def test_pages_through_spark(spark):
    rows = [(1, f"<article>{STORY}</article>", "x"), (2, None, "x"), (3, "", "x"), (1, f"<article>{STORY}</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = pages.select("page_id", main_text.extract_main_text(pages.html).alias("t")).collect()
    assert Counter((r.page_id, r.t.count(LINE)) for r in got) == {(1, 6): 2, (2, 0): 1, (3, 0): 1}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_per_group(empty).count() == 0
    assert quality_rules.quality_rules(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert surrogates.with_surrogates(empty, "k").count() == 0
    assert quality_model.score_quality(empty, quality_model.learn_quality(empty.selectExpr("text", "id AS quality"))).count() == 0
    assert empty.select(language.identify(language.learn_languages(empty), empty.text)).count() == 0


def test_texts_without_labels_get_a_defined_result(docs):
    unlabelled = docs.selectExpr("text", "CAST(NULL AS STRING) AS lang", "CAST(NULL AS INT) AS quality")
    found = unlabelled.select(language.identify(language.learn_languages(unlabelled), unlabelled.text).alias("f")).select("f.*").distinct().collect()
    assert [tuple(r) for r in found] == [("und", 0.0, [])]
    scores = quality_model.score_quality(unlabelled, quality_model.learn_quality(unlabelled))
    assert {r.score for r in scores.collect()} == {0.5}


def test_columns_of_any_name_stay(spark):
    names = "row words stats _t _found _hits _parts _new _tries _text _pattern _of _key lot found n_chars".split()
    rows = [(i, f"Some plain text number {i} without anything to find.", "s", *[f"{n}{i}" for n in names]) for i in range(5)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    benchmark = spark.createDataFrame([(1, "other words")], "item_id long, text string")
    for out in (
        surrogates.with_surrogates(docs, "k1").drop("n_replaced"),
        quality_model.score_quality(docs, "0.5D").drop("score"),
        decontaminate.without_leaks(docs.withColumn("leaks", docs.row), benchmark).drop("leaks"),
        decontaminate.with_leaks(docs, benchmark).drop("leaks"),
        mixing.mixed_documents(docs).drop("mix_position", "mix_play").distinct(),
    ):
        assert sorted(map(tuple, out.select(docs.columns).collect())) == rows
    for refused in (
        lambda: surrogates.with_surrogates(docs.withColumn("n_replaced", docs.row), "k1"),
        lambda: quality_model.score_quality(docs.withColumn("score", docs.row), "0.5D"),
        lambda: decontaminate.with_leaks(docs.withColumn("leaks", docs.row), benchmark),
        lambda: mixing.mixed_documents(docs.withColumn("mix_play", docs.row)),
    ):
        with pytest.raises(ValueError, match="already"):
            refused()


def test_short_items_are_found_as_words_only(spark):
    rows = [(1, "A party of articles"), (2, "Art for all"), (3, "modern art"), (4, "so-called art, perhaps")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.with_leaks(docs, spark.createDataFrame([(1, "art")], "item_id long, text string")).where("size(leaks) > 0")
    assert {r.doc_id for r in found.collect()} == {2, 3, 4}


def test_letters_of_an_unknown_script_still_get_a_language():
    counts = {lang: language.letter_counts([word]) for lang, word in (("aa", "kalo"), ("bb", "mire"))}
    model = language.LanguageModel.learn([(lang, i, n) for lang, c in counts.items() for i, n in enumerate(c) if n])
    found = model.label(["\u0531\u0532\u0533 \u0534\u0535", "12 34 !", None, "kalo kalo"])
    assert [r["lang"] in ("aa", "bb") for r in found] == [True, False, False, True]
    assert all(0 <= r["score"] <= 1 for r in found)
