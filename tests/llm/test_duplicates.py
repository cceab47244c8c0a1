"""Exact, near and partial duplicates against brute force."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import exact_dedup, line_dedup, near_dedup, repeated_passages
from ledgerline.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


def test_exact_duplicates_keep_the_longest_then_the_smallest_id(documents, odd_rows):
    rows = [*odd_rows, (20, "a b"), (21, "a\tb "), (22, "ab")]
    got = exact_dedup.exact_duplicates(documents(rows)).collect()
    groups = {}
    for key, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), key is None, key))
    best = {hashlib.sha256(bare.encode()).hexdigest(): (min(g)[2], len(g)) for bare, g in groups.items()}
    assert len(got) == len(rows)
    for r in got:
        assert (r.keep_id, r.group_size) == best[r.text_sha256]
        assert r.kept == (r.doc_id == r.keep_id)
    assert {r.keep_id for r in got if r.doc_id in (20, 21, 22)} == {21}


def test_dropping_copies_leaves_one_row_of_each_text(documents, odd_rows):
    docs = documents(odd_rows)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [re.sub(r"\s", "", r.text or "") for r in kept.collect()]
    assert Counter(texts) == Counter({re.sub(r"\s", "", t[1] or "") for t in odd_rows})


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates])
def test_rows_without_an_id_of_their_own(documents, drop):
    texts = [" ".join(sentence(random.Random(n), 40)) for n in range(6)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (3, texts[3]), (None, texts[4]), (None, texts[5])]
    docs = documents(rows)
    kept = drop(docs)
    assert kept.columns == docs.columns
    got = kept.collect()
    assert sorted(r.text for r in got) == sorted(texts)  # each text once
    assert {r.doc_id for r in got if r.text == texts[3]} == {3}


def brute_groups(rows, size, likeness):
    sets = {}
    for key, text, *_ in rows:
        words = [w.lower() for w in WORD.findall(text or "")]
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    of = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= likeness * len(sets[a] | sets[b]):
                low, high = sorted((of[a], of[b]))
                of = {k: low if v == high else v for k, v in of.items()}
    return of


@pytest.mark.parametrize("size,likeness", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(documents, size, likeness):
    rng = random.Random(3)
    rows = [(i, " ".join(sentence(rng, rng.choice((2, 30, 200))))) for i in range(60)]
    base = sentence(rng, 150)
    for i in range(100, 220):  # copies of one text with up to 12 changed words each, many of them too far apart
        words = list(base)
        for _ in range(rng.randrange(13)):
            words[rng.randrange(150)] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(300, None), (301, ""), (302, "Two words"), (303, "two  WORDS")]
    got = near_dedup.near_duplicates(documents(rows), shingle_words=size, likeness=likeness).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_groups(rows, size, likeness)


def test_near_duplicates_of_odd_rows(documents, odd_rows):
    docs = documents(odd_rows)
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(odd_rows)
    assert {r.component_id for r in got if r.doc_id in (1, 2)} == {1}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 7, 8, 9]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(77, i) for i in range(50, 90) if i != 77]
    got = components(spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {5: 5} | {i: 10 for i in range(10, 41)} | {i: 50 for i in range(50, 90)}


def brute_passages(rows, n):
    words = [(k, [w.lower() for w in WORD.findall(t or "")]) for k, t, *_ in rows]
    count = Counter(tuple(w[i : i + n]) for _, w in words for i in range(len(w) - n + 1))
    out = []
    for key, w in words:
        spans = []
        for i in range(len(w) - n + 1):
            if count[tuple(w[i : i + n])] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + n
                else:
                    spans.append([i, i + n])
        out += [(key or -1, a, b) for a, b in spans]
    return sorted(out)


def brute_rest(rows, n):
    """Texts whose windows of ``n`` words that stand earlier too are gone, in order of id; rows without one come last."""
    seen, out = set(), []
    for _, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - n + 1):
            window = tuple(w.lower() for w in words[i : i + n])
            if window in seen:
                gone.update(range(i, i + n))
            seen.add(window)
        out.append([w for i, w in enumerate(words) if i not in gone])
    return sorted(out)


@pytest.fixture(scope="module")
def texts_with_passages():
    rng = random.Random(5)
    passages = [sentence(rng, n) for n in (49, 50, 51, 70, 120)]
    rows = []
    for i in range(100, 160):
        parts = [sentence(rng, rng.randrange(80))]
        for p in rng.sample(passages, 2):
            cut = rng.randrange(10)
            parts += [p[cut:], sentence(rng, rng.randrange(40))]
        rows.append((i, " ".join(w for p in parts for w in p)))
    rows.append((200, " ".join(sentence(rng, 30) * 6)))  # repeats itself
    return rows


def test_repeated_passages_equal_brute_force(documents, odd_rows, texts_with_passages):
    rows = [*odd_rows, *texts_with_passages]
    alone = [sentence(random.Random(9), 90), sentence(random.Random(10), 60)]
    # The same passage in rows that have no id, or one id, and nowhere else.
    rows += [(None, " ".join(alone[0])), (None, "other words " + " ".join(alone[0])), (300, " ".join(alone[1])), (300, "then " + " ".join(alone[1])), (300, " ".join(alone[1]))]
    got = repeated_passages.repeated_passages(documents(rows)).collect()
    assert sorted((r.doc_id or -1, r.start_word, r.end_word) for r in got) == brute_passages(rows, 50)
    assert all(r.kept == (not r.removed) and all(r.start_word <= a < b <= r.end_word for a, b in r.removed) for r in got)
    assert Counter(r.kept for r in got if r.doc_id is None) == {True: 1, False: 1}


def test_one_copy_of_each_passage_stays(documents, odd_rows, texts_with_passages):
    rows = [*odd_rows, *texts_with_passages]
    docs = documents(rows)
    rest = repeated_passages.remove_repeated_passages(docs)
    assert rest.columns == docs.columns
    got = rest.collect()
    assert sorted(WORD.findall(r.text or "") for r in got) == brute_rest(rows, 50)
    assert {r.text for r in got if r.doc_id in (3, 5)} == {None, " \t\n"}


def test_shared_lines_go_and_others_stay(documents):
    notice = "All rights reserved by the publisher"
    rows = [(i, f"own line number {i} here\n {notice} \n\nHome", f"site{i % 12}") for i in range(40)]
    rows += [(50, None, None), (51, "", "site1"), (52, "only on a few sites, this line", "site1"), (53, "only on a few sites, this line", "site2")]
    docs = documents(rows)
    got = {r.doc_id: r for r in line_dedup.remove_shared_lines(docs, 10).collect()}
    assert got[3].text == "own line number 3 here\n" and got[3].removed_lines == 2
    assert got[50].text is None and got[51].text == "" and got[52].text == rows[-2][1]
    assert {r.removed_lines for r in line_dedup.remove_shared_lines(docs, 13).collect()} == {0}


def test_shared_lines_equal_brute_force_whatever_the_ids(documents):
    rng = random.Random(7)
    rows = [(rng.choice((None, 1, i)), "\n".join(rng.choices(["", " ", "Home", "a", *map(str, range(60))], k=rng.randrange(1, 9))), rng.choice([None, *"abcdefgh"])) for i in range(300)]
    sites = {}
    for _, text, site in rows:
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    want = [[line for line in text.split("\n") if not line.strip() or len(sites[line.strip()]) < 8] for _, text, _ in rows]
    got = line_dedup.remove_shared_lines(documents(rows), 8).collect()
    assert sorted(r.text for r in got) == sorted("\n".join(lines) for lines in want)
    assert sum(r.removed_lines for r in got) == sum(len(r[1].split("\n")) for r in rows) - sum(map(len, want))


def test_texts_of_very_many_shared_lines(documents):
    text = "\n".join(f"line {n}" for n in range(100_000))
    got = line_dedup.remove_shared_lines(documents([(None, f"{text}\nof site {n}", f"site{n}") for n in range(10)])).collect()
    assert sorted((r.text, r.removed_lines) for r in got) == [(f"of site {n}", 100_000) for n in range(10)]


def test_empty_tables(documents):
    docs = documents([(1, "x")]).limit(0)
    for rows in (exact_dedup.exact_duplicates(docs), near_dedup.near_duplicates(docs), repeated_passages.repeated_passages(docs), line_dedup.remove_shared_lines(docs), repeated_passages.remove_repeated_passages(docs)):
        assert rows.count() == 0
