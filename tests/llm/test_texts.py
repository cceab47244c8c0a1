"""Languages, secrets, fingerprints, addresses, mixing and packing."""

import hashlib
import os
import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import fingerprints, language_id, mixing, packing, secret_scan, url_filter


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_languages_of_held_out_documents(corpus):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_languages(corpus.where(~held_out))
    got = language_id.identify_languages(corpus.where(held_out & F.col("lang").isNotNull()), model)
    assert got.where("lang = lang_pred").count() >= 0.98 * got.count()


def test_languages_of_odd_rows(corpus, documents, odd_rows):
    model = language_id.fit_languages(corpus)
    docs = documents(odd_rows)
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert {k for k, r in got.items() if r.lang_pred == "und"} == {3, 4, 5, 9}
    assert all(0 <= r.score <= 1 for r in got.values())
    none = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, none).collect()} == {"und"}


def test_every_labelled_language_is_learned(documents):
    rng = random.Random(6)
    rows = []
    for n in range(130):  # invented languages, each with words of its own
        words = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(12)]
        rows += [(1000 * n + i, " ".join(rng.choices(words, k=30)), "a", f"l{n}") for i in range(3)]
    docs = documents(rows)
    got = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    assert len(got) == len(rows) and all(r.lang_pred == r.lang and r.score > 0.5 for r in got)


def test_languages_in_any_script(documents):
    rng = random.Random(8)
    scripts = {"ru": (0x430, 32), "el": (0x3B1, 24), "ar": (0x627, 26), "zh": (0x4E00, 900), "ko": (0xAC00, 900)}
    rows = []
    for n, (lang, (first, size)) in enumerate(scripts.items()):
        letters = [chr(first + i) for i in range(size)]
        words = ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(150)]  # invented words
        rows += [(100 * n + i, " ".join(rng.choices(words, k=40)), "a", lang) for i in range(30)]
    docs = documents(rows)
    model = language_id.fit_languages(docs.where("doc_id % 3 > 0"))
    got = language_id.identify_languages(docs.where("doc_id % 3 = 0"), model).collect()
    assert len(got) == 50 and all(r.lang_pred == r.lang and r.score > 0.5 for r in got)


def test_a_language_with_one_short_text_is_learned(documents):
    docs = documents([(1, "quizzaciously jumbled words", "a", "xx"), *[(n, "plain text that comes again", "a", "en") for n in range(2, 60)]])
    got = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    assert all(r.lang_pred == r.lang for r in got)


def test_secrets(documents, odd_rows, tokenizers):
    # Made-up credentials.
    rows = [
        *odd_rows,
        (20, "é password = 'hunter2x' and token: abc, AKIA" + "A1" * 8 + " AKIAX"),
        (21, "digest " + "0a" * 20 + " key q7Zp3Kx9Lm2Rt8Vw5Bn4Yc6 ID 123e4567-e89b-12d3-a456-426614174000"),
    ]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(documents(rows), os.path.join(tokenizers, "byte_bpe_50k.tiktoken")).collect()}
    assert got[20].spans == "assign:2:22,access:40:60"
    assert (got[20].n_assign, got[20].n_access, got[20].n_hex) == (1, 1, 0)
    assert got[20].base_sha256 == hashlib.sha256(got[20].spans.encode()).hexdigest()
    assert got[21].spans == "hex:7:47,random:52:75" and got[21].base_sha256 == hashlib.sha256(b"hex:7:47").hexdigest()
    assert got[3].spans == "" and got[6].spans == ""


def test_random_strings_without_digits_and_in_paths(tokenizers):
    vocabulary = secret_scan.load_vocabulary(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    rng = random.Random(4)
    for alphabet in (string.ascii_letters, string.ascii_letters + string.digits):
        for before in ("", "/services/T00000000/B00000000/", "example/customer/account/settings/", "id-123e4567-e89b-12d3-a456-426614174000/"):
            for _ in range(50):
                secret = "".join(rng.choices(alphabet, k=24))  # made up for the test
                text = f"see {before}{secret}/settings now"
                at = text.index(secret)
                assert secret_scan.random_strings(text, vocabulary, []) == [(at, 3, at + 24)]
    for readable in ("state-of-the-art-and-so-on", "example/customer/account/settings", "2024/01/02/2024/01/02/10", "-" * 40, "id-123e4567-e89b-12d3-a456-426614174000"):
        assert secret_scan.random_strings(readable, vocabulary, []) == []


def test_edited_texts_take_the_next_documents_beginning(documents, odd_rows):
    rows = [r for r in odd_rows if r[0] != 2] + [(2, "héllo 😀 wörld, twice"), (30, "tail")]
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents(rows)).collect()}
    order = sorted((r for r in rows if r[0] is not None), key=lambda r: -r[0]) + [r for r in rows if r[0] is None]
    for (key, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        k = len(text) // 3
        edited = text[: len(text) - k] + after[:k]
        r = got[key]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == fingerprints.fingerprint(text) and r.edited_fingerprint == fingerprints.fingerprint(edited)
        assert 0 <= r.near_next <= 1 and (r.near_edited == 1) == (text == edited)
    assert got[6].near_edited > 0.6


def test_longest_common_extension_and_likeness():
    rng = random.Random(1)
    text = "".join(rng.choice("ab") for _ in range(3000))
    a, b = fingerprints.PrefixHashes(text), fingerprints.PrefixHashes("zz" + text[100:2000] + "!")
    assert fingerprints.common_extension(a, 100, b, 2) == 1900
    assert a.span(100, 200) == b.span(2, 102) != b.span(3, 103)
    one, other = fingerprints.fingerprint(text), fingerprints.fingerprint(text[:1500] + "x" * 300 + text[1800:])
    assert 0.8 <= fingerprints.likeness(one, other) <= 0.9
    assert fingerprints.likeness(one, one) == 1


@pytest.mark.parametrize("n", [20, 100, 255, 260, 1000, 40_000])
def test_copies_that_differ_at_both_ends_are_alike(n):
    rng = random.Random(n)
    middle = "".join(rng.choices("abcdefgh ", k=n))
    one, other, moved = (fingerprints.fingerprint(x) for x in (f"x{middle}y", f"z{middle}w", f"{middle[n // 2:]}, {middle[: n // 2]}"))
    assert (0.3 if n < 50 else 0.6) <= fingerprints.likeness(one, other) < 1
    assert n < 50 or fingerprints.likeness(one, moved) >= 0.5
    assert fingerprints.likeness(one, fingerprints.fingerprint("".join(rng.choices("ijklmnop", k=n)))) == 0


def test_urls_follow_the_longest_rule_then_the_model(spark):
    labelled = spark.createDataFrame([(f"http://casino{i}.example/win", 1) for i in range(20)] + [(f"http://school{i}.example/map", 0) for i in range(30)] + [(None, None)], "url string, blocked int")
    model = url_filter.fit_url_model(labelled)
    urls = {
        1: "https://A.Sub.example.NET/en/x?y", 2: "http://example.net/de/", 3: "http://notexample.net", 4: "http://casino3.test/win#a", 5: None, 6: "no scheme", 7: "http://school8.test/map", 8: "http://bexample.net/en/",
    }
    rules = {"net/": "block", "example.net/en/": "allow"}
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), model, rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.sub.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2].rule == "net/" and got[3].rule is None and got[8].rule == "net/"
    assert got[4].verdict == "block" and got[7].verdict == "allow"
    assert (got[5].host, got[6].path) == ("", "")


def test_mix_meets_every_target(documents, odd_rows):
    rng = random.Random(2)
    rows = [*odd_rows, *[(i, "w " * rng.randrange(1, 60), rng.choice("abcd")) for i in range(100, 600)], (9000, "x " * 3000, "c")]
    docs = documents(rows)
    got = mixing.mix_sizes(docs, [3, 1, 2], 1.5, 2.0).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    taken, target = {}, {}
    for r in got:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 2 * r.size
    total = sum(size for _, size in target.values())
    assert sum(t for t, _ in target.values()) == pytest.approx(1.5 * total, rel=0.01)
    for source, (t, size) in target.items():
        assert t <= 2 * size and taken[source] == pytest.approx(t, abs=12)  # the join loses a short text without an id
    mixed = mixing.mix_documents(docs, [3, 1, 2], 1.5, 2.0)
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.select("text").collect()} <= {r[1] for r in rows}  # whole texts only
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))).alias("n")).collect()}
    assert words[None] == pytest.approx(target[None][0], abs=6) if None in target else True
    assert words["c"] == pytest.approx(target["c"][0], abs=6)


def test_packing_keeps_every_token(documents, odd_rows, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = [*odd_rows, (20, "It's “quoted”, isn't it?! <|endoftext|> a|b ١٢ Ünï é")]
    docs = documents(rows)
    packed = packing.pack_documents(docs, path, 512)
    tokenizer = Tokenizer.from_file(path)
    want = sorted(
        (key or -1, n, zlib.crc32(np.array(ids[at : at + 512], "<u4").tobytes()))
        for key, text, *_ in rows
        for ids in [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]]
        for n, at in enumerate(range(0, len(ids), 512))
    )
    got = packed.collect()
    assert sorted((r.doc_id or -1, r.piece, r.ids_crc32) for r in got) == want
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for place in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(place)]).tolist()]
        assert [at for at, _ in sorted(place)] == ends[:-1] and ends[-1] <= 512
    sequences = packing.token_sequences(docs.where("doc_id is not null"), packed, path, 512)
    assert {len(r.ids) for r in sequences.where("sequence_id is not null").collect()} <= set(range(1, 513))


def test_local_search_drains_bins():
    rng = np.random.default_rng(0)
    for _ in range(20):
        lengths = rng.integers(200, 1200, 400)
        bins = packing.pack_lengths(lengths, 2048)
        assert np.bincount(bins, weights=lengths).max() <= 2048
        assert bins.max() + 1 <= packing._best_fit(lengths, 2048).max() + 1
    exact = np.array([6, 5, 5, 4, 4, 3, 3])  # best fit alone needs four bins of 10
    assert packing.pack_lengths(exact, 10).max() + 1 == 3


def test_empty_tables(documents, tokenizers):
    docs = documents([(1, "x")]).limit(0)
    assert mixing.mix_sizes(docs, [1]).count() == 0
    assert packing.pack_documents(docs, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
    assert fingerprints.fingerprint_edits(docs).count() == 0
    assert secret_scan.scan_secrets(docs, os.path.join(tokenizers, "byte_bpe_50k.tiktoken")).count() == 0
