"""Hard negatives, files of token ids, and the audit of filters, against brute force."""

import os
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import filter_audit, hard_negatives, token_files

VECTORS = "vec_id long, label int, embedding array<float>, id long, score double, anchor string"


def _negatives(rows, anchors, positives, negatives):
    """Every anchor's hard negatives, by scoring all rows with it."""
    scaled = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows}
    found = []
    for a in anchors:
        label, own = scaled[a]
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in scaled.items() if i != a)
        for minus, p, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [(i, -s) for s, i, other in ranked if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            found += [(a, p, rank, i, -minus, s) for rank, (i, s) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("copies", [0, 120])
def test_negatives_equal_brute_force(spark, copies):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    rows = [(n, int(rng.integers(4)), centres[n % 4] / 5 + rng.normal(size=20) / 6) for n in range(500)]
    rows += [(500 + n, n % 3, rows[10][2]) for n in range(copies)]  # ties with each other
    rows = [(n, label, [float(x) for x in v]) for n, label, v in rows]
    odd = [(None, 1, [1.0] * 20), (900, None, [1.0] * 20), (901, 1, None), (902, 1, [None] + [1.0] * 19), (903, 2, [float("nan")] * 20), (910, 2, [float("inf")] * 20), (911, 2, [])]
    items = spark.createDataFrame([(*r, 1, 2.0, "x") for r in rows + odd], VECTORS).repartition(3)
    got = hard_negatives.mine_hard_negatives(items, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    want = _negatives(rows, [r[0] for r in rows if r[0] % 10 == 0], 3, 4)
    assert sorted(map(tuple, got)) == want and len(want) > 100
    assert hard_negatives.mine_hard_negatives(items.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_index_omits_dimensions_but_no_pair():
    rng = np.random.default_rng(4)
    strength = np.linspace(5, 90, 64)
    anchors, rows = np.floor(rng.normal(size=(40, 64)) * strength), np.floor(rng.normal(size=(300, 64)) * strength)
    norms = hard_negatives.band_norms(rows)
    scores = anchors @ rows.T
    thresholds = np.sort(scores, axis=1)[:, -3]
    index = hard_negatives.AnchorIndex(anchors, thresholds, norms[:, -1].max())
    assert index.omitted.min() > 0
    anchor, row, score = index.join(rows, norms, np.ones(scores.shape, bool))
    assert len(anchor) == 120 and (score == scores[anchor, row]).all()


def test_token_files_round_trip(spark, documents, odd_rows, tokenizers, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 2000)
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    rng = random.Random(5)
    rows = odd_rows + [(100 + i, " ".join(rng.choices("some words that come again and again, in Texts".split(), k=i))) for i in range(60)]
    path = f"{tmp_path}/ids"
    token_files.write_token_files(documents(rows), path, file, 1)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(file)
    ids_of = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    read = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert [r.start for r in got] == [sum(map(len, read[:n])) for n in range(len(read))]
    assert [r.doc_id for r in got] == sorted([r[0] for r in rows if r[0]]) + [None]
    assert sorted(read) == sorted(ids_of(r[1]) for r in rows)
    name = spark.read.parquet(f"{path}/files").first().file
    one = token_files.TokenFile(path, name)
    place = len(one.index) - 1
    key = one.index["key"][place].as_py()
    assert one.documents(place, place + 1)[0].tolist() in [ids_of(r[1]) for r in rows if r[0] == key]


def test_token_files_of_an_empty_table_and_a_foreign_dictionary(spark, documents, tokenizers, tmp_path):
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    docs = documents([(1, "one two three")])
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", file, 1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
    token_files.write_token_files(docs, f"{tmp_path}/one", file, 1)
    (tmp_path / "one" / "dictionary").write_bytes(b"made-up other dictionary")
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.TokenFile(f"{tmp_path}/one", spark.read.parquet(f"{tmp_path}/one/files").first().file)


def _audited(rows, labels):
    """Every order applied document by document."""
    seen, judged = set(), []
    for key, text, part in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)), text in seen]
        seen.add(text)
        judged.append((part or "", fails, labels.get(key, (0, 0))))
    steps = {}
    for part in {j[0] for j in judged}:
        shares = [0] * 5
        for order in permutations(range(5)):
            left = [j for j in judged if j[0] == part]
            for step, f in enumerate(order, 1):
                gone = [j for j in left if j[1][f]]
                left = [j for j in left if not j[1][f]]
                failing = [j for j in judged if j[0] == part and j[1][f]]
                shares[f] += len(gone)
                steps[part, "".join("ABCDE"[i] for i in order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(j[1]) == 1 for j in failing), sum(j[2][0] for j in gone), sum(j[2][1] for j in gone),
                ]
        for (of, order, step), found in steps.items():
            if of == part:
                found.append(shares["ABCDE".index(order[step - 1])])
    return {(*k, *v) for k, v in steps.items()}


def test_filter_audit_equals_brute_force(spark, documents):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["BIG", "£5", "#tag", "é"]
    texts = [" ".join(rng.choices(vocabulary[:size], k=n)) for n in (0, 3, 199, 200, 260) for size in (20, 300, 404) for _ in range(3)]
    rows = [(i, rng.choice([*texts, None]), "a", rng.choice(["en", "de", None, ""])) for i in range(150)] + [(None, texts[-1], "a", "en")]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 150, 2)}
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.failure_cells(documents(rows), known), "ABCDE").collect()
    assert len(got) == 3 * 600 and set(map(tuple, got)) == _audited([(r[0], r[1], r[3]) for r in rows], labels)
    assert filter_audit.audit_orders(filter_audit.failure_cells(documents([]), known), "ABCDE").count() == 0
