"""Language identification, the filter audit and token alignment against plain
Python, on small rows made up for the tests."""

import itertools
import os
import random
import re

import pytest
import sentencepiece
from tokenizers import Tokenizer

from metrogrid.llm import jobs
from metrogrid.llm.byte_tokens import ByteTokenizer, byte_of_character
from metrogrid.llm.filter_audit import failure_cells, filter_steps
from metrogrid.llm.language_id import UNKNOWN, fit_languages, identify_languages
from metrogrid.llm.token_alignment import align_tokens

ODD = [None, "", " \n\t ", "12 34 %", "a", "É", "one<|endoftext|>two", "▁x", "a b  c \n\n d\t", "🙂🙂 ok",
       "Ａ①ﬁ\x00", "z" * 3000, " " * 50 + "end ", "<0x0A><s>"]
WORDS = {"aa": "kato mira sulo venta pirko halla".split(), "bb": "thraw gweld ystr cwmni ffordd llyn".split()}


def sentences(lang, rng, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def spoken(spark):
    rng = random.Random(3)
    rows = [(i, sentences(lang, rng, 5 + i % 60), lang, "x") for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(rows[0][0], rows[0][1], "aa", "x")] * 40
    rows += [(1000 + i, t, None, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(4)


def test_languages_of_texts_not_learned_from(spark, spoken):
    rng = random.Random(9)
    new = spark.createDataFrame([(sentences(lang, rng, 30), lang) for lang in ["aa", "bb"] * 10],
                                "text string, lang string")
    for most in (50, 2000):
        found = identify_languages(new, fit_languages(spoken, fit_texts=most), ["lang"]).collect()
        assert len(found) == 20 and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found)
    assert all(r.near for r in found)


def test_languages_of_odd_rows(spark, spoken):
    model = fit_languages(spoken)
    rows = identify_languages(spoken, model, ["doc_id", "score"]).where("doc_id >= 1000").collect()
    by = {r.doc_id - 1000: r for r in rows}
    assert len(by) == len(ODD) and set(rows[0].asDict()) == {"doc_id", "lang_pred", "score", "near"}
    for i, text in enumerate(ODD):
        letter = any(c.isalpha() for c in text or "")
        assert (by[i].lang_pred != UNKNOWN) == letter and (letter or by[i].score == 0)
    assert not by[ODD.index("z" * 3000)].near
    nothing = fit_languages(spoken.where("lang is null"))
    assert {r.lang_pred for r in identify_languages(spoken, nothing, []).collect()} == {UNKNOWN}
    assert identify_languages(spoken.limit(0), model, ["doc_id"]).count() == 0


def test_held_out_languages_of_a_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null")
    found = jobs.language_id_job(spark, folder).where("held_out and lang_pred <> 'und'").join(known, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 100


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text))}.items() if fails}


def audit_rows():
    rng = random.Random(1)
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long + " #", long.upper(), "x " * 150, "AB cd", "", None, "\u000b a b ", long, "", "AB cd"]
    rows = [(i, rng.choice(texts), rng.choice(["p", "q", "", None])) for i in range(80)]
    return rows + [rows[3], rows[3], (rows[5][0], rows[5][1], "p"), (None, long, "q"), (None, long, "q")]


def test_filters_in_every_order_equal_their_application(spark):
    rows = audit_rows()
    labels = [(i, i % 3 % 2, i % 5 // 4) for i in range(0, 80, 2)] + [(4, 0, 1), (None, 1, 1)]
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows],
                                 "doc_id long, text string, lang string, docs string, mask string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    steps = {(r.part, r.filter_order, r.step): r for r in filter_steps(failure_cells(docs, marks)).collect()}
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    judged = [(lang or "", i, failures(text or "") | (
        {"E"} if i is not None and i > first[text or ""] else set())) for i, text, lang in rows]
    parts = {p for p, _, _ in judged}
    assert len(steps) == len(parts) * 600
    for part in parts:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = [d for d in judged if d[0] == part]
            everything = left
            for n, f in enumerate(order, 1):
                gone = [d for d in left if f in d[2]]
                left = [d for d in left if f not in d[2]]
                removed_by[f] += len(gone)
                r = steps[part, "".join(order), n]
                assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == (
                    len(left), len(gone), sum(f in d[2] for d in everything) - len(gone),
                    sum(d[2] == {f} for d in everything), sum(d[1] in good for d in gone),
                    sum(d[1] in toxic for d in gone))
        assert all(r.shapley == removed_by[r.filter_order[r.step - 1]]
                   for (p, _, _), r in steps.items() if p == part)
    assert filter_steps(failure_cells(docs.limit(0), marks)).count() == 0


def token_files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, jobs.PIECES), "rb") as f:
        return jobs.tokenizer_spec(), f.read()


def test_ids_equal_the_tokenizers_own(spark):
    spec, _ = token_files()
    for plain in (False, True):
        own = Tokenizer.from_str(spec)
        own.encode_special_tokens = plain
        tokenizer = ByteTokenizer(spec, plain)
        for text in [t or "" for t in ODD] + ["\n" * 300_000]:
            assert tokenizer.ids(text) == own.encode(text, add_special_tokens=False).ids


def plain_groups(text, own, pieces, of):
    """Groups of ids by walking both token lists, or None for texts without tokens."""
    if not text:
        return None
    names = {i: k for k, i in own.get_vocab().items()}
    a = [(i, bytes(of[c] for c in names[i])) for i in own.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else
          pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
        return None
    ends = [list(itertools.accumulate(len(x) for _, x in side)) for side in (a, b)]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for (i, _), e in zip(side, at) if start < e <= end] for side, at in zip((a, b), ends)])
        start = end
    return groups


def test_token_links_equal_a_walk_over_both_lists(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice(["thing", "Unternehmen", "été", "x=1;", "\n"]) for _ in range(80))
                   for _ in range(30)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string, block string").repartition(3)
    spec, model = token_files()
    own = Tokenizer.from_str(spec)
    own.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    found, pairs = align_tokens(docs, spec, model)
    groups = {i: plain_groups(t, own, pieces, byte_of_character()) for i, t, _, _ in rows}
    links = {i: [(a, b) for g in gs or [] for a in g[0] for b in g[1]] for i, gs in groups.items()}
    counts = {}
    for pair in itertools.chain(*map(set, links.values())):
        counts[pair] = counts.get(pair, 0) + 1
    top = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    assert {((r.a, r.b), r["count"], r.best) for r in pairs.collect()} == {
        (p, n, n == top[p[0]]) for p, n in counts.items()}
    result = {r.doc_id: r for r in found.collect()}
    assert len(result) == len(rows) and groups[ODD.index("▁x")] is None
    for i, gs in groups.items():
        r = result[i]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(g[0]) for g in gs or []),
                                              sum(len(g[1]) for g in gs or []), len(gs or []))
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(links[i]), sum(counts[p] == top[p[0]] for p in links[i]), sum(counts[p] for p in links[i]))
        assert (r.groups_sha256 == "") == (gs is None)
    twice = align_tokens(docs.union(docs), spec, model)[0]
    assert twice.agg({"count_sum": "sum"}).first()[0] == 4 * sum(r.count_sum for r in result.values())
    assert align_tokens(docs.limit(0), spec, model)[0].count() == 0
