import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, SCHEMA, documents, prose
from tidemark.llm import language_filters, merkle, ranked_search


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes, fanout):
    """The root and, for each leaf, the hashes before and after its path at every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i // fanout * fanout
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
        at = [i // fanout for i in at]
        nodes = [_hash(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def _expected_proofs(rows, fanout):
    nulls_first = lambda v: (v is not None, v if v is not None else 0)
    langs = sorted({r.lang for r in rows}, key=nulls_first)
    own = {lang: sorted((nulls_first(r.doc_id), _leaf(r)) for r in rows if r.lang == lang) for lang in langs}
    trees = [_tree([leaf for _, leaf in own[lang]], fanout) for lang in langs]
    root, tops = _tree([subroot for subroot, _ in trees], fanout)
    return sorted(
        (leaf, subroot, root, path + top)
        for lang, (subroot, paths), top in zip(langs, trees, tops)
        for (_, leaf), path in zip(own[lang], paths)
    )


@pytest.mark.parametrize("fanout,digits", [(2, 3), (3, 2), (2, 10)])
def test_manifest_equals_plain_trees_and_proves_every_document(spark, fanout, digits):
    sizes = {None: 1, "de": 8, "en": 77, "fr": 2, "é": 9}
    rows = [(i, prose(i, 3), lang, None if i % 5 else "web", i) for i, lang in enumerate(l for l, n in sizes.items() for _ in range(n))]
    rows += [(None, "", "en", None, None), (5, None, "en", "a", 1), (5, None, "en", "a", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("root", F.lit("x"))
    proofs = merkle.manifest(table, keep=["n_chars"], fanout=fanout, digits=digits).withColumn(
        "folded", merkle.folded(F.col("leaf"), F.col("siblings"))
    )
    got = proofs.collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in got) == _expected_proofs(table.collect(), fanout)
    assert all(r.folded == r.root for r in got)
    assert Counter((r.doc_id, r.n_chars) for r in got) == Counter((r[0], r[4]) for r in rows)


def test_manifest_of_no_and_of_one_document(spark):
    assert merkle.manifest(documents(spark, [])).count() == 0
    only = merkle.manifest(documents(spark, [(7, "a")])).first()
    assert only.leaf == only.subroot == only.root and only.siblings == []


SYLLABLES = {"aa": "ka lo mi tu re", "bb": "schu ein ber zug", "cc": "дом мир лес", "dd": "漢字 文本 語言", None: "xyz"}


def _text(lang, seed, words=60):
    rng = random.Random(seed)
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def test_languages_are_learned_and_told_apart(spark):
    langs = list(SYLLABLES)
    rows = [(i, _text(langs[i % 5], i), langs[i % 5], "en", 1, "s", "z", "c", "w") for i in range(600)]
    got = language_filters.predicted_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    tested = [(r.lang_pred, rows[r.doc_id][2]) for r in got if r.held_out and rows[r.doc_id][2]]
    assert len(got) == 600 and len(tested) > 100
    assert sum(a == b for a, b in tested) >= 0.98 * len(tested)
    assert {r.lang_pred for r in got} <= {"aa", "bb", "cc", "dd"} and all(0 <= r.score <= 1 for r in got)


def test_language_of_odd_texts(spark):
    odd = documents(spark, [*ODD, *[(100 + i, prose(i)) for i in range(9)], (200, "12 + 3 = 15!")])
    got = {r.doc_id: r for r in language_filters.predicted_languages(odd).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {1, 2, 6, 200}
    assert all(r.score == 0 for r in got.values() if r.lang_pred == "und")
    assert language_filters.predicted_languages(documents(spark, [])).count() == 0
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_filters.predicted_languages(unlabelled).collect()} == {"und"}


def test_filters_return_every_language_of_an_ngram_at_any_slice_size(monkeypatch):
    text = "Ab  c1dé–ß Straße " * 9
    whole = sorted(g for part in language_filters.grams(text) for g in part.tolist())
    monkeypatch.setattr(language_filters, "SLICE", 7)
    assert sorted(g for part in language_filters.grams(text) for g in part.tolist()) == whole
    filters = language_filters.LanguageFilters([f"l{i}" for i in range(70)], 5000, 4)
    own = next(language_filters.grams("abc"))
    for i in (0, 8, 69):
        filters.add(i, own)
    bits = [i for i in range(70) if filters.containing(own)[0][i // 8] >> i % 8 & 1]
    assert bits == [0, 8, 69]


def _ranked_by_hand(docs, items, k):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    own = {}
    for item, text in items:
        own.setdefault(item, set()).update(words(text))
    counts = [(i, Counter(words(text))) for i, text in docs]
    total, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    found = []
    for item, terms in own.items():
        scores = []
        for i, c in counts:
            m = 50 + (50 * sum(c.values()) * total) // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms
                if c[t]
            )
            scores += [(-score, i is None, i)] if score else []
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def test_ranking_equals_a_plain_loop(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["the", "Of", "and", "ñu", "x1", "日本", *prose(1, 60).split()]
    text = lambda n: rng.choice([" ", "\n", "--"]).join(rng.choices(vocabulary, weights=[40, 30, 20, *[1] * 63], k=n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(300)] + [(400 + i, "the same words") for i in range(30)]
    docs += [row for row in ODD if row[0] != 7] + [(500, None), (501, "THE" * 30)]
    items = [(i, text(25)) for i in range(40)] + [(3, "the more words"), (50, None), (51, ""), (None, "the words"), (52, "unheard-of")]
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit(1))
    for k, block in ((5, 1000), (50, 9)):
        got = ranked_search.ranked_documents(documents(spark, docs), asked, k=k, block_items=block)
        assert sorted(map(tuple, got.collect()), key=str) == _ranked_by_hand(docs, items, k)
    assert ranked_search.ranked_documents(documents(spark, []), asked).count() == 0
    assert ranked_search.ranked_documents(documents(spark, docs), asked.limit(0)).count() == 0


def test_terms_do_not_depend_on_slices(monkeypatch):
    text = ("Añb " + "x" * 40 + "-Z9_é  ").encode() * 5
    whole = [t for part in ranked_search.terms(text) for t in part]
    monkeypatch.setattr(ranked_search, "SLICE", 3)
    assert [t for part in ranked_search.terms(text) for t in part] == whole


def test_shared_sums_are_formed_once():
    common = {b"a", b"b", b"c", b"d", b"e", b"f", b"g", b"h"}
    graph = ranked_search.SharedSums({i: common | {str(i).encode()} for i in range(20)})
    assert len(graph.sums) == 7 + 20
