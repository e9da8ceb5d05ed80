import os
import random
import tracemalloc
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import ODD, documents, prose
from tests.support import tables_dir
from tidemark.llm import decontamination, licences, mixture, near_duplicates, text_quality, token_files


def _edited(text: str, every: int, seed: int) -> str:
    rng = random.Random(seed)
    words = text.split()
    for i in range(rng.randrange(every), len(words), every):
        words[i] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_find_planted_groups(spark):
    """Made-up groups of variants, copies and unrelated texts."""
    texts, group = [], {}
    for g in range(30):
        base = prose(1000 + g, 300)
        for v in [base, base.upper(), *(_edited(base, 120, s) for s in range(1 + g % 4 * 3))]:
            group[len(texts)] = g
            texts.append((len(texts), v))
    for n in range(100):
        group[len(texts)] = 1000 + n
        texts.append((len(texts), prose(n)))
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(spark, texts)).collect()}
    members = defaultdict(set)
    for doc_id, g in group.items():
        members[g].add(classes[doc_id])
    assert all(len(m) == 1 for m in members.values())
    assert len(set(classes.values())) == 130


def _similar_by_hand(texts, least):
    """Classes of texts joined by pairs of at least this similarity, over all pairs."""
    hasher, idf = near_duplicates.WordHasher(), np.ones(near_duplicates.IDF_CELLS)
    sets = [near_duplicates.weighted_shingles(hasher(text), idf) for text in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_duplicates.similarity(sets[i], sets[j]) >= least:
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_no_pair_of_a_bucket_is_missed_among_loose_variants(spark, monkeypatch):
    """Made-up variants of one text, too far from each other to be duplicates, some with a near copy."""
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 40)
    base = prose(77, 200)
    loose = [_edited(base, 28, s) for s in range(150)]
    texts = loose + [_edited(text, 90, s) for s, text in enumerate(loose[:60])]
    rows = [(i, 1, 1, i, 2) for i in range(len(texts))]
    crowded = spark.createDataFrame(rows, "id long, band int, value long, next long, texts long")
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    idf = spark.sparkContext.broadcast(np.ones(near_duplicates.IDF_CELLS))
    own = table.select("id", F.col("id").alias("class"))
    near_duplicates.ship_package(spark)
    links = near_duplicates.remaining_links(crowded, own, table, idf, 0.8).collect()
    group = list(range(len(texts)))
    for link in links:
        a, b = group[link.id], group[link.center]
        group = [b if g == a else g for g in group]
    same = lambda g: {frozenset(i for i, x in enumerate(g) if x == y) for y in g}
    expected = _similar_by_hand(texts, 0.8)
    assert same(group) == same(expected) and 60 < len(same(expected)) < 200


def test_near_duplicates_of_odd_documents(spark):
    rows = near_duplicates.duplicate_classes(documents(spark, ODD)).collect()
    classes = defaultdict(set)
    for r in rows:
        classes[r.class_id].add(r.doc_id)
    assert len(rows) == len(ODD) - 1
    assert {1, 2, 6} in classes.values() and {3, 4} in classes.values() and {7} in classes.values()
    assert near_duplicates.duplicate_classes(documents(spark, [])).count() == 0


def test_texts_of_a_large_batch_are_not_all_held_as_strings():
    batch = pa.RecordBatch.from_pydict({"text": [f"{i} " + "word " * 800 for i in range(4000)]})
    tracemalloc.start()
    try:
        list(near_duplicates._cell_batches([batch]))
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes / 2
    finally:
        tracemalloc.stop()


def test_words_of_an_earlier_task_are_let_go():
    earlier = weakref.ref(near_duplicates._task_hasher(1))
    near_duplicates._task_hasher(2)
    assert earlier() is None


def test_benchmark_items_are_found_with_other_numbers_and_names(spark):
    """Made-up questions; documents 3 and 4 change their values, 5 does so inconsistently."""
    item = "If Maria buys 3 pens for 12 dollars and then Maria gives 3 pens away, how much did each of the pens cost her?"
    other = item.replace("Maria", "Peter").replace("3", "7").replace("12", "35")
    docs = documents(
        spark,
        [
            *((i + 100, t) for i, t in enumerate(t for _, t in ODD)),
            (1, prose(1) + ". " + item + " " + prose(2)),
            (2, prose(3)),
            (3, prose(4) + ".\n" + other),
            (4, item.upper()[:20]),
            (5, " ".join(item.split()[:8])),
        ],
    )
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, prose(9))], "item_id long, text string")
    found = decontamination.leaked_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (3, 7)}
    assert decontamination.leaked_items(docs.limit(0), benchmark).count() == 0
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_beside_other_versions_of_them(spark):
    """Made-up questions; a worksheet holds one verbatim and others with new values."""
    item = "If Maria buys 3 pens for 12 dollars and then Maria gives 3 pens away, how much did each of the pens cost her?"
    versions = [item.replace("Maria", n).replace("3", str(20 + i)).replace("12", str(50 + i)) for i, n in enumerate(["Peter", "Anna", "Lena", "Paul"])]
    sums = ", ".join(f"{a} plus {b} is one sum" for a, b in [(3, 8), (5, 9), (2, 7), (6, 4), (1, 11)])
    docs = documents(spark, [(n, prose(n) + ". " + " ".join([item, *versions[:n]])) for n in range(5)] + [(9, prose(9) + " " + sums)])
    benchmark = spark.createDataFrame([(7, item), (8, sums)], "item_id long, text string")
    found = decontamination.leaked_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((n, 7) for n in range(5)), (9, 8)}


def test_benchmark_items_are_found_whatever_their_capitals_and_number_forms(spark):
    """Made-up questions, each with a version that has other names, numbers or capitals."""
    versions = [
        ("Tom has 3 boxes with pens. Tom gives 2 pens to a friend. How many pens are left for him?", {"Tom": "Max", "3": "8"}),
        ("A shop sells 40 lamps in a week and pays 90 for the rent, so what is left of it at the end?", {"40": "1,250", "90": "37.50"}),
        ("If Maria buys 3 pens for 12 dollars and then Maria gives 3 pens away, how much did each pen cost?", None),
    ]
    docs = []
    for n, (text, changes) in enumerate(versions):
        for old, new in (changes or {}).items():
            text = text.replace(old, new)
        docs.append((n, prose(n) + ". " + (text if changes else text.lower()) + " " + prose(50 + n)))
    benchmark = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(versions)], "item_id long, text string")
    found = decontamination.leaked_items(documents(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}


def test_quality_score_on_held_out_labels(spark):
    folder = tables_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = text_quality.quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.9


def test_quality_score_of_odd_documents(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(3, 1), (5, 0), (7, None), (None, 1), (55, 0)], "doc_id long, quality int")
    assert text_quality.quality_scores(docs, labels).count() == len(ODD)
    assert {r.score for r in text_quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert text_quality.quality_scores(docs.limit(0), labels).count() == 0


def test_isotonic_fit_never_falls():
    steps = text_quality.isotonic(np.array([0, 3, 0, 1, 0, 5.0]), np.array([2, 4, 0, 5, 0, 5.0]))
    assert np.all(np.diff(steps) >= 0) and steps[0] == 0 and steps[-1] == 1


def test_shares_are_capped_and_shared_out_again():
    assert mixture.share_out([100, 100, 0], [3, 1, 2], 300, 2) == [200, 100, 0]
    assert sum(mixture.share_out([10, 500, 70, 900], [3, 1, 2, 3], 2220, 2)) == pytest.approx(2220)


@pytest.mark.parametrize("n", [1, 2, 5, 1000, 4097])
def test_permutation_covers_all_blocks(n):
    assert sorted(mixture.permuted(np.arange(n), n, 3)) == list(range(n))


def test_mixture_meets_targets_and_rebuilds_texts(spark):
    texts = [(i, prose(i, 40 + i % 7 * 90), f"s{min(i % 9, 5)}") for i in range(300)] + [(900, None, None), (901, "a b", None)]
    docs = documents(spark, texts)
    mix = mixture.Mixture(docs, block_words=32)
    report = {r.doc_id: r for r in mix.report().collect()}
    assert len(report) == len(texts)
    taken, target = defaultdict(int), {}
    for doc_id, _, source in texts:
        r = report[doc_id]
        assert r.taken <= 2 * r.size
        taken[source] += r.taken
        target[source] = r.target
    assert all(abs(taken[s] - target[s]) <= 64 for s in target)
    words = defaultdict(list)
    rows = mix.mixed_documents().collect()
    for r in rows:
        words[r.doc_id].append(r.text.split())
        assert r.n_chars == len(r.text) and (r.start, r.size) == ("s", "z")
    whole = {doc_id: text.split() for doc_id, text, _ in texts if text}
    assert all(sum(map(len, w)) == report[d].taken and set(sum(w, [])) <= set(whole[d]) for d, w in words.items())
    assert mix.report().exceptAll(mixture.Mixture(docs, block_words=32).report()).count() == 0


def test_mixture_fills_equal_shards_and_meets_small_targets(spark):
    texts = [(i, prose(i, 300), "large") for i in range(60)] + [(100 + i, prose(i, 10), f"small{i}") for i in range(5)]
    docs = documents(spark, texts)
    mix = mixture.Mixture(docs, shards=8)
    report = mix.report().collect()
    for r in report:
        if r.source_size == 10:
            assert abs(r.taken - r.target) <= 1
    blocks = mix.shard_blocks().collect()
    assert len({(b.source, b.shard, b.slot) for b in blocks}) == len(blocks)
    assert sum(len(b.text.split()) for b in blocks) == sum(r.taken for r in report)
    sizes = Counter(b.shard for b in blocks)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 8
    held = Counter()
    for r in report:
        for p in r.places or []:
            held[p.shard] += p.words
    written = Counter()
    for b in blocks:
        written[b.shard] += len(b.text.split())
    assert held == written


def test_mixture_does_not_depend_on_partitions(spark):
    docs = documents(spark, [(i, prose(i, 5 + i % 90), f"s{i % 3}") for i in range(400)])
    reports, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        reports.append(sorted(map(str, mixture.Mixture(docs.repartition(int(partitions))).report().collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert reports[0] == reports[1]


def test_mixture_of_odd_documents(spark):
    docs = documents(spark, ODD)
    assert mixture.Mixture(docs).report().count() == len(ODD)
    assert mixture.Mixture(docs).mixed_documents().columns == docs.columns
    assert mixture.Mixture(docs.limit(0)).report().count() == 0
    assert mixture.Mixture(docs.limit(0)).mixed_documents().count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [*ODD, (30, "don't I'LL <|endoftext|> x<|ENDOFTEXT|>y"), (31, "İstanbul ΟΔΟΣ ½²3 éx ,́ a,'b")]
    manifest = token_files.write_token_files(documents(spark, odd), path, f"file://{tmp_path}/tokens")
    rows = token_files.token_file_contents(manifest).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((d for d, _ in odd), key=lambda d: (d is not None, d))
    start = 0
    for r in rows:
        texts = [t for d, t in odd if d == r.doc_id]
        ids = tokenizer.encode(texts[0] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    part = next(p for p in manifest.collect() if token_files.TokenFile(p.path).find(8))
    file = token_files.TokenFile(part.path)
    assert file.find(8)[0].tolist() == tokenizer.encode("one", add_special_tokens=False).ids + [token_files.END_ID]
    with open(part.path.removeprefix("file://"), "rb") as raw:
        plain = zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read()
    assert plain.startswith(file.ids(0).tobytes())


def test_empty_table_gives_no_token_files(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_files.write_token_files(documents(spark, []), path, f"file://{tmp_path}/none")
    assert token_files.token_file_contents(manifest).count() == 0


def test_encoder_gives_the_ids_of_whole_texts():
    """Made-up strings of letters, marks, signs and blanks from many scripts."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(8)
    common = "aB1 é.,-ß Ω…€’ Ж\n"
    odd = ["İ", "ı", "\u0307", "\ufb2a", "\ufb1d", "\u05d0\u05b8", "漢", "ｱ", "ﬁ", "²", "ŉ", "\u1c89", "\ua7cb", "🙂", "\u200b", "\u00a0", "\x1c", "\x85", "\u2028", "\u0000", "'s", "İ."]
    texts = ["Prof. İ. Yılmaz", "(MİLLİ)", "VALİLİĞİ, 2020"]
    texts += ["".join(rng.choices([*common, *odd], weights=[9] * len(common) + [rng.choice([0, 1])] * len(odd), k=rng.randint(0, 30))) for _ in range(20_000)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x250), rng.randrange(0x250, 0xD800)])) for _ in range(6)) for _ in range(20_000)]
    got = token_files.Encoder(tokenizer).encode(pa.array(texts))
    for text, ids, expected in zip(texts, got, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
        assert ids.tolist() == expected.ids, ascii(text)


def test_licences_are_stated_or_inherited(spark):
    rows = [
        (1, "a/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy"),
        (2, "a/b/c/x.txt", "nothing here"),
        (3, "a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (4, "a/b/own.txt", "// SPDX-License-Identifier: Apache-2.0\ncode"),
        (5, "top.txt", None),
        (6, None, "Licensed under CC BY-NC 4.0."),
        (7, "ab/x.txt", "a driving licence is a permission to drive"),
        (8, "a/z.txt", ""),
        (8, "a/z.txt", ""),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "file_id long, path string, text string, licence string")
    got = {r.file_id: (r.licence, r.source) for r in licences.file_licences(files).collect()}
    assert got == {
        1: ("MIT", "own"), 2: ("GPL-3.0", "a/b"), 3: ("GPL-3.0", "own"), 4: ("Apache-2.0", "own"), 5: (None, None),
        6: ("CC-BY-NC-4.0", "own"), 7: (None, None), 8: ("MIT", "a"),
    }
    assert licences.file_licences(files.limit(0)).count() == 0


def test_licence_statements_wrapped_over_lines(spark):
    header = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{}}"""
    rows = [
        (1, "a/x.c", header.format(3)),
        (2, "b/x.c", header.format(2)),
        (3, "c/COPYING", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright"),
        (4, "c/d/x.c", "int main() {}"),
        (5, "e/x.c", header.format(3).replace("GNU General", "GNU Lesser General")),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, text string")
    got = {r.file_id: r.licence for r in licences.file_licences(files).collect()}
    assert got == {1: "GPL-3.0", 2: "GPL-2.0", 3: "GPL-3.0", 4: "GPL-3.0", 5: "LGPL-3.0"}


def test_licences_by_identifier_title_paragraph_and_clauses(spark):
    bsd = "Copyright 2020 A. B.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:\n"
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    apache = (
        "Copyright 2020 A. B. Licensed under the Apache License, Version 2.0 (the 'License'); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at the address below. Unless required "
        "by law, software under the License comes without warranties."
    )
    stated = {
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "# SPDX-License-Identifier: BSD-2-Clause\ncode": "BSD-2-Clause",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": "MIT",
        "MIT License": "MIT",
        "The MIT License (MIT)\n\nCopyright": "MIT",
        apache: "Apache-2.0",
        bsd: "BSD-2-Clause",
        bsd + third: "BSD-3-Clause",
        "word " * 90_000 + "Released under the MIT License." + " word" * 90_000: "MIT",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "ISC",
        "Licensed under CC BY-SA 4.0".replace(" ", "\n"): "CC-BY-SA-4.0",
        "The licence plate needs the permission of the office, version 2 of the form": None,
    }
    files = spark.createDataFrame([(i, f"{i}/x", text) for i, text in enumerate(stated)], "file_id long, path string, text string")
    got = {r.file_id: r.licence for r in licences.file_licences(files).collect()}
    assert got == dict(enumerate(stated.values()))


def test_equal_licence_files_of_a_directory_go_to_the_smaller_name(spark):
    rows = [(1, "a/LICENSE.b", "ISC License"), (2, "a/LICENSE.a", "MIT License"), (3, "a/x", "")]
    files = spark.createDataFrame(rows, "file_id long, path string, text string")
    assert {r.file_id: r.licence for r in licences.file_licences(files).collect()}[3] == "MIT"


def test_pipeline_stages_on_odd_documents(spark):
    import corpus_pipeline

    folder = tables_dir("sf0.001")
    docs = documents(spark, [*ODD, *((100 + i, prose(i)) for i in range(20))])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    once = corpus_pipeline.keep_one_of_each(spark, docs, folder).collect()
    assert sorted(r.doc_id for r in once if r.doc_id is not None and r.doc_id < 100) == [1, 3, 5, 7, 8, 9]
    assert sum(r.doc_id is None for r in once) == 1
