"""Archives, languages, licences, mixing and the whole pipeline."""

from __future__ import annotations

import base64
import collections
import gzip
import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from ridelake.llm import language, licences, mixing, warc

# Made-up pages: shared, empty and missing payloads, and one that looks like a record.
PAGES = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2\n", "<p>é</p>"), (3, None, "<p>é</p>"), (4, "u", None),
         (9, "u", ""), (5, "u", "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n"), (6, "u", "y" * 100_000),
         (None, "u", "<p>é</p>"), (None, None, "alone")]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "archives")
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), path)
    return path


def test_archives_give_back_every_page(spark, archive):
    found = {(r.record_id, r.payload_digest): r for r in warc.read_archives(spark, archive).collect()}
    assert len(found) == len(PAGES)
    owner = collections.defaultdict(int)
    for page, _, html in PAGES:
        owner[html or ""] = max(owner[html or ""], page or 0)
    for page, _, html in PAGES:
        data = (html or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        r = found[f"<urn:page:{'' if page is None else page}>", digest]
        assert r.payload_bytes == len(data)
        if (page or 0) == owner[html or ""]:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{owner[html or '']}>", None)


def test_archive_filters_and_packed_files(spark, archive, tmp_path):
    records = warc.read_archives(spark, archive, payload=False)
    assert records.where("record_type = 'revisit'").count() == 4
    assert records.where("record_type IN ('response', 'x') AND record_id = '<urn:page:6>'").count() == 1
    assert records.where("payload_bytes > 1000").count() == 1
    assert records.where("payload IS NOT NULL").count() == 0
    reader = warc.WarcReader(archive, True)
    with gzip.open(tmp_path / "a.warc.gz", "wb") as file:
        for part in reader.partitions():
            file.write(open(part.path, "rb").read())
    assert sorted(map(str, warc.read_archives(spark, str(tmp_path)).collect())) == sorted(
        map(str, warc.read_archives(spark, archive).collect()))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(2)
    # Made-up languages, each with syllables of its own and some that all share.
    own = {lang: ["".join(draw.choices(letters, k=2)) for _ in range(30)]
           for lang, letters in (("aa", "abcdeo"), ("bb", "fghijo"), ("cc", "éèàuox"))}
    def text(lang, n):
        return " ".join("".join(draw.choices(own[lang] + ["on", "el"], k=3)) for _ in range(n))
    rows = [(i, text(lang, draw.randint(5, 80)), lang) for i in range(300) for lang in own]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 200"))
    found = language.identify(docs.where("doc_id >= 200"), model)
    assert found.count() == 300
    pairs = found.select("doc_id", "lang_pred").collect()
    expected = collections.Counter((i, lang) for i, _, lang in rows if i >= 200)
    assert sum((collections.Counter(map(tuple, pairs)) & expected).values()) > 290
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "é"), (None, text("aa", 9000))],
                                "doc_id long, text string")
    result = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert [result[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and result[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in result.values())
    empty = language.train(docs.where("doc_id < 0"))
    assert {r.lang_pred for r in language.identify(odd, empty).collect()} == {"und"}


@pytest.mark.parametrize("n", [2, 4, 6, 30])
def test_codewords_differ_in_many_places(n):
    codes = language.codewords(n)
    distance = min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i])
    assert distance >= codes.shape[1] / 4


def test_licence_notices_in_texts(spark):
    filler = "some other words that say nothing of terms " * 40
    both = licences.BSD_PERMISSION  # opens either licence
    texts = [(name, f"{filler[:k * 37]}\n{notice}\n{filler}")
             for k, (name, notice) in enumerate(licences.NOTICES) if notice != both]
    edited = licences.NOTICES[2][1].replace("publish,", "print,")
    rows = [*texts, ("MIT", filler + edited.upper()), ("none", filler), ("none", None), ("none", ""),
            (None, "released under the mit licence")]
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.licences == ([] if r.doc_id in ("none", None) else [r.doc_id]), r


def test_licences_with_common_words(spark):
    """Edited notices keep the name of the closest licence; words of two licences name both."""
    bsd3 = licences.BSD_PERMISSION + licences.BSD_CONDITIONS + licences.BSD_ENDORSEMENT
    lesser = dict(licences.NOTICES)["LGPL-3.0-or-later"]
    rows = [(1, "before\n" + licences.BSD_PERMISSION), (2, bsd3.replace("copyright holder", "Made Up Company")),
            (3, bsd3.replace(licences.BSD_ENDORSEMENT, "THIS SOFTWARE IS PROVIDED AS IS")),
            (4, lesser.replace("This program", "Made Up Program")), (5, lesser.replace("Lesser ", ""))]
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {
        1: ["BSD-2-Clause", "BSD-3-Clause"], 2: ["BSD-3-Clause"], 3: ["BSD-2-Clause"],
        4: ["LGPL-3.0-or-later"], 5: ["GPL-3.0-or-later"]}


def test_notices_of_few_words(spark):
    reserved = "LicenseRef-All-Rights-Reserved"
    rows = [(1, "All rights reserved."), (2, "some words before\nALL RIGHTS RESERVED.\nand after"),
            (3, "all rights are reserved"), (4, "all rights"), (5, "reserved. All rights"),
            (6, "All rights reserved. Released under the MIT License.")]
    found = {r.doc_id: r for r in licences.find_notices(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert {i: r.licences for i, r in found.items()} == {
        1: [reserved], 2: [reserved], 3: [], 4: [], 5: [], 6: [reserved, "MIT"]}
    assert [(n.first_word, n.n_words, n.share) for n in found[2].notices] == [(3, 3, 1.0)]


def test_notices_are_found_as_by_full_search(spark, docs):
    notice = [("x", "one two three four five six seven eight nine ten eleven twelve")]
    draw = random.Random(4)
    rows = []
    for i in range(300):
        own = notice[0][1].split()
        for _ in range(draw.randint(0, 2)):
            own[draw.choice([0, 1, -1, -2])] = "changed"
        text = draw.choices(["a", "b", "c", "d"], k=draw.randint(0, 60)) + own + draw.choices("efgh", k=9)
        rows.append((i, " ".join(text)))
    wanted = notice[0][1].split()
    shingles = {tuple(wanted[k:k + 5]) for k in range(8)}
    for r in licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), notice).collect():
        own = rows[r.doc_id][1].split()
        held = shingles & {tuple(own[k:k + 5]) for k in range(len(own))}
        assert bool(r.licences) == (len(held) >= 0.8 * len(shingles))


def test_shares_stop_at_the_cap():
    plan = {s.source: s.target for s in mixing.shares({"b": 10, None: 10, "a": 1000, "é": 100}, [1, 2, 3], 3)}
    assert plan == {"a": 760, "b": 30, "é": 300, None: 30}
    assert mixing.shares({}, [1], 3) == [] and mixing.shares({"a": 0}, [1], 3)[0].target == 0


def test_permutations_reach_every_place_once():
    for n in (1, 2, 3, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 9)) == list(range(n))


def test_mix_takes_the_targets(docs, odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 50)
    mix = mixing.taken_words(docs, [1, 2, 3]).collect()
    assert len(mix) == docs.count()
    taken = collections.Counter()
    for r in mix:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[r.source] - r.target) <= 1 for r in mix)
    assert sorted(map(str, mixing.taken_words(docs, [1, 2, 3]).collect())) == sorted(map(str, mix))
    assert mixing.taken_words(odd_docs, [1, 2]).count() == odd_docs.count()
    assert mixing.taken_words(docs.limit(0), [1]).count() == 0


def test_mixed_documents_hold_the_words_taken(docs):
    taken = {r.id: r.taken for r in mixing.taken_words(docs, [1, 2, 3]).collect()}
    mixed = mixing.mixed_documents(docs, [1, 2, 3])
    assert mixed.columns == docs.columns
    words = collections.Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.encode().split())
    assert words == collections.Counter({i: n for i, n in taken.items() if n})


def test_pipeline_stages_keep_what_they_should(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.drop("kept", "size", "start", "cluster", "text_sha256").write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() > 0 and {"doc_id", "ids", "sequence_id", "offset"} <= set(pieces.columns)
    current = spark.read.parquet(f"{folder}/documents.parquet")
    texts = [r.text or "" for r in current.collect()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, current, folder)
        assert after.columns == current.columns, name
        current = after.cache()
    kept = [r.text for r in current.collect()]
    assert len(kept) == len(set(kept)) and set(kept) < set(texts)


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    words = [f"w{k}" for k in range(105)]
    near, far = list(words), list(words)
    near[30] = near[70] = "changed"  # 91 of 111 shingles in common: 0.82
    far[20] = far[50] = far[80] = "other"  # 86 of 116 with the first text: 0.74
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))]
    kept = corpus_pipeline.near_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    left = sorted(r.doc_id for r in kept.collect())
    assert left in ([1, 3], [2, 3])


def test_pipeline_decides_row_by_row(spark):
    """Missing and repeated ids neither save a bad document nor cost a good one."""
    draw = random.Random(8)
    good = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(6)]
    bad = "one two " * 90
    rows = [(None, bad), (7, bad), (7, good[0]), (None, good[1]), (None, good[2]), (3, good[3]), (3, good[3]),
            (3, good[4]), (None, good[4] + " more"), (None, None), (9, good[5])]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    for (_, stage), left in zip(corpus_pipeline.STAGES[:3], (8, 7, 6)):
        docs = stage(spark, docs, "").cache()
        assert docs.count() == left
    found = {r.text.removesuffix(" more") for r in docs.collect()}
    assert found == set(good)
    mixed = corpus_pipeline.source_mixing(spark, docs, "")
    assert mixed.columns == docs.columns and {r.text.removesuffix(" more") for r in mixed.collect()} == set(good)


def test_pipeline_of_no_documents(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
