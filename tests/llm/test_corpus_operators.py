"""Each operator against a plain Python version of what it promises, on small odd documents."""

import collections
import hashlib
import math
import pathlib

import numpy as np
import pytest
from corpus import documents, frame, words
from pyspark.sql import functions as F

from refrain.llm import (
    archives,
    fingerprints,
    jaccard,
    language_model,
    licences,
    mixing,
    pieces,
    quality,
    repeats,
    toxicity,
)


def lowered(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(text)]


def test_quality_measures_and_ablation(spark):
    rows = documents()
    entries = quality.ledger(frame(spark, rows + rows[-3:]))
    found = entries.select("document.doc_id", *quality.MEASURES).collect()
    assert len(found) == len(rows) + 3
    texts = {r[0]: r[1] or "" for r in rows}
    for row in found:
        text = texts[row.doc_id]
        own = words(text)
        windows = list(zip(own, own[1:], own[2:]))
        times = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert tuple(row)[1:] == (len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"),
                                  len(lines), len(lines) - len(set(lines)), len(covered))
    kept = quality.keep_good(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    report = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(entries, quality.PROSE).collect()}
    fails = [r.failed_rules for r in entries.collect()]
    for bit, rule in enumerate(quality.RULES):
        assert report[rule.name] == (sum(f >> bit & 1 for f in fails), sum(f == 1 << bit for f in fails))


def components_by_brute_force(rows):
    sets = {}
    for i, text in {r[0]: r[1] for r in rows}.items():
        own = lowered(text)
        sets[i] = {tuple(own[k:k + 5]) for k in range(len(own) - 4)} or ({tuple(own)} if own else set())
    top = {i: i for i in sets}
    links = collections.Counter()

    def find(i):
        return i if top[i] == i else find(top[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                links.update([a, b])
                low, high = sorted((find(a), find(b)))
                top[high] = low
    return {i: (len(s), find(i), links[i]) for i, s in sets.items()}


@pytest.mark.parametrize("group_shingles", [200_000, 150])
def test_similar_documents(spark, monkeypatch, group_shingles):
    monkeypatch.setattr(jaccard, "GROUP_SHINGLES", group_shingles)  # small groups make classes visit each other
    rows = documents(seed=group_shingles, n=90)
    found = {r[0]: tuple(r)[1:] for r in jaccard.link_similar(frame(spark, rows)).collect()}
    assert found == components_by_brute_force(rows)
    kept = {r.doc_id for r in jaccard.keep_first(frame(spark, rows + rows[-5:])).collect()}
    assert kept == {i for i, (_, first, _) in found.items() if i == first}


def test_repeated_passages(spark):
    rows = documents(seed=3, n=90)
    owner, expected = {}, {}
    for i, text in sorted((r[0], r[1]) for r in rows):
        own, gone = words(text), set()
        for k in range(len(own) - 12):
            if owner.setdefault(tuple(own[k:k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        expected[i] = len(own), len(gone), [w for k, w in enumerate(own) if k not in gone]
    assert any(e[1] for e in expected.values())
    for row in repeats.remove_repeats(frame(spark, rows)).collect():
        assert (row.n_words, row.n_removed, words(row.kept_text)) == expected[row.document.doc_id]
    nameless = frame(spark, [(None, *r[1:]) for r in rows])
    assert repeats.remove_repeats(nameless).where("n_removed > 0").isEmpty()


def test_mix_meets_targets(spark):
    rows = documents(n=200)
    found = mixing.assign(frame(spark, rows), shards=5).collect()
    again = mixing.assign(frame(spark, rows[::-1]), shards=5).collect()
    by_id = lambda taken: {r.document.doc_id: (r.size, r.source_size, r.target, r.shards) for r in taken}
    assert by_id(found) == by_id(again) and len(found) == len(rows)
    sources = collections.defaultdict(list)
    for row in found:
        assert row.size == len(words(row.document.text)) and len(row.shards) <= 2
        sources[row.document.source].append(row)
    total = sum(r.size for r in found)
    assert math.isclose(sum(s[0].target for s in sources.values()), 1.5 * total)
    for own in sources.values():
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.size * len(r.shards) for r in own) - own[0].target) <= 0.05 * own[0].target
    mixed = mixing.mix(frame(spark, rows), shards=5)
    assert mixed.count() == sum(len(r.shards) for r in found) and mixed.columns == frame(spark, rows).columns


def test_splitting_tree_keeps_quotas():
    quotas = np.array([10, 0, 1000, 37])
    parts = mixing.split(quotas, 7, np.random.default_rng(1))
    assert parts.shape == (7, 4) and (parts.sum(axis=0) == quotas).all() and np.ptp(parts.sum(axis=1)) <= 2


def test_pieces_round_trip_and_differ(spark):
    rows = documents()
    found = (pieces.sample_pieces(frame(spark, rows), samples=3)
             .withColumn("back", pieces.decode_pieces(F.col("pieces"))).collect())
    texts, seen = {r[0]: r[1] or "" for r in rows}, collections.defaultdict(set)
    for row in found:
        assert row.back == texts[row.doc_id] and row.log_inclusion <= 1e-9
        seen[row.doc_id].add(tuple(row.pieces))
    assert set(seen) == set(texts) and sum(map(len, seen.values())) == len(found)


def test_every_segmentation_is_decoded(spark, tmp_path):
    rows = documents()
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    digests = {r[0]: hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows}
    found = pieces.text_pieces(spark, str(tmp_path)).collect()
    assert found and all(row.decoded_sha256 == digests[row.doc_id] for row in found)


def test_sampled_pieces_follow_their_probabilities():
    import pyarrow as pa

    from refrain.llm.words import blocks
    vocabulary, n = pieces.load_vocabulary(pieces.model_path()), 20_000
    block = next(blocks(pa.array(["the cat"] * n)))
    first, second = pieces.sample_block(block, np.arange(n), vocabulary, 2)
    split = lambda s, i: tuple(s.ids[s.offsets[i]:s.offsets[i + 1]])
    chance = {split(first, i): math.exp(first.log_prob[i]) for i in range(n)}
    pairs = collections.Counter((split(first, i), split(second, i)) for i in range(n))
    for (a, b), times in pairs.items():
        assert a != b
        expected = chance[a] * chance.get(b, 0) / (1 - chance[a])
        if expected > 0.005:
            assert abs(times / n - expected) < 5 * math.sqrt(expected / n)


def test_fingerprints(spark):
    rows = documents()
    order = sorted(((r[0], r[1] or "") for r in rows), reverse=True)
    after = {i: order[(k + 1) % len(order)][1] for k, (i, _) in enumerate(order)}
    roots = collections.defaultdict(set)
    for row in fingerprints.fingerprints(frame(spark, rows)).collect():
        text = dict(order)[row.doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[row.doc_id][:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        pairs = zip(text.split("\n") + [None] * 99, edited.split("\n") + [None] * 99)
        assert row.first_changed_paragraph == next((k for k, (a, b) in enumerate(pairs) if a != b), None)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        roots[text].add(row.fingerprint)
    assert all(len(r) == 1 for r in roots.values()) and len({r for s in roots.values() for r in s}) == len(roots)


def test_archives_round_trip(spark, tmp_path):
    rows = [(5, "http://a/é?x=1", "x" * 1500), (9, None, "x" * 1500), (7, "u v", None), (8, "u", "é" * 600),
            (3, "u", "small"), (4, "u", "small"), (2, "u", "\r\n\r\n"), (None, "u", "x" * 10)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
             for r in archives.read_packages(archives.write_pages(pages, f"file://{tmp_path}")).collect()}
    body = lambda html: (html or "").encode()
    assert found == {(i, len(body(h)), hashlib.sha1(body(h)).hexdigest(), "revisit" if i == 5 else "response",
                      9 if i == 5 else None) for i, _, h in rows}


def test_packages_of_other_writers(spark, tmp_path):
    # Made-up records in the shapes that common crawlers write.
    import base64
    import gzip
    import json
    import zipfile

    def record(kind, body, *head):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", *head, f"Content-Length: {len(body)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")
    http, digest = "Content-Type: application/http; msgtype=response", hashlib.sha1(b"page").digest()
    page = record("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\npage", http, "WARC-Target-URI: http://a/")
    again = record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", http, f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}")
    large = record("resource", np.random.default_rng(1).bytes(300_000))
    first = [record("warcinfo", b"software: x\r\n"), page, record("request", b"GET / HTTP/1.1\r\n\r\n"), again]
    line = {"url": "http://a/", "offset": str(len(first[0])), "length": str(len(page)), "filename": "one.warc.gz"}
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        package.writestr("archive/one.warc.gz", b"".join(first))
        package.writestr("archive/two.warc.gz", large + page)
        package.writestr("indexes/index.cdx.gz", gzip.compress(f"a)/ 20200101000000 {json.dumps(line)}\n".encode() * 2))
        package.writestr("datapackage.json", "{}")
    found = archives.read_packages(spark.createDataFrame([(f"{tmp_path}/other.wacz",)], "path string")).collect()
    assert sorted(r.record_type for r in found) == ["request", "resource", "response", "response", "revisit", "warcinfo"]
    assert {(r.payload, r.payload_digest) for r in found if r.record_type in ("response", "revisit")} == {
        (b"page", digest.hex()), (None, digest.hex())}
    assert max(r.payload_bytes or 0 for r in found) == 300_000


def test_records_are_read_by_many_tasks(spark, tmp_path):
    rng = np.random.default_rng(3)
    pages = spark.createDataFrame([(i, None, rng.bytes(2_000).hex()) for i in range(500)],
                                  "page_id long, url string, html string").coalesce(1)
    found = archives.read_packages(archives.write_pages(pages, f"file://{tmp_path}"))
    assert found.select(F.spark_partition_id()).distinct().count() > 4 and found.count() == 500


def test_large_directory_fields(tmp_path):
    import struct
    import zipfile
    path = tmp_path / "large.zip"
    with zipfile.ZipFile(path, "w") as package, package.open("a", "w", force_zip64=True) as member:
        member.write(b"stored")
    data = path.read_bytes()
    end = data.rfind(b"PK\x05\x06")
    length, offset = struct.unpack_from("<II", data, end + 12)
    record = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, length, offset)
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, end, 1)
    path.write_bytes(data[:end] + record + locator + data[end:end + 12] + b"\xff" * 8 + b"\0\0")
    with open(path, "rb") as file:
        place, size = archives.members(file, path.stat().st_size)["a"]
        file.seek(place)
        assert file.read(size) == b"stored"


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand for toxic words.
    rng = np.random.default_rng(5)
    plain, insults = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], ["fopdoodle", "gobermouch", "smellfungus"]
    rows = []
    for i in range(600):
        text, toxic = list(rng.choice(plain, 40)), i % 5 == 0
        for place in rng.integers(0, 40, 3) if toxic else []:
            text[place] = str(rng.choice(insults)) + "!"
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.train(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "x")], "doc_id long, text string")
    for row in toxicity.tag(table.select("doc_id", "text").unionByName(odd), tagger).collect():
        assert (row.score >= 0.5) == (row.doc_id >= 0 and row.doc_id % 5 == 0)
        if row.spans:
            assert {rows[row.doc_id][1][s.start:s.end] for s in row.spans} <= set(insults)


def test_every_telling_word_is_learned(spark, monkeypatch):
    # Made-up insults stand for toxic words; they occur far more often than there are documents.
    import pyarrow as pa
    monkeypatch.setattr(toxicity, "LABELLED", 400)
    insults = ["fopdoodle", "gobermouch", "smellfungus", "muckspout"]
    rows = [(i, "plain words " * 5 + f"{insults[i // 2 % 4]} one two three four five " * (20 * (i % 2)), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.train(table, table.select("doc_id", "toxic"))
    found = toxicity.words(next(toxicity.blocks(pa.array([" ".join(insults)]))), lower=True, gaps=toxicity.NO_LETTER)
    weights = dict(zip(tagger.telling.tolist(), tagger.weights))
    assert all(weights[h] != 0 for h in found.hashes.tolist())


def test_windows_end_with_their_text():
    # Made-up insults stand for toxic words.
    import pyarrow as pa
    block = next(toxicity.blocks(pa.array(["a fopdoodle", "gobermouch b"])))
    telling = np.sort(toxicity.words(next(toxicity.blocks(pa.array(["fopdoodle gobermouch"])))).hashes)
    chains, marks = toxicity._windows(block, np.array([0, 1]), telling)
    assert (chains >= 0).sum(axis=1).tolist() == [1, 1] and marks.sum(axis=1).tolist() == [0, 1]


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    weights, follow, plain = rng.normal(size=3), rng.normal(size=(2, 2)), -0.7
    tagger = toxicity.Tagger(np.arange(3, dtype=np.uint64), weights, plain, follow)
    places, numbers, length = np.array([0, 3, 4, 8]), np.array([2, 0, 1, 2]), 10
    emit = np.full(length, plain)
    emit[places] = weights[numbers]
    total, toxic = 0.0, np.zeros(length)
    for states in np.ndindex(*[2] * length):
        chance = math.exp(sum(emit[t] * s for t, s in enumerate(states)) + sum(follow[a, b] for a, b in zip(states, states[1:])))
        total, toxic = total + chance, toxic + chance * np.array(states)
    assert np.allclose(toxicity.chances(tagger, places, numbers, length, tagger.powers()), (toxic / total)[places])
    states, _ = toxicity._marginals(np.stack([np.zeros(length), emit], axis=1)[None], follow, np.ones(1))
    assert np.allclose(states[0, :, 1], toxic / total)


def backoff_scores(texts):
    """Words and log score of every text by plain counting."""
    runs = lambda own, n: collections.Counter(tuple(own[k:k + n]) for k in range(len(own) - n + 1))
    everywhere = [sum((runs(t, n) for t in texts.values()), collections.Counter()) for n in range(1, language_model.ORDER + 1)]
    scores = {}
    for i, own in texts.items():
        mine, score = [runs(own, n) for n in range(1, language_model.ORDER + 1)], 0.0
        others = lambda run: everywhere[len(run) - 1][run] - mine[len(run) - 1][run]
        for k in range(len(own)):
            for n in range(language_model.ORDER, 0, -1):
                run = tuple(own[k + 1 - n:k + 1]) if k + 1 >= n else None
                if n == 1:
                    score += math.log(max(others(run), 0.5) / everywhere[0].total())
                elif run and others(run):
                    score += math.log(others(run) / others(run[:-1]))
                    break
                else:
                    score += math.log(0.4)
        scores[i] = len(own), score
    return scores


@pytest.mark.parametrize("frequent", [1 << 21, 100, 0])
def test_language_model_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rows = documents(n=80)
    expected = backoff_scores({r[0]: lowered(r[1]) for r in rows})
    for row in language_model.score(frame(spark, rows)).collect():
        n_words, score = expected[row.doc_id]
        assert row.n_words == n_words and math.isclose(row.log_score, score, rel_tol=1e-3, abs_tol=1e-3)


@pytest.mark.parametrize("frequent", [1 << 21, 0])
def test_words_with_like_hashes_keep_their_own_counts(spark, monkeypatch, frequent):
    import pyarrow as pa

    from refrain.llm.words import blocks
    from refrain.llm.words import words as hashed
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    names, seen = [f"w{i}" for i in range(20_000)], {}
    for name, slot in zip(names, hashed(next(blocks(pa.array([" ".join(names)])))).hashes >> np.uint64(42)):
        if slot in seen:
            common, rare = seen[slot], name
        seen[slot] = name
    texts = [f"{common} a " * 500, f"{common} b " * 500, f"{rare} c", f"{rare} c d", "d"]
    expected = backoff_scores({i: text.split() for i, text in enumerate(texts)})
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in language_model.score(table).collect():
        assert math.isclose(row.log_score, expected[row.doc_id][1], rel_tol=1e-5)


def test_a_block_asks_once_for_a_run_of_many_documents(spark):
    # Made-up texts of the same few words: the questions don't grow with the number of documents.
    def asked(copies):
        texts = [(i, f"a b c d {i % 2}") for i in range(copies)]
        hashed = language_model.hashed_blocks(spark.createDataFrame(texts, "id long, text string").coalesce(1))
        known = language_model.Counts(5 * copies)
        rows = language_model.questions(hashed, 1, known).collect()
        return sum(len(language_model._unpack(row.runs, np.uint64)) for row in rows)
    assert asked(10) == asked(500) == 6


def test_known_pairs_in_a_new_order_score_lower(spark):
    texts = ["a b c", "a b c", "x b d", "x b d", "a b d"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.log_score for r in language_model.score(table).collect()}
    assert scores[0] > scores[4]


def test_licences_are_found_and_inherited(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "print(1)"), (3, "d/e.py", "x"),
            (4, "a/b/f.py", "x\nLicensed under the Apache License, Version 2.0.\ny"), (5, None, None),
            (6, "a/x/COPYING", "This work is licensed under the GNU General Public License, version 3."),
            (7, "a/x/y/z", "a licence to talk about other things entirely"), (7, "a/x/y/z", "same row twice")]
    found = licences.scan(spark.createDataFrame(rows, "id long, path string, text string")).collect()
    assert sorted((r.id, r.licence, r.found_in) for r in found if r.licence) == [
        (1, "MIT", "a/LICENSE"), (2, "MIT", "a"), (4, "Apache-2.0", "a/b/f.py"), (6, "GPL-3.0", "a/x/COPYING"),
        (7, "GPL-3.0", "a/x"), (7, "GPL-3.0", "a/x")]
    assert len(found) == len(rows)


def test_usual_licence_notices(spark):
    # Made-up files with the notices that real source trees carry.
    texts = {p.stem: p.read_text() for p in pathlib.Path(licences.__file__).with_name("licence_texts").glob("*.txt")}
    gpl = texts["GPL-3.0"].split("    This program is free software")[1].split("Also add")[0]
    gpl = "This program is free software" + gpl
    affero = texts["GPL-3.0"].replace("GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007",
                                      "GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007")
    files = [(f"{name}/LICENSE", text, name) for name, text in texts.items()]
    files += [(f"{name}/src/a.c", "int a;", name) for name in texts]
    files += [("x/a.py", "#!/usr/bin/python\n# Copyright 2020 A. Nobody\n#\n" + "".join(f"# {l}\n" for l in gpl.splitlines()) + "\nx = 1\n", "GPL-3.0"),
              ("x/b.c", "/* b.c\n\n" + gpl.replace("version 3", "version 2") + "*/\nint b;\n", "GPL-2.0"),
              ("x/c.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn c() {}", "MIT OR Apache-2.0"),
              ("x/d.c", "/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2.0"), ("x/e.py", "# SPDX-License-Identifier: MIT", "MIT"),
              ("x/f.md", "# f\n\nMIT License\n", "MIT"), ("y/COPYING", affero, "AGPL-3.0"), ("x/g.py", "print('no licence here')", None)]
    table = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(files)], "id long, path string, text string")
    found = {r.path: r.licence for r in licences.scan(table).collect()}
    assert found == {path: licence for path, _, licence in files}


def test_empty_tables(spark, tmp_path):
    empty = frame(spark, [])
    assert quality.keep_good(empty).isEmpty() and jaccard.keep_first(empty).isEmpty()
    assert repeats.drop_repeats(empty).isEmpty() and mixing.mix(empty).isEmpty()
    assert pieces.sample_pieces(empty).isEmpty() and fingerprints.fingerprints(empty).isEmpty()
    assert language_model.score(empty).isEmpty()
    tagger = toxicity.train(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.tag(empty, tagger).isEmpty()
    assert licences.scan(empty, "doc_id", "source").isEmpty()
    pages = empty.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    assert archives.read_packages(archives.write_pages(pages, f"file://{tmp_path}")).isEmpty()
