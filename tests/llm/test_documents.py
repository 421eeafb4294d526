"""Copies, repeated lines, licences, tokens, archives, benchmark leaks and toxicity, on rows made up for the test."""

import hashlib
import io
import os
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from orderlens.llm import bpe, decontamination, license_index, line_chunks, toxicity, warc_archive
from orderlens.llm.chunk_recipes import find_copies
from orderlens.llm.license_index import scan_licenses
from orderlens.llm.line_chunks import remove_repeated_lines

SCHEMA = "doc_id long, text string, id string, row int"
ODD = [(1, None, None, None), (2, "", "x", 1), (3, " \n\t ", "x", 1), (None, "no id", "x", 1), (4, "long " * 30_000, "x", 1)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(n))


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_copies(spark, digest_bytes):
    """One-byte digests make different chunks collide, which must change nothing."""
    rng = random.Random(4)
    texts = [prose(rng, rng.choice([3, 200, 900])) for _ in range(40)] + list("abcdefgh" * 30)
    rows = [(rng.randint(0, 400), t.replace(" ", rng.choice([" ", "\n", " \t "])), "x", 1) for t in texts for _ in range(rng.randint(1, 4))] + ODD + [(7, "no id", "", 0), (7, "no id", "", 0)]
    found = find_copies(spark.createDataFrame(rows, SCHEMA).repartition(3), digest_bytes=digest_bytes).collect()
    groups: dict = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(float("inf") if i is None else i)
    expected = [(None if i == float("inf") else i, None if min(g) == float("inf") else min(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == sorted(expected, key=str)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_repeated_lines_match_the_same_rule_in_python(spark):
    rng = random.Random(6)
    lines = [prose(rng, 3) for _ in range(60)]
    blocks = ["\n".join(rng.sample(lines, 12)) for _ in range(5)]
    rows = [(10 + i, "\n".join([*rng.sample(lines, rng.randint(0, 3)), rng.choice(blocks), prose(rng, 4), rng.choice(blocks)]), "x", 1) for i in range(40)] + ODD
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(found) == len(rows)
    seen, removed = set(), 0
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        left, kept = (text or "").split("\n"), found[i].kept.split("\n")
        assert found[i].n_lines == len(left) and found[i].n_removed == len(left) - (len(kept) if found[i].n_removed < len(left) else 0)
        # What went must have stood earlier, and what stays keeps its order.
        rest = iter(left)
        assert all(x in rest for x in kept) or found[i].n_removed == len(left)
        gone = [x for x in left if x not in kept]
        assert all(x in seen or left.count(x) > 1 for x in gone)
        seen.update(left)
        removed += found[i].n_removed
    assert removed > 300  # most lines of the repeated blocks


def test_short_repeated_blocks_go_whole(spark):
    rng = random.Random(7)
    blocks = [[prose(rng, 9) for _ in range(2 + n % 4)] for n in range(40)]
    around = [[prose(rng, 9) for _ in range(rng.randint(1, 3))] for _ in range(82)]
    rows = [(n, "\n".join([*around[2 * n], *block, *around[2 * n + 1]]), "", 1) for n, block in enumerate(blocks)]
    rows += [(100 + n, "\n".join([*around[2 * n + 1], "own", *block, f"own {n}", block[0]]), "", 1) for n, block in enumerate(blocks)]
    rows += [(200, "a\na\na", "", 1), (201, "b\nc\nb\nc\nb", "", 1)]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    for n, block in enumerate(blocks):
        assert found[n].kept == rows[n][1] and found[n].n_removed == 0
        single = around[2 * n + 1] if len(around[2 * n + 1]) == 1 else []  # one line is no block
        assert found[100 + n].kept.split("\n") == [*single, "own", f"own {n}", block[0]]
    assert (found[200].kept, found[201].kept) == ("a\na\na", "b\nc")


def test_licenses(spark):
    rows = [
        (10, "Released under the MIT License. (MIT-License)", "", 1),
        (11, "the Apache\nLicense, Version 2.0; mit\tlicense é license", "", 1),
        (12, "GNU General Public License version 3, GNU Lesser General Public License", "", 1),
        (13, "a license from mit", "", 1),
        (14, "Licensed under CC BY-NC 4.0.", "", 1),
        *ODD,
    ]
    found = {r.doc_id: tuple(r)[1:] for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[10][:6] == (7, 2, 3, 5, "mit", "mit")
    assert found[11][:6] == (10, 2, 1, 6, "apache,mit", "apache,mit")
    assert found[12][:6] == (11, 2, 1, 8, "gpl", "gpl,lgpl")
    assert found[13] == (4, 0, None, None, "", "", 0.0)
    assert found[14][:6] == (7, 0, None, None, "", "cc")
    assert found[1] == found[2] == found[3] == (0, 0, None, None, "", "", 0.0) and found[4][0] == 30_000
    assert all(0 <= x[-1] <= 1 for x in found.values())
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []


def test_licenses_match_a_plain_search_at_every_place(spark):
    rng = random.Random(5)
    phrases = [(text.split(), len(text.split()), label) for text, label in license_index.PHRASES.items()]
    notices = [(text.split(), key, label) for label, text, key in license_index.NOTICES]
    vocabulary = sorted({w for words, _, _ in phrases + notices for w in words if w != "*"})
    texts = []
    for _ in range(300):
        words = rng.choices([*vocabulary, "plain", "words"], k=rng.randint(0, 12))
        for template, _, _ in rng.sample(phrases + notices, rng.randint(0, 2)):
            words += [rng.choice(vocabulary) if w == "*" or rng.random() < 0.08 else w for w in template]
        texts.append(words)
    files = {w: sum(w in t for t in texts) for w in vocabulary}

    def expected(words):
        def places(template, key):
            least = min(files[w] for w in template if w != "*")
            for start in range(len(words)):
                there = [(w, i) for i, w in enumerate(template) if w != "*" and words[start + i : start + i + 1] == [w]]
                if sum(i < key for _, i in there) == sum(w != "*" for w in template[:key]) and any(files[w] == least for w, _ in there):
                    yield start

        base = [(start, label) for template, key, label in phrases for start in places(template, key)]
        labels = {label for _, label in base} | {label for template, key, label in notices if list(places(template, key))}
        starts = [start for start, _ in base]
        return len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in base})), ",".join(sorted(labels))

    rows = [(i, " ".join(words), "", 1) for i, words in enumerate(texts)]
    found = {r.doc_id: tuple(r)[1:7] for r in scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found == {i: expected(words) for i, words in enumerate(texts)}
    assert len({labels for *_, labels in found.values()}) > 10


def test_license_words_are_weighted_by_all_files(spark):
    """'modification' is common here, mostly in files without a licence, so a notice may lack it."""
    notice = "Redistribution and use in source and binary forms"
    others = [(10 + i, "use of any source by any person without modification by any person", "", 1) for i in range(20)]
    rows = [(1, f"{notice} are permitted", "", 1), (2, f"{notice}, with or without modification", "", 1), (3, f"{notice} are permitted provided that", "", 1), *others]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i].labels for i in (1, 2, 3, 10)] == ["bsd", "bsd", "bsd", ""]
    # Words of the notice by the files that hold them, 23 in all.
    files = {"redistribution": 3, "use": 23, "source": 23, "binary": 3, "forms": 3, "without": 21, "modification": 21}
    weight = {w: np.log(24 / (n + 0.5)) for w, n in files.items()}
    assert found[1].score == pytest.approx(1 - (weight["without"] + weight["modification"]) / sum(weight.values()))


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(path)
    known.no_truncation(), known.no_padding()
    rng = random.Random(8)
    texts = ["".join(rng.choices("aehtn  \n\t'slldé€😀ß漢0123.,!  \x00\r", k=rng.randint(1, 300))) for _ in range(200)]
    texts += ["x" * 5000, "ab" * 3000, "a <|endoftext|> b<|endoftext|>", "I'll we're  don't", "", "The cat   sat.\n\n\n on"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, None, None, None)]
    out = bpe.decode(bpe.encode(spark.createDataFrame(rows, SCHEMA), path), path).collect()
    for r in out:
        text = texts[r.doc_id] if r.doc_id is not None else ""
        ids = known.encode(text, add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == known.decode(ids, skip_special_tokens=False) == text
    assert bpe.encode(spark.createDataFrame([], SCHEMA), path).collect() == []


def test_archive_round_trip(spark, tmp_path):
    big, rng = "x" * 100, random.Random(1)
    pages = [(5, "u5", big), (3, "u\r\n3", big), (9, None, big), (1, "u1", "small"), (2, "u2", "small"), (4, "", None), (None, "n", big), (6, "e", "é" * 50), (7, "e", prose(rng, 50_000))]
    archives = warc_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), str(tmp_path / "a")).collect()
    assert sum(r.records for r in archives) == len(pages)
    found = {r.page_id: r for r in warc_archive.read_archives(spark, str(tmp_path / "a"), spark.createDataFrame(archives)).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = html == big and i != 3
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert found[i].payload == (None if revisit else data)


def test_broken_archives_are_told():
    """The damaged bytes are made up for the test."""
    words = b"WARC/1.1 response"
    record = warc_archive.record(1, "u", b"payload", "00", None)
    frame = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words)).compress(record)
    for lead in (words, zstandard.ZstdCompressor().compress(words)):
        whole = struct.pack("<II", warc_archive.DICTIONARY_FRAME, len(lead)) + lead + frame + frame
        assert list(warc_archive.read_records(io.BytesIO(whole))) == [record, record]
        for broken in (whole[:-3], whole[:6], b"1234" + whole[4:]):
            with pytest.raises(warc_archive.BrokenArchive):
                list(warc_archive.read_records(io.BytesIO(broken)))
    for broken in (record[:-5], record + b"x", record.replace(b"Content-Length", b"Other")):
        with pytest.raises(warc_archive.BrokenArchive):
            warc_archive.parse_record(broken)


def test_leaks(spark, monkeypatch):
    rng = random.Random(9)
    items = [(i, prose(rng, rng.randint(3, 50))) for i in range(30)] + [(30, None), (31, "..."), (32, "Same words here again and again today"), (33, "same words, here again and again today!")]
    changed = items[3][1].split()
    planted = {100: [5], 101: [7, 8], 102: [32, 33]}
    rows = [(i, prose(rng, 80), "", 1) for i in range(60)] + [(k, prose(rng, 40) + " -- " + ". ".join(items[n][1].upper().replace("É", "é") for n in v[:2]) + " " + prose(rng, 30), "", 1) for k, v in planted.items()]
    rows += [(103, " ".join(changed[: len(changed) // 3]), "", 1), *ODD]
    for per_pass in (20_000, 7):
        monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", per_pass)
        out = decontamination.with_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), out_col="id")
        assert {r.doc_id: sorted(x.item_id for x in r.id) for r in out.collect() if r.id} == planted


def test_edited_items_with_a_common_passage_are_found(spark, monkeypatch):
    rng = random.Random(10)
    passage = prose(rng, 285).split()
    items = [(i, " ".join([*passage, *prose(rng, 15).split()])) for i in range(5)]
    edited = items[2][1].split()
    for place in (40, 110, 180, 250):
        edited[place] = "changed"
    rows = [(1, " ".join([prose(rng, 60), *edited, prose(rng, 60)]), "", 1), (2, prose(rng, 500), "", 1)]
    results = []
    for per_pass in (20_000, 2):
        monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", per_pass)
        out = decontamination.with_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
        results.append({r.doc_id: {x.item_id: tuple(x)[1:] for x in r.leaks} for r in out})
    assert results[0] == results[1] and results[0][2] == {}
    similarity, first_word, n_words = results[0][1][2]
    assert similarity == pytest.approx((296 - 20) / (296 + 20)) and (first_word, n_words) == (60, 300)


def test_documents_shorter_than_the_item_are_compared(spark):
    rng = random.Random(11)
    items = [(i, prose(rng, 42)) for i in range(5)]
    words = [text.split() for _, text in items]
    rows = [(1, " ".join(words[1][:-1]), "", 1), (2, " ".join(words[2][3:]), "", 1), (3, " ".join(words[3][:20]), "", 1), (4, words[4][0], "", 1), *[(k, t, "", 1) for k, t in ((5, ""), (6, None))]]
    out = decontamination.with_leaks(spark.createDataFrame(rows, SCHEMA).coalesce(1), spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {r.doc_id: [tuple(x) for x in r.leaks] for r in out if r.leaks}
    assert found == {1: [(1, pytest.approx(37 / 38), 0, 41)], 2: [(2, pytest.approx(35 / 38), 0, 39)]}


def test_passes_are_finished_one_after_the_other(spark, monkeypatch):
    """What is returned searches nothing any more, so no worker holds the items of several passes."""
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 2)
    rng = random.Random(12)
    items = [(i, prose(rng, 20)) for i in range(6)]
    rows = [(1, f"{items[5][1]} and {items[0][1]}", "x", 1), (2, prose(rng, 50), "y", 2)]
    out = decontamination.with_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), out_col="text")
    assert "ArrowEvalPython" not in out._jdf.queryExecution().executedPlan().toString()
    assert out.columns == ["doc_id", "text", "id", "row"]
    assert {r.doc_id: ([x.item_id for x in r.text], r.id, r.row) for r in out.collect()} == {1: ([0, 5], "x", 1), 2: ([], "y", 2)}


def test_block_index_finds_all_within_the_radius():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 256, (3000, 8), np.uint8)
    prints[:50] = prints[0] ^ np.packbits(rng.random((50, 64)) < 0.25, axis=1)
    found = decontamination.BlockIndex(prints).within_radius(prints[0])
    near = np.flatnonzero(np.bitwise_count(prints ^ prints[0]).sum(axis=1) <= decontamination.RADIUS)
    assert found.tolist() == near.tolist() and len(near) > 20


def test_network_learns_and_its_gradients_are_right():
    rng = random.Random(3)
    make = lambda bad: prose(rng, rng.randint(5, 90)) + (" you vile oaf " if bad else " ") + prose(rng, 20)
    labels = [int(rng.random() < 0.3) for _ in range(500)]
    texts = [make(x) for x in labels]
    network = toxicity.train(texts[:350], labels[:350])
    right = (network.scores(pa.array(texts[350:])) >= 0.3) == np.array(labels[350:])
    assert right.mean() > 0.9
    assert ((0 <= network.scores(pa.array([None, "", "..."]))) & (network.scores(pa.array([None, "", "..."])) < 0.3)).all()

    small = toxicity.Network.new(1)
    small.values = {k: v.astype(np.float64) for k, v in small.values.items()}
    small.values["attention"] += 0.3
    words = toxicity.Words.of(*__import__("orderlens.llm.arrays", fromlist=["x"]).text_bytes(pa.array(texts[:4])))
    target = np.array([1.0, 0.0] * len(words.windows))[: len(words.windows)]
    loss = lambda: float(np.mean(np.logaddexp(0, small.logits(small.inputs(words), words.windows)) - target * small.logits(small.inputs(words), words.windows)))
    for name, gradient in small.gradients(words, words.windows, target).items():
        place = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        values, step = small.values[name], 1e-2
        values[place] += step
        more = loss()
        values[place] -= 2 * step
        less = loss()
        values[place] += step
        assert gradient[place] == pytest.approx((more - less) / (2 * step), rel=0.05, abs=1e-4), name


def test_scores_keep_columns_and_rows(spark):
    out = toxicity.with_score(spark.createDataFrame(ODD, SCHEMA), toxicity.Network.new(), out_col="row")
    assert out.columns == ["doc_id", "text", "id", "row"] and out.count() == len(ODD)
    assert toxicity.train([], []).scores(pa.array(["a"])).shape == (1,)


def test_pieces_merged_together_get_the_tokens_of_their_own_trees():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = bpe.BytePairs(file.read())
    pieces = [("  re-tokenised" * 9 + "ñandú漢字aaaaaaaa")[i : i + n] for n in (1, 2, 5, 17, 40) for i in range(60)]
    together = dict(vocabulary._merge(pieces))
    for piece in pieces:
        alone = bpe.PairTree([vocabulary.bytes_to_ids[b] for b in piece.encode()], vocabulary.merges).merged()
        assert np.frombuffer(together[piece], np.int32).tolist() == alone
