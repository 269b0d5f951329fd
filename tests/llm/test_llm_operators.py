"""The corpus operators on small made-up rows: against brute force, exact round trips, held-out rows."""

import collections
import functools
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenantlens.llm import licences, toxicity, training_order
from tenantlens.llm.components import connected_components
from tenantlens.llm.exact_duplicates import RadixTrie, distinct_texts, duplicate_report
from tenantlens.llm.frequent_lines import line_frequency_report, without_frequent_lines
from tenantlens.llm.labelled import held_out
from tenantlens.llm.licences import NOTICES, licence_notices, train_classifier
from tenantlens.llm.mixing import mixed_documents, mixing_report, route, source_targets
from tenantlens.llm.near_duplicates import near_duplicate_groups, similar_sets, without_near_duplicates
from tenantlens.llm.quality import quality_scores, train_additive_model
from tenantlens.llm.sentencepiece_codec import load_model, with_decoded_text, with_token_ids
from tenantlens.llm.storage import arrow_uri, shared_uri
from tenantlens.llm.toxicity import fit_word_weights, swap_terms, toxicity_scores, train_toxicity_model
from tenantlens.llm.training_order import feistel_places, read_training_order, write_training_order
from tenantlens.llm.warc import archived_pages, register_warc, write_archives

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, row string, score double"


def sentence(rng, n):
    return " ".join(rng.choice(["ab", "cde", "Fg", "hij", "k", "lmn", "op", "qr", "stu", "vw"]) + str(rng.randrange(40)) for _ in range(n))


def made_up_texts():
    """Invented texts: unique ones, copies, edited copies, null, empty, short and very long ones."""
    rng = random.Random(5)
    texts = [sentence(rng, n) for n in (3, 4, 5, 6, 40, 80, 120, 20_000)]
    base = sentence(rng, 100).split()
    for _ in range(30):  # a chain of edits: neighbours are similar, far ones are not
        base = [*base]
        base[rng.randrange(100)] = "edit" + str(rng.randrange(999))
        texts.append(" ".join(base))
    return [*texts, texts[4], texts[4].upper(), texts[4] + "\n", None, None, "", "  \t", "a b", "A  b"]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts under ids that repeat once, with a null id and columns named like internal ones."""
    texts = made_up_texts()
    rows = [(i if i != 3 else None, t, f"s{i % 3}" if i % 7 else None, "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


def shingles(text):
    w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = collections.Counter((r.doc_id, len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    assert collections.Counter(map(tuple, near_duplicate_groups(docs).collect())) == want
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.dropDuplicates().count() == len(set(group))


def test_t_occurrence_search_finds_all_similar_sets():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, 30)).astype(np.uint64) for _ in range(60)] * 2
    want = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j
            and 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))}
    assert set(similar_sets(sets, range(len(sets)), 75)) == want


def test_components_of_a_chain_a_hub_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(7, i) for i in range(100, 130)] + [(5, 5), (40, 20)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 20 for i in range(20, 41)}, 7: 7, **{i: 7 for i in range(100, 130)}}


def test_exact_duplicates(docs):
    rows = docs.select("doc_id", "text").collect()
    low = [re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "") for r in rows]
    best = {t: max((r.doc_id for r, u in zip(rows, low) if u == t and r.doc_id is not None), default=None) for t in low}
    want = collections.Counter((r.doc_id, best[t], low.count(t), r.doc_id == best[t], hashlib.sha256(t.encode()).hexdigest())
                               for r, t in zip(rows, low))
    assert collections.Counter(map(tuple, duplicate_report(docs).collect())) == want
    assert distinct_texts(docs).count() == len(set(low))


def test_radix_trie_keeps_prefixes_apart():
    words = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab" * 50, b"ab" * 49 + b"ac"]
    trie = RadixTrie()
    for n, w in enumerate(words * 2):
        trie.node(w)[2] = n
    assert sorted(trie.values()) == list(range(len(words), 2 * len(words)))


def targets_one_by_one(sizes):
    """The rule for targets in plain Python, for {source: size}."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    free, left, targets = set(order), sum(sizes.values()), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > 3 * sizes[s]]
        targets |= {s: 3.0 * sizes[s] if full else unit * weight[s] for s in full or free}
        left -= sum(targets[s] for s in full)
        free -= set(full or free)
    return targets


def test_targets_stop_at_three_times_the_source(spark):
    rng = random.Random(9)
    for sizes in ({"a": 10, "b": 500, None: 490}, {f"é{i}" if i else None: int(10 ** rng.uniform(0, 5)) for i in range(300)}):
        found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
        assert found == pytest.approx(targets_one_by_one(sizes))


def cheapest_flow(words, quotas, passes):
    """(words delivered, cost) of the best flow, by trying all deliveries; pass n costs n a word."""
    sets = [set(c) for n in range(len(quotas) + 1) for c in itertools.combinations(quotas, n)]
    best = (0, 0)
    for flow in itertools.product(*(range(passes * w + 1) for w in words.values())):
        fits = all(sum(f for p, f in zip(words, flow) if set(p) <= s) <= sum(quotas[q] for q in s) for s in sets)
        cost = sum(i // w + 1 for f, w in zip(flow, words.values()) for i in range(f))
        if fits:
            best = max(best, (sum(flow), -cost))
    return best


def test_flow_equals_trying_all_deliveries():
    rng = random.Random(4)
    for _ in range(60):
        patterns = rng.sample([("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "b", "c")], 4)
        words = {p: rng.randrange(1, 4) for p in patterns}
        quotas = {s: rng.randrange(6) for s in "abc"}
        flow = route(words, quotas, 2)
        cost = sum(i // words[p] + 1 for p, f in flow.items() for i in range(f))
        assert (sum(flow.values()), -cost) == cheapest_flow(words, quotas, 2)


def test_mix_of_very_many_and_of_overlapping_sources(spark):
    hosts = spark.range(120_000).selectExpr("id AS doc_id", "concat('host', id) AS source", "repeat('w ', int(id % 50)) AS text")
    report = mixing_report(hosts).persist()
    assert report.count() == 120_000 and report.where("abs(taken - target) > size / 2 + 1").isEmpty()  # whole documents
    rows = [(i, "w " * 10, [["a"], ["a", "b"], ["b", "c"], ["c"]][i % 4]) for i in range(400)]
    shared = spark.createDataFrame(rows, "doc_id long, text string, of array<string>")
    for most in (100, 1):  # all overlapping patterns routed, or only the largest
        report = mixing_report(shared, sources=F.col("of"), most_patterns=most)
        assert report.count() == 400 and report.agg(F.sum("taken")).first()[0] == pytest.approx(6000, abs=40)


def test_flow_spreads_repetition_over_overlapping_sources():
    words = {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert route(words, {"a": 15, "b": 15}) == {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert route(words, {"a": 40, "b": 0}) == {("a",): 20, ("a", "b"): 20, ("b",): 0}


def test_mix_takes_near_the_targets_and_repeats_documents(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 50), "small" if i % 10 == 0 else "large", "x", 0.0) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], DOCS)
    report = mixing_report(docs).collect()
    for target in {r.target for r in report}:
        assert abs(sum(r.taken for r in report if r.target == target) - target) <= 25
    assert all(r.taken <= 3 * r.size for r in report)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r.doc_id: r.taken // 50 for r in report if r.taken}
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == taken


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = ["   indented\n\tcode  x", "日本 café 😀", " ", "aaaaaaaaaa " * 30, "x" * 5000,
           "don't m² x²y 3rd_a,b  (c)d½e"]
    texts = spark.createDataFrame([(t, 1) for t in [*odd, *made_up_texts()]], "text string, token_ids int")
    model = load_model()
    for row in with_decoded_text(with_token_ids(texts, model), model, "token_ids_").collect():
        assert row.token_ids_ == (None if row.text is None else library.encode(row.text))
        assert row.decoded == row.text
    for row in with_token_ids(texts, model, decoded="decoded").collect():
        assert row.decoded == row.text


@pytest.mark.parametrize("with_bytes", [False, True])
def test_unigram_ids_equal_the_library(tmp_path, with_bytes):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    # A model written by hand: a few pieces with invented scores.
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = with_bytes
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    kinds = proto.ModelProto.SentencePiece
    pieces = [("<unk>", 0.0, kinds.UNKNOWN), ("<s>", 0.0, kinds.CONTROL), ("</s>", 0.0, kinds.CONTROL)]
    pieces += [(f"<0x{i:02X}>", 0.0, kinds.BYTE) for i in range(256 * with_bytes)]
    pieces += [(p, -2.5 - i * 0.37, kinds.NORMAL) for i, p in enumerate(["▁", "a", "b", "▁a", "ab", "ba", "aba", "c", "▁bab", "!"])]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = tmp_path / "hand.model"
    path.write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    rng = random.Random(6)
    texts = ["xy", "x y", "x!?z", "aéé b", "", *("".join(rng.choices("abc xyé!?", k=rng.randrange(30))) for _ in range(400))]
    for small in ({}, {"remembered_units": 5, "block_chars": 16, "table_cells": 8}):
        assert [i.tolist() for i in load_model(str(path), **small).encode(texts)] == library.encode(texts)


def test_permutation_uses_every_place_once():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(feistel_places(np.arange(size), size, 7).tolist()) == list(range(size))


def test_shards_hold_every_token_and_resume(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/docs")
    index = write_training_order(spark.read.parquet(f"{tmp_path}/docs"), f"{tmp_path}/shards", length=64, span=100).collect()
    records = list(read_training_order(f"{tmp_path}/shards", length=64))
    assert sorted(r.slot for r in index) == list(range(len(records)))
    ends = sum(int((r == 50256).sum()) for r in records)
    padded = sum(64 - r.n_tokens for r in index)
    assert ends - padded == docs.count()
    later = list(read_training_order(f"{tmp_path}/shards", start=9, length=64))
    assert all((a == b).all() for a, b in zip(later, records[9:], strict=True))


def test_slots_are_the_permutation_and_tokens_those_of_whole_texts(spark, docs, tmp_path):
    """Undoing the permutation gives back the ids of all texts, white space of every kind included."""
    odd = ["a \xa0 \xa0 b", "a\t \tb", "  x  y \n z ", "end.\n  next 's", "\x1c \x1c a", " ", "a\u2003 b \u2003c"]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    docs.select("doc_id", "text").unionByName(rows).coalesce(1).write.parquet(f"{tmp_path}/docs")
    table = spark.read.parquet(f"{tmp_path}/docs").coalesce(1)
    index = {r.slot: r for r in write_training_order(table, f"{tmp_path}/my shards", length=64, span=100, seed=3).collect()}
    records = list(read_training_order(f"{tmp_path}/my shards", length=64))
    order = feistel_places(np.arange(len(records)), len(records), 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        coder = training_order.WordTokenizer(f.read()).coder
    expected = [i for r in table.collect() for i in [*coder.encode_ordinary(r.text or ""), 50256]]
    assert [int(i) for slot in order for i in records[slot][:index[slot].n_tokens]] == expected
    assert all(r.shard == s // 100 and r.offset == s % 100 * 128 for s, r in index.items())


def test_stored_sequences_take_less_room_than_each_compressed_alone(spark, docs, tmp_path, monkeypatch):
    seen, store = {}, training_order.stored
    monkeypatch.setattr(training_order, "stored", lambda df, purpose, **options: seen.setdefault(purpose, store(df, purpose, **options)))
    write_training_order(docs.coalesce(1), f"{tmp_path}/shards", length=64, span=100)
    size = sum(os.path.getsize(file.removeprefix("file://")) for file in seen["sequences"].inputFiles())
    assert size < sum(len(pa.compress(r.tobytes(), "zstd", asbytes=True)) for r in read_training_order(f"{tmp_path}/shards", length=64))


def test_folders_are_where_spark_puts_them(spark, tmp_path):
    assert arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b" and arrow_uri("hdfs://host:8020/x") == "hdfs://host:8020/x"
    assert arrow_uri("file:/x") == arrow_uri("file:///x") == arrow_uri("/x") == "file:///x"
    assert shared_uri(spark, f"{tmp_path}/x") == f"file://{tmp_path}/x"
    with pytest.raises(ValueError):
        arrow_uri("ftp://host/x")
    hadoop = spark._jsc.hadoopConfiguration()
    before = hadoop.get("fs.defaultFS")
    hadoop.set("fs.defaultFS", "viewfs://cluster/")
    hadoop.set("fs.viewfs.mounttable.cluster.link./data", f"file://{tmp_path}")
    try:
        assert shared_uri(spark, "/data/x") == "viewfs://cluster/data/x"
    finally:
        hadoop.set("fs.defaultFS", before)


def test_sequences_do_not_depend_on_how_files_are_split(spark, docs, tmp_path, monkeypatch):
    docs.repartition(6).write.parquet(f"{tmp_path}/docs")
    cut, setting = training_order._cut, "spark.sql.files.maxPartitionBytes"

    def cut_after_new_splits(*args):
        spark.conf.set(setting, "1k")
        return cut(*args)

    monkeypatch.setattr(training_order, "_cut", cut_after_new_splits)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        index = write_training_order(spark.read.parquet(f"{tmp_path}/docs"), f"{tmp_path}/shards", length=64, span=100).collect()
    finally:
        spark.conf.unset(setting)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    records = list(read_training_order(f"{tmp_path}/shards", length=64))
    assert sorted(r.slot for r in index) == list(range(len(records))) and len({r.shard for r in index}) > 1
    assert sum(int((r == 50256).sum()) for r in records) - sum(64 - r.n_tokens for r in index) == docs.count()


def test_line_rules(spark):
    body = "\n".join(f"line {i} of this text has words w{i} x{i} y{i} z{i}" for i in range(10))
    rows = [(i, "Menu  home\n" + body.replace("text", f"text{i}"), "h", "x", 0.0) for i in range(30)]
    rows += [(100 + i, f"own{i} " * 3 + "\n" + "\n".join(f"common line {j} a{j} b{j} c{j} d{j}" for j in range(12)), "h", "x", 0.0) for i in range(25)]
    rows += [(200, None, None, None, None), (201, "a b c a b c", "h", "x", 0.0), (202, "#x\n#x\n\n", "h", "x", 0.0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in line_frequency_report(docs, max_share=0.3).collect()}
    assert found[0].kept and not found[100].base_failed and not found[100].kept
    assert tuple(found[200])[1:8] == (0, 0, 0, 0, 0, True, False)
    assert tuple(found[201])[1:6] == (6, 6, 0, 0, 6)
    assert tuple(found[202])[1:6] == (2, 4, 2, 1, 0)
    cleaned = {r.doc_id: r.text for r in without_frequent_lines(docs, max_share=0.3).collect()}
    assert cleaned[0] == rows[0][1].removeprefix("Menu  home\n") and cleaned[200] is None


def test_copies_of_a_text_are_one_document_for_its_lines(spark):
    texts = ["\n".join(f"line {i} of text {n} has words w{i} x{i} y{i} z{i}" for i in range(10)) for n in range(30)]
    docs = spark.createDataFrame([(i, texts[max(0, i - 40)], "h", "x", 0.0) for i in range(70)], DOCS)
    assert all(r.kept and r.removed_chars == 0 for r in line_frequency_report(docs).collect())
    assert without_frequent_lines(docs).exceptAll(docs).count() == 0


def test_training_half_holds_every_class(spark):
    ordinary = ["some words here", "more ordinary words", "a third line of text"]
    for n in (0, 1, 2, 3):
        families, pairs, weights, intercepts = train_classifier(NOTICES, ordinary[:n])
        column = {p: i for i, p in enumerate(pairs)}

        def family(text):
            found = {column[p] for p in licences._pairs(text) if p in column}
            return families[int(np.argmax(weights[sorted(found)].sum(0) + intercepts))]

        assert {f for f, notice in NOTICES if family(notice) != f} == set()
        assert family("License the under MIT released some") == "unknown"


def test_licences(spark):
    rows = [(1, "some words here\nReleased under the MIT License.\nmore"), (2, "Licensed under the Apache License, Version 2.0."),
            (3, "a licence to nothing in particular"), (4, None), (5, ""), (2, "Licensed under the Apache License, Version 2.0.")]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).where("confirmed").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(1, 0, "MIT"), (2, 0, "Apache-2.0")} and len(found) == 2


def test_licences_inside_lines_and_of_similar_wording(spark):
    header = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as "
              "published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    ordinary = "the rain in this town is part of the day and of any work in the fields "
    texts = {"MIT": ordinary * 8 + "Released under the MIT License. " + ordinary, "GPL-2.0": header.format("General", 2),
             "GPL-3.0": header.format("General", 3), "AGPL-3.0": header.format("Affero General", 3),
             "LGPL-2.1": header.format("Lesser General", "2.1").replace("\n", " "), "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
             "older": header.format("General", 1), "other": "Released under the Sample License."}
    found = licence_notices(spark.createDataFrame([*texts.items(), ("none", ordinary)], "doc_id string, text string"))
    families = collections.defaultdict(set)
    for r in found.where("confirmed").collect():
        families[r.doc_id].add(r.family)
    assert families == {f: {f} for f in texts if f not in ("older", "other")}


def test_licence_titles_negations_and_mentions(spark):
    header = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
              "published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n")
    texts = {"MIT License": ["MIT"], "The MIT License (MIT)\n\nCopyright (c) 2021 Some Body": ["MIT"], "Apache License": ["Apache"],
             "GNU GENERAL PUBLIC LICENSE": ["GPL"], "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nmore": ["GPL-3.0"],
             "This work is not released under the MIT License.": [], "We read about the MIT License in a book": [], header * 2: ["GPL-3.0"] * 2,
             "This work is not released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
             "Licensed under the MIT License or the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
             "long words " * 200_000 + "Released under the ISC License.": ["ISC"]}
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "MIT License", None)]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string, family string")).where("confirmed").collect()
    assert all(r.probability > 0.5 for r in found)
    assert [sorted(r.family for r in found if r.doc_id == i) for i in range(len(texts))] == list(texts.values())
    assert [r.family for r in found if r.doc_id is None] == ["MIT"]


def test_archives_return_every_page(spark):
    long = "<html>é" + "x" * 200
    rows = [(3, "http://a/", long), (2, "http://b/", long), (5, "u\r\nv", "short"), (6, None, "short"), (7, "c", None), (8, "d", "\r\n\r\n" * 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(pages).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert got[page] == (len(data), hashlib.sha256(data).hexdigest(), *(("revisit", 2) if page == 3 else ("response", None)))
    _, folder = write_archives(pages)
    register_warc(spark)
    revisits = spark.read.format("warc").option("payload", "false").load(folder).where("record_type = 'revisit'")
    assert [r.target_uri for r in revisits.collect()] == ["http://a/"]


def labelled_rows(spark, bad):
    rng = random.Random(3)
    texts = [(i, " ".join([sentence(rng, 30), bad(i)] if i % 4 == 0 else [sentence(rng, 32)])) for i in range(600)]
    docs = spark.createDataFrame([*texts, (None, None)], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 0)) for i, _ in texts] + [(None, 1, 0), (9999, None, None)],
                                       "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("scores, sign", [(quality_scores, 1), (toxicity_scores, 0)])
def test_classifiers_on_held_out_rows(spark, scores, sign):
    docs, labels = labelled_rows(spark, lambda i: "### $$$ %%% badword " * 4)
    rows = scores(docs, labels).where("held_out").collect()
    assert len(rows) > 80 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == (sign if r.doc_id % 4 else 1 - sign) for r in rows) >= 0.95 * len(rows)


def test_held_out_is_a_fifth_and_false_for_null(spark):
    assert spark.range(1000).where(held_out(F.col("id"))).count() in range(150, 250)
    assert spark.sql("SELECT CAST(NULL AS LONG) AS id").select(held_out(F.col("id"))).first()[0] is False


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert np.mean((train_additive_model(x, y).score(x) > 0.5) == y) > 0.9


def test_swapped_groups_score_alike():
    assert swap_terms("Women and men, womenfolk") == "men and women, womenfolk"
    rows = [np.array([0, 1])] * 20 + [np.array([2])] * 20  # feature 1 names a group that only appears in bad texts
    labels = np.array([1.0] * 20 + [0.0] * 20)
    pairs = [(np.array([0, 1]), np.array([0, 3]))] * 20
    free, _ = fit_word_weights(rows, labels, pairs, 4, fairness=0.0)
    fair, _ = fit_word_weights(rows, labels, pairs, 4)
    assert abs(fair[1] - fair[3]) < 0.2 * abs(free[1] - free[3])


def test_neutral_mention_of_a_group_is_not_toxic(spark, monkeypatch):
    """Made-up texts, in which only toxic ones name the group."""
    rng = random.Random(8)
    texts = [(i, sentence(rng, 20) + (f" women {chr(97 + i // 3 % 20) * 4}" if i % 3 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in texts], "doc_id long, toxic int")
    neutral = [sentence(rng, 20) + " women" for _ in range(20)]
    fair = train_toxicity_model(docs, labels).score(neutral)
    monkeypatch.setattr(toxicity, "fit_word_weights", functools.partial(fit_word_weights, fairness=0.0))
    free = train_toxicity_model(docs, labels).score(neutral)
    assert (free > 0.5).all() and (fair < 0.5).all()


def test_empty_tables(spark, tmp_path):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (near_duplicate_groups(docs), duplicate_report(docs), mixing_report(docs), mixed_documents(docs),
                   quality_scores(docs, labels), toxicity_scores(docs, labels), with_token_ids(docs, load_model()),
                   line_frequency_report(docs), licence_notices(docs), write_training_order(docs),
                   archived_pages(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert result.count() == 0
