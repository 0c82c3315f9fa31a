"""Small texts and vectors, made up here, against plain-Python versions of each operator."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import quality_rules as rules
from tickwise.llm.elias_fano import EliasFano
from tickwise.llm.encoding import TextEncoder, tokenizer_file
from tickwise.llm.nearest_vectors import SearchSettings, hilbert_keys, nearest_vectors
from tickwise.llm.ngram_join import choose_bands, keep_one_of_each, ngram_join
from tickwise.llm.ngram_model import fit_ngram_model, score_texts
from tickwise.llm.packing import pack_sequences
from tickwise.llm.pair_bpe import decode_texts, encode_texts, round_trip_digests
from tickwise.llm.personal_data import find_personal_data, masked_texts, span_list
from tickwise.llm.quality_model import FEATURES, fit_additive_model, keep_likely_good
from tickwise.llm.token_counts import count_tokens
from tickwise.llm.token_files import read_token_files, write_token_files

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
BPE = tokenizer_file("byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string, n_words string"
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h", "  two   spaces\n\n and  lines \r\n",
    "naïve café — 日本語 🙂🙂 it's 12,345 <|endoftext|> end", "aaaaaaaaaaaaa aaa aaaa " * 30, "word " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "hot" if i % 3 else None, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(BPE)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_elias_fano_select_and_find():
    random = np.random.default_rng(1)
    for values in ([], [0], range(500), random.integers(0, 2**62, 3000), [*range(900), *random.integers(0, 2**45, 900)]):
        values = np.unique(np.array(list(values), dtype=np.uint64))
        coded, _ = EliasFano.from_buffer(EliasFano.encode(values).to_bytes())
        assert (coded.select(np.arange(len(values))) == values).all()
        assert (coded.find(values) == np.arange(len(values))).all()
        assert (coded.find(np.setdiff1d(np.arange(2000, dtype=np.uint64), values)) == -1).all()


def test_token_files_round_trip(docs, library_ids, scratch_dir):
    rows = read_token_files(write_token_files(docs, BPE, scratch_dir)).orderBy("doc_id").collect()
    place = 0
    for row, ids in zip(rows, library_ids, strict=True):
        ids = [*ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (place, len(ids), checksum(ids))
        assert np.frombuffer(row.ids, "<u2").tolist() == ids
        place += len(ids)


def test_packing_places_every_token_once(docs, library_ids):
    pieces = pack_sequences(docs, BPE, sequence_tokens=64, window_sequences=4, targets={"hot": 3, "": 1}).collect()
    place = 0
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.sequence_id * 64 + piece.offset == place and piece.offset + piece.length <= 64
        ids = [*library_ids[piece.doc_id], 1]
        part = ids[piece.start : piece.start + piece.length]
        assert np.frombuffer(piece.ids, "<u2").tolist() == part and piece.ids_crc32 == checksum(part)
        assert piece.doc_tokens == len(ids)
        place += piece.length
    assert place == sum(len(ids) + 1 for ids in library_ids)


def test_packing_keeps_source_shares(spark):
    rows = [(i, "word " * 500, "big" if i % 4 else "small") for i in range(80)]
    pieces = pack_sequences(spark.createDataFrame(rows, "doc_id long, text string, source string"), BPE, 128, window_sequences=8)
    window = F.floor(F.col("sequence_id") / 8)
    small = F.sum(F.when(F.col("doc_id") % 4 == 0, F.col("length")).otherwise(0)) / F.sum("length")
    shares = [row[1] for row in pieces.groupBy(window).agg(small).orderBy(window).collect()]
    assert len(shares) > 20 and all(abs(share - 0.25) < 0.01 for share in shares[:-1])


def test_packing_keeps_documents_of_rare_sources_whole(spark):
    rows = [(i, "word " * 100, "rare" if i % 200 == 7 else "unnamed" if i % 200 == 8 else "big") for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for targets in (None, {"big": 1.0, "rare": 0.001}):
        pieces = pack_sequences(frame, BPE, 128, window_sequences=8, targets=targets).groupBy("doc_id").count()
        assert pieces.agg(F.max("count")).first()[0] <= 3  # cut at ends of sequences only
    with pytest.raises(ValueError):
        pack_sequences(frame, BPE, targets={"big": -1.0})


def test_packing_keeps_targets_of_many_sources(spark):
    frame = spark.range(1200).selectExpr("id AS doc_id", "repeat('word ', 45) AS text", "concat('s', id) AS source")
    pieces = pack_sequences(frame, BPE, 8, targets={f"s{i}": 1 if i % 2 else 3 for i in range(1200)}).where("start < 40")
    ends = pieces.groupBy(F.col("doc_id") % 2).agg(F.max("sequence_id")).orderBy(F.col("doc_id") % 2).collect()
    assert ends[0][1] < 0.75 * ends[1][1]  # at three times the pace, two thirds of the stream are enough


def test_encoder_keeps_only_short_pieces_that_return():
    with open(BPE, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    text = " ".join(["start", *(f"once{i}" for i in range(2000)), *["again", "x" * 5000] * 3])
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, encoder.id_type).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert "again" in encoder.pieces and "x" * 5000 not in encoder.pieces and len(encoder.pieces) < 20


def test_token_counts(docs, library_ids):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counts = {row.doc_id: row.n_tokens for row in count_tokens(docs, path).collect()}
    assert counts == {i: len(model.encode(text or "")) for i, text in enumerate(TEXTS)}
    assert {row.doc_id: row.n_tokens for row in count_tokens(docs, BPE).collect()} == {i: len(v) for i, v in enumerate(library_ids)}


def test_pair_encoding_matches_library_and_decodes(docs, library_ids):
    encoded = encode_texts(docs, BPE)
    assert {row.doc_id: row.ids for row in encoded.collect()} == dict(enumerate(library_ids))
    assert {row.doc_id: row.text for row in decode_texts(encoded, BPE).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert round_trip_digests(docs, BPE).count() == len(TEXTS)


def _grams(text):
    words = WORDS.findall(text or "")
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_join_finds_all_links(spark):
    random = np.random.default_rng(3)
    texts = list(TEXTS)
    for _ in range(6):
        base = [f"w{k}" for k in random.integers(0, 500, 90)]
        for change in range(12):  # near copies of one text, some of them equal
            copy = list(base)
            copy[change % 7 * 3 : change % 7 * 3 + change % 4] = ["x"] * (change % 4)
            texts.append(" ".join(copy))
    sets = [_grams(text) for text in texts]
    close = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [{j for j, b in enumerate(sets) if j != i and close(a, b)} for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(texts))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row.doc_id: row for row in ngram_join(frame).collect()}
    assert {i: (row.class_id, row.n_links) for i, row in rows.items()} == {i: (label[i], len(links[i])) for i in range(len(texts))}
    assert {row.doc_id for row in keep_one_of_each(frame).collect()} == set(label)


def test_texts_stay_in_place_when_copies_are_dropped(spark):
    frame = spark.createDataFrame([(1, "one two three"), (2, "one two three"), (3, "four")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = keep_one_of_each(frame)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(row.doc_id for row in kept.collect()) == [1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_band_choice_reaches_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9)):
        bands, width = choose_bands(similarity, recall)
        assert bands * width <= 256 and 1 - (1 - similarity**width) ** bands >= recall


def test_rules_policies_and_ablation(spark, docs):
    texts = ["good words of every kind " + " ".join(f"w{i}" for i in range(60)), "### " * 80, "same line of text here\n" * 40]
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    ledger = rules.rule_ledger(frame)
    kept = {row.doc_id for row in ledger.where(rules.passes(rules.WEB_POLICY)).collect()}
    assert kept == {100} and {row.doc_id for row in rules.keep_good(frame).collect()} == {100}
    measures = {row.doc_id: row for row in ledger.collect()}
    assert measures[102].n_dup_lines == 39 and measures[101].n_symbols == 240 and measures[0].n_words == 0
    failed = {row.rule: row.n_failed for row in rules.rule_ablation(ledger, rules.WEB_POLICY).collect()}
    assert failed["too_few_words"] == 8 and failed["symbols"] == 2


def test_additive_model_learns_an_interaction():
    random = np.random.default_rng(5)
    x = random.uniform(size=(4000, len(FEATURES)))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = fit_additive_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert fit_additive_model(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_classifier_keeps_good_texts(spark):
    texts = [" ".join(f"w{i * k % 97}" for k in range(80)) + ("" if i % 2 else " ### $$$" * 40) for i in range(1, 201)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = frame.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality")).where("doc_id < 100")
    assert {row.doc_id for row in keep_likely_good(frame, labels).collect()} == set(range(0, 200, 2))
    assert keep_likely_good(frame, labels.where("false")).count() == 200


def test_language_model_matches_counts(spark, docs):
    fold = lambda text: [*WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    tokens = [fold(text) for text in TEXTS]
    single = Counter(word for some in tokens[:8] for word in some)
    pairs = Counter(pair for some in tokens[:8] for pair in zip([None, *some], some))
    triples = Counter(run for some in tokens[:8] for run in zip([None, *some], some, some[1:]))
    total, size = sum(single.values()), len(single)
    alone = lambda word: (single[word] + 0.1) / (total + 0.1 * (size + 1))

    followed = Counter(context for context, _ in pairs)
    followed_pairs = Counter(run[:2] for run in triples)

    def behind(context, word):
        if not single[context]:
            return alone(word)
        return (pairs[context, word] + followed[context] * alone(word)) / (single[context] + followed[context])

    def behind_two(before, context, word):
        different = followed_pairs[before, context]
        if not different:
            return behind(context, word)
        return (triples[before, context, word] + different * behind(context, word)) / (pairs[before, context] + different)

    model = fit_ngram_model(docs.where("doc_id < 8"))
    assert (model.n_tokens, model.n_words) == (total, size)
    for row in score_texts(docs, model).collect():
        some = tokens[row.doc_id]
        assert row.n_tokens == len(some) and row.n_known == sum(single[word] > 0 for word in some)
        assert math.isclose(row.base_score, sum(math.log10(alone(word)) for word in some), abs_tol=1e-6)
        exact = math.log10(behind(None, some[0])) + sum(math.log10(behind_two(*run)) for run in zip([None, *some], some, some[1:]))
        assert abs(row.score - exact) <= 0.022 * len(some)  # half a step of the stored probabilities


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_recall_and_odd_rows(spark):
    random = np.random.default_rng(9)
    vectors = random.normal(size=(900, 16)).round(2)
    vectors[500:520] = vectors[500]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0]), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0, 10, SearchSettings(block_rows=128)).collect()
    hits = 0
    for query in range(0, 900, 20):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(900), -scores.round(9))) if i != query][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 11)) and all(math.isclose(s, scores[i]) for _, i, s in mine)
        hits += len(set(best) & {r[1] for r in mine})
    assert hits >= 0.9 * 450


def test_personal_data_by_format_and_context(spark):
    # Made-up addresses and numbers.
    texts = {i: f"text {i} customer number A{i}-55{i}@shop.example yes" for i in range(8)}
    texts |= {10: "please note customer number ZX-99431 thanks", 11: None, 12: "ip 1.2.3.4 not 1.2.3.400, card 4111 1111 1111 1111, +1 (555) 010-9999"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("spans", F.lit(1))
    spans = {row.doc_id: row.s for row in find_personal_data(frame).select("doc_id", span_list(F.col("spans")).alias("s")).collect()}
    assert spans[10] == "email:28:36" and spans[11] == ""
    assert spans[12] == "ip:3:10,card:31:50,phone:52:69"
    masked = {row.doc_id: row.text for row in masked_texts(frame).collect()}
    assert masked[10] == "please note customer number <email> thanks" and masked[11] is None
    assert masked[12] == "ip <ip> not 1.2.3.400, card <card>, <phone>"


def test_identifiers_learned_from_contexts(spark):
    # Made-up addresses and identifiers.
    texts = [f"Person{i} wrote. Contact:  user{i}@shop.example today, the weather is fine" for i in range(12)]
    texts += [
        "contact: 555 010 9999 today",
        "Contact\nQuillfeather, please",
        "contact = " + "k7" * 60,
        "Contact the office",
        "later QUILLFEATHER called the office",
        "the day the office closed",
        "contact quillfeather",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: [span.value for span in row.spans] for row in find_personal_data(frame).collect()}
    assert [found[i] for i in range(12)] == [[f"user{i}@shop.example"] for i in range(12)]
    assert [found[i] for i in range(12, 19)] == [
        ["555 010 9999"], ["Quillfeather"], ["k7" * 60], [], ["QUILLFEATHER"], [], ["quillfeather"]
    ]


def test_common_words_before_addresses_are_not_trusted(spark):
    # Made-up addresses.
    texts = [f"write to user{i}@shop.example" for i in range(8)] + [f"went to town{i}" for i in range(8)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sum(len(row.spans) for row in find_personal_data(frame).collect()) == 8


def test_places_in_a_text_with_very_many_numbers(spark):
    text = "n 12 " * 100_000 + "1.2.3.4"
    (row,) = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(span.start, span.end, span.value) for span in row.spans] == [(500_000, 500_007, "1.2.3.4")]


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], DOCS)
    assert not read_token_files(write_token_files(none, BPE, scratch_dir)).count()
    assert not pack_sequences(none, BPE).count() and not ngram_join(none).count() and not find_personal_data(none).count()
    assert not score_texts(none, fit_ngram_model(none)).count() and not rules.rule_ledger(none).count()
    assert not nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count()
    assert os.path.isdir(scratch_dir)


def test_masking_of_null_and_repeated_ids(spark):
    # Made-up addresses.
    rows = [(None, "to a@b.example"), (2, "c@d.example"), (2, "c@d.example"), (2, "or longer: e@f.example"), (3, None), (None, "nothing")]
    masked = masked_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, masked)) == sorted(
        f"Row(doc_id={doc_id}, text={text!r})"
        for doc_id, text in [(None, "to <email>"), (2, "<email>"), (2, "<email>"), (2, "or longer: <email>"), (3, None), (None, "nothing")]
    )


def test_packing_leaves_token_ids_in_place(spark, docs):
    plan = pack_sequences(docs, BPE, 64)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_quality_filters_judge_rows_where_they_lie(spark):
    good = " ".join(f"the plain{i} of word{i}" for i in range(40)) + "."
    rows = [(None, good, "extra"), (7, good, None), (7, "#", "x"), (7, None, "x")] + [(100 + i, good if i % 2 else "# " * 60, "x") for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    labels = spark.range(100, 160).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS quality")
    for kept in (rules.keep_good(frame), keep_likely_good(frame, labels)):
        assert kept.columns == frame.columns
        assert sorted(map(str, kept.collect())) == sorted(map(str, frame.where(F.col("text") == good).collect()))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" not in plan
