"""Corpus operators against plain single-text versions, on small tables with odd rows."""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.chat_format import canonical_turns, escape, format_conversations, read_back, unescape
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.decontamination import find_contamination, remove_contaminated
from ledgerlens.llm.language import PieceModel, identify_languages, learn_pieces, word_scores
from ledgerlens.llm.license_match import match_licenses
from ledgerlens.llm.license_texts import LICENSE_TEXTS
from ledgerlens.llm.line_dedup import remove_repeated_units, repeated_units
from ledgerlens.llm.line_quality import clean_documents, judge_documents
from ledgerlens.llm.packing import _WordIds, pack_documents, plan_sequences
from ledgerlens.llm.personal_data import base_spans, find_personal_data, redact_documents, span_text
from ledgerlens.llm.queries import piece_digests, repeated_passages
from ledgerlens.llm.simhash import keep_one_per_group, linked_fingerprints, near_duplicates
from ledgerlens.llm.token_counts import token_counts

from . import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, key string"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def sentence(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeiklmnorstu"), rng.integers(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, empty and very long ones, and personal data of nobody."""
    long = "\n".join(sentence(900 + k, 40) for k in range(300))
    return {
        1: sentence(1, 80),
        2: sentence(1, 80),
        3: sentence(1, 79) + " changed",
        4: None,
        5: "",
        6: " \n\t ",
        7: "one two three",
        8: long,
        9: sentence(2, 30) + "\n" + sentence(3, 20) + "\n" + sentence(3, 20),
        10: "Ünïcode ÀÇ, é.é 12.5 #tag $5 " + sentence(4, 15).upper(),
        11: "a b c d e " * 12,
        12: "mail x.y@example.com or +1 (555) 010-9999, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111.",
        13: 'say password=d9f3929e83c8655244 and token = "f5d9a5f145ec1d4094641bcfa9b27f35c6a4b9f6" in version 3 here',
        14: sentence(5, 60) + " " + sentence(1, 40) + " " + sentence(6, 10),
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "xx", None if k % 5 == 0 else "host", None, 0, "extra") for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, sentence(7, 30), None, None, None, 0, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_statistics(documents, nothing, texts):
    rows = judge_documents(documents).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.key.doc_id is not None:
            own = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            assert own == brute.statistics(texts[r.key.doc_id]), r
            assert r.kept != r.base_failed
    assert judge_documents(nothing).count() == 0


def test_common_lines_go_from_all_but_the_first_document(spark):
    common = sentence(50, 12)
    rows = [(k, f"{common}\n{sentence(100 + k, 30)}", "xx", "a", 0, 0, "") for k in range(30)]
    rows += [(40, f"{common}\n{sentence(7, 11)}", "xx", "a", 0, 0, ""), (41, f"{common}\n{sentence(8, 40)}", "xx", "b", 0, 0, "")]
    cleaned = {r.doc_id: r for r in clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(cleaned) == {*range(30), 41}, "the document that is mostly boilerplate is rejected"
    assert cleaned[0].text == rows[0][1] and cleaned[41].text == rows[-1][1]
    assert all(cleaned[k].text == sentence(100 + k, 30) and cleaned[k].n_chars == len(cleaned[k].text) for k in range(1, 30))


def test_common_lines_go_from_large_hosts_too(spark):
    common = sentence(50, 6)
    rows = [(k, (f"{common}\n" if k < 20 else "") + sentence(1000 + k, 12), "xx", "a", 0, 0, "") for k in range(500)]
    found = judge_documents(spark.createDataFrame(rows, SCHEMA)).where("n_removed_words > 0").collect()
    assert {r.key.doc_id: r.n_removed_words for r in found} == {k: 6 for k in range(1, 20)}


def test_fingerprints_and_groups(documents, nothing, texts):
    rows = near_duplicates(documents).collect()
    values = {k: brute.fingerprint(t) for k, t in texts.items()}
    groups = brute.components(values)
    for r in rows:
        if r.doc_id is not None:
            assert (r.fingerprint % (1 << 64), r.component_id) == (values[r.doc_id], groups[r.doc_id])
    kept = keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({0, *groups.values()})
    assert near_duplicates(nothing).count() == 0


def test_all_links_are_found(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-(1 << 63), 1 << 63, 40, dtype=np.int64)
    values = {int(c) for c in centres}
    for c in centres:
        for _ in range(12):
            flips = rng.choice(63, rng.integers(1, 6), replace=False)
            values.add(int(c) ^ sum(1 << int(f) for f in flips))
    found = {tuple(r) for r in linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    ordered = sorted(values)
    expected = {(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= 4}
    assert found == expected and len(expected) > 100


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 140)}}


def test_benchmark_windows(spark, documents, nothing, texts):
    items = {1: sentence(1, 30), 2: sentence(2, 13).upper(), 3: "two, three", 4: None, 5: "!?", 6: sentence(3, 12), 7: "a b c d e a b c d e a b c"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_contamination(documents, benchmark).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        if r.row_key.doc_id is not None:
            assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == brute.contamination(texts[r.row_key.doc_id], items), r
    assert remove_contaminated(documents, benchmark).count() == sum(not r.contaminated for r in found)
    assert not any(r.contaminated for r in find_contamination(documents, benchmark.limit(0)).collect())
    assert find_contamination(nothing, benchmark).count() == 0


def test_personal_data(documents, texts):
    rows = find_personal_data(documents).select("doc_id", span_text("spans").alias("spans")).collect()
    secrets = 0
    for r in rows:
        spans = [s for s in r.spans.split(",") if s]
        secrets += sum(s.startswith("secret") for s in spans)
        if r.doc_id is not None:
            expected = [f"{kind}:{start}:{end}" for start, _, kind, end in brute.private_spans(texts[r.doc_id])]
            assert [s for s in spans if not s.startswith("secret")] == expected
    assert secrets == 2
    clean = {r.doc_id: r.text for r in redact_documents(documents).collect()}
    assert clean[12] == "mail <EMAIL> or <PHONE>, host <IP> not 10.0.0.256, card <CARD>."
    assert clean[13] == 'say password=<SECRET> and token = "<SECRET>" in version 3 here'
    assert clean[4] is None and clean[8] == texts[8]


def test_addresses_with_many_leading_zeros():
    zeros = "0" * 5_000
    assert base_spans(f"{zeros}10.1.2.3") == [(0, 1, 5_008)]
    assert base_spans(f"{zeros}999.1.2.3") == []


def test_repeated_passages(documents, nothing, texts):
    found = {r.doc_id for r in repeated_units(documents).collect()}
    assert found == {2, 9}
    for r in remove_repeated_units(documents).collect():
        if r.doc_id in texts and texts[r.doc_id]:
            text, done = "", 0
            for start, end, _ in r.removed:
                text, done = text + texts[r.doc_id][done:start], end
            assert r.text == text + texts[r.doc_id][done:]
    assert repeated_units(nothing).count() == 0


def test_short_repeated_lines_go_and_short_clauses_stay(spark, tmp_path):
    texts = {
        1: "Read more here\n" + sentence(60, 20) + ", as said before.\n---\nShare",
        2: sentence(61, 20) + "\n\nread more, here!\n" + sentence(62, 20) + ", as said before.\n---\n",
        3: "Share\nRead more here\nShare",
        4: None,
    }
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = {**texts, 2: texts[2].replace("read more, here!\n", ""), 3: ""}
    found = {r.doc_id: r for r in repeated_passages(spark, str(tmp_path)).collect()}
    assert {k: r.text_sha256 for k, r in found.items()} == {k: t if t is None else brute.sha256(t) for k, t in expected.items()}
    assert [(r.n_line_chars, r.n_passage_chars) for _, r in sorted(found.items())][:3] == [(0, 0), (17, 0), (26, 0)]
    assert found[1].removed == "" and found[2].removed.count(":") == 1 and found[3].removed == f"0:{len(texts[3])}"


def test_licenses_in_other_spellings(spark, documents):
    rows = [(k, f"Copyright (c) 2020 Nobody\n{t.upper().replace('LICENSE', 'LICENCE')}") for k, t in enumerate(LICENSE_TEXTS.values())]
    found = match_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.license_id for r in found] == list(LICENSE_TEXTS)
    assert match_licenses(documents).where("is_license").count() == 0


def test_chat_layouts_and_round_trip(spark):
    tricky = ["<|turn|>", "\\<|", "<\\|end|>", "\\### Assistant: </turn> ok", "", "a<", "\\\\", "<<||>"]
    records = [(1, k, f'{{"role": "assistant", "text": {json.dumps(t)}}}') for k, t in enumerate(tricky)]
    records += [  # made-up chats, one per layout
        (2, 0, '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}'),
        (3, 0, '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}'),
        (4, 0, '{"prompt": "q", "response": "a"}'),
        (5, 0, '{"instruction": "q", "input": "", "output": "a"}'),
        (6, 0, '{"role": null, "text": null}'),
    ]
    table = spark.createDataFrame(records, "conv_id long, turn long, json string")
    turns = canonical_turns(table.select("conv_id", "turn", F.parse_json("json").alias("record")))
    back = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    assert [t.text for t in back[1].turns] == tricky and back[1].loss_text == "".join(tricky)
    assert all([tuple(t) for t in back[k].turns] == [("user", "q"), ("assistant", "a")] for k in (2, 3, 4, 5))
    assert [tuple(t) for t in back[6].turns] == [("", "")]
    plain = spark.createDataFrame([(t,) for t in tricky], "t string")
    assert plain.where(unescape(escape("t")) != F.col("t")).count() == 0


def test_plan_keeps_every_capacity():
    lengths = {5: 40, 9: 17, 30: 3, 50: 8, 64: 2}
    places = plan_sequences(lengths, tokens=64, documents=4, attention=3000 + 64 * 64)
    used: dict[int, list[int]] = {}
    for p in places:
        for k in range(p.count):
            used.setdefault(p.first_sequence + k, []).append(p.length)
    assert sorted(n for v in used.values() for n in v) == sorted(n for n, c in lengths.items() for _ in range(c))
    assert all(sum(v) <= 64 and len(v) <= 4 for v in used.values())


@needs_tokenizers
def test_packing(documents, nothing, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = pack_documents(documents, tokens=256)
    rows = packed.collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    digests = piece_digests(packed).collect()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert all(r.ids == ids[r.start : r.start + 256].tolist() for r in rows if r.doc_id == doc_id)
        own = {(r.piece, r.start, r.length, r.ids_crc32) for r in digests if r.doc_id == doc_id}
        assert own == {(k, s, len(ids[s : s + 256]), zlib.crc32(ids[s : s + 256].tobytes())) for k, s in enumerate(range(0, len(ids), 256))}
    assert pack_documents(nothing).count() == 0


@needs_tokenizers
def test_plain_words_need_only_the_merges():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = [f"ab{chr(c)}c" for c in range(0xAA, 0x100) if chr(c).isalpha()] + ["Word", "naïve,", "straße..", "Élan.,"]
    others = ["x1", "don't", "œuvre", "Ωmega", "e\u0301t", ",a", "<|endoftext|>", "漢字"]
    table, whole = _WordIds(tokenizer, limit=20), []
    encode = table.encode
    table.encode = lambda texts, **options: whole.extend(texts) or encode(texts, **options)
    for word in plain + others + plain:
        expected = np.array(tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert table[word.encode()] == expected, word
        assert len(table) <= 20
    assert set(whole) == {*others, ",", "..", ".,"}


@needs_tokenizers
def test_a_word_is_merged_once_whatever_marks_follow():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words, merged, encoded = _WordIds(tokenizer), [], []
    merge, encode = words.merge, words.encode
    words.merge = lambda letters: merged.append(letters) or merge(letters)
    words.encode = lambda texts, **options: encoded.extend(texts) or encode(texts, **options)
    for word in ("ledger", "ledger,", "ledger!!", "ledger'", "ledger?\"", "ledger", "s\u00ed)", "s\u00ed", "it's,", "<|x|>"):
        assert words[word.encode()] == np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), word
    assert len(merged) == 2
    assert encoded == [",", "!!", "'", "?\"", ")", "it's,", "<|x|>"]


@needs_tokenizers
def test_token_counts(documents, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in token_counts(documents).collect():
        if r.doc_id is not None:
            assert r.n_tokens == len(model.encode(texts[r.doc_id] or "")), r.doc_id


def test_word_scores_sum_over_all_segmentations():
    pieces = {"▁a": (0.5, 0.1), "b": (0.2, 0.3), "▁ab": (0.1, 0.4), "a": (0.2, 0.2)}
    (found,) = PieceModel(2, pieces).scores(["ab"])
    assert np.allclose(np.exp(np.frombuffer(found)), [0.5 * 0.2 + 0.1 + 1e-7 * 0.2 * 0.2, 0.1 * 0.3 + 0.4 + 1e-7 * 0.2 * 0.3])
    words = ["ab", "baab", "xay", "a" * 29]
    for word, row in zip(words, PieceModel(2, pieces).scores(words)):
        assert np.allclose(np.frombuffer(row), word_scores("▁" + word, pieces, 3, 2))


@needs_tokenizers
def test_rare_languages_are_learned(spark):
    rows = [(k, "zz" if k == 250 else "aa", sentence(k, 12)) for k in range(500)]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    languages, _ = learn_pieces(spark.createDataFrame(rows, "doc_id long, lang string, text string"), model, 5, 20, 1)
    assert languages == ["aa", "zz"]


@needs_tokenizers
def test_language_accuracy_on_held_out_documents(spark, sf001, nothing):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = table.where("doc_id % 4 = 1")
    found = identify_languages(held_out, table.where("doc_id % 4 != 1")).join(table, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * held_out.count()
    odd = spark.createDataFrame([(1, None), (2, "12 34"), (3, "the " * 50_000)], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(odd, table).orderBy("doc_id").collect()] == ["und", "und", "en"]
    assert identify_languages(odd, nothing).where("lang_pred != 'und'").count() == 0
