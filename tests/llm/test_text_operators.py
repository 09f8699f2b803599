"""Packing, token counts, language, personal data and likelihood against plain recounts."""

import math
import os
import re
import string
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from etlkit.llm import language_id, lattice_model, packing, personal_data, token_counts
from etlkit.llm.common import WordCache

#: Made-up texts: empty, NULL, blank, repeated, long, with odd white space and special tokens.
TEXTS = [None, "", " ", "Hello  wörld, it's a test.\n", "a b", "a b", "Mixed CASE, ends. Run!, on._. x,y z.,\nNew, line.", "ΑΣ  ΤΕΛΟΣ x\x1cy  z  !",
         "<|endoftext|> mid <|startoftext|>", "é é ﬁ İstanbul 123 4.5", "word " * 9000, "x" * 3000]


@pytest.fixture(scope="module")
def clip(tokenizers):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))


def test_every_id_is_packed_once(documents, clip, tokenizers):
    docs = documents([(i, t) for i, t in enumerate(TEXTS)])
    out = packing.pack_examples(docs, os.path.join(tokenizers, "word_bpe_49k.json"), 2,
                                tokens=64, segments=3).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in out:
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(TEXTS):
        own = sorted(pieces[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.token_ids) for p in own), "<u4").tolist()
        assert ids == [*clip.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert sum(p.length for p in own) <= 64 and len(own) <= 3


def test_prompts_bear_no_loss_and_limits_hold_together(documents, tokenizers):
    docs = documents([(i, "yes " * (i % 7)) for i in range(60)]).withColumn("ask", F.repeat(F.lit("why "), 20))
    out = packing.pack_examples(docs, os.path.join(tokenizers, "word_bpe_49k.json"), 2, tokens=100,
                                loss_tokens=10, prompt=F.col("ask")).toPandas()
    sums = out.groupby("sequence_id")[["length", "loss_tokens"]].sum()
    assert sums.length.max() <= 100 and sums.loss_tokens.max() <= 10
    assert out.loss_tokens.sum() == sum(i % 7 + 1 for i in range(60))


@pytest.mark.parametrize("segments, loss, most", [(1024, None, 100), (10, None, 40), (1024, 30, 30)])
def test_short_examples_fill_sequences_up_to_the_limit_that_binds(documents, tokenizers, segments, loss, most):
    docs = documents([(i, "one two three") for i in range(1000)]).coalesce(1)
    out = packing.pack_examples(docs, os.path.join(tokenizers, "word_bpe_49k.json"), 2, tokens=100,
                                segments=segments, loss_tokens=loss)
    filled = [r[1] for r in out.groupBy("sequence_id").agg(F.sum("length")).collect()]
    assert sum(filled) == 4000 and sorted(filled)[1:] == [most] * (len(filled) - 1)


def test_words_have_the_ids_of_the_whole_text(tokenizers):
    from tokenizers import Tokenizer
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    rng = np.random.default_rng(1)
    # Invented words of plain letters, accents, digits and marks.
    letters = list("abcdefgñßéíøяжё") + ["e\u0301", "1", "'s", "-", "İ", "<|endoftext|>", "漢"]
    texts = [" ".join("".join(rng.choice(letters, rng.integers(1, 12))) for _ in range(40)) for _ in range(200)]
    ids = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(own, "<u4").tolist() for own in packing.encode_texts(texts, file)] == [e.ids for e in ids]


def test_marks_after_words_have_the_ids_of_the_whole_text(clip, tokenizers):
    texts = [f"one{mark}{other} Two{other} é{mark} o{mark}s x1{mark}" for mark in string.punctuation
             for other in ["", *string.punctuation]]
    own = packing.encode_texts(texts, os.path.join(tokenizers, "word_bpe_49k.json"))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own] == [
        e.ids for e in clip.encode_batch(texts, add_special_tokens=False)]


def test_repeated_words_are_looked_up_once(monkeypatch):
    looked_up = []

    class Words(WordCache):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    words = Words(lambda new: [word.encode() for word in new])
    monkeypatch.setattr(packing, "word_encoder", lambda file: words)
    assert list(packing.encode_texts(["to be or not to be", "", "be " * 1000], "")) == [
        b"tobeornottobe", b"", b"be" * 1000]
    assert sorted(looked_up) == ["", "be", "not", "or", "to"]


def test_packing_nothing(documents, tokenizers):
    assert packing.pack_examples(documents([]), os.path.join(tokenizers, "word_bpe_49k.json"), 2).count() == 0


def test_encoding_starts_no_threads(tokenizers):
    code = ("import os, sys; from etlkit.llm.packing import word_encoder; words = word_encoder(sys.argv[1]);"
            "before = len(os.listdir('/proc/self/task')); words.learn({f'Word{i}x' for i in range(2000)});"
            "print(len(os.listdir('/proc/self/task')) - before)")
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    out = subprocess.run([sys.executable, "-c", code, os.path.join(tokenizers, "word_bpe_49k.json")],
                         cwd=root, env=env, capture_output=True, text=True, check=True)
    assert int(out.stdout) == 0


@pytest.fixture(scope="module")
def bytewise(tokenizers):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, token_counts.word_counter(path)


@settings(max_examples=150, deadline=None)
@given(st.text("ab '.\n\t  \x1c1é", max_size=80),
       st.lists(st.tuples(st.integers(0, 90), st.integers(0, 12), st.text("ab 's\n", max_size=6)), max_size=4))
def test_edited_counts_equal_full_counts(bytewise, text, edits):
    tokenizer, words = bytewise
    tree = token_counts.CountTree(text, words, leaf_chars=8)
    assert tree.tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
    for start, length, new in edits:
        start = min(start, len(text))
        end = min(start + length, len(text))
        text = text[:start] + new + text[end:]
        tree.replace(start, end, new)
        assert tree.text == text
        assert tree.tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_encode_only_what_an_edit_touches(documents, bytewise, tokenizers):
    docs = documents([(i, t) for i, t in enumerate(TEXTS)])
    edit = F.array(F.struct(F.lit(1).alias("start"), F.lit(1).alias("end"), F.lit("Z ").alias("text")))
    edits = F.when(F.length("text") > 1, edit)
    out = {r.doc_id: r for r in token_counts.count_with_edits(
        docs, os.path.join(tokenizers, "byte_bpe_50k.json"), edits).collect()}
    count = lambda t: len(bytewise[0].encode(t, add_special_tokens=False).ids)
    for i, text in enumerate(TEXTS):
        text = text or ""
        new = text[:1] + "Z " + text[1:] if len(text) > 1 else text
        assert (out[i].n_tokens, out[i].edited_tokens) == (count(text), count(new)), i
    assert out[10].encoded_chars < 2000


def test_language_of_held_out_texts(documents):
    rng = np.random.default_rng(5)
    words = {"aa": ["kala", "mano", "salo", "ilma"], "bb": ["zrt", "vlk", "prst", "krk"]}
    rows = [(i, " ".join(rng.choice(words[lang], 30)), lang) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    docs = documents([*rows, (100, None, "aa"), (101, "  12 !", "bb"), (102, "", None), (103, "vlk", None)])
    filters = language_id.learn_filters(docs.filter("doc_id < 40 or doc_id >= 100"))
    clash = docs.withColumn("score", F.lit("old"))
    out = {r.doc_id: r for r in language_id.identify_language(clash, filters).collect()}
    assert all(out[i].lang_pred == lang for i, _, lang in rows) and out[103].lang_pred == "bb"
    assert [out[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in out.values())
    nothing = language_id.learn_filters(documents([]))
    assert language_id.identify_language(docs, nothing).filter("lang_pred != 'und'").count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, digits[::-1])))
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_base_spans_equal_plain_patterns(documents):
    rng = np.random.default_rng(9)
    # Invented fragments, none of them anybody's data.
    parts = ["a.b@c-d.example", "@", ".", "x@y", "é", " ", "-", "4111 1111 1111 1111", "4111-1111", "1.2.3.4", "256.1.1.1",
             "+1 (800) 555-0100", "+", "12", "7", "😀", "\n", "m@n.o@p.q", "_", "(", "0000000000001.2.3.4"]
    texts = [None, "", "9" * 3000, "a" * 20000, *("".join(rng.choice(parts, rng.integers(1, 14))) for _ in range(600))]
    docs = documents([(i, t) for i, t in enumerate(texts)])
    out = docs.select("doc_id", personal_data.base_spans(F.col("text")).alias("s")).collect()
    for r in out:
        assert [tuple(s) for s in r.s] == plain_spans(texts[r.doc_id]), texts[r.doc_id]


def test_detector_adds_but_never_removes(documents, stages):
    # Made-up numbers: phone numbers after a cue, and order numbers that look much the same.
    rows = [(i, f"please call me at +1 212 555 {i:04d} today, order {7000000 + i} is late") for i in range(300)]
    docs = documents([*rows, (900, "phone 212 555 0199 or order 7654321"), (901, None), (902, "plain words"),
                      (903, "tel: 415.555.0123."), (904, "see 10.20.30.40 and invoice 2024-11-07")])
    detector = personal_data.fit_detector(docs, stages)
    assert "phone" in detector.trees
    out = {r.doc_id: r for r in personal_data.find_spans(docs, detector).collect()}
    for i, text in rows:
        assert set(map(tuple, out[i].spans)) >= set(plain_spans(text))
        assert not any(s.start >= text.index("order") for s in out[i].spans)
    phone, = out[900].spans
    assert out[900].text[phone.start:phone.end] == "212 555 0199" and not out[900].base_spans
    assert [s.kind for s in out[903].spans] == ["phone"] and [s.kind for s in out[904].spans] == ["ip"]
    assert not out[901].spans and not out[902].spans


def test_detector_learns_from_every_candidate(documents, stages):
    # Made-up phone and order numbers, in more texts than differ in their features.
    docs = documents([(i, f"call +1 212 555 {i:04d}, order {7000000 + i} is late") for i in range(400)])
    personal_data.fit_detector(docs, stages)
    rows = stages.spark.read.parquet(f"{stages.folder}/stage-{stages.count:03d}").filter("kind = 'phone'")
    weight = rows.agg(F.sum("weight")).first()[0]
    assert weight >= 800 and rows.count() < weight / 10


def test_redaction_merges_overlaps(documents):
    text = "mail é a@b.co 1.2.3.4 end"
    spans = F.expr("array(struct('ip' kind, 14 start, 21 end), struct('email' kind, 7 start, 13 end),"
                   " struct('phone' kind, 9 start, 13 end))")
    out = documents([(1, text)]).select(personal_data.redact(F.col("text"), spans)).first()[0]
    assert out == "mail é <email> <ip> end"


def test_likelihood_sums_all_segmentations(documents, stages, tokenizers):
    pieces = lattice_model.Pieces(["▁a", "▁ab", "b", "c", "bc"], np.log([.2, .1, .3, .2, .2]), math.log(1e-6))
    forward = lambda w: math.exp(pieces.forward(lattice_model.codes("▁" + w)[None])[0, -1])
    assert forward("abc") == pytest.approx(.2 * .3 * .2 + .1 * .2 + .2 * .2)
    uses = pieces.expected(lattice_model.codes("▁abc")[None])
    assert uses[1] == pytest.approx(.1 * .2 / forward("abc"))

    texts = ["The cat sat", "the cat ran.", None, "", "dog cat  THE", "dog cat  THE", "Ünseen 漢"]
    docs = documents([(i if i != 5 else 4, t) for i, t in enumerate(texts)]).select("doc_id", "text")
    learn = F.col("doc_id") < 4
    out = lattice_model.score_documents(docs, learn, os.path.join(tokenizers, "piece_bpe_32k.model"), stages).collect()
    assert len(out) == len(texts)
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    seen = Counter(w for t in texts[:4] for w in split(t))
    n, v = sum(seen.values()), len(seen)
    for r in out:
        words = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words))
        assert -1000 < r.score < 0
    clash = docs.withColumns({"word": F.lit("x"), "score": F.lit(1), "rare": F.lit(2)})
    again = lattice_model.score_documents(clash, learn, os.path.join(tokenizers, "piece_bpe_32k.model"), stages,
                                          most_frequent=3)
    assert sorted(r.score for r in again.collect()) == pytest.approx(sorted(r.score for r in out))
    assert lattice_model.score_documents(docs.limit(0), learn, os.path.join(
        tokenizers, "piece_bpe_32k.model"), stages).count() == 0


def test_long_texts_are_read_in_slices():
    text = "Ein längerer Satz, der oft kommt. " * 20_000
    parts = [part for _, some in language_id.slices(["", text, "kurz"], most=1000) for part in some]
    assert "".join(parts) == text + "kurz" and max(map(len, parts)) < 1020
    filters = language_id.LanguageFilters.build({"de": language_id.trigrams([text])[0][:50].tolist(), "en": [5]})
    whole = filters.predict([text])
    assert whole == filters.predict(["", text])[1:] and whole[0][0] == "de" and whole[0][1] > 0.9


def test_bucket_is_the_checksum_of_the_id(spark):
    got = spark.range(50).select(language_id.bucket(F.col("id"), 7)).collect()
    assert [r[0] for r in got] == [zlib.crc32(str(i).encode()) % 7 for i in range(50)]
