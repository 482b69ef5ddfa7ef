"""Text operators compared with plain versions on small rows, odd ones included."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from armature.llm import attention, bpe, components, grades, language, packing, quality, repeats, similar, surrogates
from armature.llm.words import Words

#: Made-up texts: empty, NULL, repeated, very long, odd white space, no letters.
TEXTS = [
    None, "", " \t\n", "one", "1234 !!", "a b c d e f g h i j k l m", "a b c d e f g h i j k l m", "x y " * 40,
    "A b C d e f g h i j k l m n", "é ü ñ 　 \x1c 日本 <|endoftext|> 😀", "long " * 5000 + "end", "p q r s t a b c d e f g h i j k z",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, x, "en", None) for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, document int")


def words(text):
    return WORD.findall(text or "")


def test_repeated_passages(texts):
    size, found = 10, Counter()
    for text in TEXTS:
        own = words(text)
        found.update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    for row in repeats.remove_repeats(texts, size).collect():
        own = words(TEXTS[row.doc_id])
        gone = {j for i in range(len(own) - size + 1) if found[tuple(own[i : i + size])] > 1 for j in range(i, i + size)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert words(row.kept) == [x for i, x in enumerate(own) if i not in gone]


def similar_by_loops(given):
    """Set size and smallest linked id of each text, every pair compared."""
    sets, parent = {}, {}
    for i, text in enumerate(given):
        own = words(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets[i] = {tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
        parent[i] = i
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((parent[i], parent[j]))
                parent = {k: low if x == high else x for k, x in parent.items()}
    return {i: (len(sets[i]), parent[i]) for i in sets}


def test_similar_documents(texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(texts, 4, 85).collect()}
    assert got == similar_by_loops(TEXTS)


def test_near_copies_that_are_only_partly_linked(spark):
    random, given = np.random.default_rng(5), []
    for family in range(4):
        origin = [f"w{family}x{i}" for i in range(60 + 30 * family)]
        for _ in range(60):
            copy = list(origin)
            for place in random.choice(12, random.integers(1, 5), replace=False) * 5:
                copy[place] = random.choice(["", "new", "other words", f"own{len(given)}"])
            given.append(" ".join(copy[: len(copy) - random.integers(0, 12)]))
    documents = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    wanted = similar_by_loops(given)
    assert 8 < len({x for _, x in wanted.values()}) < len(given)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(documents, 4, 85).collect()}
    assert got == wanted


def test_linked_sets_share_a_key():
    random = np.random.default_rng(3)
    for size in [*range(6, 60, 3), 200, 900]:
        for _ in range(20):
            one = random.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
            # As unlike as linked sets may be: shingles are replaced, or only left out.
            lost, new = random.choice([(size * 15 // 185, size * 15 // 185), (size * 15 // 100, 0)])
            other = np.concatenate([one[lost:], random.integers(0, 1 << 63, new, np.uint64)])
            assert 100 * (size - lost) >= 85 * (size + new)
            keys, owner = similar.part_keys(np.concatenate([np.sort(one), np.sort(other)]), np.array([0, size, size + len(other)]), 85)
            assert lost + new == 0 or set(keys[owner == 0]) & set(keys[owner == 1])


def test_texts_that_only_share_a_passage_are_not_matched(spark):
    passage = " ".join(f"common{i}" for i in range(30))
    given = [(i, passage + "".join(f" own{i}x{k}" for k in range(170))) for i in range(60)]
    documents = spark.createDataFrame(given, "doc_id long, text string")
    assert similar.keyed_sets(documents, 4, 85).select("set_hash").distinct().count() < 6


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_DOCUMENTS", 4)
    given = [" ".join(f"w{k}" for k in range(3 * i, 3 * i + 80)) for i in range(20)] + ["a b c d e f g"]
    documents = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    members = documents.selectExpr("0L AS family", "doc_id")
    links = similar.family_links(documents, members, 4, 85)
    assert {(r.node, r.component) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(20)}


def test_documents_loaded_twice_keep_one_copy(spark):
    given = [(i, " ".join(f"w{i}x{k}" for k in range(50))) for i in range(4)]
    rows = [*given, *given[:2], given[0], (9, given[1][1])]
    docs = spark.createDataFrame([(i, x, len(x)) for i, x in rows], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.drop_similar_documents(spark, docs, "").checkpoint()
    kept = corpus_pipeline.cut_repeated_passages(spark, left, "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in kept] == given


def test_quality_counts(spark, texts):
    rows = {r.doc_id: r for r in quality.quality_rules(texts, spark.createDataFrame([(5,), (None,)], "doc_id long")).collect()}
    for i, text in enumerate(TEXTS):
        own, windows = words(text), Counter()
        windows.update(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        repeated = {j for k in range(len(own) - 7) if windows[tuple(own[k : k + 8])] > 1 for j in range(k, k + 8)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert rows[i].base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))


def test_every_trusted_text_counts(spark):
    documents = spark.range(21_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    # Where all texts are trusted, none is likelier under trusted text.
    assert quality.quality_rules(documents, documents.select("doc_id")).agg(F.max(F.abs("score"))).first()[0] == pytest.approx(0, abs=1e-12)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(name):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path(name)
    library, own = Tokenizer.from_file(path), bpe.BytePairCoder(path)
    given = [x or "" for x in TEXTS] + ["aaaaaaa  b\n\n c ", "it's WE'LL ΟΔΟΣ", "a\n b", " "]
    for text, ids in zip(given, own.encode(given), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        if name.startswith("byte"):
            assert own.decode(ids) == text


def test_words_are_encoded_once_and_then_found(monkeypatch):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path("word_bpe_49k.json")
    library, coder = Tokenizer.from_file(path), bpe.BytePairCoder(path)
    held, learned = bpe.Subwords(coder, packing.END_OF_DOCUMENT, plain=False), []
    encode = coder.encode_lines
    monkeypatch.setattr(coder, "encode_lines", lambda text: learned.extend(text.split("\n")) or encode(text))
    # Made-up texts with special tokens, rare white space, and characters that combine or change in lower case.
    odd = ["aaaaaaa a\u3000b <|endoftext|>x", "e\u0301 ΟΔΟΣ İ it's", "", "WE'LL 12½ \x85 東京!! aaaaaaa"]
    for texts in (odd, odd[::-1], [x or "" for x in TEXTS]):
        for text, ids in zip(texts, held.of(Words([x.encode() for x in texts])), strict=True):
            assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    assert len(learned) == len(set(learned)) == len({y for x in [*odd, *TEXTS] for y in WORD.findall(x or "")})


def test_packing_places_every_token_once(texts):
    rows = packing.pack_documents(texts, bpe.vocabulary_path("word_bpe_49k.json")).toPandas()
    assert set(rows.doc_id) == set(range(len(TEXTS)))
    for _, own in rows.sort_values("start").groupby("doc_id"):
        assert (own.length.cumsum() - own.length == own.start).all() and own.length.sum() == own.doc_tokens.iloc[0]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.length.cumsum() - own.length == own.offset).all() and own.length.sum() <= packing.SEQUENCE_TOKENS


def test_languages_are_told_apart(spark, tables_root):
    documents = spark.read.parquet(f"{tables_root}/sf0.001/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    found = language.predict(spark, documents, language.train(documents.where(~held_out)))
    rows = found.join(documents.where(held_out), "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_texts_without_letters_have_no_language(spark, texts):
    trees = language.train(texts.select("doc_id", "text", F.lit("xx").alias("lang")))
    found = {r.doc_id: r.lang_pred for r in language.predict(spark, texts, trees).collect()}
    assert [found[i] for i in (0, 1, 2, 3, 4)] == ["und", "und", "und", "xx", "und"]
    assert language.train(texts.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))) is None


def test_grades_follow_words(spark):
    rows = [(i, f"plain words {'bad' if i % 3 == 0 else 'fine' if i % 3 == 1 else 'great'} w{i}", i % 3) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    found = grades.grade(spark, frame, grades.train(frame, frame.where("doc_id < 200"))).where("doc_id >= 200").collect()
    assert all(round(r.expected_grade) == r.doc_id % 3 for r in found)


def test_doubtful_texts_are_not_selected(spark):
    # One word whose presence leaves a chance of 0.6, one that leaves 0.9.
    known = grades.Words([b"doubtful", b"clean"], fold_case=False).hashes
    order = np.argsort(known)
    model = grades.GradeModel(known[order], np.log([0.6 / 0.4, 0.9 / 0.1])[order], np.zeros(1))
    frame = spark.createDataFrame([(1, "doubtful"), (2, "clean")], "doc_id long, text string")
    assert {r.doc_id: r.selected for r in grades.grade(spark, frame, model).collect()} == {1: False, 2: True}


def test_surrogates_keep_form_and_identity():
    # Personal data made up for the test.
    text = "ann.07@mail.example.com ANN.07@mail.example.com bob.08@mail.example.com 4111 1111 1111 1111 +1 (017) 555-7713 97.51.17.173 4.0. Mr Smith met Mrs Jones; Mr Smith left"
    new, spans = surrogates.replace_entities(text, "key")
    values = [new[a:b] for a, b, _ in spans]
    assert [kind for *_, kind in spans] == ["email"] * 3 + ["card", "phone", "ip"] + ["person"] * 3
    assert values[0].lower() == values[1].lower() != values[2] and values[6] == values[8] != values[7]
    digits = values[3].replace(" ", "")
    assert surrogates.luhn_digit(digits[:-1]) == int(digits[-1]) and not set(values) & set(text.split())
    assert surrogates.replace_entities("4.0. plain text, 3 words", "key")[0] == "4.0. plain text, 3 words"
    assert len({surrogates.disguise(f"{i:03d}", "key", "x") for i in range(1000)}) == 1000


#: Names and numbers made up for the test.
PEOPLE = """Emily Johnson|William Brown|Charlotte Evans|Priya Raman|Oluwaseun Adeyemi|Grace Miller|William H. Turner|Tyrone Jenkins|Siobhan Kelly
Jean-Pierre Lemaire|Camille Roux|Amélie Chastain|Thibault de Villiers|Yann Le Goff|Jürgen Klinkhammer|Heike Schultheiss|Ludwig van Aken
Lieselotte Zimmermann|Ayşe Yılmaz|Alejandro Ruiz|Lucía Montenegro|Íñigo Arrieta|Дмитрий Соколов|Татьяна Белова|Ахмед Гаджиев|EMMA WILSON
Kwame Mensah|Hiroshi Tanaka|Xiomara Perez|Ethan Caldwell""".replace("\n", "|").split("|")
PHONES = [
    "06 12 34 56 78", "01.44.55.66.77", "0612345678", "030 12345678", "0171/1234567", "(089) 123456-78", "020 7946 0958", "612 34 56 78",
    "912 345 678", "8 (495) 123-45-67", "(212) 555-0147",
]


def test_names_and_national_phone_numbers_are_found():
    hidden = [x for x in PEOPLE if x not in surrogates.replace_entities(f"Yesterday the letter from {x} arrived.", "key")[0]]
    assert len(hidden) >= 0.75 * len(PEOPLE) and {"Emily Johnson", "William Brown"} <= set(hidden)
    for phone in PHONES:
        new, spans = surrogates.replace_entities(f"Call {phone}, please.", "key")
        assert [new[a:b] for a, b, _ in spans] == [new[5:-9]] and spans[0][2] == "phone" and phone not in new
    assert "Xolani Zubu" not in surrogates.replace_entities("Hello, my name is Xolani Zubu.", "key")[0]
    assert "Johnson" not in surrogates.replace_entities("We thank Dr. Emily Rose Johnson.", "key")[0]
    plain = "The White House in New York, on 01-02-2024 10:30. Mark Two costs 0.12345678 or 1 612 345 678. Will The King go? May Day"
    assert surrogates.replace_entities(plain, "key") == (plain, [])


def test_words_before_a_name_stay_and_later_mentions_go():
    # Sentences made up for the test.
    hide = lambda text, key="key": surrogates.replace_entities(text, key)[0]
    for before, name in [("Yesterday", "Emily Johnson"), ("Hello. Yesterday", "Johnson"), ("Will", "Emily Johnson"), ("Maybe", "William Brown")]:
        new = hide(f"{before} {name} came.")
        assert new.startswith(f"{before} ") and new.endswith(" came.") and not set(name.split()) & set(new.split())
    new = hide("Smith rang. Mr Smith met Anna Miller. Smith left, SMITH wrote, and Anna's dog ate Miller's hat.")
    assert not re.search("(?i)smith|miller|anna", new)
    one, two = re.findall(r"\w+", new)[0], re.search(r"Mr (\w+) met (\w+) (\w+)", new)
    assert two[1] == one and one.upper() in new and f"{two[2]}'s dog ate {two[3]}'s hat" in new
    assert hide("William Brown likes brown bread. Brown is a colour.").endswith(" likes brown bread. Brown is a colour.")


def test_the_key_comes_from_the_caller(spark):
    rows = spark.createDataFrame([(1, "Write to ann@example.com")], "doc_id long, text string")
    texts = [surrogates.replace_personal_data(rows, x).first().text for x in ("a", "b", "a")]
    assert texts[0] == texts[2] != texts[1]
    assert surrogates.surrogate_key(spark) != surrogates.surrogate_key(spark)
    spark.conf.set(surrogates.KEY_SETTING, "own")
    assert surrogates.surrogate_key(spark) == "own"
    spark.conf.unset(surrogates.KEY_SETTING)


def test_text_scores(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    learned = texts.where("doc_id < 8")
    counts = Counter()
    for text in TEXTS[:8]:
        counts.update([*words((text or "").lower()), None])
    total = sum(counts.values())
    for row in attention.score_texts(texts, learned, path).collect():
        own = [*words(re.sub("[A-Z]", lambda x: x[0].lower(), TEXTS[row.doc_id] or "")), None]
        base = sum(np.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert row.base_score == pytest.approx(base) and np.isfinite(row.score) and row.score < 0


def test_text_scores_do_not_depend_on_how_many_words_are_broadcast(spark, texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    scores = lambda: [r.score for r in attention.score_texts(texts, texts, path).orderBy("doc_id").collect()]
    wanted = scores()
    monkeypatch.setattr(attention, "FREQUENT_WORDS", 3)
    assert scores() == pytest.approx(wanted)


def test_each_text_is_encoded_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(attention, "new_run_folder", lambda *_: str(tmp_path))
    rows = [(0, "a a a bird bird sings", True), (1, "bird", True), (2, "a bird", False), (3, None, True)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, learned boolean").selectExpr("*", "true AS scored")
    scores = {x.doc_id: x for x in attention.score_marked_texts(marked, bpe.vocabulary_path("byte_bpe_50k.json")).collect()}
    assert [scores[i].n_known for i in range(4)] == [7, 2, 3, 1]
    assert sorted(x.doc_id for x in spark.read.parquet(f"{tmp_path}/subwords").collect()) == [0, 1, 2, 3]


def test_targets_sorted_by_group_keep_their_places():
    rows = attention.windows([np.array(x) for x in ([40, 3, 900], [5] * 70)], np.arange(attention.SYMBOLS))
    targets = attention.sort_targets(rows)
    wanted = rows[:, attention.CONTEXT :].ravel()
    row = targets.rows[wanted >= 0]
    assert sorted(row) == np.flatnonzero(targets.real).tolist() and not targets.real[targets.rows[wanted < 0]].any()
    found = np.repeat(targets.groups, attention.TILE) * attention.MEMBERS + targets.member_places % attention.MEMBERS
    assert found[row].tolist() == wanted[wanted >= 0].tolist()
    assert targets.before[row].tolist() == [attention.LAST, 40, 3, attention.LAST, *[5] * 69]


def test_subword_counts_cover_all_texts(spark):
    ids = [np.array(x, "<u4") for x in ([1, 2, 1, 0], [2, 0], [0])] * 700
    rows = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(ids)], "doc_id long, ids binary").repartition(3)
    assert attention.tally(rows, 4, lambda x: x).tolist() == [2100, 1400, 1400, 0]
    model = attention.untrained(rows, 300, np.ones(300, bool), 0)
    after_start = np.exp(model.pairs[attention.LAST])
    assert after_start[[model.symbol[1], model.symbol[2], attention.LAST]] == pytest.approx([1 / 3] * 3, abs=0.01)


def test_words_found_by_hash_have_the_subwords_of_their_text():
    coder = bpe.coder(bpe.vocabulary_path("byte_bpe_50k.json"))
    held = attention.Subwords(coder)
    end = coder.special["<|endoftext|>"]
    for texts in (["One two  ONE", "", "l'été\tnaïve"], ["two", "x<|endoftext|>y 東京", "One"]):
        found = held.of(Words([x.encode() for x in texts], fold_case=True))
        for text, ids in zip(texts, found, strict=True):
            plain = "".join(" " + x for x in text.lower().split()).replace("<|", "<¦")
            assert ids.tolist() == [*np.frombuffer(coder.encode([plain])[0], "<u4").tolist(), end]


def test_the_attention_layer_learns_from_every_window(monkeypatch):
    seen = []
    monkeypatch.setattr(attention, "gradients", lambda model, rows: seen.extend(rows[:, -1].tolist()) or {})
    model = attention.AttentionModel(*[np.zeros(1)] * 4, weights={})
    rows = np.arange(700 * 32).reshape(700, 32)
    assert attention.descend(model, [rows[:300], rows[300:]], turn=0, passes=1) == 700
    assert sorted(seen) == rows[:, -1].tolist()


def test_slopes_of_the_attention_layer_match_differences():
    random = np.random.default_rng(3)
    symbol = np.arange(attention.SYMBOLS)
    pairs = np.full((attention.SYMBOLS,) * 2, -np.log(attention.SYMBOLS))
    shapes = {name: x.shape for name, x in attention.initial_weights().items()}
    model = attention.AttentionModel(symbol, np.zeros(len(symbol)), symbol >= 0, pairs, {
        name: random.normal(0, 0.3, shape) for name, shape in shapes.items()
    })
    texts = [random.integers(0, len(symbol), n) for n in (3, 24, 61)]
    slopes = attention.gradients(model, attention.windows(texts, symbol))
    loss = lambda: -model.log_probabilities(texts).mean()
    for name, weights in model.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        weights[place] += 1e-3
        above = loss()
        weights[place] -= 2e-3
        below = loss()
        weights[place] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(slopes[name][place], rel=0.02)


@pytest.mark.parametrize("job", [
    repeats.remove_repeats, similar.similar_groups, lambda x: surrogates.replace_personal_data(x, "key"),
    lambda x: packing.pack_documents(x, bpe.vocabulary_path("word_bpe_49k.json")),
    lambda x: quality.quality_rules(x, x.select("doc_id")),
    lambda x: attention.score_texts(x, x, bpe.vocabulary_path("byte_bpe_50k.json")),
])
def test_empty_tables(texts, job):
    assert job(texts.where("false")).collect() == []
