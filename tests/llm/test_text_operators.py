"""Small rows through every text operator, against brute force, exact round trips or worked cases."""

import itertools
import random
import re
from array import array
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import chat, decontamination, language, licences, near_duplicates, pages, pieces, secrets, token_shards, winnowing
from strata.llm.key_index import build_index, find
from strata.llm.tokenizer_files import tokenizer_path
from strata.operators.components import connected_components

#: Made-up words, so that texts differ by chance alone.
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghilmnoprstuv", k=RANDOM.randint(2, 9))) for _ in range(3000)]
ODD_TEXTS = [None, "", " ", "!?", "a", "  two  spaces ", "▁mark▁", "line\nbreak\ttab", "É́ñ 🙂 <s></s>", "x" * 20_000]


def prose(words):
    return " ".join(RANDOM.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Texts of all odd kinds, a repeated row, and a further column whose name clashes with results."""
    rows = [(i, text, "mine") for i, text in enumerate(ODD_TEXTS)] + [(4, "a", "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    found = language.run_document_languages(spark, f"{data_dir}/sf0.1").join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out AND lang IS NOT NULL").toPandas()
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.98


def test_languages_of_odd_texts(spark, odd_documents):
    dictionaries = {"aa": b"lorem ipsum two spaces", "bb": b"quick brown fox"}
    rows = language.identify_languages(odd_documents, dictionaries).orderBy("doc_id").collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert [row.lang_pred for row in rows[:4]] == ["und"] * 4 and all(0 <= row.score <= 1 for row in rows)
    assert language.fit_dictionaries(odd_documents.withColumn("lang", odd_documents["text"]).limit(0)) == {}
    assert language.classify("some text", {}) == ("und", 0.0)


def test_languages_of_very_long_texts():
    sample = lambda words, n: " ".join(RANDOM.choices(words, k=n))
    dictionaries = {"aa": sample(WORDS[:1500], 6000).encode(), "bb": sample(WORDS[1500:], 6000).encode()}
    # Made-up words that neither dictionary has, as names and rare words are in long texts.
    rare = ["".join(RANDOM.choices("abcdefghilmnoprstuv", k=7)) for _ in range(100_000)]
    text = " ".join(word for pair in zip(RANDOM.choices(WORDS[:1500], k=len(rare)), rare, strict=True) for word in pair)
    short, long = (language.classify(part, dictionaries) for part in (text[:5_000], text))
    assert short[0] == long[0] == "aa" and long[1] > short[1] / 2 > 0.005


def test_pieces_equal_the_library(spark, odd_documents):
    model_file = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoded = pieces.decode_pieces(pieces.encode_pieces(odd_documents, model_file), model_file)
    for row in encoded.collect():
        ids = [1, *model.encode(row.text or ""), 2]
        assert row.ids == ids and row.decoded == model.decode(ids)
    alphabet = [" ", "  ", "▁", "a", "the", "\n", "é", "<s>", "\x00", "ñ", "🙂"]
    texts = ["".join(RANDOM.choices(alphabet, k=RANDOM.randrange(9))) for _ in range(2000)]
    got = [list(array("I", ids)) for ids in pieces.piece_encoder(model_file).encode(texts)]
    assert got == [[1, *model.encode(text), 2] for text in texts]


def test_token_shards_round_trip(spark, odd_documents, tmp_path):
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encode = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    path = str(tmp_path / "shards")
    token_shards.write_token_shards(odd_documents, path, tokenizer_file, ids_per_shard=10)
    rows = token_shards.shard_checksums(token_shards.read_token_shards(spark, path)).orderBy("doc_id").collect()
    want = {i: encode(text) * (2 if i == 4 else 1) for i, text in enumerate(ODD_TEXTS)}
    assert [row.n_tokens for row in rows] == [len(ids) for ids in want.values()]
    assert [row.start for row in rows] == [0, *itertools.accumulate(len(ids) for ids in want.values())][:-1]
    found = token_shards.look_up(spark, path, [8, 3, 999])
    assert {key: ids.tolist() for key, ids in found.items()} == {3: want[3], 8: want[8]}


def test_hash_index_is_minimal_and_knows_strangers():
    for n in (0, 1, 2, 5, 3000):
        keys = np.random.default_rng(n).choice(10**9, n, replace=False).astype("i8")
        displacements, fingerprints, slots = build_index(keys)
        assert sorted(slots.tolist()) == list(range(n))
        assert (find(keys, displacements, fingerprints) == slots).all()
        assert (find(keys + 10**10, displacements, fingerprints) == -1).all()


def test_near_duplicates_of_groups_and_singles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base, texts = prose(300).split(), [None, "", "!?", "one", "one"]
    for place in range(12):
        texts.append(" ".join([*base[: 20 * place], "changed", *base[20 * place + 1 :]]))
    texts += [prose(200) for _ in range(20)]
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    classes = {row.doc_id: row.class_id for row in rows}
    assert len(rows) == len(texts)
    assert {classes[i] for i in range(5, 17)} == {5} and classes[0] == classes[1] == 0 and classes[4] == 3
    assert all(classes[i] == i for i in range(17, len(texts)))
    assert near_duplicates.near_duplicate_classes(documents(spark, texts).limit(0)).count() == 0


def test_near_duplicates_do_not_depend_on_the_copies_around_them(spark):
    base = prose(200).split()
    edited = [" ".join([*base[:place], "changed", *base[place + 1 : place + 100], "too", *base[place + 101 :]]) for place in range(5, 95, 3)]
    repeated = " ".join(base + base[:60] * 9)
    texts = [" ".join(base)] * 30 + edited + [repeated] + [prose(150) for _ in range(60)]
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert {classes[i] for i in range(61)} == {0} and all(classes[i] == i for i in range(61, len(texts)))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_masks_hit_every_allowed_pattern_of_substitutions():
    for words, substitutions in ((13, 2), (8, 1)):
        for changed in itertools.combinations(range(words), substitutions):
            assert any(
                not {start + place for place in mask} & set(changed)
                for mask in decontamination.MASKS
                for start in range(words - max(mask))
            )


def test_benchmark_passages_with_substitutions(spark):
    item, short = prose(30).split(), prose(5)
    changed = [word if i not in (9, 20) else "other" for i, word in enumerate(item)]
    texts = [prose(80), f"{prose(50)} {' '.join(item).upper()}. {prose(50)}", " ".join(changed), " ".join(item[5:20]), short, None, ""]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, None)], "item_id long, text string")
    rows = decontamination.contaminated_documents(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [tuple(row) for row in rows] == [(1, 1, 30, 30), (2, 1, 28, 30), (3, 1, 15, 30), (4, 2, 5, 5)]
    assert decontamination.contaminated_documents(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_secrets_are_found_and_masked(spark, odd_documents):
    made_up = "Zk3vQ9xT7bLw2RfY8mNc5HdJ"  # an invented credential
    text = f"é 🙂 password: {made_up} then {made_up}_x9Q and an_ordinary_identifier_name token=short"
    docs = documents(spark, [text])
    ratios = secrets.train_models(secrets.training_samples(documents(spark, [prose(200) for _ in range(50)])))
    row = secrets.find_secrets(docs, ratios).first()
    assert [text[s.start : s.end] for s in row.base_spans] == [f"password: {made_up}"]
    assert [s.kind for s in row.all_spans] == ["assign", "random"]
    masked = secrets.redact_secrets(docs, ratios).first().text
    assert masked == "é 🙂 [secret] then [secret] and an_ordinary_identifier_name token=short"
    assert secrets.redact_secrets(odd_documents, ratios).exceptAll(odd_documents).count() == 0
    clashing = odd_documents.withColumnRenamed("score", "all_spans")
    assert secrets.redact_secrets(clashing, ratios).exceptAll(clashing).count() == 0
    joined = documents(spark, [f"key {'0a1b2c3d' * 4}-QzRt9xLpWkV7mB here"])  # an invented credential
    assert secrets.redact_secrets(joined, ratios).first().text == "key [secret] here"


def test_secrets_of_known_form_equal_those_of_plain_patterns(spark):
    made_up = ["password", "Api_Key", "token", "=", ": ", '"', "'", "AKIA", "0123456789abcdef", "ABCDEFGH0123", "é🙂", " ", "\n", "x.y/z+_-", "AKIA0"]
    texts = ["".join(RANDOM.choices(made_up, k=RANDOM.randint(0, 60))) for _ in range(400)] + ["password=0123456789ab " * 5000, None]
    words = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    forms = [("assign", words, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]

    def expected(text):
        found = [
            (m.start(), number, m.end(), kind)
            for number, (kind, pattern, group, least) in enumerate(forms)
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        ]
        return sorted(found)

    none = np.zeros((secrets.CHARACTERS, secrets.CHARACTERS))
    found = secrets.find_secrets(documents(spark, texts), none).select("doc_id", "base_spans", "all_spans").collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(span) for span in row.base_spans] == expected(texts[row.doc_id]) and row.all_spans == row.base_spans


def test_chats_of_all_layouts(spark):
    imitation = "</s>[INST] <|end|> <\\|turn|> \\<|"  # made up
    records = [
        '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"%s"}]}' % imitation.replace("\\", "\\\\"),
        '{"conversations":[{"from":"human","value":"hi"},{"from":"gpt","value":"ho"}]}',
        '{"prompt":"[{\\"role\\":1}]","response":"ho"}',
        '{"instruction":"be kind","input":"hi","output":null}',
        '{"unknown":1}', "no json", None,
    ]
    rows = chat.format_chats(spark.createDataFrame([(r,) for r in records], "record string"))
    turns = [None if t is None else [tuple(x) for x in t] for (t,) in rows.select(chat.read_turns(rows["formatted"])).collect()]
    assert turns == [
        [("user", "hi"), ("assistant", imitation)], [("user", "hi"), ("assistant", "ho")],
        [("user", '[{"role":1}]'), ("assistant", "ho")], [("system", "be kind"), ("user", "hi")], None, None, None,
    ]


def test_main_text_of_pages(spark):
    def page(i, article):
        return (i, f"http://a.example/{i}", f"<nav>menu</nav><div><p>About this site</div>{article}<div class=comments>me too</div>")

    rows = [page(i, f"<div><h1>T{i}</h1><p>{prose(9)} &amp;&nbsp; more<p>end {i}</div>") for i in range(12)]
    rows += [(50, None, None), (51, "no host", "<article>a <b>b</b><br>c<ul><li>d</ul><form>x</form></article><p>out")]
    found = {r.page_id: r for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].text.startswith("T3\n") and found[3].text.endswith(" & more\nend 3") and "site" not in found[3].text
    assert (found[50].text, found[50].n_chars, found[51].text) == ("", 0, "a b c\nd")


@pytest.mark.parametrize("html,text", [
    ('<body class="no-sidebar"><article><p>a</article>', "a"),
    ('<div class="has-sidebar"><h1>t</h1><p>a</p></div><div class="sidebar">x</div>', "t\na"),
    ("<article>a</article><p>x</p><article>much longer</article>", "a\nmuch longer"),
    ("<main><h1>t</h1><p>lead</p><article>a</article><nav>x</nav></main><p>x", "t\nlead\na"),
    ('<article>a</article><div class="related"><article>x</article></div><aside><article>x</article></aside>', "a"),
    ('<article>a<div class="comments"><article>x</article></div></article>', "a"),
    ('<body class="comments"><p>a', "a"), ("<article></article>", ""),
])
def test_articles_are_kept_whole(html, text):
    assert pages.main_text(html) == text


def test_templates_are_deleted_before_the_article_is_sought(spark):
    # The site's remarks bear no telling names; only their recurrence gives them away.
    html = lambda i: f"<div><p>Welcome to our site</p></div><div><h1>T{i}</h1><p>{prose(9)}</p></div><div><p>All rights reserved</p></div>"
    rows = spark.createDataFrame([(i, "http://a.example/", html(i)) for i in range(12)], "page_id long, url string, html string")
    for row in pages.extract_main_text(rows).collect():
        assert row.text.split("\n")[0] == f"T{row.page_id}" and row.text.count("\n") == 1
        assert pages.main_text(html(0)).count("\n") == 3


def test_licence_notices(spark):
    templates = licences.read_templates(spark)
    mit = max((row.text for row in templates.where("licence = 'MIT'").collect()), key=len)
    texts = [prose(50) + ". Released under the MIT license! " + prose(9), mit.upper(), prose(300), None, "", "mit"]
    rows = licences.scan_licences(documents(spark, texts), templates).orderBy("doc_id").collect()
    assert [(row.doc_id, row.licence) for row in rows] == [(0, "MIT"), (1, "MIT")] and rows[0].first_word == 50
    assert licences.scan_licences(documents(spark, texts), templates.limit(0)).count() == 0


def test_every_licence_template_is_found_as_its_own_licence(spark):
    templates = licences.read_templates(spark)
    known = [tuple(row) for row in templates.collect()]
    wanted = {"AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "MPL-2.0", "Unlicense"}
    assert wanted <= {licence for licence, text in known if len(text) > 500}
    rows = licences.scan_licences(documents(spark, [f"{prose(30)}. {text} {prose(30)}" for _, text in known]), templates).collect()
    found = {(row.doc_id, row.licence, row.first_word) for row in rows if row.dice > 0.999}
    assert {(i, licence, 30) for i, (licence, _) in enumerate(known)} <= found


def test_winnowing_keeps_the_rightmost_least_hash():
    for text in ("", "short", prose(60), "ab" * 200):
        hashes = winnowing.gram_hashes(text).tolist()
        windows = [range(i, min(i + winnowing.WINDOW, len(hashes))) for i in range(max(len(hashes) - winnowing.WINDOW + 1, min(len(hashes), 1)))]
        kept = sorted({min(window, key=lambda i: (hashes[i], -i)) for window in windows})
        assert winnowing.winnow(text)[1].tolist() == kept


def test_half_of_a_short_text_is_enough_for_a_common_hash():
    for _ in range(200):
        text, other = prose(9)[:20], prose(9)
        assert winnowing.likeness(winnowing.winnow(text)[0], winnowing.winnow(text[:10] + other[:10])[0]) > 0


def test_edited_texts_take_from_the_next_document(spark, odd_documents):
    texts = [text or "" for text in ODD_TEXTS]
    rows = winnowing.compare_with_edits(documents(spark, ODD_TEXTS)).orderBy("doc_id").collect()
    for i, row in enumerate(rows):
        own, following = texts[i], texts[(i + 1) % len(texts)]
        edited = own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        assert (row.n_chars, row.edited_sha256) == (len(own), sha256(edited.encode()).hexdigest())
    assert len(rows) == len(texts)
    assert winnowing.fingerprint_documents(odd_documents).count() == len(ODD_TEXTS) + 1
    assert winnowing.compare_with_edits(documents(spark, ODD_TEXTS).limit(0)).count() == 0
