"""All stages over a small folder of made-up documents, and over the tables with odd rows."""

import random

import sentencepiece

import corpus_pipeline
from strata.llm.tokenizer_files import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, n_chars int, ids string"


def test_each_stage_takes_effect(spark, tmp_path):
    chance = random.Random(9)
    vocabulary = {
        lang: ["".join(chance.choices(letters, k=chance.randint(3, 9))) for _ in range(800)]
        for lang, letters in (("aa", "abcdefghijk"), ("bb", "lmnopqrstuv"))
    }
    prose = lambda lang, n: " ".join(chance.choices(vocabulary[lang], k=n))
    texts = {i: (prose(lang, 150), lang) for i, lang in enumerate(["aa", "bb"] * 20)}
    item = prose("aa", 20)
    made_up = "password: Zk3vQ9xT7bLw2RfY8mNc5HdJ"  # an invented credential
    texts |= {
        100: (texts[0][0], "aa"),
        101: (texts[1][0] + " more", "bb"),
        102: (f"{prose('aa', 40)} {item} {prose('aa', 40)}", "aa"),
        103: (f"{prose('bb', 60)} {made_up} {prose('bb', 60)}", None),
        104: (None, "aa"),
        105: ("", None),
        106: ("12 34 !?", "bb"),
    }
    rows = [(i, text, lang, len(text or ""), "mine") for i, (text, lang) in texts.items()]
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == before.columns
        kept[name] = sorted(row.doc_id for row in docs.select("doc_id").collect())
    clean = sorted([*range(40), 5])
    assert kept["language"] == [*clean, 100, 101, 102, 103]
    assert kept["near_duplicates"] == [*clean, 102, 103]
    assert kept["decontamination"] == kept["secrets"] == [*clean, 103]

    masked = {row.doc_id: row for row in docs.collect()}
    assert masked[103].text == texts[103][0].replace(made_up, "[secret]") and masked[103].n_chars == len(masked[103].text)
    assert all(masked[i].text == texts[i][0] for i in range(40))
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    encoded = corpus_pipeline.encode_documents(spark, docs, str(tmp_path)).collect()
    assert len(encoded) == len(clean) + 1
    for row in encoded:
        assert row.ids == model.encode(masked[row.doc_id].text, add_bos=True, add_eos=True) and row.n_tokens == len(row.ids)


def test_odd_and_empty_tables_pass_all_stages(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).where("ids IS NULL OR n_tokens < 3").count() == 0
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0
