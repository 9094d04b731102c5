import os
import random

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from salescope.llm import sentencepiece_codec
from salescope.llm.queries import document_tokens
from salescope.llm.sentencepiece_codec import UNIGRAM, PieceModel, decoded, encode_texts, load_model

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_empty_table_and_clashing_column(spark):
    docs = spark.createDataFrame([("a b", "old")], "text string, tokens string")
    model = load_model(MODEL)
    assert encode_texts(docs.limit(0), model).count() == 0
    assert encode_texts(docs, model).first().tokens == sentencepiece.SentencePieceProcessor(model_file=MODEL).encode("a b")


def test_equals_the_library_and_decodes_to_the_text(spark):
    """Made-up texts with runs of spaces, control characters, rare letters and emoji."""
    rnd = random.Random(1)
    texts = ["", " ", "  Hello   world\n\tfoo ", "<s> </s> <unk> a\0b", "a" * 3000, "日本語 😀", "The cat, the cats."]
    texts += ["".join(rnd.choice(" \n\tabcdethéß日😀<>0.,") for _ in range(rnd.randint(1, 80))) for _ in range(300)]
    model, library = load_model(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, texts[2]])], "doc_id long, text string, other string")
    coded = encode_texts(docs, model)
    rows = coded.withColumn("back", decoded(F.col("tokens"), coded, model)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row.tokens == (None if row.text is None else library.encode(row.text))
        assert row.back == row.text


def test_tokens_of_a_table_decode_to_its_texts(spark, sf0001):
    coded = document_tokens(spark, sf0001)
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", F.sha2("text", 256).alias("expected"))
    rows = coded.join(docs, "doc_id").collect()
    assert len(rows) >= 200 and all(row.decoded_sha256 == row.expected for row in rows)


def test_best_scored_segmentation_of_a_unigram_vocabulary():
    model = PieceModel.__new__(PieceModel)
    model.scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -4.0, "ba": -2.2, "bab": -6.0}
    model.ids = {piece: i for i, piece in enumerate(model.scores)}
    model.texts, model.byte_of, model.unknown, model.kind = list(model.scores), {}, 99, UNIGRAM
    model.setup()

    def best(word):
        if not word:
            return 0.0, []
        options = [(model.scores.get(word[:n], model.lowest) + best(word[n:])[0], [word[:n]] + best(word[n:])[1])
                   for n in range(1, len(word) + 1) if n == 1 or word[:n] in model.scores]
        return max(options)
    words = ["▁abab", "▁aba", "▁b", "▁xab", "▁babbab"]
    for word, ids in model.encode_words(words).items():
        pieces = [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)]
        assert abs(sum(model.scores[model.texts[i]] if i != 99 else model.lowest for i in pieces) - best(word)[0]) < 1e-9


def test_pieces_are_handed_over_after_every_few_texts(monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "CHUNK_BYTES", 1000)
    texts = pa.array([None, "", *["some made-up words " * 20] * 50])
    parts = list(sentencepiece_codec.encoded([texts], load_model(MODEL)))
    assert max(map(len, parts)) <= 4 and sum(map(len, parts)) == len(texts)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert pa.concat_arrays(parts).to_pylist() == [None if t is None else library.encode(t) for t in texts.to_pylist()]
