"""Token folders against the tokenizer itself, document by document."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ladderlake.llm.tokens import WordEncoder, read_tokens, write_tokens
from ladderlake.sources.folder import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(spark, rows, path):
    with open(FILE, encoding="utf-8") as f:
        model = f.read()
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), model, path, 2)
    got = [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in read_tokens(spark, path).collect()]
    tokenizer, want, start = Tokenizer.from_str(model), [], 0
    encoded = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows]
    packed = lambda x: (x[0] is not None, x[0] or 0, np.array(x[1], "<u2").tobytes())
    for doc_id, ids in sorted(encoded, key=packed):
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(got, key=lambda r: r[1]) == want


def test_documents_table(spark, sf_small, tmp_path):
    check(spark, [tuple(r) for r in read_table(spark, sf_small, "documents").select("doc_id", "text").collect()], str(tmp_path / "t"))


def test_odd_rows_and_single_access(spark, tmp_path):
    """Made-up texts with contractions, special tokens, accents, signs, digits and unusual blanks."""
    texts = ["It's we'll, 'S don't", "<|endoftext|> a<|STARTOFTEXT|>b", "", None, "İI Σς é é „x“.", "a b c", "x≠y 12,5 (ab)[c]", "word " * 50000, "same", "same"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "again"), (None, "no id")]
    path = str(tmp_path / "t")
    check(spark, rows, path)
    assert [r.doc_id for r in read_tokens(spark, path, 4).collect()] == [4]
    assert read_tokens(spark, path, 3).count() == 2
    assert read_tokens(spark, path, 99).count() == 0


def test_empty_table(spark, tmp_path):
    check(spark, [], str(tmp_path / "t"))


def test_extra_columns(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b", 9)], "doc_id int, text string, ids int")
    with open(FILE, encoding="utf-8") as f:
        write_tokens(docs, f.read(), str(tmp_path / "t"), 2)
    assert read_tokens(spark, str(tmp_path / "t")).first().n_tokens == 3


def test_new_words_are_encoded_few_at_a_time():
    """What the tokenizer returns for a word is large, so a text of many new words must not be handed over at once."""
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    tokenizer, sizes = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"w{i:x}q" for i in range(9000))
    ids, counts = encoder.encode(pa.array([text, None]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids and counts.tolist() == [len(ids), 0]
    assert max(sizes) <= 2000
