"""Test that every pipeline stage is reflected in the packed output. The toxic word is synthetic."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from stockgap.llm.queries import BYTE_BPE, tokenizer_file
from stockgap.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpus import make_documents, replace_random_words, random_text, table


def decode_packed_texts(spark, data_dir, rows, labels):
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(data_dir)).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    return {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_removes_only_toxic_texts_duplicates_and_repeated_spans(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: random_text(rng, 20) for n in range(60)}
    toxic = {n: f"{random_text(rng, 5)} Grobnik!" for n in range(100, 120)}
    unique_text = random_text(rng, 20)
    passage = clean[3][: clean[3].index(".", 500) + 1]
    edge_cases = {
        200: clean[1],
        201: replace_random_words(rng, clean[2], 1),
        202: f"{unique_text}\n{passage}",
        203: None,
    }
    rows = [
        *(clean | toxic | edge_cases).items(),
        (5, clean[5]),
        (204, ""),
        (None, "no id"),
    ]
    labels = [(n, 0) for n in range(50)] + [(n, 1) for n in range(100, 116)]
    expected = clean | {202: unique_text, 203: "", 204: "", None: "no id"}
    assert decode_packed_texts(spark, tmp_path, rows, labels) == expected


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert decode_packed_texts(spark, tmp_path, [], []) == {}
