"""All stages of the corpus pipeline on a small folder.  Every text is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_out_what_they_should(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]

    def text(n=60):
        return " ".join(rng.choices(words, k=n))

    docs = {i: text() for i in range(190)}
    labels = [(i, i % 2, 0) for i in range(190)]
    for i in range(500, 512):  # toxic ones
        docs[i] = f"{text(20)} vile scum {text(20)} scum"
        labels.append((i, i % 2, 1))
    shared = "This very line stands in a good many documents."
    for i in range(200, 205):
        docs[i] = shared
    docs[300] = docs[0] + " and more"
    question = "How many litres of water flow through the old stone channel in one hour if the gate stays open all day?"
    docs[301] = f"{text(20)}. {question} {text(20)}"
    docs[302], docs[303] = "", None
    rows = [(i, value, "en", "web", len(value or "")) for i, value in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) ^ {*range(190), 204, 302, 303} == set()
    assert kept[204]["text"] == shared and all(r["round_trip"] for r in kept.values())
    assert kept[5]["text"] == docs[5] and kept[5]["n_chars"] == len(docs[5])
