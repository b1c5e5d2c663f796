"""The corpus pipeline over planted documents: what goes, what stays, and where it is packed."""

import random

import corpus_pipeline
from rows import documents, prose


def test_planted_documents_go_and_clean_ones_are_packed(spark, tmp_path):
    rng = random.Random(12)

    def new(n):
        return " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 7))) for _ in range(n)) + " " + prose(rng, 60)

    clean, copied, item = [new(80) for _ in range(40)], new(90), new(30)
    footer = "all rights reserved, see the terms of this site"
    # Made up for the test: encoded data stands for text without a language.
    texts = [*clean, copied, copied + " more", f"{new(40)} {item} {new(40)}", "9f3ab2" * 80, None, "", *[f"{new(50)}\n{footer}" for _ in range(4)]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    lines = corpus_pipeline.drop_shared_lines(spark, docs, str(tmp_path))
    assert lines.columns == docs.columns
    assert [r.doc_id for r in lines.where(lines.text.contains(footer)).collect()] == [49]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert len(kept & {40, 41}) == 1
    assert kept - {40, 41} == set(range(40)) | {46, 47, 48, 49}
    end = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 2048
