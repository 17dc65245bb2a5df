"""The corpus pipeline on documents that the test makes up."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from clickscrub.session import ensure_checkpoint_dir


def test_stages_keep_clean_documents_and_pack_them(spark, tmp_path):
    # Invented texts: every fifth is toxic, ids from 200 on are copies and near copies.
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "ra") for b in ("bel", "dor", "fin", "gar", "tos", "vem")]
    rows = []
    for i in range(200):
        text = " ".join(rng.choice(words) + rng.choice(words) for _ in range(80))
        rows.append((i, text + (" zorkwit grubbler zorkwit" if i % 5 == 0 else "") + f" mail{i}@example.org"))
    rows += [(200, rows[1][1].upper()), (201, rows[2][1] + " extra"), (202, None), (203, "")]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), ((F.col("doc_id") % 5 == 0) & (F.col("doc_id") < 200)).cast("int").alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns, name
    texts = {row.doc_id: row.text for row in kept.collect()}
    clean = {i for i in range(200) if i % 5}
    assert set(texts) == clean - {1} | {200, 203}
    assert all("[EMAIL]" in text and "@" not in text for i, text in texts.items() if i < 202)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == set(texts)


def test_rows_count_by_themselves_whatever_their_ids(spark, tmp_path):
    # Invented texts: ids from 200 on are null, repeated with the same text, or shared by a toxic and a clean one.
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "ra") for b in ("bel", "dor", "fin", "gar", "tos", "vem")]

    def text():
        return " ".join(rng.choice(words) + rng.choice(words) for _ in range(80))

    insults = " zorkwit grubbler zorkwit"
    labelled = [(i, text() + insults * (i % 5 == 0)) for i in range(200)]
    twice, shared, nameless = text(), text(), [text(), text()]
    odd = [(200, twice), (200, twice), (201, shared), (201, text() + insults), (None, nameless[0]), (None, nameless[1])]
    odd += [(None, nameless[1]), (None, twice + " extra")]
    docs = spark.createDataFrame(labelled + odd, "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
    found = sorted((row.doc_id or 0, row.text) for row in kept.where("doc_id is null or doc_id >= 200").collect())
    assert found == sorted([(200, twice), (201, shared), (0, nameless[0]), (0, nameless[1])])


def test_rows_of_files_get_keys_without_a_second_copy(spark, tmp_path):
    rows = [(None, "a"), (None, "a"), (1, "b"), (1, "b"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stored = Path(ensure_checkpoint_dir(spark), "clickscrub")
    before = {*stored.glob("row_keys-*")}
    keyed = corpus_pipeline._with_row_keys(spark, spark.read.parquet(f"{tmp_path}/documents.parquet")).collect()
    assert sorted(map(str, ((row.doc_id, row.text) for row in keyed))) == sorted(map(str, rows))
    assert len({row[corpus_pipeline.ROW_KEY] for row in keyed}) == len(rows)
    assert {*stored.glob("row_keys-*")} == before
