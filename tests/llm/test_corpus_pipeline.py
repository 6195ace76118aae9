"""Every stage of the pipeline on a small table, row by row.  All texts and addresses are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from langpulse.llm import bpe


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Each stage's rows, after those of the table itself."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(8)
    words = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [[i, text(60), "big" if i % 5 else "small"] for i in range(400)]
    for row in rows[:150]:
        if row[0] % 3 == 0:
            row[1] += " grumblefish grumblefish"
    rows[200][1] = rows[201][1] + " tail"
    rows[210][1] += " write to jo@mail.example now"
    rows += [[500, rows[211][1], "big"], [501, "", "big"], [502, None, None]]
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.range(150).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"),
                            (F.col("id") % 3 == 0).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    out = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        out.append(stage(spark, out[-1], folder).cache())
    return out


def ids(df):
    return [r.doc_id for r in df.select("doc_id").collect()]


def test_toxic_documents_go_and_clean_ones_stay(stages):
    toxic = set(range(0, 150, 3))
    assert set(ids(stages[1])) == set(ids(stages[0])) - toxic


def test_one_of_each_group_stays(stages):
    left = set(ids(stages[1])) - set(ids(stages[2]))
    assert len(left) == 2 and left & {200, 201} and left & {211, 500}


def test_personal_data_is_redacted_alone(stages):
    before, after = ({r.doc_id: r for r in df.collect()} for df in stages[2:4])
    changed = {i for i in before if before[i].text != after[i].text}
    assert changed == {210} and after[210].text.endswith("write to [EMAIL] now")
    assert all(r.n_chars == len(r.text) for r in after.values() if r.text is not None)


def test_mixture_repeats_whole_documents(stages):
    before = {r.doc_id: r for r in stages[3].collect()}
    after = stages[4].collect()
    assert {r.doc_id for r in after} == set(before) and all(r == before[r.doc_id] for r in after)
    times = ids(stages[4])
    assert max(map(times.count, set(times))) > 1 and stages[4].columns == stages[0].columns


def test_tokens_decode_to_the_texts(stages):
    encoding = bpe.load_encoding(corpus_pipeline.rank_file())
    texts = {r.doc_id: r.text or "" for r in stages[4].collect()}
    rows = stages[5].collect()
    assert len(rows) == stages[4].count()
    assert all(encoding.decode_bytes(r.token_ids).decode() == texts[r.doc_id] for r in rows)
