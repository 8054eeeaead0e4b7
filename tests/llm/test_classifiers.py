import random

import pytest

from reelmine.llm.labels import held_out
from reelmine.llm.quality import quality_scores, score_quality, train_quality_model
from reelmine.llm.toxicity import score_toxicity, toxicity_scores, train_toxicity_model

JOBS = [(train_toxicity_model, score_toxicity, "toxic"), (train_quality_model, score_quality, "quality")]


def labelled(make_docs, spark, n=600):
    """Made-up texts: every fourth holds a marked word and has label 1."""
    random.seed(2)
    text = lambda: " ".join("".join(random.choice("aeioulnrst") for _ in range(random.randint(2, 7))) for _ in range(60))
    docs = make_docs([text() + (" zqxgrob " * 6 if i % 4 == 0 else "") for i in range(n)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 4 == 0)) for i in range(n)], "doc_id bigint, toxic int, quality int")
    return docs, labels


@pytest.mark.parametrize("train,score,label", JOBS)
def test_learns_and_scores_held_out_and_odd_texts(spark, make_docs, train, score, label):
    docs, labels = labelled(make_docs, spark)
    model = train(docs, labels.select("doc_id", label))
    scored = score(docs.where(held_out(docs.doc_id)), model).collect()
    assert min(r.score for r in scored if r.doc_id % 4 == 0) > max(r.score for r in scored if r.doc_id % 4)
    odd = score(make_docs([None, "", " ", "x", "zqxgrob " * 20000, "same", "same"]), model).collect()
    assert len(odd) == 7 and all(0 <= r.score <= 1 for r in odd)
    assert odd[0].score == odd[1].score and odd[5].score == odd[6].score
    assert score(make_docs([]), model).count() == 0


@pytest.mark.parametrize("train,score,label", JOBS)
def test_without_labels_or_with_one_only(spark, make_docs, train, score, label):
    docs, labels = labelled(make_docs, spark, 30)
    for chosen in (labels.limit(0), labels.where(f"{label} = 0"), labels.selectExpr("doc_id", f"CAST(NULL AS int) AS {label}")):
        rows = score(docs, train(docs, chosen.select("doc_id", label))).collect()
        assert len({r.score for r in rows}) == 1 and 0 <= rows[0].score <= 1


@pytest.mark.parametrize("job,label,least", [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.97)])
def test_held_out_accuracy(spark, small_dir, job, label, least):
    data = small_dir.replace("sf0.001", "sf0.1")
    rows = job(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r[label] == y] for y in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins / (len(good) * len(bad)) > least
