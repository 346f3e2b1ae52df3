"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

WORDS = "amber birch cedar dune ember fjord grove heath islet juniper kelp larch maple north oak pine quartz reed".split()


def test_quality_stage_judges_documents_without_labels_of_their_own(spark, workdir):
    chance = random.Random(4)
    good = [" ".join(chance.choices(WORDS, k=chance.randint(30, 90))) + "." for _ in range(240)]
    texts = [*good[:200], *(" | ".join(text.upper().split()) for text in good)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(400)], "doc_id long, quality int")
    docs.where("doc_id < 400").write.parquet(f"{workdir}/documents.parquet")
    labels.write.parquet(f"{workdir}/labels.parquet")
    new = spark.createDataFrame([(1000 + k, text) for k, text in enumerate([*good[200:], *texts[400:]])], "doc_id long, text string")
    kept = {row.doc_id for row in corpus_pipeline.drop_low_quality(spark, new, workdir).collect()}
    assert kept == set(range(1000, 1040))

    labels.limit(0).write.parquet(f"{workdir}/unlabelled/labels.parquet")
    docs.write.parquet(f"{workdir}/unlabelled/documents.parquet")
    assert corpus_pipeline.drop_low_quality(spark, new, f"{workdir}/unlabelled").count() == new.count()


def test_run_packs_what_all_stages_keep(spark, workdir):
    chance = random.Random(8)
    good = [" ".join(chance.choices(WORDS, k=chance.randint(30, 90))) + "." for _ in range(200)]
    toxic = [f"{text[:50]} zorblax vexnut {text[50:]}" for text in good[:60]]  # invented insults
    poor = [" | ".join(text.upper().split()) for text in good[:60]]
    rows = list(enumerate([*good, *toxic, *poor]))
    repeated = [(7, good[7]), (7, "another text " + good[190][::-1]), (900, good[9]), (901, good[10] + " Write to ann@example.com."), (902, "")]
    # Columns with the names of the stages' own, and none with the number of characters.
    docs = spark.createDataFrame([(*row, "x", "y") for row in [*rows, *repeated]], "doc_id long, text string, first_id string, id string")
    labels = [(k, int(k < 260), int(200 <= k < 260)) for k in range(320)]
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    kept = {row.doc_id for row in corpus_pipeline.run(spark, workdir).collect()}
    assert not kept & {*range(200, 320), 900}
    assert len(kept & set(range(200))) > 190
    both = docs.where("doc_id = 7")
    assert corpus_pipeline.drop_near_duplicates(spark, both, workdir).count() == 2
    masked = corpus_pipeline.mask_personal_data(spark, docs.where("doc_id = 901"), workdir)
    assert masked.columns == docs.columns
    assert "<EMAIL>" in masked.first().text
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), workdir).count() == 0
