from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import collect_by_id
from tickwright.llm.tables import published, stored
from tickwright.llm.token_shards import read_token_shards

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = stored(stage(spark, docs, folder), name)
    return results


def test_each_stage_processes_previous_stage_output(spark, sample_dir, sample_texts):
    rows = [tuple(row.values()) for row in corpus.read_rows(sample_dir, "documents")]
    english_texts = [text for _, text, lang, *_ in rows if lang == "en"]
    words = " ".join(english_texts).split()
    long_text = " ".join(Random(7).choices(words, k=200_000))
    rejected = {
        -1: None,
        -2: "",
        -3: "12345 ?!",
        -4: "погода хорошая и дети играют в саду",
    }
    rows += [(doc_id, text, None, None, None) for doc_id, text in rejected.items()]
    rows += [
        (-5, long_text, None, None, None),
        (None, english_texts[0], "en", "x", 1),
        rows[3],
    ]
    docs = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    *stage_outputs, token_report = run_stages(spark, docs, sample_dir).values()
    assert all(result.dtypes == docs.dtypes for result in stage_outputs)

    labelled = collect_by_id(stage_outputs[0].distinct().filter("doc_id IS NOT NULL"))
    assert not labelled.keys() & rejected.keys() and labelled[-5]["lang"] == "en"
    assert all(
        doc_id in labelled for doc_id, text in sample_texts.items() if " the " in text
    )

    texts = {doc_id: row["text"] for doc_id, row in labelled.items()}
    deduped_ids = {
        row["component_id"] for row in corpus.jaccard_components(texts, 5, 80).values()
    }
    assert collect_by_id(stage_outputs[1]) == {
        doc_id: labelled[doc_id] for doc_id in deduped_ids
    }

    items = [tuple(row.values()) for row in corpus.read_rows(sample_dir, "benchmark")]
    hits = corpus.benchmark_hits(texts, items, 10)
    clean_ids = {doc_id for doc_id in deduped_ids if not hits[doc_id]["hits"]}
    assert (
        collect_by_id(stage_outputs[2]).keys()
        == clean_ids
        < deduped_ids
        < labelled.keys()
    )

    sampled = collect_by_id(stage_outputs[3])
    assert sampled.keys() < clean_ids and 0.4 < len(sampled) / len(clean_ids) < 0.9
    assert collect_by_id(token_report).keys() == sampled.keys()


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None), (2, "", "en", "", 0)] * 2]
)
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_input_without_text(spark, sample_dir, rows, name, stage):
    result = stage(spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), sample_dir)
    output_ids = {row.doc_id for row in result.collect()}
    eligible_ids = set() if name == "language_id" else {row[0] for row in rows}
    assert (
        output_ids <= eligible_ids if name == "mixing" else output_ids == eligible_ids
    )


def test_pipeline_produces_contiguous_token_offsets(spark, data_root):
    rows = (
        corpus_pipeline.run(spark, str(data_root / "sf0.001"))
        .orderBy("doc_id")
        .collect()
    )
    assert rows and rows[0].start == 0
    assert all(
        prev.start + prev.n_tokens == curr.start for prev, curr in zip(rows, rows[1:])
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_root, folder, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    attempts = []
    failing_stages = ["decontamination", "token_output"]

    def publish_failing_once(df, folder, name):
        if name in failing_stages and name not in attempts:
            df = df.withColumn("failure", raise_error("stopped").cast("int"))
        attempts.append(name)
        return published(df, folder, name)

    monkeypatch.setattr(corpus_pipeline, "published", publish_failing_once)
    for _ in failing_stages:
        with pytest.raises(SparkRuntimeException, match="stopped"):
            corpus_pipeline.run(spark, data_dir, folder.path)
    report = collect_by_id(corpus_pipeline.run(spark, data_dir, folder.path))
    assert sorted(attempts) == sorted([*dict(corpus_pipeline.STAGES), *failing_stages])
    sampled = collect_by_id(spark.read.parquet((folder / "mixing").path))
    assert report and report.keys() == sampled.keys()
    assert collect_by_id(read_token_shards(folder / "shards")).keys() == sampled.keys()
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, str(data_root / "sf0.01"), folder.path)
