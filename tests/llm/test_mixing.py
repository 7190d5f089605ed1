import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tests.llm import corpus
from tests.support.plans import get_physical_plan
from tickwright.llm import jobs, mixing

TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "code": 0.2},
    "lang": {"en": 0.5, "de": 0.3},
    "topic": {"0": 0.4, "1": 0.6},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with skewed sources, correlated categories and some null languages."""
    df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'code' END AS source",
        "CASE WHEN id % 7 < 3 OR id % 10 < 3 THEN 'en' WHEN id % 7 < 5 THEN 'de' END AS lang",
        "CAST(id % 3 = 0 OR id % 14 = 3 AS int) AS topic",
        "CASE WHEN id % 101 > 0 THEN 20 + id % 10 * 9 + id % 13 END AS n_tokens",
    )
    return corpus.with_conflicting_columns(df)


def compute_shares(df, column, weight="n_tokens"):
    sums = dict(
        df.groupBy(expr(column).cast("string")).agg(F.sum(expr(weight))).collect()
    )
    return {value: total / sum(sums.values()) for value, total in sums.items()}


def test_raking_matches_all_target_marginals(docs):
    cells = mixing.rake(mixing.token_totals(docs, list(TARGETS)), TARGETS, 0.3)
    for i, target in enumerate(TARGETS.values()):
        shares = compute_shares(cells, f"classes[{i}]", "tokens * probability")
        actual = [shares[str(j + 1)] for j in range(len(target))]
        assert actual == pytest.approx(list(target.values()), abs=1e-4)
    (fraction,) = cells.selectExpr("sum(tokens * probability) / sum(tokens)").first()
    assert (
        fraction == pytest.approx(0.3, abs=1e-4)
        and cells.filter("probability > 1").isEmpty()
    )


def test_sample_matches_target_shares_and_is_deterministic(docs):
    sampled_df = mixing.mix_to_targets(docs, TARGETS, 0.3)
    for column, target in TARGETS.items():
        shares = compute_shares(sampled_df, column)
        assert {value: shares[value] for value in target} == pytest.approx(
            target, abs=0.02
        )
    assert "Python" not in get_physical_plan(
        sampled_df
    ) and "hashpartitioning" not in get_physical_plan(sampled_df)
    assert sorted(sampled_df.columns) == sorted(docs.columns)
    doubled_df = mixing.mix_to_targets(docs.union(docs).repartition(3), TARGETS, 0.3)
    ids = [row.doc_id for row in sampled_df.select("doc_id").collect()]
    assert sorted(
        row.doc_id for row in doubled_df.select("doc_id").collect()
    ) == sorted(ids * 2)


def test_keeps_all_of_undersized_class_and_drops_class_without_share(docs):
    sampled_df = mixing.mix_to_targets(
        docs, {"source": {"code": 0.5, "web": 0.4, "none": 0.1}}, 0.8
    )
    counts = dict(sampled_df.groupBy("source").agg(count("*")).collect())
    assert counts.keys() == {"code", "web"} and counts["code"] == 4000


def test_reports_missed_targets_and_warns_on_non_convergence(spark, docs):
    totals = spark.createDataFrame(
        [("a", 900), ("b", 100)], "source string, n_tokens long"
    )
    targets = {"source": {"a": 0.6, "b": 0.3, "absent": 0.1}}
    shares = mixing.achieved_shares(mixing.rake(totals, targets, 0.5), targets)
    assert shares["source"] == pytest.approx({"a": 0.75, "b": 0.25, "absent": 0})
    with pytest.warns(UserWarning, match="not settled"):
        mixing.rake(
            mixing.token_totals(docs, list(TARGETS)), TARGETS, 0.3, 1e-15, max_sweeps=4
        )


def test_tempered_targets_are_capped_at_available_tokens(spark):
    rows = [("a", 6400), ("b", 1600), ("c", 100), (None, 1900)]
    totals = spark.createDataFrame(rows, "source string, n_tokens long")
    uncapped, capped = (
        mixing.tempered_targets(totals, fraction)["source"] for fraction in (0.01, 0.5)
    )
    assert uncapped == pytest.approx(
        {"a": 0.81 * 8 / 13, "b": 0.81 * 4 / 13, "c": 0.81 / 13}
    )
    assert capped == pytest.approx({"a": 0.79 * 2 / 3, "b": 0.79 / 3, "c": 0.02})


def test_temperature_sampling_handles_hundreds_of_sources(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "IF(id < 4000, 'hot', string(id % 400)) AS source",
        "10 AS n_tokens",
    )
    sampled_df = mixing.mix_by_temperature(docs, ["source"], 0.5)
    hot_share = 200**0.5 / (200**0.5 + 400)
    expected = {"hot": hot_share * 1.5} | {
        str(source): (1 - hot_share) * 0.75 for source in range(400)
    }
    assert dict(sampled_df.select("source", "probability").collect()) == pytest.approx(
        expected
    )


def test_long_tail_is_raked_and_sampled_without_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    sizes = {str(source): source**3 for source in range(1, 121)}
    budget, expected = sum(sizes.values()) / 2, {}
    for source, size in sizes.items():
        remaining_weight = sum(other**0.5 for other in sizes.values() if other >= size)
        allocated = min(budget * size**0.5 / remaining_weight, size)
        expected[source], budget = allocated / size, budget - allocated
    sources = spark.createDataFrame(
        [*sizes.items(), (None, 9000)], "source string, n_tokens long"
    )
    docs = sources.selectExpr("*", "explode(sequence(1, 60)) AS copy").selectExpr(
        "*", "xxhash64(source, copy) AS doc_id", "IF(copy % 3 = 0, 'en', NULL) AS lang"
    )
    sampled_df = mixing.mix_by_temperature(docs, ["source", "lang"], 0.5)
    assert "Broadcast" not in get_physical_plan(sampled_df)
    actual = dict(sampled_df.select("source", "probability").collect())
    assert actual == pytest.approx(expected | {None: 0.5})


def test_raking_supports_a_million_target_combinations(spark):
    totals = spark.range(100).selectExpr(
        "id AS a", "id AS b", "id AS c", "100 + id AS n_tokens"
    )
    targets = dict.fromkeys("abc", {str(value): 0.01 for value in range(100)})
    shares = mixing.achieved_shares(mixing.rake(totals, targets, 0.5), targets)
    assert shares == {name: pytest.approx(target) for name, target in targets.items()}


@pytest.mark.parametrize(
    "texts", [[], [None, ""], [*corpus.EDGE_CASE_TEXTS, "lengthy " * 300_000]]
)
def test_balanced_sample_handles_edge_case_documents(spark, texts):
    rows = [(i or None, text, None, None) for i, text in enumerate(texts * 9)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    sampled_rows = jobs.balanced_sample(docs).collect()
    assert bool(sampled_rows) == bool(texts)
    for row in sampled_rows:
        assert (
            row.n_tokens == len((row.document.text or "").split())
            and 0 < row.probability <= 1
        )


def test_rejects_invalid_targets_or_fraction(docs):
    for targets, fraction in (
        ({"lang": {"en": 0.7, "de": 0.7}}, 0.5),
        (TARGETS, 1.5),
        ({}, 0.5),
    ):
        with pytest.raises(ValueError):
            mixing.rake(docs, targets, fraction)


def test_source_mixture_rebalances_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumn("n_tokens", mixing.word_count(col("text")))
    weights = {lang: share**0.5 for lang, share in compute_shares(docs, "lang").items()}
    expected = {
        lang: weight / sum(weights.values()) for lang, weight in weights.items()
    }
    assert compute_shares(
        jobs.source_mixture(spark, data_dir), "lang"
    ) == pytest.approx(expected, abs=0.025)
