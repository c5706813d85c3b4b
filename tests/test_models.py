"""Tests for iterative algorithms and ML models, using brute-force references or holdout sets."""

from collections import Counter
from itertools import product
from math import log
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, make_date, when

from tenderfx.models.bands import compute_size_bands
from tenderfx.models.bootstrap import bootstrap_mean_intervals
from tenderfx.models.classifier import classify_tenders
from tenderfx.models.clipping import compute_sigma_clipped_means
from tenderfx.models.co_occurrences import TOPIC, WORD, pack_texts
from tenderfx.models.features import is_held_out
from tenderfx.models.regression import fit_source_and_year
from tenderfx.models.topics import (
    EVIDENCE_TO_MOVE,
    _compute_associations,
    discover_topics,
)
from tenderfx.models.value_estimates import estimate_values
from tenderfx.operators.keywords import compute_majority_labels
from tenderfx.plans.distributions import queries as distributions
from tenderfx.plans.inputs import Inputs
from tenderfx.plans.learning import queries as learning
from tenderfx.sources.storage import materialize
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    rows,
    run_sql,
    settings,
)

TEXT_SCHEMA = "row_id long, tender_title string, tender_description string"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def create_values_df(spark, groups: dict[str, list[float]]):
    pairs = [(source, value) for source, values in groups.items() for value in values]
    records = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    return spark.createDataFrame(
        records, "row_id long, source string, value_usd double"
    )


def test_sigma_clipping_matches_reference_implementation(spark, data_dir):
    tenders = (
        run_sql("valued_tenders", data_dir)
        .to_pandas()
        .query("is_match and value_usd > 0")
    )
    expected = []
    for source, values in tenders.groupby("source").value_usd:
        inliers, n_passes = values.to_numpy(), 0
        while (
            is_outlier := abs(np.log(inliers) - np.log(inliers).mean())
            > 3 * np.log(inliers).std()
        ).any():
            inliers = inliers[~is_outlier]
            n_passes = n_passes + 1
        expected.append(
            (
                source,
                len(values),
                len(inliers),
                n_passes,
                min(inliers),
                max(inliers),
                inliers.mean(),
            )
        )
    assert_rows_equal(distributions.clipped_mean_by_country(spark, data_dir), expected)


def test_sigma_clipping_keeps_constant_and_boundary_values(spark):
    groups = {
        "equal": [0.1] * 7,
        "on": [3.0] * 9 + [700.0],
        "beyond": [3.0] * 10 + [700.0],
    }
    clipped_df = compute_sigma_clipped_means(create_values_df(spark, groups))
    expected = [("equal", 7, 0), ("on", 10, 0), ("beyond", 10, 1)]
    assert_rows_equal(rows(clipped_df, "source", "n_kept", "n_passes"), expected)


def test_size_bands_match_reference_kmeans(spark, data_dir):
    tenders = run_sql("tenders_usd", data_dir).to_pandas()
    values = tenders.query("value_usd > 0").value_usd.to_numpy()
    log_values = np.log(values)
    centroids = log_values.min() + np.ptp(log_values) * (np.arange(5) + 0.5) / 5
    for _ in range(20):
        assignments = abs(log_values[:, None] - centroids).argmin(axis=1)
        bands = {
            band: values[assignments == band] for band in set(assignments.tolist())
        }
        for band, members in bands.items():
            centroids[band] = np.log(members).mean()
    expected = [
        (n + 1, len(v), np.exp(centroids[n]), min(v), max(v)) for n, v in bands.items()
    ]
    assert_rows_equal(distributions.value_bands(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([0.1] * 7, [(1, 7)]), ([1.0, 100.0, 1e5, 0.0, None], [(1, 1), (2, 1), (5, 1)])],
)
def test_size_bands_assign_ties_to_lower_band_and_omit_empty_bands(
    spark, values, expected
):
    assert_rows_equal(
        rows(
            compute_size_bands(create_values_df(spark, {"a": values})),
            "band",
            "n_values",
        ),
        expected,
    )


def test_bootstrap_intervals_are_close_to_normal_approximation(spark, large_dir):
    by_source = (
        run_sql("furniture_tenders_usd", large_dir)
        .to_pandas()
        .groupby("source")
        .value_usd
    )
    result = rows(distributions.mean_value_intervals(spark, large_dir))
    assert_rows_equal(
        [row[:3] for row in result],
        [(source, len(v), v.mean()) for source, v in by_source],
    )
    for source, n, mean, lower, upper in result:
        values = by_source.get_group(source)
        std_error = values.std(ddof=0) / np.sqrt(n)
        assert values.min() <= lower <= upper <= values.max()
        if n >= 100:
            expected = [mean - 1.96 * std_error, mean + 1.96 * std_error]
            assert [lower, upper] == pytest.approx(expected, abs=std_error / 2)


def test_bootstrap_handles_small_and_many_groups_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("tenderfx.models.bootstrap.MAX_GROUPS_IN_MEMORY", 2)
    groups = {
        "one": [0.1],
        "two": [1.0, 2.0, None],
        "many": [float(n % 37) for n in range(500)],
    }
    values_df = create_values_df(spark, groups)
    intervals = bootstrap_mean_intervals(values_df.coalesce(1)).toArrow()
    assert {("one", 1, 0.1, 0.1, 0.1), ("two", 2, 1.5, 1.0, 2.0)} < set(rows(intervals))
    assert_tables_equal(bootstrap_mean_intervals(values_df.repartition(7)), intervals)


def test_source_and_year_effects_match_row_level_least_squares(spark, data_dir):
    tenders = run_sql("furniture_tenders_usd", data_dir).to_pandas()
    tenders = tenders.assign(
        year=[month.year for month in tenders.month], log=np.log(tenders.value_usd)
    )
    design_matrix = pd.get_dummies(tenders[["source", "year"]].astype(str)).to_numpy(
        float
    )
    tenders["fit"] = design_matrix @ np.linalg.lstsq(design_matrix, tenders.log)[0]
    expected = [
        (
            source,
            int(year),
            len(group),
            np.exp(group.log.mean()),
            np.exp(group.fit.mean()),
        )
        for (source, year), group in tenders.groupby(["source", "year"])
    ]
    assert_rows_equal(learning.country_value_levels(spark, data_dir), expected)


def test_sources_without_overlapping_years_are_fitted_exactly(spark):
    values_df = create_values_df(
        spark, {"a": [10.0, 30.0], "b": [500.0], "c": [7.0, 9.0]}
    )
    dated_df = values_df.withColumn(
        "month", make_date(col("row_id").cast("int") + 2000, lit(1), lit(1))
    )
    observed, fitted = zip(
        *rows(fit_source_and_year(dated_df), "observed_usd", "fitted_usd")
    )
    assert fitted == pytest.approx(observed)


def compute_f1(predicted: pd.Series, label: pd.Series) -> float:
    return 2 * (predicted & label).sum() / (predicted.sum() + label.sum())


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_classifier_outperforms_keyword_baseline_on_holdout(request, spark, data):
    input_dir = request.getfixturevalue(data)
    predictions = learning.furniture_classifier(spark, input_dir).toArrow().to_pandas()
    tenders = (
        run_sql("cleaned_tenders", input_dir).select(["row_id", "is_match"]).to_pandas()
    )
    labels = compute_majority_labels(
        Inputs(spark, input_dir).table("tender_labels")
    ).toPandas()
    holdout = predictions.merge(tenders).merge(labels).query("held_out")

    assert sorted(predictions.row_id) == sorted(tenders.row_id)
    assert predictions.score.between(0, 1).all()
    assert (predictions.predicted_furniture == (predictions.score >= 0.5)).all()
    assert compute_f1(holdout.predicted_furniture, holdout.label) > max(
        0.85, compute_f1(holdout.is_match, holdout.label)
    )


def test_classifier_scores_ignore_case_and_holdout_labels(spark):
    titles = ["große desks", "GROSSE DESKS", "50 µl vials", "50 ΜL VIALS", None, ""]
    tenders_df = spark.createDataFrame(
        [(n, titles[n % 6], None) for n in range(60)], TEXT_SCHEMA
    )
    lowercase_df = tenders_df.where(col("row_id") % 2 == 0)
    labels_df = lowercase_df.select("row_id", (col("row_id") % 6 == 0).alias("label"))
    corrupted_labels_df = labels_df.withColumn("label", col("label") != is_held_out())

    predictions = classify_tenders(tenders_df, labels_df).toArrow()
    scores = dict(rows(predictions, "row_id", "score"))
    assert scores[0] == scores[1] > 0.5 > scores[2] == scores[3]
    assert scores[4] == scores[5]
    assert_tables_equal(classify_tenders(tenders_df, corrupted_labels_df), predictions)


def test_classifier_falls_back_to_keyword_with_single_class_labels(spark, caplog):
    tenders_df = spark.createDataFrame(
        [(1, "Furniture", None), (2, "desks", None)], TEXT_SCHEMA
    )
    predictions_df = classify_tenders(
        tenders_df, tenders_df.select("row_id", lit(False).alias("label"))
    )
    assert_rows_equal(
        rows(predictions_df, "row_id", "predicted_furniture"), [(1, True), (2, False)]
    )
    assert "scoring by keyword instead" in caplog.text


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_estimates_outperform_mean_baseline_on_holdout(request, spark, data):
    input_dir = request.getfixturevalue(data)
    estimates = learning.missing_value_estimates(spark, input_dir).toArrow().to_pandas()
    assert np.isfinite(np.log(estimates.estimated_usd)).all()
    labelled = estimates.dropna()
    log_values = np.log(labelled.value_usd)
    held_out = labelled.held_out
    model_rmse = np.sqrt(
        ((log_values - np.log(labelled.estimated_usd))[held_out] ** 2).mean()
    )
    baseline_rmse = np.sqrt(
        ((log_values[held_out] - log_values[~held_out].mean()) ** 2).mean()
    )
    assert model_rmse <= 0.85 * baseline_rmse


def test_estimates_ignore_holdout_values(spark, awkward_dir):
    valued_df = Inputs(spark, awkward_dir).valued()
    corrupted_df = valued_df.withColumn(
        "value_usd", when(is_held_out(), 1e30).otherwise(col("value_usd"))
    )
    estimates = estimate_values(valued_df).drop("value_usd").toArrow()
    assert np.isfinite(np.log(estimates["estimated_usd"].to_numpy())).all()
    assert_tables_equal(estimate_values(corrupted_df).drop("value_usd"), estimates)


def test_topics_group_by_product_category_and_ignore_places_and_boilerplate(spark):
    # Synthetic tenders: four product categories, mixed with uninformative places and boilerplate.
    goods = [
        "sofa lamp shelf bench",
        "rice maize beans salt",
        "tyre truck bus van",
        "pump pipe tap well",
    ]
    places = [
        f"{region} {site}"
        for region in ("north", "south")
        for site in ("clinic", "depot", "court")
    ]
    phrases = [
        "Late bids go back.",
        "Samples are welcome.",
        "Prices include tax.",
        *[""] * 4,
    ]
    rng, tenders = Random(4), []
    for n in range(3000):
        first, second = rng.sample(goods[n % 4].split(), 2)
        title = f"Supply of {first} for the {rng.choice(places)}"
        description = f"We need {first} and {second}. {rng.choice(phrases)}"
        tenders.append(
            (n, title.upper() if n % 7 else title, description if n % 9 else None)
        )

    tenders_df = spark.createDataFrame([*tenders, (-1, None, "")], TEXT_SCHEMA)
    result = discover_topics(tenders_df, ["row_id"]).toPandas().set_index("row_id")
    assert tuple(result.loc[-1]) == (0, "unclassified")
    topics = result.drop(-1).groupby(lambda row_id: row_id % 4).topic_words.unique()
    assert [[set(name.split(", ")) for name in names] for names in topics] == [
        [set(category.split())] for category in goods
    ]


def test_topics_separate_sixty_categories_with_large_vocabulary_and_rare_category(
    spark,
):
    # Synthetic tenders with random words; the last category covers less than 0.1% of the rows.
    rng = Random(5)

    def generate_words(n_words: int) -> list[str]:
        return ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(n_words)]

    goods = [*(generate_words(90) for _ in range(59)), generate_words(4)]
    places = generate_words(2000)
    categories = [59] * 18 + [n % 59 for n in range(20_000)]
    tenders = []
    for n, category in enumerate(categories):
        first, *rest = rng.sample(goods[category], 4)
        phrase = rng.choice(["Late bids go back.", "Samples are welcome.", "", ""])
        title = f"Supply of {first} for {rng.choice(places)}"
        tenders.append((n, title, f"We need {first}, {', '.join(rest)}. {phrase}"))

    result = discover_topics(
        spark.createDataFrame(tenders, TEXT_SCHEMA), ["row_id"]
    ).toPandas()
    topics = result.topic.groupby([categories[row_id] for row_id in result.row_id])
    assert len({topic.mode()[0] for _, topic in topics} - {0}) == 60
    assert min(topic.value_counts(normalize=True).max() for _, topic in topics) > 0.95


def test_majority_category_gets_its_own_topic(spark):
    goods = ["sofa lamp shelf bench bed stool", "rice maize beans salt oil tea"]
    rng = Random(6)
    word_pairs = (rng.sample(goods[n % 5 == 0].split(), 2) for n in range(1500))
    noise_words = ("".join(rng.choices("abcdefgh", k=9)) for _ in range(1500))
    tenders = [
        (n, a, f"{b} {noise}")
        for n, ((a, b), noise) in enumerate(zip(word_pairs, noise_words))
    ]
    result = discover_topics(
        spark.createDataFrame(tenders, TEXT_SCHEMA), ["row_id"]
    ).toPandas()
    assert sorted(result.topic.value_counts()) == [300, 1200] and result.topic.min() > 0


def test_random_co_occurrence_pairs_are_not_materialized(spark, monkeypatch):
    # Synthetic tenders: two product categories, mixed with random noise words.
    goods = ["sofa lamp shelf bench", "rice maize beans salt"]
    rng = Random(7)
    noise_words = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(300)]
    tenders = []
    for n in range(1500):
        (first, second), noise = rng.sample(goods[n % 2].split(), 2), rng.sample(
            noise_words, 20
        )
        tenders.append(
            (n, " ".join([first, *noise[:10]]), " ".join([second, *noise[10:]]))
        )

    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        written_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    result = discover_topics(
        spark.createDataFrame(tenders, TEXT_SCHEMA), ["row_id"]
    ).toPandas()
    assert sorted(result.topic.value_counts()) == [750, 750] and result.topic.min() > 0
    assert max(written_row_counts) <= len(tenders)


@pytest.mark.parametrize("mentions_per_block", [10, 500, 100_000])
def test_blockwise_associations_match_brute_force(
    spark, monkeypatch, mentions_per_block
):
    monkeypatch.setattr(
        "tenderfx.models.co_occurrences.MENTIONS_PER_BLOCK", mentions_per_block
    )
    monkeypatch.setattr("tenderfx.models.co_occurrences.PAIRS_PER_SLICE", 50)
    # Synthetic words with skewed frequencies. Most share a label; some texts are out of vocabulary.
    rng = Random(8)
    texts = [([f"x{n}"], [f"y{n}"]) for n in range(100)]
    for _ in range(300):
        title = {int(rng.paretovariate(0.4)) % 80 for _ in range(3)}
        description = {max(title) + 1, *rng.choices(range(80), k=3)} - title
        texts.append(
            ([str(word) for word in title], [str(word) for word in description])
        )
    labels = {word: word % 50 - 25 for word in range(81)}

    counts, co_occurrences = Counter(), Counter()
    for text in texts:
        word_ids = [[int(word) for word in field if word.isdigit()] for field in text]
        topics = [{labels[word] for word in field} for field in word_ids]
        for field, (kind, subjects) in product(
            [0, 1], [(WORD, word_ids), (TOPIC, topics)]
        ):
            counts.update(product([kind], subjects[field], [field]))
            co_occurrences.update(product([kind], subjects[field], topics[1 - field]))
    expected_rows = []
    for (kind, subject, topic), observed in co_occurrences.items():
        trials = [counts[kind, subject, field] for field in (0, 1)]
        expected = sum(
            trials[field] * counts[TOPIC, topic, 1 - field] for field in (0, 1)
        ) / len(texts)
        if observed > expected and (kind == WORD or subject <= topic):
            failures = sum(trials) - observed
            log_likelihood_ratio = observed * log(observed / expected)
            log_likelihood_ratio += failures and failures * log(
                failures / (sum(trials) - expected)
            )
            if log_likelihood_ratio >= EVIDENCE_TO_MOVE:
                expected_rows.append((kind, subject, topic, log_likelihood_ratio))

    texts_df = spark.createDataFrame(
        [(n, *text) for n, text in enumerate(texts)], ["text", "_title", "_further"]
    )
    vocabulary_df = spark.createDataFrame(
        [
            (str(w), counts[WORD, w, 0], counts[WORD, w, 1], w, label)
            for w, label in labels.items()
        ],
        ["word", "n_titles", "n_descriptions", "subject", "label"],
    )
    blocks_df = materialize(pack_texts(texts_df, vocabulary_df))
    result_df = _compute_associations(
        blocks_df, vocabulary_df, len(texts), of_topics=True
    )
    assert {kind for kind, *_ in expected_rows} == {WORD, TOPIC}
    assert_rows_equal(
        rows(result_df, "kind", "subject", "candidate", "evidence"), expected_rows
    )


def test_topics_are_independent_of_partitioning(spark, sample_dir):
    tenders_df = Inputs(spark, sample_dir).tenders
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_topics_df = discover_topics(tenders_df.repartition(5), ["row_id"])
    assert_tables_equal(
        repartitioned_topics_df, discover_topics(tenders_df, ["row_id"])
    )


def test_one_discovered_topic_matches_furniture_labels(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    labels_df = compute_majority_labels(inputs.table("tender_labels"))
    labelled = (
        discover_topics(inputs.tenders, ["row_id"]).join(labels_df, "row_id").toPandas()
    )
    assert (
        max(
            compute_f1(labelled.topic == topic, labelled.label)
            for topic in set(labelled.topic)
        )
        > 0.85
    )


def test_topic_totals_reconcile_with_tender_totals(spark, data_dir):
    result = learning.tender_topic_discovery(spark, data_dir).toPandas()
    tenders = run_sql("tenders_usd", data_dir).to_pandas()
    assert (
        result.groupby("source").n_tenders.sum().to_dict()
        == tenders.source.value_counts().to_dict()
    )
    total_usd = tenders.query("value_usd > 0").value_usd.sum()
    assert (result.n_valued * result.mean_value_usd).sum() == pytest.approx(total_usd)
