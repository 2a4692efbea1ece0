from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from hirelens.functions.text import TOKEN_SEPARATORS
from hirelens.ml import classify, clustering, features
from hirelens.operators import titles
from hirelens.plans import queries
from tests.murmur import bucket

WS_SPLIT = re.compile("[" + re.escape(TOKEN_SEPARATORS) + "]")


def tokens(text: str) -> list[str]:
    """MLlib's tokens: split at the six ASCII separators, trailing empties dropped."""
    trimmed = text.lower().rstrip(TOKEN_SEPARATORS)
    if text and not trimmed:
        return []
    return WS_SPLIT.split(trimmed)


def unit(purpose: str, key: str) -> float:
    return (int(hashlib.md5(f"{purpose}:42:{key}".encode()).hexdigest()[:8], 16) % 10000) / 10000


def test_bucket_examples():
    assert [bucket(t, 1000) for t in ["data", "engineer", "nurse", "manager", ""]] == [695, 139, 128, 652, 372]


def naive_bayes(train, test, text_idx, label_idx, width=500, alpha=1.0):
    """Multinomial naive Bayes with TF-IDF features, straight from the formulas."""
    def tf(text):
        v = np.zeros(width)
        for t in tokens(text):
            v[bucket(t, width)] += 1
        return v

    x_train = np.array([tf(r[text_idx]) for r in train])
    n = len(train)
    idf = np.log((n + 1) / ((x_train > 0).sum(axis=0) + 1))
    x_train *= idf
    freq = Counter(r[label_idx] for r in train)
    labels = sorted(freq, key=lambda c: (-freq[c], c))
    index = {c: i for i, c in enumerate(labels)}
    y = np.array([index[r[label_idx]] for r in train])
    s = np.zeros((len(labels), width))
    np.add.at(s, y, x_train)
    counts = np.bincount(y, minlength=len(labels))
    prior = np.log(counts + alpha) - np.log(n + alpha * len(labels))
    theta = np.log(s + alpha) - np.log(s.sum(axis=1, keepdims=True) + alpha * width)
    out = {}
    for r in test:
        scores = prior + theta @ (tf(r[text_idx]) * idf)
        best = scores.max()
        tied = {labels[i] for i in np.flatnonzero(scores >= best - 1e-9 * abs(best))}
        out[r] = tied
    return out


@pytest.fixture(scope="module")
def cleaned_rows(spark, sf001):
    cleaned = queries._cleaned(spark, sf001, keep=("job_link",))
    return [tuple(r) for r in cleaned.select("job_link", "job_name", "job_skills").collect()]


def test_title_model_matches_brute_force(spark, sf001, cleaned_rows):
    named = [r for r in cleaned_rows if r[1] != ""]
    counts = Counter(r[1] for r in named)
    top = set(sorted(counts, key=lambda c: (-counts[c], c))[:100])
    rows = [r for r in named if r[1] in top]
    train = [r for r in rows if unit("split", r[0]) < 0.8]
    test = [r for r in rows if unit("split", r[0]) >= 0.8]
    expected = naive_bayes(train, test, text_idx=2, label_idx=1)
    got = queries.predict_title_from_skills(spark, sf001).collect()
    assert len(got) == len(test)
    for r in got:
        assert r.predicted_job_name in expected[(r.job_link, r.job_name, r.job_skills)]


def test_skill_model_matches_brute_force(spark, sf001, cleaned_rows):
    rows = [r for r in cleaned_rows if r[1] != "" and unit("sample", r[0]) < 0.1]
    train = [r for r in rows if unit("split", r[0]) < 0.8]
    test = [r for r in rows if unit("split", r[0]) >= 0.8]
    expected = naive_bayes(train, test, text_idx=1, label_idx=2)
    got = queries.predict_skills_from_title(spark, sf001).collect()
    assert len(got) == len(test)
    for r in got:
        assert r.predicted_skills in expected[(r.job_link, r.job_name, r.job_skills)]


def test_metrics_from_confusion(spark):
    pairs = [("0", "0"), ("0", "0"), ("0", "1"), ("1", "1"), ("2", "1")]
    df = spark.createDataFrame(pairs, "job_name string, predicted_job_name string")
    m = classify.classification_metrics(df, "job_name", "predicted_job_name").first()
    assert m.test_rows == 5 and m.accuracy == pytest.approx(0.6) and m.weighted_f1 == pytest.approx(0.58)
    empty = classify.classification_metrics(df.limit(0), "job_name", "predicted_job_name").first()
    assert empty.test_rows == 0 and empty.accuracy is None and empty.weighted_f1 is None


def test_title_outputs_are_consistent(spark, sf001):
    run = queries._title_run(spark, sf001)
    predictions = {r.job_link: r.predicted_job_name for r in run.predictions.collect()}
    ranks = defaultdict(list)
    for r in classify.rank_titles(run, 3).collect():
        ranks[r.job_link].append((r.rank, r.job_name, r.probability))
    assert set(ranks) == set(predictions)
    copies = Counter(r.job_link for r in run.predictions.collect())
    for link, rows in ranks.items():
        # Repeated input rows are scored once each, so their ranks repeat.
        rows = sorted(set(rows))
        assert [r[0] for r in rows] == [1, 2, 3]
        assert len(ranks[link]) == 3 * copies[link]
        probs = [r[2] for r in rows]
        assert all(0 <= p <= 1 for p in probs) and probs == sorted(probs, reverse=True)
        assert rows[0][1] == predictions[link] or math.isclose(probs[0], probs[1], rel_tol=1e-9)
    confusion = classify.title_confusion(run.predictions).collect()
    metrics = classify.classification_metrics(run.predictions, "job_name", "predicted_job_name").first()
    assert sum(r.postings for r in confusion) == metrics.test_rows == sum(copies.values())
    diagonal = sum(r.postings for r in confusion if r.job_name == r.predicted_job_name)
    assert diagonal / metrics.test_rows == pytest.approx(metrics.accuracy)


def test_reloaded_model_scores_like_the_fitted_one(spark, sf001):
    reloaded = {r.job_link: r.predicted_job_name for r in queries.reload_title_model_scores(spark, sf001).collect()}
    original = {r.job_link: r.predicted_job_name for r in queries.predict_title_from_skills(spark, sf001).collect()}
    assert all(reloaded[k] == v for k, v in original.items())
    named = titles.named_rows(queries._cleaned(spark, sf001)).count()
    assert len(reloaded) <= named


def test_tune_reports_and_chooses(spark, sf001):
    report = queries.tune_skill_smoothing(spark, sf001).collect()
    assert len(report) == 1 and report[0].smoothing == 1.0 and report[0].chosen


def test_term_buckets_and_weights_match_brute_force(spark, sf001, cleaned_rows):
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    named = [r[1] for r in cleaned_rows if r[1] != ""]
    terms = {n: [t for t in tokens(n) if t.lower() not in stop] for n in set(named)}
    expected_tf = {}
    for n, ts in terms.items():
        for t in ts:
            expected_tf[(n, bucket(t, 1000))] = expected_tf.get((n, bucket(t, 1000)), 0) + 1
    got_tf = {(r.job_name, r.bucket): r.term_count for r in queries.title_term_buckets(spark, sf001).collect()}
    assert got_tf == expected_tf
    docs = Counter()
    for n in named:
        for b in {bucket(t, 1000) for t in terms[n]}:
            docs[b] += 1
    total = len(named)
    got_w = {(r.job_name, r.bucket): r.weight for r in queries.title_tfidf_weights(spark, sf001).collect()}
    assert set(got_w) == set(expected_tf)
    for (n, b), c in expected_tf.items():
        assert got_w[(n, b)] == pytest.approx(c * math.log((total + 1) / (docs[b] + 1)), abs=1e-9)


def test_cluster_laws(spark, sf001):
    named = titles.named_rows(queries._cleaned(spark, sf001))
    result = clustering.cluster_titles(named)
    rows = result.assignments.collect()
    assert sorted(r.job_name for r in rows) == sorted(r.job_name for r in named.collect())
    by_name = defaultdict(set)
    for r in rows:
        by_name[r.job_name].add(r.cluster)
        assert 0 <= r.cluster <= 9
    assert all(len(c) == 1 for c in by_name.values())
    sizes = clustering.cluster_sizes(result.assignments).collect()
    assert len(sizes) <= 10 and sum(r.postings for r in sizes) == len(rows)
    # Adjacent names: brute force over the same assignment.
    counts = Counter((r.cluster, r.job_name) for r in rows)
    adjacent = defaultdict(list)
    for r in clustering.adjacent_titles(result.assignments, 5).collect():
        adjacent[r.job_name].append((r.rank, r.adjacent_name, r.postings))
    for name, clusters in by_name.items():
        (c,) = clusters
        others = sorted(((-n, other) for (cc, other), n in counts.items() if cc == c and other != name))[:5]
        expected = [(i + 1, other, -neg) for i, (neg, other) in enumerate(others)]
        assert sorted(adjacent.get(name, [])) == expected


def test_title_terms_remove_stop_words(spark):
    df = spark.createDataFrame([("IT manager of  sales",), ("the",)], "job_name string")
    got = {r.job_name: (r.words, r.terms) for r in features.title_terms(df).collect()}
    assert got["IT manager of  sales"] == (["it", "manager", "of", "", "sales"], ["manager", "", "sales"])
    assert got["the"] == (["the"], [])


def test_class_bound_is_checked_before_fitting(spark):
    rows = spark.createDataFrame([(f"title {i}", f"skills {i}") for i in range(5)], "job_name string, job_skills string")
    with pytest.raises(ValueError, match="max_classes"):
        classify.fit_classifier(rows, "job_name", "job_skills", "p", max_classes=4)
    assert len(classify.fit_classifier(rows, "job_name", "job_skills", "p", max_classes=5).labels) == 5


def test_skill_model_learns_from_a_bounded_number_of_rows(spark):
    rows = spark.range(20_000).selectExpr("concat('link', id) AS job_link", "'name' AS job_name", "'skills' AS job_skills")
    assert classify.bounded_rows(rows, 20_000).count() == 20_000
    drawn = {r.job_link for r in classify.bounded_rows(rows, 2_000).collect()}
    assert 1_800 < len(drawn) < 2_200
    assert drawn == {r.job_link for r in classify.bounded_rows(rows.repartition(7), 2_000).collect()}


def test_clusters_do_not_depend_on_shuffle_partitions(spark, sf001):
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(map(tuple, queries.cluster_job_titles(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_skill_prediction_metrics(spark, sf001):
    run = queries._skill_run(spark, sf001)
    known = {r.job_skills for r in run.train.collect()}
    test = run.predictions.collect()
    got = queries.skill_prediction_metrics(spark, sf001).first()
    assert got.test_rows == len(test)
    assert got.unseen_rows == sum(r.job_skills not in known for r in test)
    assert got.accuracy == pytest.approx(sum(r.job_skills == r.predicted_skills for r in test) / len(test))


def test_column_tokens_equal_mllib_tokenizer(spark, sf001):
    from pyspark.sql import functions as F

    from hirelens.functions.text import tokenize

    texts = spark.read.parquet(f"{sf001}/posting_skills.parquet").where("job_skills IS NOT NULL")
    mllib = features.tokenizer("job_skills", "mllib").transform(texts)
    differing = mllib.where(~F.col("mllib").eqNullSafe(tokenize("job_skills"))).count()
    assert differing == 0


def test_title_features_equal_an_idf_fit_over_every_row(spark, sf001):
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    named = titles.named_rows(queries._cleaned(spark, sf001)).select("job_name")
    ours = features.fit_title_features(named.groupBy("job_name").agg(F.count("*").alias("rows"))).transform(named.distinct())
    mllib = features.title_feature_pipeline().fit(named).transform(named.distinct())
    a = {r.job_name: r.v for r in ours.select("job_name", vector_to_array("features").alias("v")).collect()}
    b = {r.job_name: r.v for r in mllib.select("job_name", vector_to_array("features").alias("v")).collect()}
    assert set(a) == set(b)
    for name in a:
        assert a[name] == pytest.approx(b[name], abs=1e-9)


def test_cluster_terms_match_brute_force(spark, sf001):
    named = titles.named_rows(queries._cleaned(spark, sf001))
    result = clustering.cluster_titles(named)
    idf = result.features.stages[3].getScalingVec().toArray()
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    assignments = [(r.cluster, r.job_name) for r in result.assignments.collect()]
    totals, sizes = defaultdict(float), Counter(c for c, _ in assignments)
    for cluster, name in assignments:
        for term in tokens(name):
            if term and term.lower() not in stop:
                totals[(cluster, term)] += idf[bucket(term, 1000)]
    expected = defaultdict(list)
    for (cluster, term), total in totals.items():
        expected[cluster].append((-total / sizes[cluster], term))
    got = defaultdict(list)
    for r in clustering.cluster_terms(result, 5).collect():
        got[r.cluster].append((r.rank, r.term, r.mean_weight))
    for cluster, items in expected.items():
        best = sorted(items)[:5]
        rows = sorted(got[cluster])
        assert [t for _, t, _ in rows] == [t for _, t in best]
        assert [w for _, _, w in rows] == pytest.approx([-v for v, _ in best], rel=1e-9)


def test_most_predicted_labels_are_counted(spark, sf001):
    for ranked, predictions, column in (
        (queries.top_predicted_titles, queries.predict_title_from_skills, "predicted_job_name"),
        (queries.top_predicted_skill_labels, queries.predict_skills_from_title, "predicted_skills"),
    ):
        counts = Counter(r[column] for r in predictions(spark, sf001).collect())
        expected = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
        got = sorted(ranked(spark, sf001).collect(), key=lambda r: r["rank"])
        assert [(r[column], r["predictions"]) for r in got] == expected


def test_prediction_sample_is_keyed_and_ordered(spark, sf001):
    rows = [tuple(r) for r in queries.predict_title_from_skills(spark, sf001).collect()]
    drawn = sorted((unit("preview", r[0]), r) for r in rows if unit("preview", r[0]) < 0.1)
    got = [tuple(r) for r in queries.prediction_sample(spark, sf001, fraction=0.1, n=20).collect()]
    assert got == [r for _, r in drawn[:20]] and len(got) == 20


def test_cluster_count_report(spark):
    # Made-up job names.
    names = ["nurse ward"] * 3 + ["nurse clinic"] + ["forklift driver"] * 2 + ["truck driver"]
    rows = spark.createDataFrame([(name,) for name in names], "job_name string")
    two, four, five = clustering.choose_cluster_count(rows, ks=(2, 4, 5)).orderBy("k").collect()
    # The same rows and number of clusters give the same clusters again.
    fitted = clustering.cluster_titles(rows, k=2)
    members = defaultdict(list)
    for r in fitted.kmeans.transform(fitted.features.transform(rows)).collect():
        members[r["prediction"]].append(r["features"].toArray())
    points = [np.array(p) for p in members.values()]
    assert two["training_cost"] == pytest.approx(sum(((p - p.mean(axis=0)) ** 2).sum() for p in points))
    assert two["clusters"] == 2 and 0 < two["silhouette"] < 1
    # No more clusters than different names.
    assert four["clusters"] == five["clusters"] == 4
    assert four["training_cost"] == five["training_cost"] == pytest.approx(0)


def test_smoothing_is_chosen_by_accuracy_on_unseen_links(spark, sf001, cleaned_rows):
    rows = [r for r in cleaned_rows if r[0] is not None and r[1] and unit("sample", r[0]) < 0.1 and unit("split", r[0]) < 0.8]
    held_out = [r for r in rows if unit("tune", r[0]) >= 0.8]
    train = spark.createDataFrame(rows, "job_link string, job_name string, job_skills string")
    fitted = classify.fit_skill_model(train.where(~F.col("job_link").isin([r[0] for r in held_out])))
    scored = fitted.score(spark.createDataFrame(held_out, train.schema)).collect()
    right = sum(r["predicted_skills"] == r["job_skills"] for r in scored)
    report = queries.tune_skill_smoothing(spark, sf001).first()
    assert report["validation_rows"] == len(held_out)
    assert report["validation_accuracy"] == pytest.approx(right / len(held_out))
