"""Named queries over a folder of job-market tables.

Each function takes a ``SparkSession`` and the folder holding
``postings.parquet``, ``posting_skills.parquet``, ``skill_aliases.parquet`` and
``excluded_titles.parquet``, and returns a DataFrame. Queries that write
tables do so under a fresh folder inside the session's shared checkpoint
folder (see ``workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.skills import SkillNormalizer
from hirelens.functions.text import job_name, parse_first_seen, unit_hash, utc_date, week_start
from hirelens.ml import backtest, bundles, classify, clustering, features, suggest
from hirelens.operators import (
    careers,
    cleaning,
    history,
    openings,
    paths,
    ranking,
    reports,
    sampling,
    similarity,
    skills,
    spelling,
    titles,
)
from hirelens.plans import jobs
from hirelens.plans.versions import publish
from hirelens.plans.workspace import output_folder, run_folder, stored
from hirelens.sources import csv as csv_io
from hirelens.sources.tables import (
    read_excluded_titles,
    read_posting_skills,
    read_postings,
    read_skill_aliases,
)

# ------------------------------------------------------------------ inputs


def _processed(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_postings(read_postings(spark, root))


def _cleaned(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return titles.clean_job_skills(read_posting_skills(spark, root), keep)


def _normalizer(spark: SparkSession, root: str) -> SkillNormalizer:
    return SkillNormalizer(read_skill_aliases(spark, root))


# ------------------------------------------------------- posting analysis


def analyze_postings(spark: SparkSession, root: str) -> DataFrame:
    """Processed postings, written as Parquet with the five posting reports."""
    postings = read_postings(spark, root)
    output = output_folder(spark, "analyze_postings")
    return publish(spark, output, lambda run: jobs.analyze_postings(postings, run)).table


def top_job_titles(spark: SparkSession, root: str) -> DataFrame:
    """The ten exact job titles with the most cleaned postings."""
    return reports.top_job_titles(_processed(spark, root), 10).select("job_title", "postings", "rank")


def top_companies(spark: SparkSession, root: str) -> DataFrame:
    """The five companies with the most cleaned postings."""
    return reports.top_companies(_processed(spark, root), 5).select("company", "postings", "rank")


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    """The five job locations with the most cleaned postings."""
    return reports.top_locations(_processed(spark, root), 5).select("job_location", "postings", "rank")


def top_skills_raw(spark: SparkSession, root: str) -> DataFrame:
    """The ten most mentioned raw skill pieces of cleaned postings, untrimmed and case-sensitive."""
    return skills.top_skills_raw(_processed(spark, root), 10).select("skill", "mentions", "rank")


def duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Company and title pairs with more than one cleaned posting."""
    return reports.duplicate_postings(_processed(spark, root)).select("company", "job_title", "postings")


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and blank strings per column of the raw postings."""
    return reports.null_counts(read_postings(spark, root))


def preview_postings(spark: SparkSession, root: str) -> DataFrame:
    """The first 25 cleaned postings by processing time, then link."""
    return reports.preview_postings(_processed(spark, root), 25)


def quarantine_bad_postings(spark: SparkSession, root: str) -> DataFrame:
    """Raw postings that cleaning drops or cannot parse; written to their own table."""
    bad = cleaning.quarantine_postings(read_postings(spark, root))
    path = csv_io.write_parquet(bad, f"{run_folder(spark, 'quarantine_bad_postings')}/quarantined_postings")
    return spark.read.parquet(path)


def title_variants(spark: SparkSession, root: str) -> DataFrame:
    """Title keys (case and spacing folded) posted under two or more spellings."""
    return titles.title_variants(_processed(spark, root))


def scrape_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day of first sighting: postings, mean and max processing lag, late postings."""
    return reports.scrape_lag_by_day(_processed(spark, root))


def posting_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned postings per day of first sighting."""
    return reports.posting_trend(_processed(spark, root))


def repost_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Per repeated company and title: postings, links, locations and first-seen span."""
    return reports.repost_patterns(_processed(spark, root))


def top_titles_per_location(spark: SparkSession, root: str) -> DataFrame:
    """The three most posted exact titles in each location."""
    return reports.top_titles_per_location(_processed(spark, root), 3)


def company_skill_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Each company's share of cleaned postings and of raw skill mentions."""
    return skills.company_skill_concentration(_processed(spark, root))


def title_skill_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of skill-set size with title word count and title length."""
    return skills.title_skill_correlation(_processed(spark, root), _normalizer(spark, root))


def top_skills_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the five skills listed by most of its postings."""
    return skills.top_skills_per_company(_processed(spark, root), _normalizer(spark, root), 5)


def weekly_skill_trend(spark: SparkSession, root: str) -> DataFrame:
    """Postings listing each skill per week of first sighting."""
    return skills.weekly_skill_trend(_processed(spark, root), _normalizer(spark, root))


def skill_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every normalised skill with mentions, postings, first and last day."""
    return skills.skill_vocabulary(_processed(spark, root), _normalizer(spark, root))


def skill_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Postings per number of distinct normalised skills."""
    return skills.skill_count_distribution(_processed(spark, root), _normalizer(spark, root))


def work_type_mix_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Per exact job title: Onsite, Hybrid and Remote postings and the remote share."""
    return reports.work_type_mix_by_title(_processed(spark, root))


def top_skills_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Per search country, the ten skills listed by most postings and their share."""
    return skills.top_skills_per_country(_processed(spark, root), _normalizer(spark, root), 10)


def posting_changes(spark: SparkSession, root: str) -> DataFrame:
    """Re-scraped versions whose title or skills changed from the version before."""
    return history.posting_changes(read_postings(spark, root))


def latest_postings(spark: SparkSession, root: str) -> DataFrame:
    """One current row per link: the most recently processed version."""
    return history.latest_per_link(read_postings(spark, root))


def _comparable(spark: SparkSession, root: str) -> DataFrame:
    """The current postings with the columns by which reposts are found."""
    columns = ["job_link", "last_processed_time", "company", "job_title", "job_skills"]
    return history.latest_per_link(read_postings(spark, root).select(*columns))


def near_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current postings of one company with skill-set Jaccard of at least 0.8."""
    current = _comparable(spark, root)
    return similarity.near_duplicate_postings(current, _normalizer(spark, root))


def group_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Per current posting, the opening it belongs to and that opening's postings."""
    current = _comparable(spark, root)
    return similarity.group_reposts(current, _normalizer(spark, root))


def open_postings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Links open on each day, with those that opened and ended that day."""
    return openings.open_postings_by_day(_processed(spark, root))


def hard_to_fill_titles(spark: SparkSession, root: str) -> DataFrame:
    """Per title, its openings, how many were reposted and their median days open."""
    postings = read_postings(spark, root)
    current = stored(_comparable(spark, root), "current-postings")
    reposts = similarity.group_reposts(current, _normalizer(spark, root))
    return openings.hard_to_fill_titles(postings, current, reposts)


def join_postings_with_skills(spark: SparkSession, root: str) -> DataFrame:
    """Current postings with the skills extract's text where it has one; written as a table."""
    current = history.latest_per_link(read_postings(spark, root))
    return stored(
        history.with_extracted_skills(current, read_posting_skills(spark, root)), "join_postings_with_skills"
    )


def reconcile_skills_extract(spark: SparkSession, root: str) -> DataFrame:
    """Links whose current posting and skills extract disagree, and the skills only one of them lists."""
    postings, extract, normalizer = read_postings(spark, root), read_posting_skills(spark, root), _normalizer(spark, root)
    output = output_folder(spark, "reconcile_skills_extract")
    return publish(
        spark, output, lambda run: jobs.reconcile_skills_extract(postings, extract, normalizer, run)
    ).table


def blocklist_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Job names that a single company posts in several places, and whether they are blocked."""
    return titles.blocklist_candidates(_processed(spark, root), read_excluded_titles(spark, root))


# ------------------------------------------------------ job-skills table


def build_cleaned_job_skills(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned job-skills rows, written as a header CSV with a column summary and top skills."""
    rows, normalizer = read_posting_skills(spark, root), _normalizer(spark, root)
    output = output_folder(spark, "build_cleaned_job_skills")
    return publish(spark, output, lambda run: jobs.build_cleaned_job_skills(rows, normalizer, run)).table


def title_from_link(spark: SparkSession, root: str) -> DataFrame:
    """Every skills-extract row's job name from its link, unstripped and stripped."""
    return titles.title_from_link(read_posting_skills(spark, root))


def unparseable_links(spark: SparkSession, root: str) -> DataFrame:
    """Skills-extract rows whose link gives no job name, with the cause."""
    return titles.unparseable_links(read_posting_skills(spark, root))


def explode_skills(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw skill mention with its position."""
    return skills.explode_skills(read_posting_skills(spark, root))


def normalize_skills(spark: SparkSession, root: str) -> DataFrame:
    """One row per skill mention with the skill normalised."""
    return skills.normalize_skills(read_posting_skills(spark, root), _normalizer(spark, root))


def top_skills(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most mentioned normalised skills over rows that list skills."""
    return skills.top_skills(_cleaned(spark, root), _normalizer(spark, root), 20).select(
        "skill", "mentions", "rank"
    )


def top_title_words(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most common words of recovered job names, singletons left out."""
    rows = read_posting_skills(spark, root).select(
        job_name(F.col("job_link")).alias("job_name")
    )
    return reports.top_title_words(rows, 20, 2).select("word", "occurrences", "rank")


def top_job_names(spark: SparkSession, root: str) -> DataFrame:
    """The twenty-five most frequent job names, blocklisted names left out."""
    kept = titles.exclude_titles(_cleaned(spark, root), read_excluded_titles(spark, root))
    return reports.top_job_names(kept, 25).select("job_name", "postings", "rank")


def exclude_titles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned job-skills rows without the blocklisted job names."""
    return titles.exclude_titles(_cleaned(spark, root), read_excluded_titles(spark, root))


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """count, unique, top and freq of job_name and job_skills."""
    return reports.column_summary(_cleaned(spark, root), ["job_name", "job_skills"])


def keep_top_titles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned job-skills rows whose job name is among the hundred most frequent."""
    return titles.keep_top_titles(_cleaned(spark, root), 100).select("job_name", "job_skills")


def title_label_index(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty job name with its row count and class label by frequency."""
    counts = ranking.count_by(titles.named_rows(_cleaned(spark, root)), ["job_name"], "postings")
    order = [F.col("postings").desc(), F.col("job_name").asc()]
    labelled = ranking.with_position(counts, order, "label")
    return labelled.select("job_name", "postings", F.col("label").cast("int").alias("label"))


def bernoulli_sample(spark: SparkSession, root: str) -> DataFrame:
    """A keyed 10% sample of the skills extract."""
    return sampling.bernoulli_sample(read_posting_skills(spark, root), 0.1, 42).select(
        "job_link", "job_skills"
    )


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Every keyed skills-extract row labelled train or test, 80/20."""
    return sampling.with_split(read_posting_skills(spark, root), 0.8, 42).select(
        "job_link", "job_skills", "split"
    )


def skill_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """The twenty skill pairs listed together in the most postings."""
    return skills.skill_cooccurrence(_cleaned(spark, root), _normalizer(spark, root), 20)


def skill_pair_lift(spark: SparkSession, root: str) -> DataFrame:
    """Skill pairs with at least 20 shared postings and their lift."""
    return skills.skill_pair_lift(_cleaned(spark, root), _normalizer(spark, root), 20)


def skills_for_title(spark: SparkSession, root: str) -> DataFrame:
    """Per job name, its ten most listed skills and their share of its postings."""
    return skills.skills_for_title(_cleaned(spark, root), _normalizer(spark, root), 10)


def skill_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of three or more skills that at least 2% of the job-skills rows list in full."""
    return bundles.skill_bundles(_cleaned(spark, root), _normalizer(spark, root))


def skill_alias_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Skills spelled one character apart from a more common one, for the alias table."""
    return spelling.skill_alias_candidates(_cleaned(spark, root), _normalizer(spark, root))


def suggest_skills_for_rare_titles(spark: SparkSession, root: str) -> DataFrame:
    """Ten likely skills for each job name with one to four training rows."""
    train, _ = sampling.train_test_split(titles.named_rows(_cleaned(spark, root, keep=("job_link",))))
    return suggest.suggest_skills_for_rare_titles(train, _normalizer(spark, root))


def read_cleaned_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned CSV read back with inferred types: empty job names become null."""
    path = csv_io.write_csv(_cleaned(spark, root), f"{run_folder(spark, 'cleaned_csv')}/cleaned_job_skills")
    return csv_io.read_csv(spark, path, header=True, infer_schema=True).select("job_name", "job_skills")


def match_seekers_to_postings(spark: SparkSession, root: str) -> DataFrame:
    """For a seeker of each frequent job name, the ten current postings that fit best."""
    normalizer = _normalizer(spark, root)
    seekers = careers.seekers_by_name(_cleaned(spark, root), normalizer)
    columns = ["job_link", "last_processed_time", "job_title", "company", "job_skills"]
    current = history.latest_per_link(read_postings(spark, root).select(*columns))
    return careers.match_seekers_to_postings(seekers, current, normalizer)


def career_moves(spark: SparkSession, root: str) -> DataFrame:
    """Per job name, the five frequent job names that need the fewest further skills."""
    return careers.career_moves(_cleaned(spark, root), _normalizer(spark, root))


def career_paths(spark: SparkSession, root: str) -> DataFrame:
    """The fewest steps from each job name to each of the hundred most frequent ones."""
    return paths.career_paths(_cleaned(spark, root), _normalizer(spark, root))


def evaluate_skill_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of suggesting a job name's usual skills on held-out rows."""
    return careers.evaluate_skill_suggestions(_cleaned(spark, root, keep=("job_link",)), _normalizer(spark, root))


# ------------------------------------------------------------ title models


def _named(spark: SparkSession, root: str) -> DataFrame:
    return titles.named_rows(_cleaned(spark, root))


def title_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words and stop-word-free terms of each distinct job name."""
    names = _named(spark, root).select("job_name").distinct()
    return features.title_terms(names).select("job_name", "words", "terms")


def title_term_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Hashed term counts (1000 buckets) of each distinct job name."""
    names = _named(spark, root).select("job_name").distinct()
    return features.title_term_buckets(names)


def title_tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of each distinct job name's hashed buckets."""
    return features.title_tfidf_weights(_named(spark, root))


def cluster_job_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every named row with its k-means job category (k = 10)."""
    return clustering.cluster_titles(_named(spark, root)).assignments


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per job category of the title clustering."""
    return clustering.cluster_sizes(clustering.cluster_titles(_named(spark, root)).assignments)


def adjacent_titles(spark: SparkSession, root: str) -> DataFrame:
    """Per job name, the five most common other names of its category."""
    return clustering.adjacent_titles(clustering.cluster_titles(_named(spark, root)).assignments, 5)


def title_cluster_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per job category, the five terms with the highest mean TF-IDF weight."""
    return clustering.cluster_terms(clustering.cluster_titles(_named(spark, root)), 5)


def choose_cluster_count(spark: SparkSession, root: str) -> DataFrame:
    """Training cost and silhouette of title clusterings for several k."""
    return clustering.choose_cluster_count(_named(spark, root))


def _title_run(spark: SparkSession, root: str) -> classify.TitleModelRun:
    return classify.predict_title_from_skills(_cleaned(spark, root, keep=("job_link",)))


def predict_title_from_skills(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows with the job name predicted from their skills text."""
    return _title_run(spark, root).predictions.select(
        "job_link", "job_skills", "job_name", "predicted_job_name"
    )


def title_prediction_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted F1 of the title model on its held-out rows."""
    return jobs.title_model_report(_title_run(spark, root).predictions)


def title_prediction_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Counts of true against predicted job name of the title model."""
    return classify.title_confusion(_title_run(spark, root).predictions)


def backtest_title_model(spark: SparkSession, root: str) -> DataFrame:
    """Per week, how well a title model learnt from all earlier weeks names the week's jobs."""
    rows = history.latest_per_link(read_postings(spark, root)).select(
        week_start(utc_date(parse_first_seen("first_seen"))).alias("week_start"),
        job_name("job_link").alias("job_name"),
        "job_skills",
    )
    usable = F.col("week_start").isNotNull() & (F.col("job_name") != "") & F.col("job_skills").isNotNull()
    return backtest.backtest_title_model(rows.where(usable))


def top_predicted_titles(spark: SparkSession, root: str) -> DataFrame:
    """The ten job names the title model predicts most often."""
    predictions = _title_run(spark, root).predictions
    counts = ranking.count_by(predictions, ["predicted_job_name"], "predictions")
    return ranking.top_k(counts, "predictions", ["predicted_job_name"], 10)


def prediction_sample(spark: SparkSession, root: str, fraction: float = 0.001, n: int = 100) -> DataFrame:
    """A small keyed sample of title predictions for inspection."""
    predictions = _title_run(spark, root).predictions.withColumn(
        "__w", unit_hash("preview", 42, F.col("job_link"))
    )
    kept = predictions.where(F.col("__w") < fraction)
    ordered = kept.orderBy("__w", "job_link", "job_skills").limit(n)
    return ordered.select("job_link", "job_skills", "job_name", "predicted_job_name")


def rank_titles_for_skills(spark: SparkSession, root: str) -> DataFrame:
    """Per held-out row, the three most probable job names with probabilities."""
    return classify.rank_titles(_title_run(spark, root), 3)


def reload_title_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Save the title model, load it back and score every named row with it."""
    cleaned = _cleaned(spark, root, keep=("job_link",))
    run = classify.predict_title_from_skills(cleaned)
    path = f"{run_folder(spark, 'title_model')}/model"
    run.classifier.model.write().save(path)
    loaded = classify.load_classifier(path, "job_skills", "job_name", "predicted_job_name")
    rows = titles.named_rows(cleaned).select("job_link", "job_skills", "job_name")
    return loaded.score(rows).select("job_link", "job_skills", "job_name", "predicted_job_name")


def export_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Write cluster assignments and title predictions as headerless CSV; read the second back."""
    assignments = clustering.cluster_titles(_named(spark, root)).assignments
    predictions = _title_run(spark, root).predictions.select("job_skills", "job_name", "predicted_job_name")

    def export(run: str) -> str:
        csv_io.write_csv(assignments, f"{run}/title_clusters", header=False)
        return csv_io.write_csv(predictions, f"{run}/title_predictions", header=False)

    path = publish(spark, output_folder(spark, "export_predictions"), export)
    schema = "job_skills string, job_name string, predicted_job_name string"
    return csv_io.read_csv(spark, path, header=False, schema=schema, keep_empty_strings=True)


def _skill_run(spark: SparkSession, root: str) -> classify.SkillModelRun:
    return classify.predict_skills_from_title(_cleaned(spark, root, keep=("job_link",)))


def predict_skills_from_title(spark: SparkSession, root: str) -> DataFrame:
    """Held-out sampled rows with the skills string predicted from their job name."""
    return _skill_run(spark, root).predictions


def skill_prediction_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the skill model, and the test rows it could never get right."""
    run = _skill_run(spark, root)
    return jobs.skill_model_accuracy(run.predictions, classify.bounded_rows(run.train, classify.MAX_SKILL_ROWS))


def company_posting_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Postings per company and week of first sighting, beside the week before."""
    return reports.company_posting_velocity(_processed(spark, root))


def top_predicted_skill_labels(spark: SparkSession, root: str) -> DataFrame:
    """The ten skills strings the skill model predicts most often."""
    predictions = _skill_run(spark, root).predictions
    counts = ranking.count_by(predictions, ["predicted_skills"], "predictions")
    return ranking.top_k(counts, "predictions", ["predicted_skills"], 10)


def tune_skill_smoothing(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out accuracy per smoothing value of the skill model, and the chosen one."""
    rows = classify.skill_model_rows(_cleaned(spark, root, keep=("job_link",)))
    train, _ = sampling.train_test_split(rows, 0.8, 42)
    report, _refit = classify.tune_skill_smoothing(train, (1.0,))
    return report


def refresh_job_market_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the five jobs in order; every table written with its row count."""
    postings, rows, normalizer = read_postings(spark, root), read_posting_skills(spark, root), _normalizer(spark, root)
    return publish(
        spark,
        output_folder(spark, "refresh_job_market_tables"),
        lambda run: jobs.refresh_job_market_tables(spark, postings, rows, normalizer, run),
    )
