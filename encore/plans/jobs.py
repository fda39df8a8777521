"""Runnable jobs: each takes a SparkSession and the folder that holds the six
input tables (``<folder>/<table>.parquet``) and returns a DataFrame.

The jobs read the raw tables through :func:`encore.sources.load_tables`, so
missing-value tokens and types are handled identically everywhere.  Jobs
that must write (the feature table, the CSV round trip, the streams) write
into a fresh folder under the cluster's shared checkpoint folder unless an
output location is given.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.classification import GBTClassificationModel

from encore.functions.columns import season_start_year
from encore.operators import audience, encoding, folds, modeling, profile, reports, segments, summaries
from encore.plans import features
from encore.session import checkpoint_dir, materialize
from encore.sources.csv import read_features_csv, write_features_csv
from encore.sources.tables import load_tables, read_table, table_path, write_table

log = logging.getLogger(__name__)

INPUTS = ("train", "accounts", "subscriptions", "tickets", "concerts", "zipcodes")


# How the organisation exports its tables: fields may hold line breaks.
TEXT_FILES = {name: {"multi_line": True} for name in INPUTS} | {"accounts": {"multi_line": True, "encoding": "ISO-8859-1"}}


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for job output under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"encore-{name}-{uuid.uuid4().hex}")


def tables(spark: SparkSession, tables_dir: str, names=INPUTS) -> dict[str, DataFrame]:
    return load_tables(spark, tables_dir, names=names)


# ---------------------------------------------------------------- ingest


def _ingest(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Write the typed table and return the written rows."""
    target = os.path.join(work_dir(spark, "ingest"), f"{name}.parquet")
    write_table(read_table(spark, table_path(tables_dir, name), name), target)
    return spark.read.parquet(target)


def ingest_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled accounts, typed, tokens as null."""
    return _ingest(spark, tables_dir, "train")


def ingest_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with ids and postal codes as text and a zone-less first-gift time."""
    return _ingest(spark, tables_dir, "accounts")


def ingest_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription rows, typed, tokens as null."""
    return _ingest(spark, tables_dir, "subscriptions")


def ingest_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket orders, typed; price level and multiple flag stay text."""
    return _ingest(spark, tables_dir, "tickets")


def ingest_concerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concert catalogue, duplicate keys kept."""
    return _ingest(spark, tables_dir, "concerts")


def ingest_zipcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal-code table with codes as text and the file position."""
    return _ingest(spark, tables_dir, "zipcodes")


# ---------------------------------------------------------------- summaries


def subscription_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats, seasons and latest season per account, all seasons."""
    return summaries.subscription_summary(tables(spark, tables_dir, ("subscriptions",))["subscriptions"])


def ticket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten ticket-history measures per account before the 2014 cutoff."""
    return summaries.ticket_summary(tables(spark, tables_dir, ("tickets",))["tickets"])


def ticket_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket measures with sketch-based distinct counts."""
    return summaries.ticket_summary(tables(spark, tables_dir, ("tickets",))["tickets"], distinct=summaries.sketch_size)


def ticket_summary_by_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket measures as of each cutoff 2010-2014."""
    return summaries.ticket_summary_by_cutoff(tables(spark, tables_dir, ("tickets",))["tickets"])


def concert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue-match measures per account before the cutoff."""
    t = tables(spark, tables_dir, ("tickets", "concerts"))
    return summaries.concert_summary(t["tickets"], t["concerts"])


def ticket_concert_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-cutoff tickets matched to the catalogue, nulls matching nulls."""
    t = tables(spark, tables_dir, ("tickets", "concerts"))
    return summaries.ticket_concert_join(t["tickets"], t["concerts"])


def tickets_before_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket rows kept by the 2014 cutoff, unknown seasons included."""
    return summaries.tickets_before_cutoff(tables(spark, tables_dir, ("tickets",))["tickets"])


def ticket_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket row with start year, price number, multiple flag and cutoff flag."""
    return summaries.ticket_fields(tables(spark, tables_dir, ("tickets",))["tickets"])


def subscriber_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewed, returned, first-time and lapsed subscribers per season."""
    return audience.subscriber_retention(tables(spark, tables_dir, ("subscriptions",))["subscriptions"])


def performer_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many patrons every two performers share, to plan packages."""
    return audience.performer_overlap(audience.performers_heard(ticket_concert_join(spark, tables_dir)))


def box_office_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, seats and patrons per concert set, venue, season and overall."""
    return audience.box_office(tables(spark, tables_dir, ("tickets",))["tickets"])


def new_buyer_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ticket buyers who subscribed later, by what brought them."""
    t = tables(spark, tables_dir, ("tickets", "subscriptions"))
    return audience.new_buyer_conversion(t["tickets"], t["subscriptions"])


def concert_recommendations(spark: SparkSession, tables_dir: str, season: int = summaries.DEFAULT_CUTOFF) -> DataFrame:
    """Three concerts of ``season`` for every earlier ticket buyer."""
    t = tables(spark, tables_dir, ("tickets", "concerts"))
    offered = t["concerts"].where(season_start_year("season") == season)
    heard = audience.performers_heard(summaries.ticket_concert_join(t["tickets"], t["concerts"], season))
    return audience.concert_recommendations(heard, offered)


def mailing_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patrons, subscribers and people within 50 km of every postal code."""
    t = tables(spark, tables_dir, ("accounts", "subscriptions", "zipcodes"))
    return audience.mailing_areas(summaries.account_zip_fields(t["accounts"]), t["subscriptions"], summaries.zip_dimension(t["zipcodes"]))


def patron_segments(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The segment of every patron.  ``<output>/description`` gets the size and
    the mean measures of each segment."""
    output = output or work_dir(spark, "patron-segments")
    t = tables(spark, tables_dir, ("accounts", "subscriptions", "tickets", "concerts"))
    history = summaries.ticket_history(t["tickets"], t["concerts"])
    patrons = segments.patron_measures(t["accounts"], summaries.subscription_summary(t["subscriptions"]), history)
    found = materialize(segments.segments(patrons))
    write_table(segments.describe(found), os.path.join(output, "description"))
    return found.select("account_id", "segment")


def zip_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First postal row per clean five-digit code."""
    return summaries.zip_dimension(tables(spark, tables_dir, ("zipcodes",))["zipcodes"])


def account_zip_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean shipping, billing and primary codes per accounts row."""
    return summaries.account_zip_fields(tables(spark, tables_dir, ("accounts",))["accounts"])


# ---------------------------------------------------------------- stages


def account_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled accounts with attributes and subscription summary."""
    t = tables(spark, tables_dir, ("train", "accounts", "subscriptions"))
    return features.account_base(t["train"], t["accounts"], t["subscriptions"])


def clean_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postal codes, flags and fills per labelled account row."""
    return features.clean_accounts(account_base(spark, tables_dir))


def clean_accounts_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploration cleaning without postal work."""
    t = tables(spark, tables_dir, ("train", "accounts", "subscriptions"))
    return features.basic_feature_table(t)


def geo_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with shipping and billing postal attributes."""
    zipcodes = tables(spark, tables_dir, ("zipcodes",))["zipcodes"]
    return features.geo_features(clean_accounts(spark, tables_dir), zipcodes)


def ticket_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal-enriched rows with ticket-history measures."""
    tickets = tables(spark, tables_dir, ("tickets",))["tickets"]
    return features.ticket_features(geo_features(spark, tables_dir), tickets)


def concert_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket-enriched rows with concert-catalogue measures."""
    return features.assembled_rows(tables(spark, tables_dir))


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-encoded, model-ready rows (not written)."""
    return features.feature_table(tables(spark, tables_dir))


def feature_value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted encoder state: share of each value of each text column."""
    rows = features.assembled_rows(tables(spark, tables_dir))
    return encoding.fit_value_shares(rows)


def feature_value_shares_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of the values held by at least 0.1% of rows."""
    rows = features.assembled_rows(tables(spark, tables_dir))
    return encoding.frequent_value_shares(rows, min_share=0.001)


def apply_fitted_shares(spark: SparkSession, tables_dir: str, shares_path: str | None = None) -> DataFrame:
    """Encode assembled rows with a saved share table.

    Without ``shares_path`` the table is fitted on the same rows and saved
    first, then read back and applied.
    """
    rows = materialize(features.assembled_rows(tables(spark, tables_dir)))
    if shares_path is None:
        shares_path = work_dir(spark, "value-shares")
        write_table(encoding.fit_value_shares(rows), shares_path)
    shares = spark.read.parquet(shares_path)
    return encoding.encode_features(rows, shares=shares)


# ---------------------------------------------------------------- feature table


def build_feature_table(
    spark: SparkSession,
    paths: dict[str, str],
    output: str,
    training: bool = True,
    fmt: str = "parquet",
    options: dict[str, dict] | None = None,
) -> str:
    """The feature job: read the six tables at ``paths`` with declared types,
    write the null profile of each input to ``<output>/input_null_profile``,
    build the feature rows and write them to ``<output>/features``.

    ``options`` are the CSV settings of each table.  Returns the location of
    the written feature table.
    """
    t = load_tables(spark, paths=paths, fmt=fmt, options=options)
    write_table(profile.null_profile(t), os.path.join(output, "input_null_profile"))
    target = os.path.join(output, "features")
    write_table(features.feature_table(t, training=training), target)
    return target


def feature_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build and write the feature table, then return the written rows."""
    output = output or work_dir(spark, "feature-table")
    paths = {name: table_path(tables_dir, name) for name in INPUTS}
    return spark.read.parquet(build_feature_table(spark, paths, output))


def feature_table_from_csv(
    spark: SparkSession, files_dir: str, options: dict[str, dict] = TEXT_FILES, output: str | None = None
) -> DataFrame:
    """Build the feature table from ``<files_dir>/<table>.csv``, write it as
    headed text and return the written rows."""
    output = output or work_dir(spark, "features-from-csv")
    rows = features.feature_table(load_tables(spark, files_dir, fmt="csv", options=options))
    return read_features_csv(spark, write_features_csv(rows, output), rows.schema)


def feature_table_without_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows in scoring layout: no label column."""
    return features.feature_table(tables(spark, tables_dir), training=False)


def basic_feature_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Exploration job: donation and subscription columns, cleaned, not encoded.

    Writes to ``output`` the rows (``features``), the null profiles of the
    inputs and of the rows (``input_null_profile``, ``null_profile``) and the
    first five rows (``first_rows``), and returns the written rows.
    """
    output = output or work_dir(spark, "basic-feature-table")
    t = tables(spark, tables_dir)
    write_table(profile.null_profile(t), os.path.join(output, "input_null_profile"))
    target = os.path.join(output, "features")
    write_table(features.basic_feature_table(t), target)
    result = spark.read.parquet(target)
    write_table(profile.column_nulls(result, "basic_feature_table"), os.path.join(output, "null_profile"))
    write_table(profile.preview(result), os.path.join(output, "first_rows"))
    return result


def preview_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five feature rows by account id."""
    return profile.preview(features.feature_table(tables(spark, tables_dir)))


def features_csv_round_trip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the feature table as headed CSV and read it back with inferred types."""
    output = output or work_dir(spark, "features-csv")
    write_features_csv(features.feature_table(tables(spark, tables_dir)), output)
    return read_features_csv(spark, output)


# ---------------------------------------------------------------- profiles and reports


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the six ingested inputs."""
    return profile.null_profile(tables(spark, tables_dir))


def _stage_counts(t: dict[str, DataFrame]) -> tuple[dict[str, int], dict[str, dict[str, int]]]:
    """Rows, and missing values per column, of every feature stage, from one
    run of the feature chain."""
    watch = profile.RunningCounts()
    stages = features.stage_frames(t, watch=watch)
    table = materialize(features.encode_features(stages["concert_features"]))
    rows = dict.fromkeys((*features.STAGES, "feature_table"), table.count())
    # Tickets and concerts are attached together.
    watched = {name: "concert_features" if name == "ticket_features" else name for name in stages}
    if any(watch.rows(watched[name]) != rows[name] for name in stages):
        log.warning("parts of the run were repeated; counting each stage by itself")
        frames = features.stage_frames(t)
        counts = profile.null_profile(frames, name_col="stage").collect()
        nulls = {name: {r.column: r.nulls for r in counts if r.stage == name} for name in frames}
        rows |= {name: frame.count() for name, frame in frames.items()}
    else:
        nulls = {name: {c: watch.nulls(watched[name])[c] for c in df.columns} for name, df in stages.items()}
    nulls["feature_table"] = {r.column: r.nulls for r in profile.column_nulls(table, "feature_table").collect()}
    return rows, nulls


def stage_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column after each feature stage."""
    _, nulls = _stage_counts(tables(spark, tables_dir))
    found = [(stage, column, n) for stage, columns in nulls.items() for column, n in columns.items()]
    return spark.createDataFrame(found, "stage string, column string, nulls bigint")


def shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of each input and each feature stage."""
    t = tables(spark, tables_dir)
    rows, nulls = _stage_counts(t)
    stages = [(stage, rows[stage], len(columns), ",".join(columns)) for stage, columns in nulls.items()]
    return profile.shape_profile(t).unionByName(spark.createDataFrame(stages, "name string, rows bigint, n_columns int, columns string"))


def join_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched labelled ids, dropped tickets and null-key matches."""
    return reports.join_coverage_report(tables(spark, tables_dir))


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys and whole-row repeats per input table."""
    return reports.duplicate_keys_report(tables(spark, tables_dir))


def label_rate_by_ticket_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rate by latest ticket season and subscription history."""
    return reports.label_rate_by_ticket_recency(features.feature_table(tables(spark, tables_dir)))


def label_rate_by_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rate by subscription, ticket and donation history."""
    return reports.label_rate_by_history(features.feature_table(tables(spark, tables_dir)))


# ---------------------------------------------------------------- models


def _feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_table(tables(spark, tables_dir))


def folded_matrix(feature_rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Feature matrix of the feature table with its cross-validation fold."""
    with_folds = folds.assign_folds(feature_rows, k, seed)
    matrix = modeling.feature_matrix(with_folds.drop("fold"))
    names = modeling.names_of(matrix)
    return with_folds.select(
        "account_id",
        "label",
        F.array(*[F.col(f"`{c}`").cast("double") for c in names]).alias(
            modeling.FEATURES, metadata={"feature_names": names}
        ),
        "fold",
    )


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(account_id, label, features array) with the names in column metadata."""
    return modeling.feature_matrix(_feature_rows(spark, tables_dir))


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(account_id, label, fold): five shuffled folds with seed 42."""
    return folds.assign_folds(_feature_rows(spark, tables_dir)).select("account_id", "label", "fold")


_logistic_fit = modeling.fit_penalised_logistic_folds


_boosted_fit = modeling.fit_boosted_trees


def fit_logistic(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the penalised logistic regression on all rows, save it and return
    its coefficients (one row per feature, then the intercept)."""
    matrix = materialize(modeling.feature_matrix(_feature_rows(spark, tables_dir)))
    model = modeling.fit_logistic(matrix)
    modeling.save_model(model, model_path or work_dir(spark, "logistic-model"))
    return model.terms(spark)


def fit_boosted_trees(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the 300-round boosted trees on all rows, save the model and return
    its feature importances."""
    matrix = materialize(modeling.feature_matrix(_feature_rows(spark, tables_dir)))
    model = modeling.fit_boosted_trees(matrix)
    model.write().overwrite().save(model_path or work_dir(spark, "boosted-model"))
    return modeling.importances(model, modeling.names_of(matrix))


def score_labelled_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit logistic regression on all rows and score every row's propensity."""
    matrix = materialize(modeling.feature_matrix(_feature_rows(spark, tables_dir)))
    model = modeling.fit_logistic(matrix)
    return modeling.predict(model, matrix)


def out_of_fold_predictions_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out logistic predictions for every row, one fit per fold."""
    folded = materialize(folded_matrix(_feature_rows(spark, tables_dir)))
    return modeling.out_of_fold(folded, _logistic_fit, modeling.PenalisedLogisticModel).select(
        "account_id", "label", "fold", "probability", "prediction"
    )


def calibration_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold logistic probabilities in ten bands against the observed
    purchase rate: whether the propensity scores can be read as rates."""
    return modeling.calibration_bands(out_of_fold_predictions_logistic(spark, tables_dir))


def cross_validate_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold accuracy of the penalised logistic regression."""
    folded = materialize(folded_matrix(_feature_rows(spark, tables_dir)))
    return modeling.cross_validate(folded, _logistic_fit, "logistic_regression", modeling.PenalisedLogisticModel)


def cross_validate_boosted_trees(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Five-fold accuracy of the boosted trees.  Each fold's model is saved
    under ``model_dir`` as soon as it is fitted, so a rerun with the same
    folder resumes after the last finished fold."""
    folded = materialize(folded_matrix(_feature_rows(spark, tables_dir)))
    model_dir = model_dir or boosted_model_dir(spark, folded)
    return modeling.cross_validate(folded, _boosted_fit, "boosted_trees", GBTClassificationModel, model_dir=model_dir)


def boosted_model_dir(spark: SparkSession, folded: DataFrame) -> str:
    """Folder for the per-fold boosted-tree models of these exact rows and
    settings under the shared checkpoint folder: a stopped or repeated run
    on the same rows finds the folds already fitted and resumes."""
    settings = "-".join(f"{k}{v}" for k, v in sorted(modeling.BOOSTED_TREES.items()))
    return os.path.join(checkpoint_dir(spark), f"encore-boosted-{modeling.fingerprint(folded)}-{hashlib.md5(settings.encode()).hexdigest()[:8]}")


def compare_models_on(spark: SparkSession, feature_path: str, output: str, fmt: str = "parquet") -> DataFrame:
    """The modelling job over a written feature table, Parquet or CSV: five shared folds,
    both models, per-fold accuracies written to ``<output>/fold_accuracy``,
    and the mean accuracy per model returned."""
    rows = read_features_csv(spark, feature_path) if fmt == "csv" else spark.read.parquet(feature_path)
    folded = materialize(folded_matrix(rows))
    scores = modeling.cross_validate(folded, _logistic_fit, "logistic_regression", modeling.PenalisedLogisticModel).unionByName(
        modeling.cross_validate(
            folded,
            _boosted_fit,
            "boosted_trees",
            GBTClassificationModel,
            model_dir=boosted_model_dir(spark, folded),
        )
    )
    fold_path = os.path.join(output, "fold_accuracy")
    write_table(scores, fold_path)
    fold_scores = spark.read.parquet(fold_path)
    for row in fold_scores.orderBy("model", "fold").collect():
        log.info("[%s] fold %d accuracy %.4f (n=%d)", row.model, row.fold, row.accuracy, row.n)
    return modeling.compare_models(fold_scores)


def model_comparison(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build and write the feature table, then compare the two models by mean
    five-fold accuracy."""
    output = output or work_dir(spark, "model-comparison")
    paths = {name: table_path(tables_dir, name) for name in INPUTS}
    feature_path = build_feature_table(spark, paths, os.path.join(output, "feature_table"))
    return compare_models_on(spark, feature_path, output)
