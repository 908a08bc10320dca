"""Help for manual triage: samples, a triage-category model and ticket suggestions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.expressions import trim_ws
from runlens.operators.issues import normalised_ticket, resolve_tickets

SAMPLE_PER_LOB = 25


def untriaged_failures(eligible: DataFrame) -> DataFrame:
    """Failed eligible runs without a ticket (NULL or blank after trimming)."""
    ticket = trim_ws("ticket_id")
    return eligible.where(
        (F.col("result") == F.lit("FAILED")) & (F.col("ticket_id").isNull() | (ticket == F.lit("")))
    )


def sampled_failures_for_triage(eligible: DataFrame, method_catalog: DataFrame, seed: int = 7,
                                per_lob: int = SAMPLE_PER_LOB) -> DataFrame:
    """A uniform sample of ``per_lob`` untriaged failed runs per line of business, without replacement.

    Every distinct run gets a pseudo-random key from a hash of the seed and
    its run id; the ``per_lob`` smallest keys per LOB form the sample.  The
    rank filter is planned as a window group limit, so each task forwards at
    most ``per_lob`` candidates per LOB before the shuffle, whatever the size
    of a LOB.
    """
    cat = method_catalog.where(F.col("lob").isNotNull()).select(
        trim_ws("automation_name").alias("_name"), F.col("lob").alias("automation_lob")
    ).distinct()
    runs = untriaged_failures(eligible).withColumn("_name", trim_ws("test_method"))
    population = (
        runs.join(cat, "_name")
        .groupBy("automation_lob", "run_id")
        .agg(F.min(F.struct("test_method", "exe_date")).alias("_copy"))
        .select("automation_lob", "run_id", "_copy.*")
    )
    keyed = population.withColumn("_key", F.xxhash64(F.lit(seed), F.col("run_id")))
    w = Window.partitionBy("automation_lob").orderBy("_key", "run_id")
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_lob).select(
        "automation_lob", "run_id", "test_method", "exe_date"
    )


TRIAGE_LABELS = ("INFRA", "INFRA_DL", "TC")
FEATURE_COLUMNS = ("test_method", "test_bundle_name", "platform", "app_name", "os_version", "build_version",
                   "failure_category_l1", "failure_category_l2", "state", "pipeline")


def latest_copy_per_run(runs: DataFrame) -> DataFrame:
    """One row per run id: its copy with the latest ingest date (ties: triaged first, then by all columns)."""
    w = Window.partitionBy("run_id").orderBy(
        F.col("ingest_date").desc_nulls_last(), F.col("failure_category_l1_triaged").asc_nulls_last(), *runs.columns)
    return runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def triage_training_rows(eligible: DataFrame) -> DataFrame:
    """Failed runs (latest copy) with ``label`` set for triaged ones and NULL for untriaged ones.

    Runs triaged to a value outside the three known labels are left out.
    """
    failed = latest_copy_per_run(eligible.where(F.col("result") == F.lit("FAILED")))
    y = F.upper(trim_ws("failure_category_l1_triaged"))
    labelled = F.when(y.isin(*TRIAGE_LABELS), y)
    untriaged = F.col("failure_category_l1_triaged").isNull() | (y == F.lit(""))
    return failed.withColumn("label_text", labelled).where(F.col("label_text").isNotNull() | untriaged)


@dataclass(frozen=True)
class TriageModel:
    model: PipelineModel
    holdout_accuracy: float
    majority_share: float


# Regularisation strengths tried by cross-validation; the largest one shrinks
# the model to the label priors, the fallback when features carry no signal.
REG_PARAMS = (0.01, 0.3, 1000.0)


HASHED_FEATURES = 2**14


def split_by_run(rows: DataFrame, seed: int, holdout_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Rows to learn from and rows held out; all rows of a run fall on the same side."""
    held = F.pmod(F.xxhash64(F.lit(seed), F.col("run_id")), F.lit(100)) < F.lit(holdout_percent)
    return rows.where(~held), rows.where(held)


def _label_index() -> F.Column:
    """Position of the label in TRIAGE_LABELS, as the model's numeric label."""
    return (F.array_position(F.array(*[F.lit(x) for x in TRIAGE_LABELS]), F.col("label_text")) - 1).cast("double")


def _label_text(prediction: str = "prediction") -> F.Column:
    return F.element_at(F.array(*[F.lit(x) for x in TRIAGE_LABELS]), F.col(prediction).cast("int") + 1)


def _features(df: DataFrame) -> DataFrame:
    def feature(c: str):
        v = F.col(c)
        return F.when(v.isNull(), F.lit("<null>")).when(v == F.lit(""), F.lit("<empty>")).otherwise(v)

    return df.select("*", *[feature(c).alias(f"_f_{c}") for c in FEATURE_COLUMNS])


def train_triage_model(rows: DataFrame, seed: int = 11, model_path: str | None = None) -> TriageModel:
    """Fit on 80% of labelled runs, chosen by a hash of the run id; report accuracy on the other 20%.

    Features are one-hot run attributes, hashed so that no list of their
    values is needed; a multinomial logistic regression is tuned by 3-fold
    cross-validation on the training part only, so the hold-out accuracy is an
    honest estimate.  ``rows`` are read several times: pass stored ones.
    """
    labelled = _features(rows.where(F.col("label_text").isNotNull())).withColumn("label", _label_index())
    train, test = split_by_run(labelled, seed)
    hasher = FeatureHasher(inputCols=[f"_f_{c}" for c in FEATURE_COLUMNS], outputCol="features", numFeatures=HASHED_FEATURES)
    lr = LogisticRegression(maxIter=100, family="multinomial")
    tuner = CrossValidator(
        estimator=lr,
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(REG_PARAMS)).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=3,
        seed=seed,
        parallelism=len(REG_PARAMS),
    )
    best = tuner.fit(hasher.transform(train)).bestModel
    model = PipelineModel(stages=[hasher, best])
    scored = model.transform(test)
    pred_text = _label_text()
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((pred_text == F.col("label_text")).cast("int")).alias("hits"),
    ).first()
    majority = test.groupBy("label_text").count().agg(F.max("count")).first()[0] or 0
    n = stats["n"] or 0
    accuracy = (stats["hits"] or 0) / n if n else 0.0
    if model_path:
        model.write().overwrite().save(model_path)
    return TriageModel(model, accuracy, majority / n if n else 0.0)


def predict_triage(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted triage category and its probability for untriaged runs."""
    unlabelled = _features(rows.where(F.col("label_text").isNull()))
    scored = model.transform(unlabelled)
    probs = vector_to_array(F.col("probability"))
    return scored.select("run_id", _label_text().alias("predicted"), F.array_max(probs).alias("confidence"))


def ticket_evidence(eligible: DataFrame, changelog: DataFrame, issues: DataFrame) -> DataFrame:
    """Ticketed failed runs resolved to issue keys: ``(test_method, app_platform, issue_key, run_id, exe_date)``."""
    ticketed = eligible.where(
        (F.col("result") == F.lit("FAILED")) & F.col("ticket_id").isNotNull() & (trim_ws("ticket_id") != F.lit(""))
    ).withColumn("t", normalised_ticket("ticket_id"))
    tickets = ticketed.select("t").distinct()
    resolved = resolve_tickets(tickets, changelog, issues).where(F.col("issue_id").isNotNull()).distinct()
    keys_of_issues = issues.select("issue_id", "issue_key")
    return ticketed.join(resolved, "t").join(keys_of_issues, "issue_id").select(
        "test_method", "app_platform", "issue_key", "run_id", "exe_date"
    ).distinct()


def suggest_issues(runs: DataFrame, evidence: DataFrame) -> DataFrame:
    """Best issue for each of ``runs`` (run_id, test_method, app_platform) from ticket evidence.

    Evidence is the number of distinct past failed runs of the same test
    method on the same app platform per issue, ties to the most recent, then
    the larger key; without evidence on that platform, the method's evidence
    on any platform is used.  Candidates are reduced to the single best issue
    per key before joining to the runs, so no run is paired with every
    candidate.
    """

    def best(keys: list[str]) -> DataFrame:
        per_issue = evidence.groupBy(*keys, "issue_key").agg(
            F.count_distinct("run_id").alias("_support"), F.max("exe_date").alias("_last")
        )
        return per_issue.groupBy(*keys).agg(
            F.max_by("issue_key", F.struct("_support", "_last", F.col("issue_key"))).alias("issue_key"),
            F.max("_support").alias("support"),
            F.sum("_support").alias("_total"),
        )

    p = best(["test_method", "app_platform"]).select(
        F.col("test_method").alias("_m1"), F.col("app_platform").alias("_p1"),
        F.col("issue_key").alias("_k1"), F.col("support").alias("_s1"), F.col("_total").alias("_t1"),
    )
    m = best(["test_method"]).select(
        F.col("test_method").alias("_m2"), F.col("issue_key").alias("_k2"),
        F.col("support").alias("_s2"), F.col("_total").alias("_t2"),
    )
    joined = runs.join(
        p, (F.col("test_method") == F.col("_m1")) & F.col("app_platform").eqNullSafe(F.col("_p1")), "left"
    ).join(m, F.col("test_method") == F.col("_m2"), "left")
    on_platform = F.col("_k1").isNotNull()
    support = F.when(on_platform, F.col("_s1")).otherwise(F.col("_s2"))
    total = F.when(on_platform, F.col("_t1")).otherwise(F.col("_t2"))
    return joined.select(
        "run_id", "test_method", "app_platform",
        F.coalesce(F.col("_k1"), F.col("_k2")).alias("suggested_issue_key"),
        F.coalesce(support, F.lit(0)).cast("long").alias("support"),
        F.when(total > 0, support / total).cast("double").alias("confidence"),
        F.when(on_platform, F.lit("method_and_platform"))
        .when(F.col("_k2").isNotNull(), F.lit("method"))
        .alias("evidence"),
    ).distinct()


def ticket_suggestion(eligible: DataFrame, changelog: DataFrame, issues: DataFrame) -> DataFrame:
    """Most likely existing issue for each untriaged failed run, from past ticketed failures.

    ``confidence`` is the suggested issue's share of the key's ticketed runs.
    """
    evidence = ticket_evidence(eligible, changelog, issues)
    runs = untriaged_failures(eligible).select("run_id", "test_method", "app_platform").distinct()
    return suggest_issues(runs, evidence)


def evaluate_ticket_suggestion(eligible: DataFrame, changelog: DataFrame, issues: DataFrame,
                               holdout_percent: int = 20, seed: int = 5) -> DataFrame:
    """Held-out top-1 accuracy of the suggestions, next to a constant-issue baseline.

    A hash of the run id with the seed puts ``holdout_percent`` of the
    ticketed failed runs aside; suggestions are made from the rest and a
    held-out run counts as a hit when the suggested issue is one its ticket
    resolves to.  The baseline always suggests the most frequent issue of
    the held-out runs, which is the share to beat.
    """
    evidence = ticket_evidence(eligible, changelog, issues)
    train, test = split_by_run(evidence, seed, holdout_percent)
    test_runs = test.select("run_id", "test_method", "app_platform").distinct()
    suggested = suggest_issues(test_runs, train)
    actual = test.select("run_id", "test_method", "app_platform", F.col("issue_key").alias("_actual")).distinct()
    hits = suggested.join(
        actual, ["run_id", "test_method"], "left"
    ).where(F.col("suggested_issue_key") == F.col("_actual")).select("run_id", "test_method").distinct()
    n = test_runs.agg(F.count(F.lit(1)).alias("n"))
    best_constant = (
        test.groupBy("issue_key").agg(F.count_distinct("run_id").alias("_c")).agg(F.max("_c").alias("c"))
    )
    return n.select(
        F.col("n").cast("long").alias("held_out_runs"),
        (hits.agg(F.count(F.lit(1))).scalar() / F.col("n")).alias("accuracy"),
        (best_constant.scalar() / F.col("n")).alias("baseline"),
    )
