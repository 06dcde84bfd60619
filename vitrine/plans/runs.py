"""Run jobs: scoring the class scores that runs wrote, decoding predictions, and reading the metric log
of training runs (clean history, comparisons, leaderboard, schedule and early-stop replays)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.scores import argmax, softmax
from vitrine.operators import history as hist
from vitrine.operators import metrics as mt
from vitrine.session import run_dir
from vitrine.sources import tables
from vitrine.sources.files import append_absent

TEST_METRIC_KEYS = {"accuracy": "test_accuracy", "precision": "test_precision",
                    "recall": "test_recall", "f1": "test_f1_score"}


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """The distinct rows of the predictions table with their ``prediction``."""
    return mt.with_prediction(tables.predictions(spark, root).distinct())


def run_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Per run: labelled rows, accuracy, mean cross-entropy and support-weighted precision, recall, F1."""
    ev = mt.evaluate(scored_rows(spark, root), ["run_id"])
    return ev.select("run_id", "rows", "accuracy", "mean_loss", "precision", "recall", "f1")


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per run and class: support, predicted count, hits, precision, recall and F1."""
    rows = scored_rows(spark, root).where(F.col("label").isNotNull())
    return mt.per_class(mt.class_counts(rows, ["run_id"])).select(
        "run_id", "class", "n", "m", "tp", "precision", "recall", "f1")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the count of each (true, predicted) class pair."""
    return mt.confusion(scored_rows(spark, root), ["run_id"]).select("run_id", "label", "prediction", "rows")


def softmax_argmax(spark: SparkSession, root: str) -> DataFrame:
    """Each row's class probabilities, predicted class and its probability."""
    rows = tables.predictions(spark, root).distinct()
    probs = rows.select("run_id", "row_key", softmax(F.col("scores")).alias("probs"),
                        argmax(F.col("scores")).alias("prediction"))
    return probs.select("run_id", "row_key", "probs", "prediction",
                        F.element_at("probs", F.col("prediction") + 1).alias("confidence"))


def auto_filing_threshold(spark: SparkSession, root: str, percent: int = 95) -> DataFrame:
    """Per run, the smallest confidence from which at least ``percent`` % of its predictions are right, and how many that files.

    Rows of equal confidence are filed together, so they are counted first: a run has at most a million confidences of six
    decimals, however many listings it scored.
    """
    confidence = F.round(F.array_max(softmax(F.col("scores"))), 6)
    level = scored_rows(spark, root).where("label IS NOT NULL").groupBy("run_id", confidence.alias("threshold")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == F.col("label")).alias("right"))
    down = Window.partitionBy("run_id").orderBy(F.desc("threshold"))
    sums = level.select("run_id", "threshold", "rows", F.sum("rows").over(down).alias("filed"), F.sum("right").over(down).alias("correct"))
    enough = F.when(F.col("correct") * 100 >= F.col("filed") * percent, F.struct("threshold", "filed", "correct"))
    best = sums.groupBy("run_id").agg(F.sum("rows").alias("rows"), F.min(enough).alias("best"))
    filed, correct = (F.coalesce(F.col(f"best.{name}"), F.lit(0)).alias(name) for name in ("filed", "correct"))
    return best.select("run_id", "rows", "best.threshold", filed, correct, (filed / F.col("rows")).alias("filed_share"))


def label_decode(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and true class indexes turned back into type codes with the shipped decode map."""
    rows = scored_rows(spark, root)
    code_map = tables.shipped_code_map(spark, root)
    pred = code_map.select(F.col("label_key").alias("__pk"), F.col("prdtypecode").alias("predicted_code"))
    true = code_map.select(F.col("label_key").alias("__tk"), F.col("prdtypecode").alias("true_code"))
    out = (rows.join(pred, F.col("prediction").cast("string") == F.col("__pk"), "left")
           .join(true, F.col("label").cast("string") == F.col("__tk"), "left"))
    correct = F.when(F.col("true_code").isNotNull(), F.coalesce(F.col("predicted_code") == F.col("true_code"), F.lit(False)))
    return out.select("run_id", "row_key", "prediction", "predicted_code", "true_code", correct.alias("correct"))


def run_metrics_log(spark: SparkSession, root: str, log_dir: str | None = None) -> DataFrame:
    """Each run's four test metrics as metric-log rows, appended to a metric log partitioned by run.

    Rows already in the log (same run, key and step) are not logged again, so a rerun adds nothing.
    """
    ev = mt.evaluate(scored_rows(spark, root), ["run_id"])
    rows = mt.metric_rows(ev, ["run_id"], TEST_METRIC_KEYS)
    path = log_dir or os.path.join(run_dir(spark, "metric_log"), "run_metrics")
    append_absent(spark, rows, path, ["run_id", "key", "step"], partition_by=["run_id"])
    return spark.read.schema(rows.schema).parquet(path).select("run_id", "key", F.col("step").cast("int"), "value")


def run_history_clean(spark: SparkSession, root: str) -> DataFrame:
    """The metric log reduced to one value per run, metric and step: the latest logged."""
    return hist.clean_history(tables.run_metrics(spark, root))


def run_comparison(spark: SparkSession, root: str) -> DataFrame:
    """One row per run: model, learning rate, epochs, best validation loss and test metrics."""
    return hist.run_summary(hist.clean_history(tables.run_metrics(spark, root)), tables.run_params(spark, root))


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per model type, the run with the best test F1 score."""
    return hist.leaderboard(hist.clean_history(tables.run_metrics(spark, root)), tables.run_params(spark, root))


def plateau_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The plateau learning-rate schedule replayed over every run's validation losses."""
    return hist.plateau_schedule(hist.clean_history(tables.run_metrics(spark, root)))


def early_stop(spark: SparkSession, root: str) -> DataFrame:
    """For every run, the epoch at which early stopping would halt training."""
    return hist.early_stop(hist.clean_history(tables.run_metrics(spark, root)))


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring run, the share of listings whose predicted code changed since the same model's previous run.

    Runs of a model are numbered in time, so a listing's previous prediction is the row before it among its few rows of
    that model: one shuffle instead of a join of the scores with themselves.
    """
    scored = tables.scored_listings(spark, root).distinct()
    by_time = Window.partitionBy("model").orderBy("started_at", "scoring_id")
    ran = tables.scoring_runs(spark, root).join(scored.select("scoring_id").distinct(), "scoring_id", "left_semi")
    numbered = ran.select("scoring_id", "model", F.lag("scoring_id").over(by_time).alias("previous_id"),
                          F.row_number().over(by_time).alias("number"))
    codes = tables.shipped_code_map(spark, root).withColumnRenamed("prdtypecode", "code")
    rows = scored.join(numbered, "scoring_id").join(codes, F.col("prediction").cast("string") == F.col("label_key"), "left")
    of_listing = Window.partitionBy("model", "row_key").orderBy("number")
    pairs = rows.select("scoring_id", (F.lag("number").over(of_listing) == F.col("number") - 1).alias("both"),
                        (~F.lag("code").over(of_listing).eqNullSafe(F.col("code"))).alias("differs"))
    counts = pairs.groupBy("scoring_id").agg(F.count_if("both").alias("compared"),
                                             F.count_if(F.col("both") & F.col("differs")).alias("changed"))
    share = F.when(F.col("compared") > 0, F.col("changed") / F.col("compared"))
    return numbered.join(counts, "scoring_id").select(
        "scoring_id", "model", "previous_id", "compared", "changed", share.alias("changed_share"))


# SQL (DuckDB) stating what the run jobs return, over the input tables registered as views; the tests
# compare the jobs with it.

_SCORED_SQL = """
    scored AS (SELECT DISTINCT run_id, row_key, label, scores FROM predictions),
    pred AS (SELECT *, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS prediction FROM scored)
"""

_CLASS_SQL = f"""
    {_SCORED_SQL},
    lab AS (SELECT * FROM pred WHERE label IS NOT NULL),
    bl AS (SELECT run_id, label AS class, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS tp
           FROM lab GROUP BY ALL),
    bp AS (SELECT run_id, prediction AS class, count(*) AS m FROM lab GROUP BY ALL),
    pc AS (SELECT coalesce(bl.run_id, bp.run_id) AS run_id, CAST(coalesce(bl.class, bp.class) AS INTEGER) AS class,
                  coalesce(n, 0) AS n, coalesce(m, 0) AS m, coalesce(tp, 0) AS tp
           FROM bl FULL OUTER JOIN bp ON bl.run_id = bp.run_id AND bl.class = bp.class)
"""

PER_CLASS_METRICS_SQL = f"""
WITH {_CLASS_SQL}
SELECT run_id, class, n, m, tp,
       CASE WHEN m > 0 THEN tp / m ELSE 0.0 END AS precision,
       CASE WHEN n > 0 THEN tp / n END AS recall,
       2.0 * tp / (n + m) AS f1
FROM pc
"""

RUN_EVALUATION_SQL = f"""
WITH {_CLASS_SQL},
    head AS (SELECT run_id, count(*) AS rows, avg(CAST(label = prediction AS DOUBLE)) AS accuracy,
                    avg(list_max(scores) + ln(list_sum(list_transform(scores, lambda x: exp(x - list_max(scores)))))
                        - scores[label + 1]) AS mean_loss
             FROM lab GROUP BY run_id),
    prf AS (SELECT run_id, sum(CASE WHEN m > 0 THEN tp / m ELSE 0.0 END * n) / sum(n) AS precision,
                   sum(tp / n * n) / sum(n) AS recall, sum(2.0 * tp / (n + m) * n) / sum(n) AS f1
            FROM pc WHERE n > 0 GROUP BY run_id)
SELECT h.run_id, rows, accuracy, mean_loss, precision, recall, f1 FROM head h LEFT JOIN prf USING (run_id)
"""

AUTO_FILING_THRESHOLD_SQL = f"""
WITH {_SCORED_SQL},
    sure AS (SELECT run_id, prediction = label AS good, round(1 / list_sum(list_transform(scores, lambda x: exp(x - list_max(scores)))), 6) AS c
             FROM pred WHERE label IS NOT NULL),
    sums AS (SELECT run_id, c, count(*) OVER w AS filed, count(*) FILTER (WHERE good) OVER w AS correct
             FROM sure WINDOW w AS (PARTITION BY run_id ORDER BY c DESC RANGE UNBOUNDED PRECEDING)),
    best AS (SELECT run_id, count(*) AS rows, min(c) FILTER (WHERE 20 * correct >= 19 * filed) AS threshold FROM sums GROUP BY run_id)
SELECT DISTINCT b.run_id, rows, threshold, coalesce(filed, 0) AS filed, coalesce(correct, 0) AS correct, coalesce(filed, 0) / rows AS filed_share
FROM best b LEFT JOIN sums s ON s.run_id = b.run_id AND c = threshold
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED_SQL}
SELECT run_id, label, prediction, count(*) AS rows FROM pred WHERE label IS NOT NULL GROUP BY ALL
"""

LABEL_DECODE_SQL = f"""
WITH {_SCORED_SQL}
SELECT run_id, row_key, prediction, p.prdtypecode AS predicted_code, t.prdtypecode AS true_code,
       CASE WHEN t.prdtypecode IS NULL THEN NULL ELSE coalesce(p.prdtypecode = t.prdtypecode, false) END AS correct
FROM pred LEFT JOIN shipped_code_map p ON CAST(prediction AS VARCHAR) = p.label_key
          LEFT JOIN shipped_code_map t ON CAST(label AS VARCHAR) = t.label_key
"""

RUN_METRICS_LOG_SQL = f"""
WITH {_CLASS_SQL},
    head AS (SELECT run_id, avg(CAST(label = prediction AS DOUBLE)) AS accuracy FROM lab GROUP BY run_id),
    prf AS (SELECT run_id, sum(CASE WHEN m > 0 THEN tp / m ELSE 0.0 END * n) / sum(n) AS precision,
                   sum(tp / n * n) / sum(n) AS recall, sum(2.0 * tp / (n + m) * n) / sum(n) AS f1
            FROM pc WHERE n > 0 GROUP BY run_id),
    ev AS (SELECT * FROM head JOIN prf USING (run_id))
SELECT run_id, 'test_accuracy' AS key, 0 AS step, accuracy AS value FROM ev
UNION ALL SELECT run_id, 'test_precision', 0, precision FROM ev
UNION ALL SELECT run_id, 'test_recall', 0, recall FROM ev
UNION ALL SELECT run_id, 'test_f1_score', 0, f1 FROM ev
"""

_CLEAN_SQL = """
    clean AS (SELECT run_id, key, step, value, logged_at, copies FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, key, step ORDER BY logged_at DESC, value DESC) AS rn,
               count(*) OVER (PARTITION BY run_id, key, step) AS copies FROM run_metrics) WHERE rn = 1)
"""

RUN_HISTORY_CLEAN_SQL = f"WITH {_CLEAN_SQL} SELECT * FROM clean"

_PARAM_SQL = """
    param AS (SELECT run_id, key, max(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS value
              FROM run_params GROUP BY run_id, key)
"""

RUN_COMPARISON_SQL = f"""
WITH {_CLEAN_SQL}, {_PARAM_SQL},
    runs AS (SELECT run_id FROM run_metrics UNION SELECT run_id FROM run_params)
SELECT r.run_id,
       (SELECT value FROM param p WHERE p.run_id = r.run_id AND key = 'model') AS model,
       (SELECT value FROM param p WHERE p.run_id = r.run_id AND key = 'learning_rate') AS learning_rate,
       CAST((SELECT count(DISTINCT step) FROM clean c WHERE c.run_id = r.run_id AND key = 'val_loss') AS INTEGER) AS epochs,
       (SELECT min(value) FROM clean c WHERE c.run_id = r.run_id AND key = 'val_loss' AND NOT isnan(value)) AS best_val_loss,
       (SELECT value FROM clean c WHERE c.run_id = r.run_id AND key = 'test_accuracy' AND step = 0) AS test_accuracy,
       (SELECT value FROM clean c WHERE c.run_id = r.run_id AND key = 'test_f1_score' AND step = 0) AS test_f1_score
FROM runs r
"""

RUN_LEADERBOARD_SQL = f"""
WITH {_CLEAN_SQL}, {_PARAM_SQL},
    scored AS (SELECT c.run_id, p.value AS model, c.value AS f1 FROM clean c JOIN param p
               ON c.run_id = p.run_id AND p.key = 'model'
               WHERE c.key = 'test_f1_score' AND c.step = 0 AND NOT isnan(c.value) AND p.value IS NOT NULL)
SELECT model, run_id, f1 AS test_f1_score, runs FROM (
    SELECT model, run_id, f1, count(*) OVER (PARTITION BY model) AS runs,
           row_number() OVER (PARTITION BY model ORDER BY f1 DESC, run_id) AS rn FROM scored) WHERE rn = 1
"""

_PLATEAU_SQL = f"""
WITH RECURSIVE {_CLEAN_SQL},
    v AS (SELECT run_id, CAST(step AS INTEGER) AS step, value,
                 row_number() OVER (PARTITION BY run_id ORDER BY step) AS i FROM clean WHERE key = 'val_loss'),
    f(run_id, i, step, val_loss, lr, best, bad, cool, adjusted) AS (
        SELECT run_id, i, step, value, lr, best, bad, cool, adjusted FROM (
            SELECT run_id, i, step, value, 0.001::DOUBLE AS lr,
                   CASE WHEN isnan(value) THEN 'inf'::DOUBLE ELSE value END AS best,
                   CASE WHEN isnan(value) THEN 1 ELSE 0 END AS bad, 0 AS cool, false AS adjusted
            FROM v WHERE i = 1)
        UNION ALL
        SELECT run_id, i, step, val_loss,
               CASE WHEN dropnow AND lr0 - lr0 * 0.001 > 1e-8 THEN lr0 * 0.001 ELSE lr0 END,
               best1, CASE WHEN dropnow THEN 0 ELSE bad2 END, CASE WHEN dropnow THEN 3 ELSE cool1 END,
               dropnow AND lr0 - lr0 * 0.001 > 1e-8
        FROM (SELECT v.run_id, v.i, v.step, v.value AS val_loss, f.lr AS lr0,
                     CASE WHEN NOT isnan(v.value) AND v.value < f.best * (1 - 1e-4) THEN v.value ELSE f.best END AS best1,
                     CASE WHEN f.cool > 0 THEN 0
                          WHEN NOT isnan(v.value) AND v.value < f.best * (1 - 1e-4) THEN 0 ELSE f.bad + 1 END AS bad2,
                     CASE WHEN f.cool > 0 THEN f.cool - 1 ELSE f.cool END AS cool1,
                     (CASE WHEN f.cool > 0 THEN 0
                           WHEN NOT isnan(v.value) AND v.value < f.best * (1 - 1e-4) THEN 0 ELSE f.bad + 1 END) > 3 AS dropnow
              FROM f JOIN v ON v.run_id = f.run_id AND v.i = f.i + 1))
"""

PLATEAU_SCHEDULE_SQL = f"""{_PLATEAU_SQL}
SELECT run_id, step, val_loss, lr, adjusted FROM f
"""

_EARLY_STOP_SQL = f"""{_PLATEAU_SQL},
    g(run_id, i, step, best, cnt, since, stop) AS (
        SELECT run_id, i, step, val_loss, 0, 0, CAST(NULL AS INTEGER) FROM f WHERE i = 1
        UNION ALL
        SELECT run_id, i, step,
               CASE WHEN worse THEN best0 ELSE val_loss END,
               CASE WHEN adjusted THEN 0 WHEN worse THEN cnt0 + 1 ELSE 0 END,
               CASE WHEN adjusted THEN 0 WHEN worse THEN since0 + 1 ELSE 0 END,
               CASE WHEN stop0 IS NOT NULL THEN stop0
                    WHEN worse AND cnt0 + 1 >= 5 AND since0 + 1 >= 5 THEN step END
        FROM (SELECT f.run_id, f.i, f.step, f.val_loss, f.adjusted, g.best AS best0, g.cnt AS cnt0,
                     g.since AS since0, g.stop AS stop0,
                     coalesce(NOT isnan(g.best) AND NOT isnan(f.val_loss) AND g.best - f.val_loss < -0.01, false) AS worse
              FROM g JOIN f ON f.run_id = g.run_id AND f.i = g.i + 1)),
    stops AS (SELECT run_id, CAST(max(i) AS INTEGER) AS steps, CAST(arg_max(stop, i) AS INTEGER) AS stop_step,
                     CAST(arg_max(cnt, i) AS INTEGER) AS final_count FROM g GROUP BY run_id)
"""

EARLY_STOP_SQL = f"""{_EARLY_STOP_SQL}
SELECT run_id, steps, stop_step, final_count FROM stops
"""

RUN_METRICS_STREAM_MONITOR_SQL = f"""{_EARLY_STOP_SQL},
    val AS (SELECT run_id, CAST(max(step) AS INTEGER) AS last_step,
                   min(value) FILTER (WHERE NOT isnan(value)) AS best_val_loss
            FROM clean WHERE key = 'val_loss' GROUP BY run_id)
SELECT v.run_id, last_step, best_val_loss, stop_step,
       CASE WHEN stop_step IS NOT NULL THEN 'stopped' ELSE 'running' END AS status
FROM val v LEFT JOIN stops USING (run_id)
"""

PREDICTION_DRIFT_SQL = """
WITH runs AS (SELECT scoring_id, model, lag(scoring_id) OVER (PARTITION BY model ORDER BY started_at, scoring_id) AS previous_id
              FROM scoring_runs WHERE scoring_id IN (SELECT scoring_id FROM scored_listings)),
     codes AS (SELECT DISTINCT scoring_id, row_key, prdtypecode AS code FROM scored_listings
               LEFT JOIN shipped_code_map ON label_key = CAST(prediction AS VARCHAR)),
     pairs AS (SELECT r.scoring_id, a.code IS DISTINCT FROM b.code AS differs
               FROM runs r JOIN codes a ON a.scoring_id = r.scoring_id
                           JOIN codes b ON b.scoring_id = r.previous_id AND b.row_key = a.row_key)
SELECT r.scoring_id, model, previous_id, count(p.scoring_id) AS compared, count(*) FILTER (WHERE differs) AS changed,
       CASE WHEN count(p.scoring_id) > 0 THEN count(*) FILTER (WHERE differs) / count(p.scoring_id) END AS changed_share
FROM runs r LEFT JOIN pairs p USING (scoring_id) GROUP BY ALL
"""
