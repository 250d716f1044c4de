"""Queries that analyse the anomaly scores of a labelled dataset."""

from pyspark.sql import DataFrame, SparkSession

from faultsmith.operators import scores
from faultsmith.plans.inspection import inspect_dataset
from faultsmith.session import make_unique_work_path
from faultsmith.sources.tables import load_table

_BOX_STATS_CTE = """boxed AS (
    SELECT *, quantile_cont(score, 0.25) OVER w AS q1, quantile_cont(score, 0.75) OVER w AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT *, if(isfinite(anomaly_score), anomaly_score, NULL) AS score FROM labelled_readings)
    WHERE fault_type IS NOT NULL WINDOW w AS (PARTITION BY fault_type))"""
_VALID_SCORES_SUBQUERY = """(
    SELECT fault_label, engine_id, cycle, anomaly_score FROM labelled_readings
    WHERE fault_label IS NOT NULL AND engine_id IS NOT NULL AND cycle IS NOT NULL AND isfinite(anomaly_score))"""
_CYCLE_SCORES_SUBQUERY = f"""(
    SELECT fault_label, engine_id, cycle, max(anomaly_score) AS score FROM {_VALID_SCORES_SUBQUERY} GROUP BY ALL)"""
_CLASS_SCORES_CTE = """class_scores AS (
    SELECT fault_label, anomaly_score AS score FROM labelled_readings
    WHERE fault_label >= 0 AND isfinite(anomaly_score))"""


def _load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labelled_readings")


def inspect_fault_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shape, class counts and missing values, and return score box plot statistics per fault type."""
    return inspect_dataset(
        _load_labelled(spark, data_dir), make_unique_work_path(spark, "inspection")
    )


INSPECT_FAULT_DATASET_JOB_SQL = f"""
    WITH {_BOX_STATS_CTE}
    SELECT fault_type, count(*) AS row_count, count(score) AS score_count,
           least(q1, min(score) FILTER (score >= low)) AS whisker_low, q1, median(score) AS median, q3,
           greatest(q3, max(score) FILTER (score <= high)) AS whisker_high,
           count(*) FILTER (score < low OR score > high) AS outlier_count
    FROM boxed GROUP BY fault_type, q1, q3"""


def score_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose score is outside the 1.5 * IQR fences for their fault type."""
    scores_df = _load_labelled(spark, data_dir).select(
        "fault_type", "engine_id", "cycle", "anomaly_score"
    )
    return scores.find_box_outliers(scores_df)


SCORE_BOX_OUTLIERS_SQL = f"""
    WITH {_BOX_STATS_CTE}
    SELECT fault_type, engine_id, cycle, anomaly_score, if(score < low, 'low', 'high') AS side,
           if(score < low, low, high) AS fence
    FROM boxed WHERE score < low OR score > high"""


def engine_score_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each engine's median score per fault class with its healthy median."""
    return scores.compare_medians_to_healthy(_load_labelled(spark, data_dir))


ENGINE_SCORE_MEDIANS_SQL = """
    WITH medians AS (
        SELECT engine_id, fault_label, count(*) AS score_count, median(anomaly_score) AS median_score
        FROM labelled_readings
        WHERE engine_id IS NOT NULL AND fault_label IS NOT NULL AND isfinite(anomaly_score) GROUP BY ALL)
    SELECT m.*, h.median_score AS healthy_median, m.median_score > h.median_score AS above_healthy
    FROM medians m LEFT JOIN medians h ON h.engine_id = m.engine_id AND h.fault_label = 0"""


def score_by_life_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scores by class and life stage (decile of each engine's history)."""
    return scores.summarise_scores_by_life_stage(_load_labelled(spark, data_dir))


SCORE_BY_LIFE_STAGE_SQL = f"""
    SELECT fault_label, life_stage, count(*) AS row_count, count(DISTINCT engine_id) AS engine_count,
           median(anomaly_score) AS median_score, avg((anomaly_score > 0)::INT) AS alarm_share
    FROM (SELECT *, 10 * (row_number() OVER (w ORDER BY cycle, anomaly_score) - 1) // count(*) OVER w AS life_stage
          FROM {_VALID_SCORES_SUBQUERY} WINDOW w AS (PARTITION BY fault_label, engine_id))
    GROUP BY ALL"""


def top_anomalies_per_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most anomalous cycles per engine and class."""
    return scores.get_top_cycles(_load_labelled(spark, data_dir))


TOP_ANOMALIES_PER_ENGINE_SQL = f"""
    SELECT fault_label, engine_id,
           row_number() OVER (PARTITION BY fault_label, engine_id ORDER BY score DESC, cycle) AS score_rank,
           cycle, score AS anomaly_score
    FROM {_CYCLE_SCORES_SUBQUERY} QUALIFY score_rank <= 5"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alarm cycles into episodes and return each episode's length and peak score."""
    return scores.find_alarm_episodes(_load_labelled(spark, data_dir))


ANOMALY_EPISODES_SQL = f"""
    SELECT fault_label, engine_id, min(cycle) AS start_cycle, max(cycle) AS end_cycle, count(*) AS cycle_count,
           max(score) AS peak_score, first(cycle ORDER BY score DESC, cycle) AS peak_cycle
    FROM (SELECT *, cycle - row_number() OVER (PARTITION BY fault_label, engine_id ORDER BY cycle) AS episode
          FROM {_CYCLE_SCORES_SUBQUERY} WHERE score > 0)
    GROUP BY fault_label, engine_id, episode"""


def score_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each fault class against the healthy class."""
    return scores.compute_auc_by_class(_load_labelled(spark, data_dir))


SCORE_AUC_BY_CLASS_SQL = f"""
    WITH {_CLASS_SCORES_CTE},
    shares AS (
        SELECT f.fault_label, avg((sign(f.score - h.score) + 1) / 2) AS auc
        FROM class_scores f, class_scores h WHERE f.fault_label > 0 AND h.fault_label = 0 GROUP BY ALL)
    SELECT fault_label, count(*) AS faulty_count,
           (SELECT count(*) FROM class_scores WHERE fault_label = 0) AS healthy_count, auc
    FROM class_scores LEFT JOIN shares USING (fault_label) WHERE fault_label > 0 GROUP BY fault_label, auc"""


def detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score thresholds and per-class detection rates at false alarm rates of 1, 5 and 10 percent."""
    return scores.compute_detection_rates(_load_labelled(spark, data_dir))


DETECTION_RATES_SQL = f"""
    WITH {_CLASS_SCORES_CTE},
    thresholds AS (
        SELECT false_alarm_percent::BIGINT AS false_alarm_percent, min(score) AS threshold
        FROM (SELECT score, rank() OVER (ORDER BY score DESC) - 1 AS above, count(*) OVER () AS n
              FROM class_scores WHERE fault_label = 0), (VALUES (1), (5), (10)) AS levels(false_alarm_percent)
        WHERE 100 * above <= false_alarm_percent * n GROUP BY ALL)
    SELECT false_alarm_percent, fault_label, threshold, count(*) AS row_count,
           count(*) FILTER (score > threshold) AS flagged_count, flagged_count / row_count AS flagged_share
    FROM class_scores, thresholds GROUP BY false_alarm_percent, fault_label, threshold"""
