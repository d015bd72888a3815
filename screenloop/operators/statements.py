"""SQL statements of what the reports return, for DuckDB over the same Parquet tables.

Each constant states one report's result independently of the DataFrame code, over views
named after the tables (``predictions``, ``model_performance``, ...). The test suite runs them
in DuckDB and compares with the Spark operators. Times are read in UTC.
"""

from __future__ import annotations

from screenloop.schema import DISPLAY_LABELS, ENCOUNTER_COLUMNS, FLAGS, SQL_LABELS

_FLAG_LIST = ", ".join(FLAGS)

# The canonical log: one row per prediction id, both storage dialects reconciled.
CANONICAL_LOG = f"""
WITH d AS (SELECT DISTINCT ON (prediction_id) * FROM predictions),
c AS (
  SELECT prediction_id, patient_id, prediction_timestamp, {_FLAG_LIST},
    CAST(COALESCE(predicted_case, prediction) AS INTEGER) AS predicted_case,
    CASE WHEN COALESCE(predicted_case, prediction) IS NULL THEN NULL
      ELSE COALESCE(prediction_probability,
        CASE WHEN prediction = 1 THEN confidence WHEN prediction = 0 THEN 1 - confidence END)
    END AS prediction_probability,
    model_version, actual_result, feedback_timestamp
  FROM d
)
SELECT prediction_id, patient_id, prediction_timestamp, {_FLAG_LIST}, predicted_case,
  prediction_probability,
  CASE WHEN predicted_case = 1 THEN prediction_probability
       WHEN predicted_case = 0 THEN 1 - prediction_probability END AS confidence,
  model_version, actual_result, feedback_timestamp,
  predicted_case = actual_result AS model_correct
FROM c
"""


def _with_log(body: str) -> str:
    return f"WITH log AS ({CANONICAL_LOG})\n{body}"


def _pct2(num: str, den: str) -> str:
    return f"CAST(((20000 * ({num}) + ({den})) // (2 * ({den}))) AS DOUBLE) / 100"


def _day(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'UTC' AS DATE)"


_NEWEST = "ORDER BY prediction_timestamp DESC, prediction_id DESC"

PREDICTION_SUMMARY = _with_log(
    """SELECT CAST(count(*) AS BIGINT) AS total_predictions,
  CAST(count_if(predicted_case = 1) AS BIGINT) AS positive_predictions,
  CAST(count_if(predicted_case = 0) AS BIGINT) AS negative_predictions,
  CAST(count_if(actual_result IS NOT NULL) AS BIGINT) AS with_feedback,
  CAST(count_if(model_correct) AS BIGINT) AS correct_predictions
FROM log"""
)

DAILY_ACCURACY = _with_log(
    f"""SELECT date, total, correct, {_pct2('correct', 'total')} AS accuracy_pct FROM (
  SELECT {_day('prediction_timestamp')} AS date, CAST(count(*) AS BIGINT) AS total,
    CAST(count_if(model_correct) AS BIGINT) AS correct
  FROM log WHERE actual_result IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 30)"""
)

FEEDBACK_PROGRESS = _with_log(
    f"""SELECT n AS feedback_count, 50 AS target, {_pct2('n', '50')} AS progress_pct,
  least(1.0, n / 50) AS progress_fraction, CAST(50 - n AS BIGINT) AS samples_until_retrain
FROM (SELECT CAST(count_if(actual_result IS NOT NULL) AS BIGINT) AS n FROM log)"""
)

SYMPTOM_FREQUENCY = _with_log(
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, symptom) AS INTEGER) AS rank, symptom, count FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{SQL_LABELS[f]}' AS symptom, CAST(count_if({f} = 1) AS BIGINT) AS count FROM log" for f in FLAGS
    )
    + ")"
)

HOURLY_VOLUME = _with_log(
    """SELECT CAST(hour(prediction_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour,
  CAST(count(*) AS BIGINT) AS prediction_count FROM log GROUP BY 1"""
)

VERSION_ACCURACY = _with_log(
    f"""SELECT model_version, predictions, correct, {_pct2('correct', 'predictions')} AS accuracy FROM (
  SELECT model_version, CAST(count(*) AS BIGINT) AS predictions,
    CAST(count_if(model_correct) AS BIGINT) AS correct
  FROM log WHERE actual_result IS NOT NULL GROUP BY 1)"""
)

CONFUSION_COUNTS = _with_log(
    """SELECT CAST(count_if(predicted_case = 1 AND actual_result = 1) AS BIGINT) AS true_positive,
  CAST(count_if(predicted_case = 0 AND actual_result = 0) AS BIGINT) AS true_negative,
  CAST(count_if(predicted_case = 1 AND actual_result = 0) AS BIGINT) AS false_positive,
  CAST(count_if(predicted_case = 0 AND actual_result = 1) AS BIGINT) AS false_negative
FROM log WHERE actual_result IS NOT NULL"""
)


def _kept(cap: int) -> str:
    return f"kept AS (SELECT * FROM (SELECT * FROM log {_NEWEST} LIMIT {cap}) WHERE actual_result IS NOT NULL)"


CONFUSION_CROSSTAB = _with_log(
    f""", {_kept(1000)}
SELECT p.predicted,
  CAST(count_if(k.predicted_case = p.predicted AND k.actual_result = 0) AS BIGINT) AS actual_0,
  CAST(count_if(k.predicted_case = p.predicted AND k.actual_result = 1) AS BIGINT) AS actual_1
FROM (SELECT 0 AS predicted UNION ALL SELECT 1) p LEFT JOIN kept k ON TRUE
GROUP BY p.predicted"""
)

OUTCOME_DISTRIBUTION = _with_log(
    f""", {_kept(1000)}
SELECT kind, value, CAST(count(*) AS BIGINT) AS count,
  count(*) / (SELECT count(*) FROM kept) AS share
FROM (SELECT 'predicted' AS kind, predicted_case AS value FROM kept
      UNION ALL SELECT 'actual', actual_result FROM kept)
WHERE value IS NOT NULL GROUP BY kind, value"""
)

SYMPTOM_PREVALENCE = _with_log(
    f""", pos AS (SELECT * FROM (SELECT * FROM log {_NEWEST} LIMIT 1000) WHERE actual_result = 1),
rows AS (
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{DISPLAY_LABELS[f]}' AS symptom, CAST(100 AS DOUBLE) * count_if({f} = 1) / count(*) AS percentage "
        f"FROM pos HAVING count(*) > 0"
        for f in FLAGS
    )
    + """)
SELECT CAST(row_number() OVER (ORDER BY percentage, symptom) AS INTEGER) AS rank, symptom,
  CAST(percentage AS DOUBLE) AS percentage FROM rows"""
)

HISTORY_KPIS = _with_log(
    f""", kept AS (SELECT * FROM log {_NEWEST} LIMIT 50)
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(actual_result IS NULL) AS BIGINT) AS pending,
  CAST(100 AS DOUBLE) * count_if(model_correct) / nullif(count(model_correct), 0) AS accuracy_pct,
  CAST(count_if(predicted_case = 1) AS BIGINT) AS predicted_positive
FROM kept"""
)

LIVE_PERFORMANCE = _with_log(
    f""", {_kept(1000)}
SELECT CAST(count(*) AS BIGINT) AS feedback_count, CAST(count_if(model_correct) AS BIGINT) AS correct_count,
  CAST(100 AS DOUBLE) * count_if(model_correct) / nullif(count(*), 0) AS accuracy_pct,
  CAST(100 AS DOUBLE) * avg(prediction_probability) AS mean_probability_pct
FROM kept"""
)

SERVICE_STATS = _with_log(
    """SELECT CAST(count(*) AS BIGINT) AS total_predictions,
  CAST(count_if(actual_result IS NULL) AS BIGINT) AS pending_feedback,
  CAST(count_if(actual_result IS NOT NULL) AS BIGINT) AS confirmed_predictions,
  count_if(actual_result IS NOT NULL AND model_correct) / nullif(count_if(actual_result IS NOT NULL), 0) AS accuracy,
  count_if(actual_result IS NOT NULL AND predicted_case = 1) / nullif(count_if(actual_result IS NOT NULL), 0)
    AS positive_rate
FROM log"""
)

FEEDBACK_STATUS = _with_log(
    """SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(actual_result IS NOT NULL) AS BIGINT) AS confirmed,
  CAST(count_if(actual_result IS NULL) AS BIGINT) AS pending, CAST(count_if(model_correct) AS BIGINT) AS correct,
  count_if(actual_result IS NOT NULL) / nullif(count(*), 0) AS feedback_rate
FROM log"""
)

DAILY_FEEDBACK = _with_log(
    f"""SELECT {_day('feedback_timestamp')} AS date, CAST(count(*) AS BIGINT) AS feedback_count
FROM log WHERE actual_result IS NOT NULL
  AND feedback_timestamp >= TIMESTAMPTZ '2025-06-30 00:00:00+00'
  AND feedback_timestamp <= TIMESTAMPTZ '2025-07-07 00:00:00+00'
GROUP BY 1"""
)

ACCURACY_ALERTS = _with_log(
    """SELECT model_version, confirmed, correct, acc AS accuracy,
  CASE WHEN acc > 0.85 THEN 'green' WHEN acc >= 0.70 THEN 'yellow' ELSE 'red' END AS band,
  acc < 0.80 AS low_accuracy, confirmed >= 50 AS feedback_ready
FROM (SELECT model_version, CAST(count(*) AS BIGINT) AS confirmed, CAST(count_if(model_correct) AS BIGINT) AS correct,
        count_if(model_correct) / count(*) AS acc
      FROM log WHERE actual_result IS NOT NULL GROUP BY 1)"""
)

RISK_BAND_CALIBRATION = _with_log(
    """SELECT band, CAST(count(*) AS BIGINT) AS predictions,
  CAST(count_if(actual_result IS NOT NULL) AS BIGINT) AS confirmed,
  count_if(actual_result = 1) / nullif(count_if(actual_result IS NOT NULL), 0) AS observed_positive_rate,
  avg(prediction_probability) AS mean_probability
FROM (SELECT *, CASE WHEN prediction_probability * 100 < 30 THEN 'low'
                     WHEN prediction_probability * 100 < 70 THEN 'medium' ELSE 'high' END AS band
      FROM log WHERE prediction_probability IS NOT NULL)
GROUP BY band"""
)

PENDING_BACKLOG_AGING = _with_log(
    """SELECT model_version, bucket, CAST(count(*) AS BIGINT) AS pending, min(prediction_timestamp) AS oldest
FROM (SELECT *, CASE WHEN h < 24 THEN '0-1d' WHEN h < 72 THEN '1-3d' WHEN h < 168 THEN '3-7d' ELSE '7d+' END AS bucket
      FROM (SELECT *, (epoch_us(TIMESTAMPTZ '2025-07-07 00:00:00+00') - epoch_us(prediction_timestamp)) / 3.6e9 AS h
            FROM log WHERE actual_result IS NULL AND prediction_timestamp <= TIMESTAMPTZ '2025-07-07 00:00:00+00'))
GROUP BY model_version, bucket"""
)

RECENT_PREDICTIONS = _with_log(
    f"""SELECT CAST(row_number() OVER ({_NEWEST}) AS INTEGER) AS rank, *
FROM (SELECT * FROM log {_NEWEST} LIMIT 50)"""
)

RECENT_REPORT = _with_log(
    f"""SELECT CAST(row_number() OVER ({_NEWEST}) AS INTEGER) AS rank, prediction_id, patient_id,
  prediction_timestamp, CASE WHEN predicted_case = 1 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS predicted,
  confidence,
  CASE actual_result WHEN 1 THEN 'POSITIVE' WHEN 0 THEN 'NEGATIVE' ELSE 'Pending' END AS actual,
  CASE WHEN model_correct THEN '✓ Correct' WHEN NOT model_correct THEN '✗ Incorrect' ELSE 'Pending' END AS result,
  model_version
FROM (SELECT * FROM log {_NEWEST} LIMIT 50)"""
)

PENDING_WORKLIST = _with_log(
    f"""SELECT CAST(row_number() OVER ({_NEWEST}) AS INTEGER) AS rank, prediction_id, patient_id,
  prediction_timestamp, predicted_case, prediction_probability,
  coalesce(patient_id, '') || ' - ' || strftime(prediction_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M')
    || ' - Predicted: ' || CASE WHEN predicted_case = 1 THEN 'Positive' ELSE 'Negative' END AS label
FROM (SELECT * FROM log WHERE actual_result IS NULL {_NEWEST} LIMIT 10)"""
)

CUMULATIVE_ACCURACY = _with_log(
    f""", {_kept(50)}
SELECT CAST(row_number() OVER w AS BIGINT) AS position, prediction_id, prediction_timestamp, model_correct,
  CAST(100 AS DOUBLE) * sum(CASE WHEN model_correct THEN 1 ELSE 0 END) OVER w / row_number() OVER w AS cumulative_accuracy_pct
FROM kept
WINDOW w AS ({_NEWEST} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

LATEST_MODEL = r"""
SELECT regexp_extract(name, '^screening_model_([0-9]{8}_[0-9]{6})\.pkl$', 1) AS model_version, name,
  regexp_replace(path, '^dbfs:', '') AS path
FROM model_files WHERE regexp_matches(name, '^screening_model_([0-9]{8}_[0-9]{6})\.pkl$')
ORDER BY model_version DESC, path DESC LIMIT 1
"""

PERFORMANCE_HISTORY = """
SELECT CAST(row_number() OVER (ORDER BY metric_timestamp DESC, model_version DESC) AS INTEGER) AS rank,
  metric_timestamp, model_version, accuracy, precision_score AS precision, recall, f1_score,
  total_predictions, correct_predictions
FROM model_performance
"""

LATEST_METRICS = """
SELECT model_version, round(accuracy * 100, 2) AS accuracy_pct, round(precision_score * 100, 2) AS precision_pct,
  round(recall * 100, 2) AS recall_pct, round(f1_score * 100, 2) AS f1_pct
FROM model_performance ORDER BY metric_timestamp DESC, model_version DESC LIMIT 1
"""

CLASS_BALANCE = """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if("Cases" = 1) AS BIGINT) AS positive,
  CAST(count_if("Cases" = 0) AS BIGINT) AS negative,
  CAST(100 AS DOUBLE) * count_if("Cases" = 1) / nullif(count(*), 0) AS positive_pct
FROM encounters
"""

FILTER_BY_STATUS = _with_log("SELECT * FROM log")

FEEDBACK_SINCE = _with_log(
    """SELECT * FROM log WHERE actual_result IS NOT NULL
  AND feedback_timestamp >= TIMESTAMPTZ '2025-06-07 00:00:00+00'
  AND feedback_timestamp <= TIMESTAMPTZ '2025-07-07 00:00:00+00'"""
)

REWARD = _with_log(
    """SELECT prediction_id, predicted_case, actual_result,
  CASE WHEN predicted_case = actual_result THEN 1.0 WHEN predicted_case <> actual_result THEN -1.0 END AS reward
FROM log"""
)

REWARD_TOTALS = _with_log(
    """SELECT model_version, total, correct, CAST(2 * correct - total AS DOUBLE) AS reward_sum,
  (2 * correct - total) / total AS avg_reward
FROM (SELECT model_version, CAST(count(*) AS BIGINT) AS total,
        CAST(count_if(predicted_case = actual_result) AS BIGINT) AS correct
      FROM log WHERE actual_result IS NOT NULL GROUP BY 1)"""
)

_METRICS = """
  CAST(tp + tn AS DOUBLE) / support AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
    / nullif(coalesce(tp / nullif(tp + fp, 0), 0.0) + coalesce(tp / nullif(tp + fn, 0), 0.0), 0), 0.0) AS f1"""

_CONFUSION = """
  CAST(count_if(predicted_case = 1 AND actual_result = 1) AS DOUBLE) AS tp,
  CAST(count_if(predicted_case = 0 AND actual_result = 0) AS DOUBLE) AS tn,
  CAST(count_if(predicted_case = 1 AND actual_result = 0) AS DOUBLE) AS fp,
  CAST(count_if(predicted_case = 0 AND actual_result = 1) AS DOUBLE) AS fn,
  CAST(count(*) AS BIGINT) AS support"""

BINARY_METRICS = _with_log(
    f"""SELECT model_version, support, {_METRICS}
FROM (SELECT model_version, {_CONFUSION} FROM log WHERE actual_result IS NOT NULL GROUP BY 1)"""
)

VERSION_DAILY_METRICS = _with_log(
    f"""SELECT model_version, date, support, {_METRICS}
FROM (SELECT model_version, {_day('prediction_timestamp')} AS date, {_CONFUSION}
      FROM log WHERE actual_result IS NOT NULL GROUP BY 1, 2)"""
)

RETRAIN_TRIGGER = _with_log(
    """SELECT CASE WHEN r = 0 THEN 'skipped' WHEN d >= 25 THEN 'fast_track' WHEN t >= 50 THEN 'standard'
    ELSE 'skipped' END AS decision,
  d AS daily_count, t AS total_count, r AS recent_count,
  CAST(greatest(0, 25 - d) AS BIGINT) AS daily_shortfall, CAST(greatest(0, 50 - t) AS BIGINT) AS total_shortfall
FROM (SELECT
  CAST(count_if(feedback_timestamp BETWEEN TIMESTAMPTZ '2025-07-06 00:00:00+00' AND TIMESTAMPTZ '2025-07-07 00:00:00+00') AS BIGINT) AS d,
  CAST(count_if(feedback_timestamp <= TIMESTAMPTZ '2025-07-07 00:00:00+00') AS BIGINT) AS t,
  CAST(count_if(feedback_timestamp BETWEEN TIMESTAMPTZ '2025-06-07 00:00:00+00' AND TIMESTAMPTZ '2025-07-07 00:00:00+00') AS BIGINT) AS r
  FROM log WHERE actual_result IS NOT NULL)"""
)

PROMOTION_GATE = _with_log(
    f""", cand AS (SELECT model_version, support, {_METRICS}
  FROM (SELECT model_version, {_CONFUSION} FROM log WHERE actual_result IS NOT NULL GROUP BY 1)),
base AS (SELECT accuracy AS current_accuracy, f1_score AS current_f1 FROM model_performance
         ORDER BY metric_timestamp DESC, model_version DESC LIMIT 1)
SELECT model_version, accuracy AS new_accuracy, f1 AS new_f1, current_accuracy, current_f1,
  accuracy - current_accuracy AS accuracy_improvement, f1 - current_f1 AS f1_improvement,
  CASE WHEN accuracy - current_accuracy >= 0.01 THEN 'updated' ELSE 'not_updated' END AS status,
  CASE WHEN accuracy - current_accuracy >= 0.01 THEN NULL ELSE 'insufficient_improvement' END AS reason
FROM cand, base"""
)

PARSE_RESULT_FORMS = """
SELECT form_id, submitted_at, source, trim(prediction_id) AS prediction_id,
  CASE WHEN contains(result, 'Positive') THEN 1 WHEN contains(result, 'Negative') THEN 0 END AS actual_result,
  CASE WHEN trim(prediction_id) = '' OR trim(prediction_id) = 'Select' THEN 'missing_id'
       WHEN NOT contains(result, 'Positive') AND NOT contains(result, 'Negative') THEN 'missing_result'
       ELSE 'accepted' END AS status
FROM result_forms
"""

WEIGHTED_PATTERNS = f"""
SELECT {", ".join(f"coalesce({f}, 0) AS {f}" for f in FLAGS)}, coalesce("Cases", 0) AS "Cases",
  CAST(count(*) AS BIGINT) AS weight
FROM encounters GROUP BY ALL
"""

SYMPTOM_SUMMARY = _with_log(
    "SELECT prediction_id, CAST("
    + " + ".join(f"CASE WHEN {f} = 1 THEN 1 ELSE 0 END" for f in FLAGS)
    + " AS INTEGER) AS symptom_count, coalesce(nullif(concat_ws(', ', "
    + ", ".join(f"CASE WHEN {f} = 1 THEN '{DISPLAY_LABELS[f]}' END" for f in FLAGS)
    + "), ''), 'No symptoms reported') AS summary FROM log"
)

RISK_ASSESSMENT = _with_log(
    """SELECT prediction_id, CASE WHEN predicted_case = 1 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS result,
  CAST(100 AS DOUBLE) * confidence AS confidence_pct,
  CASE WHEN predicted_case = 1 THEN 'HIGH RISK' ELSE 'LOW RISK' END AS risk,
  CASE WHEN predicted_case = 1 THEN 'Perform confirmatory test (microscopy/RDT)'
       ELSE 'Consider alternative diagnoses' END AS advice,
  CASE WHEN prediction_probability * 100 < 30 THEN 'low' WHEN prediction_probability * 100 < 70 THEN 'medium'
       WHEN prediction_probability IS NOT NULL THEN 'high' END AS gauge_band
FROM log WHERE predicted_case IS NOT NULL"""
)

RETRAINING_SET = _with_log(
    f"""SELECT 'training' AS origin, {", ".join(f"CAST(coalesce({f}, 0) AS INTEGER) AS {f}" for f in FLAGS)},
  CAST(coalesce("Cases", 0) AS INTEGER) AS "Cases" FROM encounters
UNION ALL
SELECT 'feedback', {_FLAG_LIST}, CAST(actual_result AS INTEGER) FROM log
WHERE actual_result IS NOT NULL
  AND feedback_timestamp >= TIMESTAMPTZ '2025-06-07 00:00:00+00'
  AND feedback_timestamp <= TIMESTAMPTZ '2025-07-07 00:00:00+00'"""
)

def _json_binary(body: str, path: str) -> str:
    """0/1 when the JSON value at ``path`` is a number equal to 0 or 1 or a boolean."""
    t = f"try(json_type({body}, '{path}'))"
    txt = f"try(json_extract_string({body}, '{path}'))"
    return (
        f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({txt} = 'true' AS INTEGER) "
        f"WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND try_cast({txt} AS DOUBLE) IN (0, 1) "
        f"THEN CAST(try_cast({txt} AS DOUBLE) AS INTEGER) END"
    )


def _json_object(body: str) -> str:
    return (
        f"coalesce(try(json_type({body})) = 'OBJECT' AND try(json_array_length(json_keys({body}))) > 0, false)"
    )


_REQUEST_FIELDS = (
    "SELECT request_id, received_at, body, "
    + _json_object("body")
    + " AS is_obj, try(json_type(body, '$.patient_id')) IS NOT NULL AS has_pid, "
    "try(json_type(body, '$.symptoms')) IS NOT NULL AS has_sym, "
    "try(json_extract_string(body, '$.patient_id')) AS patient_id, "
    + ", ".join(f"try(json_type(body, '$.symptoms.{f}')) AS t_{f}" for f in FLAGS)
    + ", "
    + ", ".join(f"{_json_binary('body', f'$.symptoms.{f}')} AS v_{f}" for f in FLAGS)
    + " FROM prediction_requests"
)

_REQUEST_ERRORS = (
    "CASE WHEN NOT is_obj THEN ['No JSON data provided'] "
    "WHEN NOT has_pid THEN ['patient_id is required'] "
    "WHEN NOT has_sym THEN ['symptoms are required'] "
    "ELSE list_filter(["
    + ", ".join(
        f"CASE WHEN t_{f} IS NULL THEN 'Missing symptom: {f}' "
        f"WHEN v_{f} IS NULL THEN 'Invalid value for {f}: must be 0 or 1' END"
        for f in FLAGS
    )
    + "], lambda x: x IS NOT NULL) END"
)

VALIDATE_REQUESTS = f"""
SELECT request_id, received_at, len(errors) = 0 AS valid, errors
FROM (SELECT *, {_REQUEST_ERRORS} AS errors FROM ({_REQUEST_FIELDS}))
"""

_PARSED_REQUESTS = f"""
SELECT request_id, received_at, patient_id, {", ".join(f"v_{f} AS {f}" for f in FLAGS)}
FROM (SELECT *, {_REQUEST_ERRORS} AS errors FROM ({_REQUEST_FIELDS})) WHERE len(errors) = 0
"""

PARSE_REQUESTS = _PARSED_REQUESTS

REQUIRE_SYMPTOMS = f"""
SELECT request_id, n AS symptom_count, n >= 1 AS accepted
FROM (SELECT request_id, CAST({" + ".join(f"CASE WHEN {f} = 1 THEN 1 ELSE 0 END" for f in FLAGS)} AS INTEGER) AS n
      FROM ({_PARSED_REQUESTS}))
"""

DEFAULT_PATIENT_IDS = f"""
SELECT request_id,
  CASE WHEN blank THEN 'PT-' || strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d-%H%M%S') || '-' || CAST(request_id AS VARCHAR)
       ELSE patient_id END AS patient_id,
  blank AS defaulted
FROM (SELECT *, patient_id IS NULL OR trim(patient_id) = '' AS blank FROM ({_PARSED_REQUESTS}))
"""

_FEEDBACK_FIELDS = (
    "SELECT message_id, received_at, "
    + _json_object("body")
    + " AS is_obj, try(json_type(body, '$.prediction_id')) IS NOT NULL AS has_pid, "
    "try(json_extract_string(body, '$.prediction_id')) AS prediction_id, "
    "try(json_type(body, '$.actual_result')) AS t_result, "
    + _json_binary("body", "$.actual_result")
    + " AS v_result FROM {source}"
)

_FEEDBACK_CHECKED = (
    "SELECT message_id, received_at, prediction_id, CASE WHEN err IS NULL THEN v_result END AS actual_result, "
    "err AS error FROM (SELECT *, CASE WHEN NOT is_obj THEN 'No JSON data provided' "
    "WHEN NOT has_pid THEN 'prediction_id is required' WHEN t_result IS NULL THEN 'actual_result is required' "
    "WHEN v_result IS NULL THEN 'actual_result must be 0 or 1' END AS err FROM ("
    + _FEEDBACK_FIELDS
    + "))"
)

VALIDATE_FEEDBACK = _FEEDBACK_CHECKED.format(source="lab_results")

_DISTINCT_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM lab_results)"

_ACCEPTED = f"accepted AS (SELECT * FROM ({_FEEDBACK_CHECKED.format(source=_DISTINCT_MESSAGES)}) WHERE error IS NULL)"

UNKNOWN_FEEDBACK = _with_log(
    f""", {_ACCEPTED}
SELECT message_id, received_at, prediction_id, 'Prediction ID not found' AS error FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM log l WHERE l.prediction_id = a.prediction_id)"""
)

FEEDBACK_RECEIPTS = _with_log(
    f""", {_ACCEPTED}
SELECT a.message_id, a.prediction_id, a.actual_result, l.predicted_case = a.actual_result AS model_correct,
  CASE WHEN l.predicted_case = a.actual_result THEN 1.0 ELSE -1.0 END AS reward
FROM accepted a JOIN log l ON l.prediction_id = a.prediction_id"""
)

LOOKUP_PREDICTION = _with_log(
    f""", {_ACCEPTED}
SELECT * FROM log WHERE prediction_id IN (SELECT prediction_id FROM accepted WHERE prediction_id IS NOT NULL)"""
)

FEEDBACK_API_RESPONSES = _with_log(
    f""", m AS ({_FEEDBACK_CHECKED.format(source=_DISTINCT_MESSAGES)})
SELECT m.message_id, ok AS success,
  CASE WHEN m.error IS NOT NULL THEN m.error WHEN NOT ok THEN 'Prediction ID not found'
       ELSE 'Feedback recorded successfully' END AS message,
  m.prediction_id,
  CASE WHEN ok THEN m.predicted_case = m.actual_result END AS model_correct,
  CASE WHEN ok THEN CASE WHEN m.predicted_case = m.actual_result THEN 1.0 ELSE -1.0 END END AS reward
FROM (SELECT m.*, l.prediction_id IS NOT NULL AND m.error IS NULL AS ok, l.predicted_case
      FROM m LEFT JOIN log l ON l.prediction_id = m.prediction_id) m"""
)

APPLY_LAB_RESULTS = _with_log(
    f""", {_ACCEPTED},
forms AS ({PARSE_RESULT_FORMS.strip()}),
res AS (
  SELECT prediction_id, actual_result, received_at AS t, 1 AS src, message_id AS sid FROM accepted
  UNION ALL
  SELECT prediction_id, actual_result, submitted_at, 2, form_id FROM forms WHERE status = 'accepted'),
best AS (
  SELECT prediction_id, actual_result, t FROM res WHERE prediction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY t DESC, src ASC, sid DESC) = 1),
j AS (
  SELECT l.*, b.actual_result AS new_result, b.t AS new_time,
    b.t IS NOT NULL AND (l.feedback_timestamp IS NULL OR b.t > l.feedback_timestamp) AS take
  FROM log l LEFT JOIN best b ON b.prediction_id = l.prediction_id)
SELECT prediction_id, patient_id, prediction_timestamp, {_FLAG_LIST}, predicted_case, prediction_probability,
  confidence, model_version,
  CAST(CASE WHEN take THEN new_result ELSE actual_result END AS INTEGER) AS actual_result,
  CASE WHEN take THEN new_time ELSE feedback_timestamp END AS feedback_timestamp,
  predicted_case = CASE WHEN take THEN new_result ELSE actual_result END AS model_correct
FROM j"""
)

NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS null_count FROM encounters"
    for i, c in enumerate(
        ["lab_no", "sex", "age", "temperature", "Thick_Film", "Cases", *FLAGS]
    )
)

PATIENT_HISTORY = _with_log(
    """SELECT patient_id, CAST(count(*) AS BIGINT) AS count,
  list(struct_pack(prediction_id := prediction_id,
                   timestamp := strftime(prediction_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'),
                   prediction := predicted_case, probability := prediction_probability,
                   actual_result := actual_result, model_correct := model_correct)
       ORDER BY prediction_timestamp DESC, prediction_id DESC) AS predictions
FROM log WHERE patient_id IS NOT NULL GROUP BY patient_id"""
)

MODEL_INVENTORY = r"""
WITH f AS (
  SELECT DISTINCT regexp_extract(name, '^screening_model_([0-9]{8}_[0-9]{6})\.pkl$', 1) AS model_version
  FROM model_files WHERE regexp_matches(name, '^screening_model_([0-9]{8}_[0-9]{6})\.pkl$')),
m AS (SELECT model_version, CAST(len(feature_columns) AS INTEGER) AS feature_count, metrics.accuracy AS macc
      FROM model_metadata),
p AS (SELECT model_version, CAST(count(*) AS BIGINT) AS history_rows, arg_max(accuracy, metric_timestamp) AS hacc
      FROM model_performance GROUP BY 1),
v AS (SELECT model_version FROM f UNION SELECT model_version FROM m UNION SELECT model_version FROM p)
SELECT v.model_version, f.model_version IS NOT NULL AS has_file, m.model_version IS NOT NULL AS has_metadata,
  coalesce(p.history_rows, 0) AS history_rows, m.feature_count,
  CASE WHEN m.macc IS NOT NULL AND p.hacc IS NOT NULL THEN abs(m.macc - p.hacc) <= 1e-9 END AS accuracy_matches
FROM v LEFT JOIN f ON f.model_version = v.model_version LEFT JOIN m ON m.model_version = v.model_version
LEFT JOIN p ON p.model_version = v.model_version
"""

LOG_PERFORMANCE = _with_log(
    f"""SELECT TIMESTAMPTZ '2025-07-07 00:00:00+00' AS metric_timestamp, model_version, accuracy,
  precision AS precision_score, recall, f1 AS f1_score, CAST(support AS INTEGER) AS total_predictions,
  CAST(tp + tn AS INTEGER) AS correct_predictions, CAST(2 * (tp + tn) - support AS DOUBLE) AS reward_sum,
  (2 * (tp + tn) - support) / support AS avg_reward
FROM (SELECT model_version, support, tp, tn, {_METRICS}
      FROM (SELECT model_version, {_CONFUSION} FROM log WHERE actual_result IS NOT NULL GROUP BY 1))"""
)


PREPARE_TRAINING_DATA = f"""
SELECT lab_no, sex, age, temperature, "Thick_Film", CAST(coalesce("Cases", 0) AS INTEGER) AS "Cases",
  {", ".join(f'CAST(coalesce("{f}", 0) AS INTEGER) AS "{f}"' for f in FLAGS)}
FROM encounters
"""


PATTERN_CALIBRATION = _with_log(
    f"""SELECT {_FLAG_LIST}, predictions, mean_probability, confirmed,
  positive / nullif(confirmed, 0) AS observed_positive_rate,
  confirmed_mean - positive / nullif(confirmed, 0) AS calibration_gap
FROM (SELECT {_FLAG_LIST}, CAST(count(*) AS BIGINT) AS predictions, avg(prediction_probability) AS mean_probability,
        CAST(count_if(actual_result IS NOT NULL) AS BIGINT) AS confirmed, count_if(actual_result = 1) AS positive,
        avg(prediction_probability) FILTER (actual_result IS NOT NULL) AS confirmed_mean
      FROM log GROUP BY ALL)"""
)

VERSION_ROLLOUT = _with_log(
    f"""SELECT date, model_version, predictions, predictions / sum(predictions) OVER (PARTITION BY date) AS share
FROM (SELECT {_day('prediction_timestamp')} AS date, model_version, CAST(count(*) AS BIGINT) AS predictions
      FROM log GROUP BY 1, 2)"""
)


PATIENT_HISTORY_PAGES = _with_log(
    """SELECT patient_id, page, CAST(count(*) AS BIGINT) AS count, CAST(any_value(total) AS BIGINT) AS total_count,
  list(struct_pack(prediction_id := prediction_id,
                   timestamp := strftime(prediction_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'),
                   prediction := predicted_case, probability := prediction_probability,
                   actual_result := actual_result, model_correct := model_correct) ORDER BY place) AS predictions
FROM (SELECT *, (place - 1) // 1000 + 1 AS page
      FROM (SELECT *, count(*) OVER (PARTITION BY patient_id) AS total, row_number() OVER (
              PARTITION BY patient_id ORDER BY prediction_timestamp DESC, prediction_id DESC) AS place
            FROM log WHERE patient_id IS NOT NULL))
GROUP BY patient_id, page"""
)

_ENCOUNTER_COLUMNS = ", ".join(ENCOUNTER_COLUMNS)

# Each row of the export with the number of equal rows before it and of rows sharing its lab number.
AUDIT_TRAINING_DATA = f"""
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY {_ENCOUNTER_COLUMNS}) > 1 AS repeated,
    count(*) OVER (PARTITION BY lab_no) > count(*) OVER (PARTITION BY {_ENCOUNTER_COLUMNS}) AS reused,
    coalesce(regexp_matches(Thick_Film, '^\\s*pos', 'i'), false) AS positive,
    coalesce(regexp_matches(Thick_Film, '^\\s*neg', 'i'), false) AS negative
  FROM encounters
), n AS (
  SELECT count(*) AS n, count_if(repeated) AS repeated_row, count_if(reused) AS reused_lab_no,
    count_if({" OR ".join(f"{f} IS NULL" for f in FLAGS)}) AS missing_flag,
    count_if(Cases IS NULL) AS missing_label,
    count_if(Cases IS NULL AND positive) AS missing_label_positive_film,
    count_if((Cases = 1 AND negative) OR (Cases = 0 AND positive)) AS label_contradicts_film
  FROM e
)
SELECT issue, CAST(affected AS BIGINT) AS affected, affected / n AS share
FROM (UNPIVOT n ON repeated_row, reused_lab_no, missing_flag, missing_label, missing_label_positive_film,
  label_contradicts_film INTO NAME issue VALUE affected)
"""

WEEKLY_DRIFT = _with_log(
    "SELECT week_start, measure, rows, share, training_share, share - training_share AS shift FROM (\n"
    + "\nUNION ALL\n".join(
        f"""SELECT CAST(date_trunc('week', {_day("prediction_timestamp")}) AS DATE) AS week_start, '{measure}' AS measure,
  CAST(count({here}) AS BIGINT) AS rows, count_if({here} = 1) / count({here}) AS share,
  (SELECT count_if({there} = 1) / count(*) FROM encounters) AS training_share
FROM log GROUP BY 1 HAVING count({here}) > 0"""
        for measure, here, there in (
            *((f, f, f) for f in FLAGS),
            ("predicted_positive", "predicted_case", "Cases"),
            ("lab_positive", "actual_result", "Cases"),
        )
    )
    + ")"
)


# Report name -> statement, for the reports that a single SQL statement can state.
STATEMENTS: dict[str, str] = {
    "canonical_log": CANONICAL_LOG,
    "canonical_log_table": CANONICAL_LOG,
    "prediction_summary": PREDICTION_SUMMARY,
    "daily_accuracy": DAILY_ACCURACY,
    "feedback_progress": FEEDBACK_PROGRESS,
    "symptom_frequency": SYMPTOM_FREQUENCY,
    "hourly_volume": HOURLY_VOLUME,
    "version_accuracy": VERSION_ACCURACY,
    "confusion_counts": CONFUSION_COUNTS,
    "confusion_crosstab": CONFUSION_CROSSTAB,
    "outcome_distribution": OUTCOME_DISTRIBUTION,
    "symptom_prevalence": SYMPTOM_PREVALENCE,
    "history_kpis": HISTORY_KPIS,
    "live_performance": LIVE_PERFORMANCE,
    "service_stats": SERVICE_STATS,
    "feedback_status": FEEDBACK_STATUS,
    "daily_feedback": DAILY_FEEDBACK,
    "accuracy_alerts": ACCURACY_ALERTS,
    "risk_band_calibration": RISK_BAND_CALIBRATION,
    "pending_backlog_aging": PENDING_BACKLOG_AGING,
    "recent_predictions": RECENT_PREDICTIONS,
    "recent_report": RECENT_REPORT,
    "pending_worklist": PENDING_WORKLIST,
    "cumulative_accuracy": CUMULATIVE_ACCURACY,
    "latest_model": LATEST_MODEL,
    "performance_history": PERFORMANCE_HISTORY,
    "latest_metrics": LATEST_METRICS,
    "class_balance": CLASS_BALANCE,
    "filter_by_status": FILTER_BY_STATUS,
    "filter_log": FILTER_BY_STATUS,
    "feedback_since": FEEDBACK_SINCE,
    "reward": REWARD,
    "reward_totals": REWARD_TOTALS,
    "binary_metrics": BINARY_METRICS,
    "version_daily_metrics": VERSION_DAILY_METRICS,
    "retrain_trigger": RETRAIN_TRIGGER,
    "promotion_gate": PROMOTION_GATE,
    "parse_result_forms": PARSE_RESULT_FORMS,
    "weighted_patterns": WEIGHTED_PATTERNS,
    "symptom_summary": SYMPTOM_SUMMARY,
    "risk_assessment": RISK_ASSESSMENT,
    "retraining_set": RETRAINING_SET,
    "validate_requests": VALIDATE_REQUESTS,
    "parse_requests": PARSE_REQUESTS,
    "require_symptoms": REQUIRE_SYMPTOMS,
    "default_patient_ids": DEFAULT_PATIENT_IDS,
    "validate_feedback": VALIDATE_FEEDBACK,
    "unknown_feedback": UNKNOWN_FEEDBACK,
    "feedback_receipts": FEEDBACK_RECEIPTS,
    "lookup_prediction": LOOKUP_PREDICTION,
    "feedback_api_responses": FEEDBACK_API_RESPONSES,
    "apply_lab_results": APPLY_LAB_RESULTS,
    "null_profile": NULL_PROFILE,
    "patient_history": PATIENT_HISTORY,
    "model_inventory": MODEL_INVENTORY,
    "log_performance": LOG_PERFORMANCE,
    "prepare_training_data": PREPARE_TRAINING_DATA,
    "pattern_calibration": PATTERN_CALIBRATION,
    "version_rollout": VERSION_ROLLOUT,
    "patient_history_pages": PATIENT_HISTORY_PAGES,
    "audit_training_data": AUDIT_TRAINING_DATA,
    "weekly_drift": WEEKLY_DRIFT,
}
