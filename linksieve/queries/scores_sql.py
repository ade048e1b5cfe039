"""DuckDB SQL versions of the score and attribution queries, written for clarity rather than speed."""

_WITH_SCORES = """
WITH usable AS (
    SELECT sample_id, domain, fold, label,
           CASE WHEN isfinite(forest_prob) AND forest_prob BETWEEN 0 AND 1 THEN forest_prob END AS forest,
           CASE WHEN isfinite(svm_prob) AND svm_prob BETWEEN 0 AND 1 THEN svm_prob END AS svm,
           CASE WHEN isfinite(boosted_prob) AND boosted_prob BETWEEN 0 AND 1 THEN boosted_prob END AS boosted,
           (forest + svm + boosted) / 3 AS ensemble
    FROM scored_samples
),
scores AS (SELECT * FROM usable UNPIVOT (score FOR model IN (forest, svm, boosted, ensemble)) WHERE label IN (0, 1)),
models(model, "default", tuned, final) AS (
    VALUES ('forest', 0.5, 0.43, 0.44), ('svm', 0.5, 0.59, 0.65),
           ('boosted', 0.5, 0.45, 0.47), ('ensemble', 0.5, 0.55, 0.61)
),
thresholds AS (
    SELECT model, preset, threshold::DOUBLE AS threshold
    FROM models UNPIVOT (threshold FOR preset IN ("default", tuned, final))
)
"""

_CONFUSION_COUNTS = """
count(*) FILTER (label = 0 AND score < threshold) AS tn, count(*) FILTER (label = 0 AND score >= threshold) AS fp,
count(*) FILTER (label = 1 AND score < threshold) AS fn, count(*) FILTER (label = 1 AND score >= threshold) AS tp
"""
_ACCURACY = "coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy"
_PRECISION_RECALL_F1 = """
coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""
_POSITIVE_RATE = (
    "coalesce((tp + fp) / nullif(tn + fp + fn + tp, 0), 0) AS positive_rate"
)


def _auc_sql(group_keys: str) -> str:
    """Build the SQL that computes each group's AUC from the rank sum of its positive samples."""
    return f"""
    SELECT {group_keys}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank
        FROM scores
    )
    GROUP BY {group_keys}
    """


SOFT_VOTE = f"""
{_WITH_SCORES}
SELECT sample_id, ensemble AS ensemble_prob, (forest >= 0.43)::INT AS forest_pred, (svm >= 0.59)::INT AS svm_pred,
       (boosted >= 0.45)::INT AS boosted_pred, (ensemble >= 0.55)::INT AS ensemble_pred
FROM usable
"""

CLASSIFICATION_METRICS = f"""
{_WITH_SCORES}
SELECT model, preset, threshold, {_CONFUSION_COUNTS}, {_ACCURACY}, {_PRECISION_RECALL_F1}, {_POSITIVE_RATE}
FROM thresholds LEFT JOIN scores USING (model) GROUP BY 1, 2, 3
"""

ROC_AUC = f"""
{_WITH_SCORES}
SELECT model, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM models LEFT JOIN ({_auc_sql("model")}) USING (model)
"""

THRESHOLD_SWEEP = f"""
{_WITH_SCORES},
steps AS (
    SELECT model, unnest(range(1, 100))::INT AS threshold_percent, threshold_percent / 100 AS threshold FROM models
),
swept AS (
    SELECT model, threshold_percent, {_CONFUSION_COUNTS}, {_PRECISION_RECALL_F1}
    FROM steps LEFT JOIN scores USING (model) GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold_percent) = 1)::INT AS is_best FROM swept
"""

FOLD_METRIC_SUMMARY = f"""
{_WITH_SCORES},
folds AS (
    SELECT model, fold, {_CONFUSION_COUNTS}, {_ACCURACY}, {_PRECISION_RECALL_F1}, {_POSITIVE_RATE}
    FROM scores JOIN thresholds USING (model) WHERE preset = 'final' GROUP BY 1, 2
)
SELECT model, count(*)::INT AS folds, avg(accuracy) AS mean_accuracy, avg(precision) AS mean_precision,
       avg(recall) AS mean_recall, avg(f1) AS mean_f1, avg(auc) AS mean_auc, avg(positive_rate) AS mean_positive_rate,
       stddev_pop(accuracy) AS std_accuracy, stddev_pop(f1) AS std_f1,
       sum(tn)::BIGINT AS tn, sum(fp)::BIGINT AS fp, sum(fn)::BIGINT AS fn, sum(tp)::BIGINT AS tp
FROM folds JOIN ({_auc_sql("model, fold")}) USING (model, fold) GROUP BY model
"""

_FINITE_ATTRIBUTIONS = (
    "(SELECT DISTINCT * FROM sample_attributions WHERE isfinite(phi))"
)

TOP_FEATURES = f"""
SELECT model, feature,
       row_number() OVER (PARTITION BY model ORDER BY printf('%.12e', avg(abs(phi)))::DOUBLE DESC, feature)::INT
           AS feature_rank,
       avg(abs(phi)) AS mean_abs_phi, count(*) AS samples
FROM {_FINITE_ATTRIBUTIONS} GROUP BY 1, 2 QUALIFY feature_rank <= 20
"""

EXPLAIN_ROWS = f"""
SELECT sample_id, model,
       string_agg(printf('%s (%s%.3f)', feature, if(phi > 0, '↑', '↓'), abs(phi)), ', ' ORDER BY place)
           AS explanation
FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id, model ORDER BY abs(phi) DESC, feature) AS place
    FROM {_FINITE_ATTRIBUTIONS}
)
WHERE place <= 3 GROUP BY 1, 2
"""

DEPENDENCE_TABLE = f"""
SELECT model, feature, sample_id, feature_rank, feature_value, phi
FROM {_FINITE_ATTRIBUTIONS} JOIN ({TOP_FEATURES}) USING (model, feature) WHERE feature_rank <= 5
"""

EXPORT_PREDICTIONS = f"""
{_WITH_SCORES},
explained AS ({EXPLAIN_ROWS})
SELECT sample_id, domain, label,
       forest AS forest_prob, (forest >= 0.5)::INT AS forest_pred, svm AS svm_prob, (svm >= 0.5)::INT AS svm_pred,
       boosted AS boosted_prob, (boosted >= 0.5)::INT AS boosted_pred,
       ensemble AS ensemble_prob, (ensemble >= 0.5)::INT AS ensemble_pred,
       min(explanation) FILTER (model = 'forest') AS forest_explanation,
       min(explanation) FILTER (model = 'svm') AS svm_explanation,
       min(explanation) FILTER (model = 'boosted') AS boosted_explanation,
       min(explanation) FILTER (model = 'ensemble') AS ensemble_explanation
FROM usable LEFT JOIN explained USING (sample_id) GROUP BY ALL
"""
