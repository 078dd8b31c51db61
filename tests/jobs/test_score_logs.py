import numpy as np
import pytest

from modelframe.plans import score_logs
from modelframe.plans.score_logs import sql
from tests.support import output


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (score_logs.binary_roc_curve, sql.BINARY_ROC_CURVE_SQL),
        (score_logs.binary_threshold_sweep, sql.BINARY_THRESHOLD_SWEEP_SQL),
        (score_logs.multiclass_confusion_matrix, sql.MULTICLASS_CONFUSION_MATRIX_SQL),
        (score_logs.multiclass_class_sensitivity, sql.MULTICLASS_CLASS_SENSITIVITY_SQL),
        (
            score_logs.multiclass_probability_metrics,
            sql.MULTICLASS_PROBABILITY_METRICS_SQL,
        ),
        (score_logs.multiclass_fold_accuracy, sql.MULTICLASS_FOLD_ACCURACY_SQL),
        (score_logs.multiclass_roc_by_fold, sql.MULTICLASS_ROC_BY_FOLD_SQL),
        (
            score_logs.multiclass_gain_lift_precision,
            sql.MULTICLASS_GAIN_LIFT_PRECISION_SQL,
        ),
        (score_logs.multiclass_stream_recall, sql.MULTICLASS_STREAM_RECALL_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(tables, job, query):
    tables.assert_matches(job, query)


def test_binary_report_writes_confusion_matrix(tables, tmp_path):
    tables.assert_matches(
        score_logs.binary_model_report, sql.BINARY_MODEL_REPORT_SQL, tmp_path
    )
    confusion_df = output(tmp_path, "confusion")
    report_df = output(tmp_path, "result").set_index("metric")
    assert len(confusion_df) == 4
    assert confusion_df.n_rows.sum() == report_df.n_rows["accuracy"]


def test_class_metrics_writes_per_class_breakdown(tables, tmp_path):
    tables.assert_matches(
        score_logs.multiclass_class_metrics, sql.MULTICLASS_CLASS_METRICS_SQL, tmp_path
    )
    classes_df = output(tmp_path, "classes")
    report_df = output(tmp_path, "result").set_index("metric")
    assert classes_df.weight @ classes_df.sensitivity == pytest.approx(
        report_df.estimate["sens_macro_weighted"]
    )


def test_approximate_roc_is_within_tolerance_of_exact_curve(tables):
    result = tables.run(score_logs.binary_approximate_roc).sort_values("fpr_pct")
    exact_roc = tables.sql(sql.BINARY_ROC_CURVE_SQL).sort_values(
        "point", ascending=False
    )
    fpr = 1 - exact_roc.specificity
    assert result.fpr_pct.tolist() == list(range(101))
    assert (
        result.sensitivity.is_monotonic_increasing and result.sensitivity.iloc[-1] == 1
    )
    assert (
        result.sensitivity
        >= np.interp(result.fpr_pct / 100 - 0.001, fpr, exact_roc.sensitivity) - 0.001
    ).all()
    assert (
        result.sensitivity
        <= np.interp(result.fpr_pct / 100 + 0.001, fpr, exact_roc.sensitivity) + 0.001
    ).all()
    assert result.roc_auc.unique() == pytest.approx(
        [np.trapezoid(exact_roc.sensitivity, fpr)], abs=0.001
    )
    class_counts = (
        tables["binary_scores"].query("0 <= prob_class1 <= 1").truth.value_counts()
    )
    assert set(zip(result.n_events, result.n_non_events)) == {
        (class_counts["class1"], class_counts["class2"])
    }
