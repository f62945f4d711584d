"""Survey jobs against reference SQL run by DuckDB over the same tables."""

import pytest

from clusterframe.plans import predict, quality, reference_sql as ref, standard
from helpers import assert_same, duckdb_rows

CASES = [
    ("PREVIEW_ROWS_SQL", standard.preview_rows),
    ("DROP_LABEL_SQL", standard.drop_label),
    ("CAST_FEATURES_SQL", standard.cast_measurements),
    ("ASSEMBLE_FEATURES_SQL", standard.assemble_features),
    ("SAMPLE_CENTERS_SQL", standard.sample_centers),
    ("SQUARED_DISTANCE_SQL", standard.squared_distance),
    ("NEAREST_CENTER_SQL", standard.nearest_seed),
    ("CLUSTER_STATS_SQL", standard.cluster_stats),
    ("CLUSTER_CENTROIDS_SQL", standard.cluster_centroids),
    ("CENTER_SHIFT_SQL", standard.center_shift),
    ("DEDUPE_READINGS_SQL", quality.dedupe_readings),
    ("DUPLICATE_VECTOR_GROUPS_SQL", quality.duplicate_vector_groups),
    ("QUARANTINE_BAD_READINGS_SQL", quality.quarantine_bad_readings),
    ("INVALID_REASON_COUNTS_SQL", quality.invalid_reason_counts),
    ("FEATURE_PROFILE_SQL", quality.feature_profile),
    ("CLASS_BALANCE_SQL", quality.class_balance),
    ("APPLY_LABEL_CORRECTIONS_SQL", quality.apply_label_corrections),
    ("KMEANS_FIT_SQL", standard.kmeans_fit),
    ("CENTER_HISTORY_SQL", standard.center_history),
    ("FIT_SUMMARY_SQL", standard.fit_summary),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, which, name, job):
    base = request.getfixturevalue(which)
    got = job(spark, base).collect()
    want = duckdb_rows(base, getattr(ref, name))
    assert_same(got, want)
