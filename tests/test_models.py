"""Test that models outperform simple baselines on held-out data without data leakage."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from pigeonhole.models.journeys import score_journey_anomalies
from pigeonhole.models.pieces import predict_delivery_time, predict_return_risk
from pigeonhole.models.segments import segment_destinations
from pigeonhole.models.volume import forecast_site_volume
from tests.sample_data import hours, piece, scan, write_tables
from tests.support import assert_same_rows, get_shared_data_dir, run_sql, values

PIECE_OUTCOMES_SQL = """
    SELECT mailpiece_id, zip_code[:5] AS zip5,
        statement_gen_date < '2025-03-15' AS training,
        statement_gen_date < '2025-04-15' AS settled,
        min(epoch(scan_datetime - statement_gen_date) / 3600) FILTER (
            status = 'DELIVERED' AND scan_datetime BETWEEN statement_gen_date AND '2025-05-01')
            AS actual_hours,
        coalesce(bool_or(is_returned), false) AS returned,
        coalesce(bool_or(is_forwarded), false) AS forwarded,
        coalesce(bool_or(status IN ('DELIVERED', 'FORWARD_DELIVERED')
                         AND scan_datetime <= delivery_sla_date), false) AS on_time
    FROM mailpieces
    LEFT JOIN (SELECT *, upper(trim(delivery_status)) AS status FROM delivery_scans) USING (imb)
    GROUP BY ALL
"""
SCORED_PIECES_SQL = f"FROM ({PIECE_OUTCOMES_SQL}) WHERE NOT training"
AREAS_SQL = f"""
    SELECT zip5, count(*) AS pieces, avg(returned::INT) AS returned_share,
        avg(forwarded::INT) AS forwarded_share, avg(on_time::INT) AS on_time_share
    FROM ({PIECE_OUTCOMES_SQL})
    GROUP BY zip5
"""
SITE_DAYS_SQL = """
    WITH sites AS (
        SELECT scan_zipcode[:5] AS site, list(scan_datetime::DATE) AS days FROM delivery_scans
        GROUP BY site
        HAVING bool_or(scan_datetime::DATE BETWEEN '2025-01-01' AND '2025-04-08')
    )
    SELECT site, day, len([d FOR d IN days IF d = day]) AS actual_scans,
        len([d FOR d IN days IF d BETWEEN '2025-03-12' AND '2025-04-08']) / 28 AS recent_mean
    FROM (SELECT *, DATE '2025-04-09' + unnest(range(14))::INT AS day FROM sites)
"""
PREDICTIONS = {
    predict_delivery_time: ["mailpiece_id", "predicted_hours"],
    predict_return_risk: ["mailpiece_id", "risk"],
    forecast_site_volume: ["site", "day", "forecast_scans"],
}


@pytest.fixture(scope="module")
def large_dir():
    return get_shared_data_dir("sf0.1")


@pytest.fixture(scope="module")
def fates(large_dir):
    return run_sql(large_dir, PIECE_OUTCOMES_SQL).to_pandas()


def test_delivery_time_predictions_outperform_training_median(spark, large_dir, fates):
    predictions = (
        predict_delivery_time(spark, large_dir)
        .drop("actual_hours")
        .toArrow()
        .to_pandas()
    )
    holdout = fates.merge(predictions).query("settled").dropna(subset="actual_hours")
    baseline_mae = (
        (holdout.actual_hours - fates.query("training").actual_hours.median())
        .abs()
        .mean()
    )
    assert (
        holdout.actual_hours - holdout.predicted_hours
    ).abs().mean() <= 0.9 * baseline_mae


def test_return_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir, fates):
    predictions = (
        predict_return_risk(spark, large_dir).drop("returned").toArrow().to_pandas()
    )
    holdout = fates.merge(predictions).query("settled")
    positive_count = holdout.returned.sum()
    negative_count = (~holdout.returned).sum()
    roc_auc = (
        holdout.risk.rank()[holdout.returned].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert roc_auc >= 0.65
    assert holdout.risk.mean() == pytest.approx(holdout.returned.mean(), abs=0.04)


def test_site_forecasts_outperform_recent_mean(spark, large_dir):
    site_days = run_sql(large_dir, SITE_DAYS_SQL).to_pandas()
    holdout = site_days.merge(
        forecast_site_volume(spark, large_dir).toArrow().to_pandas()
    )
    assert len(holdout) == len(site_days)
    error = np.linalg.norm(holdout.forecast_scans - holdout.actual_scans)
    assert error <= 0.95 * np.linalg.norm(holdout.recent_mean - holdout.actual_scans)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_are_compact_and_assign_areas_to_nearest_centroid(spark, scale):
    areas = (
        segment_destinations(spark, get_shared_data_dir(scale)).toArrow().to_pandas()
    )
    shares = areas.filter(like="_share")
    centroids = shares.groupby(areas.segment).mean()
    distances = centroids.apply(
        lambda centroid: ((shares - centroid) ** 2).sum(axis=1), axis=1
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.idxmin() == areas.segment).mean() >= 0.95
    assert (
        distances.min().sum() <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("query", "observed"),
    [
        (
            predict_delivery_time,
            f"SELECT mailpiece_id, actual_hours {SCORED_PIECES_SQL}",
        ),
        (predict_return_risk, f"SELECT mailpiece_id, returned {SCORED_PIECES_SQL}"),
        (
            forecast_site_volume,
            f"SELECT * EXCLUDE (recent_mean) FROM ({SITE_DAYS_SQL})",
        ),
        (segment_destinations, AREAS_SQL),
    ],
    ids=["delivery", "returns", "volume", "segments"],
)
def test_edge_case_rows_have_exact_actuals_and_valid_predictions(
    spark, awkward_dir, query, observed
):
    result = query(spark, awkward_dir).toArrow()
    *observed_columns, prediction_column = result.column_names
    assert_same_rows(result.select(observed_columns), run_sql(awkward_dir, observed))
    assert all(0 <= value < np.inf for value in result[prediction_column].to_pylist())


@pytest.mark.parametrize("query", PREDICTIONS)
def test_held_out_scans_do_not_influence_predictions(spark, tmp_path, query):
    data_dir = get_shared_data_dir("sf0.01")
    columns = PREDICTIONS[query]
    training_filter = (
        "imb IN (SELECT imb FROM mailpieces WHERE statement_gen_date < '2025-03-15')"
    )
    if query is forecast_site_volume:
        training_filter = "scan_datetime::DATE BETWEEN '2025-01-01' AND '2025-04-08'"
    for table_name, predicate in {
        "mailpieces": "true",
        "delivery_scans": training_filter,
    }.items():
        rows = run_sql(data_dir, f"FROM {table_name} WHERE {predicate}")
        pq.write_table(rows, tmp_path / f"{table_name}.parquet")
    assert values(query(spark, tmp_path), *columns) == values(
        query(spark, data_dir), *columns
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = random.Random(0)
    # Each journey lists the sites visited and the transit time to each site in hours.
    anomalous_journeys = {
        "route": (["HUB", "WEST"], [10, 10]),
        "loop": (["HUB", "EAST"] * 3, [10] * 6),
        "delay": (["HUB", "EAST"], [10, 400]),
        "silence": (["HUB"], [10]),
    }
    normal_journeys = {
        f"{region}-{n}": (["HUB", region], [rng.uniform(6, 16), rng.uniform(6, 16)])
        for region in ("EAST", "WEST")
        for n in range(1_500)
    }
    pieces, scans = [], []
    for imb, (route, transit_hours) in (anomalous_journeys | normal_journeys).items():
        pieces.append(
            piece(len(pieces), imb, zip_code="WEST" if "WEST" in imb else "EAST")
        )
        for site, elapsed_hours in zip(route, np.cumsum(transit_hours).tolist()):
            scans.append(scan(len(scans), imb, hours(elapsed_hours), scan_zipcode=site))
        if imb != "silence":
            scans[-1]["delivery_status"] = "DELIVERED"
    data_dir = write_tables(tmp_path, mailpieces=pieces, delivery_scans=scans)
    scored = values(score_journey_anomalies(spark, data_dir), "score", "imb", "reason")
    assert {imb: reason for _, imb, reason in scored[-4:]} == {
        name: name for name in anomalous_journeys
    }
    assert {reason for _, _, reason in scored[:-4]} == {"normal"}
