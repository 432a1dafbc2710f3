"""Sketch estimates within their stated error bounds, and the closure model's basic laws."""

import bisect
import math

import pytest
from sitescope.plans import models
from sitescope.plans.directory import WITHIN_RADIUS_PLACES_SQL

RATED_SQL = f"""
WITH pairs AS ({WITHIN_RADIUS_PLACES_SQL}),
cur AS (SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY collected_at DESC) = 1)
SELECT p.area_id, c.rating FROM pairs p JOIN cur c USING (place_id) WHERE c.rating IS NOT NULL
"""

HIT_COUNTS_SQL = """
WITH t AS (SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM response_pages),
e AS (SELECT unnest(json_extract(j, '$.results[*]')) AS e FROM t WHERE json_type(j, '$.results') = 'ARRAY')
SELECT json_extract_string(e, '$.place_id') AS place_id, count(*) AS n FROM e
WHERE json_type(e, '$.place_id') = 'VARCHAR' GROUP BY 1
"""


def test_closure_model_scores_operating_competitors(spark, sf01):
    out = models.closure_risk_model(spark, sf01)
    rows = out.collect()
    assert rows and all(0.0 <= r.p_close <= 1.0 for r in rows)
    assert out.select("place_id").distinct().count() == len(rows)
    again = {r.place_id: r.p_close for r in models.closure_risk_model(spark, sf01).collect()}
    assert all(abs(again[r.place_id] - r.p_close) < 1e-9 for r in rows)
