"""Request parsing, units, validation, routing and scoring on made-up request bodies."""

import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskframe.operators import scoring
from riskframe.plans.models import load_packaged
from riskframe.plans.requests import prepare, routed_requests, score_prepared
from riskframe.sources import requests as rq


def _body(patient=None, labs=None, lifestyle=None, meta=None, **top):
    # made-up request values for the test
    b = {"patient": {"age_years": 61, "sex": "male", "bmi_kg_m2": 31.4, "waist_cm": 104},
         "labs": {"alt_u_l": 37.0, "ast_u_l": 33.0, "platelets_10e3_per_uL": 215.0, "hdl_mg_dl": 47.0},
         "lifestyle": {"alcohol_drinks_per_day": 1.5, "sedentary_min_per_day": 420}}
    for key, part in (("patient", patient), ("labs", labs), ("lifestyle", lifestyle)):
        if part == "drop":
            b.pop(key)
        elif isinstance(part, dict):
            b[key].update(part)
        elif part is not None:
            b[key] = part
    if meta is not None:
        b["meta"] = meta
    b.update(top)
    return json.dumps(b)


CASES = {
    1: _body(),
    2: _body(labs={"hdl_mg_dl": 1.3, "triglycerides_mg_dl": 1.7, "fasting_glucose_mg_dl": 5.8},
             meta={"units_version": "si"}),
    3: _body(patient={"waist_cm": 40.0}, meta={"units_version": "imperial"}),
    4: _body(meta={"units_version": "SI", "model_preference": "fast"}),
    5: _body(patient={"age_years": "57", "sex": "Male", "bmi_kg_m2": True}),
    6: _body(labs="drop", lifestyle={"sedentary_min_per_day": 5000}),
    7: _body(patient="not an object"),
    8: '{"patient": {"age_years": 50',
    9: "",
    10: _body(labs={"alt_u_l": 5000}),
    11: _body(patient={"sex": "unknown"}, labs={"triglycerides_mg_dl": 150.0},
              meta={"model_preference": "enhanced"}),
    12: _body(labs={"triglycerides_mg_dl": 150.0, "fasting_glucose_mg_dl": 95.0}),
    13: _body(patient={"age_years": None}, labs={"triglycerides_mg_dl": "high"}),
    14: _body(meta={"model_preference": "core"}, request_id="réq-1"),
}


@pytest.fixture(scope="module")
def prepared(spark):
    rows = [(i, datetime(2026, 3, 2), "clinic-0001", "/v1/risk", body) for i, body in CASES.items()]
    rows.append((1, datetime(2026, 3, 2), "clinic-0001", "/v1/risk", CASES[1]))  # repeated delivery
    # a bare NaN token, as some senders write it
    rows.append((15, datetime(2026, 3, 2), None, "/v1/risk", CASES[1].replace("47.0}", "NaN}")))
    log = spark.createDataFrame(rows, "log_id long, received_at timestamp, client_id string, "
                                      "route string, body string")
    out = prepare(log).withColumns(scoring.route_columns()).withColumns(scoring.feature_columns())
    return {r.log_id: r for r in out.collect()}


def _errors(row):
    return [(e.field, e.issue, e.allowed, e.received) for e in row.validation_errors]


def test_distinct_and_parse(prepared):
    assert len(prepared) == 15
    assert not prepared[8].parse_ok and not prepared[9].parse_ok
    assert prepared[14].request_id == "réq-1"
    assert prepared[15].hdl_mg_dl is None and prepared[15].t_hdl_mg_dl == "null"


def test_units(prepared):
    r = prepared[2]
    assert r.hdl_mg_dl == pytest.approx(50.271) and r.fasting_glucose_mg_dl == pytest.approx(104.50556)
    assert r.triglycerides_mg_dl == pytest.approx(150.569)
    assert [w.split(" from")[0] for w in r.unit_warnings] == [
        "Converted hdl_mg_dl", "Converted fasting_glucose_mg_dl", "Converted triglycerides_mg_dl"]
    assert prepared[3].waist_cm == pytest.approx(101.6) and len(prepared[3].unit_warnings) == 1
    assert prepared[4].unit_warnings == ["Unknown units_version; assuming canonical v1."]
    assert prepared[1].unit_warnings == []


def test_validation(prepared):
    assert prepared[1].valid and _errors(prepared[1]) == []
    assert _errors(prepared[5]) == [("patient.age_years", "invalid_type", None, None),
                                    ("patient.sex", "invalid", None, None),
                                    ("patient.bmi_kg_m2", "invalid_type", None, None)]
    assert _errors(prepared[6]) == [("labs", "required", None, None)]
    assert _errors(prepared[7]) == [("patient", "required", None, None)]
    assert _errors(prepared[8]) == [("body", "invalid_json", None, None)]
    assert _errors(prepared[10]) == [("labs.alt_u_l", "out_of_range", "1-1000", 5000.0)]
    assert _errors(prepared[13]) == [("patient.age_years", "required", None, None),
                                     ("labs.triglycerides_mg_dl", "invalid_type", None, None)]
    assert _errors(prepared[3]) == []  # 40 inches converts to 101.6 cm
    assert _errors(prepared[15]) == [("labs.hdl_mg_dl", "required", None, None)]


def test_routing(prepared):
    assert (prepared[1].variant, prepared[1].route_warnings) == (
        "core", ["Enhanced fields missing; falling back to core model."])
    assert prepared[4].route_warnings == ["Unknown model_preference; defaulting to auto.",
                                          "Enhanced fields missing; falling back to core model."]
    assert (prepared[11].variant, prepared[11].route_warnings) == (
        "enhanced", ["Enhanced requested but fasting_glucose missing; imputing fasting_glucose."])
    assert (prepared[12].variant, prepared[12].route_warnings) == ("enhanced", [])
    assert (prepared[14].variant, prepared[14].route_warnings) == ("core", [])
    assert prepared[11].sex_code is None and prepared[11].sex_warning.startswith("Sex is")
    assert prepared[1].sex_code == 1.0


def test_scoring_responses(spark, sf001, prepared):
    pk = load_packaged(spark, sf001)
    rows = [(i, datetime(2026, 3, 2), "c", "/v1/risk", b) for i, b in CASES.items()]
    log = spark.createDataFrame(rows, "log_id long, received_at timestamp, client_id string, "
                                      "route string, body string")
    out = {r.log_id: r for r in score_prepared(prepare(log), pk).collect()}
    assert out[10].status == "rejected" and out[10].risk_probability is None
    s = out[11]
    assert s.status == "scored" and s.model_used.startswith("enhanced")
    assert 0 < s.risk_probability < 1 and len(s.top_factors) == 3
    assert s.warnings == [
        "Enhanced requested but fasting_glucose missing; imputing fasting_glucose.",
        "Sex is other/unknown; imputing sex_code."]
    impacts = [f.impact for f in s.top_factors]
    assert impacts == sorted(impacts, reverse=True)
    assert s.risk_label == ("low" if s.risk_probability < 0.33 else
                            "medium" if s.risk_probability < 0.66 else "high")


def test_rejection_summary_and_completeness(spark, prepared):
    rows = [(i, datetime(2026, 3, 2), "a" if i % 2 else None, "/v1/risk", b) for i, b in CASES.items()]
    log = spark.createDataFrame(rows, "log_id long, received_at timestamp, client_id string, "
                                      "route string, body string")
    summary = scoring.rejection_summary(prepare(log)).collect()
    total = {r.client_id: r.n_clients_requests for r in summary}
    assert total.get(None) == 7 and total.get("a") == 7
    comp = {r.log_id: r for r in scoring.row_completeness(rq.parse_requests(log)).collect()}
    assert comp[1].completeness_pct == 83 and comp[1].enhanced_missing
    assert comp[12].completeness_pct == 100 and not comp[12].enhanced_missing
    assert comp[5].missing_required == ["age_years", "bmi_kg_m2"]
    assert 8 not in comp


# made-up bodies, with the errors that a forgiving form reports as (field, issue, received)
LENIENT = [
    (_body(), []),
    (_body(patient={"age_years": " 57 ", "bmi_kg_m2": "2.9e1"}, lifestyle={"alcohol_drinks_per_day": True}), []),
    (_body(patient={"waist_cm": "90.2 cm", "sex": 1}, labs={"alt_u_l": None, "triglycerides_mg_dl": None}),
     [("patient.sex", "invalid", None), ("patient.waist_cm", "invalid_type", None), ("labs.alt_u_l", "invalid_type", None)]),
    (_body(patient={"age_years": "17"}, labs={"ast_u_l": float("nan")}), [("patient.age_years", "out_of_range", 17.0)]),
    (_body(patient={"age_years": 17}, labs="drop"), [("labs", "required", None)]),
    (_body(patient="text", lifestyle=[1], meta=None, request_id=5),
     [("request_id", "invalid_type", None), ("patient", "invalid_type", None), ("lifestyle", "invalid_type", None)]),
    (_body(meta={"units_version": float("nan"), "fasting_state": "NaN", "model_preference": None}, request_id="NaN"),
     [("meta.units_version", "invalid_type", None)]),
    (_body(patient={"waist_cm": "40"}, meta={"units_version": "imperial"}), []),
    (_body(patient={"waist_cm": 100}, meta={"units_version": "imperial"}), [("patient.waist_cm", "out_of_range", 254.0)]),
    ('{"patient": {"sex": "male"}, "labs": null, "lifestyle": {}, "meta": 3}',
     [("patient.age_years", "required", None), ("patient.bmi_kg_m2", "required", None),
      ("patient.waist_cm", "required", None), ("labs", "invalid_type", None),
      ("lifestyle.alcohol_drinks_per_day", "required", None),
      ("lifestyle.sedentary_min_per_day", "required", None), ("meta", "invalid_type", None)]),
    ("[1]", [("body", "invalid_json", None)]), ("", [("body", "invalid_json", None)]),
]


def test_lenient_validation(spark):
    log = spark.createDataFrame([(i, datetime(2026, 3, 2), None, "/v1/risk", body) for i, (body, _) in enumerate(LENIENT)],
                                "log_id long, received_at timestamp, client_id string, route string, body string")
    found = {r["log_id"]: r for r in scoring.validate_lenient(scoring.convert_units(rq.coerce_bodies(log))).collect()}
    for i, (_, errors) in enumerate(LENIENT):
        assert [(e["field"], e["issue"], e["received"]) for e in found[i]["validation_errors"]] == errors, i
        assert found[i]["valid"] == (not errors)


def test_each_body_is_read_once_and_whole(spark):
    # made-up bodies: text after the object, a lone surrogate, a repeated key, numbers of odd forms
    bodies = ['{"a": 1}],[{}', '{"request_id": "a\\ud800"}', '{"labs": {"alt_u_l": true, "alt_u_l": 12345678901234567890123}}',
              '{"patient": {"age_years": NaN, "waist_cm": -0.0, "sex": "NaN"}, "labs": [1]}']
    log = spark.createDataFrame([(i, None, "c", "r", b) for i, b in enumerate(bodies)],
                                "log_id long, received_at timestamp, client_id string, route string, body string")
    parsed = rq.parse_bodies(log)
    rows = {r["log_id"]: r for r in parsed.collect()}
    assert [rows[i]["parse_ok"] for i in range(4)] == [False, True, True, True]
    assert rows[1]["request_id"] == "a?" and rows[2]["alt_u_l"] == 12345678901234567890123.0
    assert rows[3]["age_years"] is None and rows[3]["t_age_years"] == "null" and rows[3]["sex"] == "NaN"
    assert math.copysign(1, rows[3]["waist_cm"]) == 1 and rows[3]["t_labs"] == "array" and rows[3]["t_alt_u_l"] == "absent"
    assert "variant_get" not in parsed._jdf.queryExecution().optimizedPlan().toString()


def test_answers_read_only_requests_of_their_route(spark, scratch):
    rows = [(i, datetime(2026, 3, 2), "c", route, _body()) for i, route in enumerate(["/v1/risk", "/v1/other", "/v1/risk", None])]
    spark.createDataFrame([*rows, rows[0]], "log_id long, received_at timestamp, client_id string, route string, body string") \
        .write.parquet(f"{scratch}/request_log.parquet")
    found = routed_requests(spark, scratch, "/v1/risk")
    assert sorted((r.log_id, r.valid) for r in found.collect()) == [(0, True), (2, True)]
    assert not [c for c in found.columns if c.startswith("t_")]
