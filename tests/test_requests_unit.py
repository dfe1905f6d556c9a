"""Request validation and mapping on payloads made up for these tests."""

import json
import os

# Made-up new-applicant form, valid as written.
GOOD = {
    "amt_income_total": 100000.0, "amt_credit": 200000.0, "amt_annuity": 10000.0, "amt_goods_price": 180000.0,
    "age_years": 40.0, "is_employed": True, "years_employed": 10, "cnt_children": 1, "code_gender": "F",
    "name_education_type": "Higher education", "name_family_status": "Married",
    "name_housing_type": "House / apartment", "flag_own_car": "N", "flag_own_realty": "Y",
    "credit_standing": "excellent",
}


def test_latin1_sheet(spark, tmp_path):
    from lendscope.sources.delimited import read_delimited

    folder = tmp_path / "sheet"
    folder.mkdir()
    # A made-up description line in Latin-1.
    (folder / "d.csv").write_bytes("column_name,description\nAMT,Montant réglé\n".encode("latin-1"))
    row = read_delimited(spark, str(folder), "column_name string, description string", encoding="ISO-8859-1").first()
    assert row.description == "Montant réglé"
