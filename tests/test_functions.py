from pyspark.sql import functions as F

from titikcek.functions import (
    clean_name, extract_kbli, parse_coord, parse_coord_lenient, parse_coord_strict, strict_coord_is_bad, village_id,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_extract_kbli_forms(spark):
    values = ["[KBLI: 47111]", "KBLI:47111, retail", "[KBLI: 47111,]", "[KBLI: 47111], retail",
              "[KBLI: -]", "[KBLI: ]", "kbli: 47111", "", None, "no code", "x KBLI: 47111] y KBLI: 1"]
    assert _one(spark, extract_kbli, values) == [
        "47111", "47111", "47111", "47111]", None, None, None, None, None, None, "47111"]


def test_coordinate_parsers(spark):
    values = ["104.75", "104,75", "-5", " 1.5", "1.5 ", "NaN", "-", "", "1,5,6", "1.", ".5", "1e5", "0", None]
    assert _one(spark, parse_coord, values) == [104.75, 104.75, -5.0, None, None, None, None, None, None, None,
                                                None, None, 0.0, None]
    assert _one(spark, parse_coord_lenient, values) == _one(spark, parse_coord, values)
    assert _one(spark, parse_coord_strict, values)[:3] == [104.75, None, -5.0]
    assert _one(spark, strict_coord_is_bad, values) == [False, True, False, True, True, True, True, True, True,
                                                        True, True, True, False, False]


def test_clean_name_and_village_id(spark):
    assert _one(spark, clean_name, ["  Kota Bandar-Lampung. ", "Café 🛒 Jaya", "A_B, C", " X　"]) == [
        "Kota Bandar-Lampung", "Café  Jaya", "A_B C", "X"]
    assert _one(spark, village_id, ["18100700020001", "123", None]) == ["1810070002", "123", "None"]
