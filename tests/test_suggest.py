"""Suggested industry codes, on a register made up for the test."""

import random

from tests.conftest import write_parquet
from titikcek.plans.suggest import suggest_kbli
from titikcek.schema import REGISTER_COLUMNS, REGISTER_SCHEMA


def _row(**values):
    return tuple(values.get(c) for c in REGISTER_COLUMNS)


def test_codes_follow_the_words(spark, tmp_path):
    rng = random.Random(1)
    trades = {"47111": "warung", "45403": "bengkel", "55110": "hotel"}
    rows, hidden = [], {}
    for k in range(1500):
        code = rng.choice(list(trades))
        word = trades[code] if rng.random() < 0.7 else rng.choice(list(trades.values()))
        text = f"{rng.choice(['[KBLI: ', 'kbli:'])}{code}] usaha" if k % 5 else rng.choice([None, "KBLI: -", "usaha 12345"])
        hidden |= {} if k % 5 else {str(k): code}
        rows.append(_row(idsbr=str(k), nama_usaha=f"{word} {rng.choice('abcdef')}", kegiatan_usaha=text))
    rows += [rows[0], _row()]
    write_parquet(spark, rows, REGISTER_SCHEMA, tmp_path, "biz_register")
    got = suggest_kbli(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert len(got) == len(hidden) + 2 and {r.suggested_kbli for r in got} <= set(trades)
    assert len({r for r in got if r.idsbr == "0"}) == 1
    right = sum(hidden.get(r.idsbr) == r.suggested_kbli for r in got) / len(got)
    assert right > 0.7 and abs(sum(r.confidence for r in got) / len(got) - right) < 0.08
    report = spark.read.parquet(str(tmp_path / "out/report")).first()
    assert report.businesses > 150 and report.share_right > 0.7 > 0.5 > report.share_most_frequent and abs(report.share_right - report.mean_confidence) < 0.08


def test_a_register_without_codes(spark, tmp_path):
    write_parquet(spark, [_row(idsbr="a", kegiatan_usaha="KBLI: 123")], REGISTER_SCHEMA, tmp_path, "biz_register")
    assert [tuple(r) for r in suggest_kbli(spark, str(tmp_path), str(tmp_path / "out")).collect()] == [("a", "KBLI: 123", None, 0.0)]
