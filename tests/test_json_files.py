"""JSON files read by blocks: any split gives the same objects, and broken files stop the job. All files are made up for the tests."""

import json
import os
import random

import pytest

from titikcek.plans import conversion
from titikcek.sources import json_files as J


@pytest.fixture
def blocks_of(spark):
    """Set the size of the blocks that tasks read."""
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def save(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def odd_objects(draw, n):
    """Objects with braces, quotes and backslashes in their strings, and objects inside."""
    text = lambda: "".join(draw.choice(['"', "\\", "{", "}", "[", "]", ",", ":", "é", "a", " ", "\n"]) for _ in range(draw.randrange(12)))
    return [{"id": k, text() + "k": text(), "in": draw.choice([None, {"a": {"b": [text(), {}]}}, [{"c": text()}], [[[]]]])} for k in range(n)]


@pytest.mark.parametrize("indent", [None, 2])
def test_any_split_gives_the_same_objects(spark, tmp_path, blocks_of, indent):
    draw = random.Random(3)
    objects = [odd_objects(draw, n) for n in (90, 1, 0, 40)]
    for k, own in enumerate(objects):
        save(tmp_path / "arrays", f"{k}.json", json.dumps(own, ensure_ascii=False, indent=indent) + "\n" * (k % 2))
        head = {"type": "x}", "crs": {"properties": {"name": "{"}}, "features": own, "more": {"a": {}}}
        save(tmp_path / "inside", f"{k}.json", json.dumps(head, ensure_ascii=False, indent=indent))
    expected = sorted(json.dumps(o) for own in objects for o in own)
    for size in (64, 700, 1 << 20):
        blocks_of(size)
        for folder, inside in (("arrays", J.ARRAY), ("inside", J.ARRAY_IN_OBJECT)):
            got = J.read_objects(spark, str(tmp_path / folder), inside).collect()
            assert sorted(json.dumps(json.loads(r.body)) for r in got) == expected
            first = [json.loads(r.body)["id"] for r in sorted(got, key=lambda r: r.number) if r.path.endswith("/0.json")]
            assert first == list(range(90))
    assert J.read_objects(spark, str(tmp_path / "arrays")).rdd.getNumPartitions() >= 1


@pytest.mark.parametrize("text", [
    '[{"a":1},{"a":2}', '[{"a":1} {"a":2}]', '[{"a":1},]', '[{"a":1}]]', '[{"a":1}]}', '[{"a":"1}]', '[1,{"a":1}]', '[{"a":1}] junk', '[{"a":1},2]', "[1]"])
def test_a_broken_array_file_stops_the_job(spark, tmp_path, blocks_of, text):
    save(tmp_path, "x.json", text)
    for size in (4, 1 << 20):
        blocks_of(size)
        with pytest.raises(Exception, match="BrokenJsonError"):
            J.read_objects(spark, str(tmp_path)).collect()


def test_layout_changes_nothing_and_all_keys_stay(spark, tmp_path):
    lines = ['{"kdkab":"01","kegiatan_usaha":"[KBLI: 47111]","skor":1.0,"skor":1.50}', '{"kdkab":"","Skor":-2e3,"foto":["a", 1.0],"meta":{"b": null}}',
             '{"skor":null,"KBLI":"own","t":true,"\\u00e9":"\\u00e9 \\ud800"}', "{}"]
    save(tmp_path / "in", "array.json", "[" + ",\n".join(lines) + "]")
    save(tmp_path / "in", "lines.json", "\n".join([lines[0], "", *lines[1:3], '{"a":NaN}', '{"a":', "[1]", lines[3]]))
    got = conversion.convert_json_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    by_file = {name: sorted(((r.kdkab, r.KBLI, [tuple(x) for x in r.record]) for r in got if r.path.endswith(name)), key=repr) for name in ("array.json", "lines.json")}
    assert by_file["array.json"] == by_file["lines.json"] == sorted([
        ("01", "47111", [("kdkab", "01"), ("kegiatan_usaha", "[KBLI: 47111]"), ("skor", "1.50")]),
        ("", None, [("Skor", "-2e3"), ("foto", '["a",1.0]'), ("kdkab", ""), ("meta", '{"b":null}')]),
        (None, None, [("KBLI", "own"), ("skor", None), ("t", "true"), ("é", "é ?")]), (None, None, [])], key=repr)
    aside = spark.read.parquet(str(tmp_path / "out/malformed")).collect()
    assert sorted(r.body for r in aside) == ["", "[1]", '{"a":', '{"a":NaN}']
    wide = spark.read.parquet(str(tmp_path / "out/districts"))
    assert sorted(wide.columns) == sorted(["KBLI", "KBLI_2", "Skor", "code", "foto", "kdkab", "kegiatan_usaha", "meta", "skor_2", "t", "é"])
    assert {r.code for r in wide.select("code").distinct().collect()} == {"kd01", "kd", "none"}
    assert wide.where("code = 'kd01'").select("skor_2", "KBLI").distinct().collect() == [("1.50", "47111")]


def test_a_broken_array_among_good_files_stops_the_conversion(spark, tmp_path):
    save(tmp_path / "in", "good.json", '{"a":1}\n')
    save(tmp_path / "in", "bad.json", '[{"a":1},{"a":tru}]')
    with pytest.raises(Exception, match="BrokenJsonError"):
        conversion.convert_json_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
