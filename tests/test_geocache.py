"""Whole-file JSON geocode caches, read entry by entry. All entries are made up for the tests."""

import io
import json

import pytest

from costlens.sources import geocache

OBJECTS = [
    "{}", " { } ", '{"a":1}', '{"a": 12345 , "b":[1,2.5], "CCN::1":{"lat":null,"q":"x, } \\" y"}}\n',
    json.dumps({str(i): [i, -i / 7] for i in range(300)}, indent=1),
]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_entries_across_pieces(monkeypatch, size):
    monkeypatch.setattr(geocache, "CHUNK_CHARS", size)
    for text in OBJECTS:
        found = {key: json.loads(value) for key, value in geocache.entries(io.StringIO(text))}
        assert found == json.loads(text)


@pytest.mark.parametrize("text", ["", "[1]", '{"a":1', '{"a" 1}', '{"a":1,}', "{1:2}", "nope"])
def test_broken_files_are_errors(text):
    with pytest.raises(ValueError):
        list(geocache.entries(io.StringIO(text)))


def test_a_file_larger_than_a_variant_value(spark, tmp_path):
    with open(tmp_path / "cache.json", "w") as file:
        file.write('{"CCN::11300": {"query": "A", "lat": 1.5, "lon": -2}, "b": null')
        for i in range(300):
            file.write(f', "{i} {"x" * 500_000}": [{i}, 0.5]')
        file.write("}")
    rows = geocache.read_geocode_cache(spark, str(tmp_path)).drop("file")
    assert rows.count() == 302
    known = {(r["kind"], r["ccn"], r["address"], r["latitude"], r["longitude"]) for r in rows.where("length(address) < 9").collect()}
    assert known == {("ccn", "011300", "A", 1.5, -2.0), ("address", None, "b", None, None)}
