"""Imports from files made up for the test, with broken records among them."""

import json

import pytest
from oracle import duck
from refrain.plans import audio
from refrain.sources.tables import read_input

CONTESTS = [
    {"contest_id": 1, "year": 1999, "city": "Åre \"x\"\n", "contestants": [
        {"id": 1, "country": "se", "lyrics": [{"languages": [], "content": "hé\r\n"}, {"content": None}]},
        {"id": 2, "country": "zz", "lyrics": None}, {"id": 3}],
     "rounds": [{"name": "final", "performances": [{"contestantId": 1, "place": 1}]}, {"name": "semi"}]},
    {"contest_id": 2, "year": "unknown"},
    {"contest_id": 3, "year": 2001, "contestants": None},
]
ENTRANTS = """seq,contest_id,year,to_country_id,to_country,performer,song,language,host_city,running_final,place_final,points_final,points_jury_final,points_tele_final,place_sf,points_sf,youtube_url,lyrics
1,1,1999,se," Sweden ","Ann ""A"" Ek","one, two",NA,,1,1,12,,,,,"","line 1
line 2"
2,1,1999,fi,Finland,Bo,x,,,1.0,2,3,,,,,u,
3,1,1999,no
4,4,2002,no,Norway,,,,,,,,,,,,,
"""
VOTES = """vote_id,contest_id,year,round,from_country_id,to_country_id,jury_points,tele_points,received_at
1,1,1999,final,se,fi,12.5,,1999-05-29T21:00:00.123456
2,5,1999,final,se,fi,,twelve,1999-05-29T21:00:00.000000
3,5,1999,final,se,fi,,7,1999-05-29T21:00:00.000000
"""


def test_descriptor_files_of_any_name(spark, tmp_path):
    root = tmp_path / "a b%20+é"
    names = ["audio/2001/Land_100% Ün+ö %41_Ann.json", "audio/2001/deep/er/x y_z_w.json", "top.json", "audio/2001/no.txt",
             "audio/2001/cut_a_b.json"]
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text('{\n "rhythm": {"bpm": 12' if "cut" in name else '{\n "rhythm":\n {"bpm": 120}\n}')
    rejects = str(tmp_path / "rejects")
    found = audio.descriptor_folder_features(spark, f"{root}/", rejects)
    assert {(r.path, r.tempo) for r in found.collect()} == {(name, 120.0) for name in names[:3]}
    assert [r.path for r in spark.read.parquet(rejects).collect()] == names[4:]


def test_repeated_keys_keep_their_last_value(spark):
    bodies = ['{"rhythm": {"bpm": 1, "bpm": 2.5}, "lowlevel": {"average_loudness": 0.5, "spectral_centroid": {"mean": 3, "mean": 4}}}',
              '{"a": 1, "a": 2, "rhythm": {"bpm": "fast"}, "lowlevel": {"spectral_centroid": 7}}',
              '{"a": 1, "a": 2, "rhythm": 5}', '{"a": 1, "a": 2', ""]
    docs = spark.createDataFrame([(f"audio/2001/{i}.json", body) for i, body in enumerate(bodies)], "path string, body string")
    found = audio.audio_features(docs).orderBy("path").select("tempo", "loudness", "spectral_centroid").collect()
    assert [tuple(r) for r in found] == [(2.5, 0.5, 4.0), (None, None, 7.0), (None, None, None)]
